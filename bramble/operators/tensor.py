"""Count tensors in coordinate form and word co-occurrence.

A document-topic-word count tensor is the table ``(doc_id, topic, idx, n)``;
a missing cell is 0. Slices, marginals and arg-maxes are grouped aggregates.
The Gram matrix ``A^T A`` of a document-term matrix is summed per partition
with NumPy (one small matrix product per batch of documents) and the partial
matrices are added by a grouped sum, so no per-document word pairs are ever
materialised as rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bramble.session import ship_package


def count_tensor(counts: DataFrame) -> DataFrame:
    """``(doc_id, topic, idx, n)`` from term counts; the topic is the id's label."""
    return counts.select("doc_id", F.substring_index("doc_id", "/", 1).alias("topic"), "idx", "n")


def slice_sums(t: DataFrame, top: int = 100) -> DataFrame:
    """Per topic: total, total over ``idx < top``, total over even idx, documents."""
    return t.groupBy("topic").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.sum(F.when(F.col("idx") < top, F.col("n")).otherwise(0)), F.lit(0)).cast("long").alias("top100"),
        F.coalesce(F.sum(F.when(F.col("idx") % 2 == 0, F.col("n")).otherwise(0)), F.lit(0)).cast("long").alias("even_idx"),
        F.count_distinct("doc_id").alias("doc_count"),
    )


def marginal(t: DataFrame, topic: str) -> DataFrame:
    """``(idx, n)``: per-word totals within one topic; zero totals omitted."""
    return (
        t.where(F.col("topic") == topic)
        .groupBy("idx")
        .agg(F.sum("n").cast("long").alias("n"))
        .where(F.col("n") > 0)
    )


def topic_word_totals(t: DataFrame) -> DataFrame:
    return t.groupBy("topic", "idx").agg(F.sum("n").cast("long").alias("n"))


def dominant_topic(t: DataFrame) -> DataFrame:
    """``(idx, topic, n)``: the topic with the most occurrences of each word.

    Ties go to the topic first in ascending order.
    """
    return (
        topic_word_totals(t)
        .where(F.col("n") > 0)
        .groupBy("idx")
        .agg(
            F.min_by("topic", F.struct((-F.col("n")).alias("neg_n"), F.col("topic"))).alias("topic"),
            F.max("n").alias("n"),
        )
    )


def peak_word_count(t: DataFrame) -> DataFrame:
    """``(topic, max_n)``: each topic's largest single-word total."""
    return topic_word_totals(t).groupBy("topic").agg(F.max("n").alias("max_n"))


def gram_matrix(counts: DataFrame, size: int, binary: bool = False) -> DataFrame:
    """``(idx1, idx2, value)`` of ``A^T A`` for words ``idx < size``.

    ``A[d, w]`` is the count of word ``w`` in document ``d`` (clipped to 1
    when ``binary``, which gives document co-occurrence counts). Zero
    entries are omitted.
    """
    ship_package(counts.sparkSession)
    value = F.least(F.col("n"), F.lit(1)) if binary else F.col("n")
    docs = (
        counts.where(F.col("idx") < size)
        .groupBy("doc_id")
        .agg(F.collect_list("idx").alias("idxs"), F.collect_list(value.cast("long")).alias("vals"))
    )

    def partial_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((size, size), dtype=np.int64)
        for pdf in batches:
            if pdf.empty:
                continue
            a = np.zeros((len(pdf), size), dtype=np.int64)
            for row, (ix, v) in enumerate(zip(pdf["idxs"], pdf["vals"])):
                a[row, np.asarray(ix, dtype=np.int64)] = np.asarray(v, dtype=np.int64)
            acc += a.T @ a
        i1, i2 = np.nonzero(acc)
        yield pd.DataFrame({"idx1": i1.astype(np.int32), "idx2": i2.astype(np.int32), "value": acc[i1, i2]})

    partial = docs.mapInPandas(partial_products, "idx1 int, idx2 int, value long")
    return partial.groupBy("idx1", "idx2").agg(F.sum("value").alias("value"))
