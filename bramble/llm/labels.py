"""Labelled examples for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(doc_id, text, label)``: about ``most`` labelled documents where ``usable`` holds.

    ``usable`` is a condition on ``doc_id``. A hash of the id decides who is
    in the sample. A document with contradicting labels counts as 1.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("doc_id")).agg(F.max(label).cast("int").alias("label"))
    known = known.where(usable)
    share = min(1.0, most / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return texts.join(chosen.hint("shuffle_hash"), "doc_id")
