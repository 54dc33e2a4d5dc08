"""Nearest-reference classification of DNA reads.

Only reads of equal length that hold nothing but A, C, G and T are comparable;
their distance is the number of positions where they differ. Both sides are
dealt into blocks, and every pair of blocks is one co-grouped task that
compares its reads with NumPy. Memory per task is bounded by the block, whatever
the size of the panel, and copies of a read are compared once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from bramble.session import ship_package

#: Reads and bases in a block, about.
BLOCK_READS = 1024
BLOCK_BASES = 32 << 20
#: Positions compared at once.
STRIDE = 1024

_LETTERS = np.frombuffer(b"ACGT", np.uint8)


def _letters(reads: list[str | None]) -> list[np.ndarray | None]:
    """The letters of every read as bytes; None for a read that is not comparable."""
    found = [None if r is None else np.frombuffer(r.encode("utf-8", "replace"), np.uint8) for r in reads]
    return [x if x is not None and np.isin(x, _LETTERS).all() else None for x in found]


def read_distances(left: list[str | None], right: list[str | None]) -> np.ndarray:
    """Hamming distances of all ``left`` and ``right`` reads; -1 marks an incomparable pair."""
    out = np.full((len(left), len(right)), -1, np.int64)
    a, b = _letters(left), _letters(right)
    for length in {len(x) for x in a if x is not None} & {len(x) for x in b if x is not None}:
        rows = [i for i, x in enumerate(a) if x is not None and len(x) == length]
        cols = [j for j, x in enumerate(b) if x is not None and len(x) == length]
        differ = np.full((len(rows), len(cols)), length, np.int64)
        for at in range(0, length, STRIDE):
            p = np.stack([a[i][at : at + STRIDE] for i in rows])
            q = np.stack([b[j][at : at + STRIDE] for j in cols])
            for letter in _LETTERS:
                differ -= ((p == letter).astype(np.float32) @ (q == letter).astype(np.float32).T).astype(np.int64)
        out[np.ix_(rows, cols)] = differ
    return out


def _block_pairs(left: DataFrame, right: DataFrame, block_reads: int) -> PandasCogroupedOps:
    """Deal the distinct rows of both sides into blocks and group every pair of blocks."""

    def blocks(side: DataFrame) -> int:
        n, bases = side.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("seq")), F.lit(0))).first()
        return max(1, -(-n // block_reads), -(-bases // BLOCK_BASES))

    def dealt(side: DataFrame, mine: int, others: int, cell) -> DataFrame:
        block = F.pmod(F.xxhash64(*side.columns), F.lit(mine))
        return side.withColumn("_block", block).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).select(
            cell(F.col("_block"), F.col("_other")).alias("_cell"), *side.columns
        )

    ship_package(left.sparkSession)
    n, m = blocks(left), blocks(right)
    rows = dealt(left, n, m, lambda mine, other: mine * m + other)
    columns = dealt(right, m, n, lambda mine, other: other * m + mine)
    return rows.groupBy("_cell").cogroup(columns.groupBy("_cell"))


def all_pair_distances(samples: DataFrame, refs: DataFrame, block_reads: int = BLOCK_READS // 2) -> DataFrame:
    """``(sample_id, ref_id, ref_class, distance)`` for every sample and reference.

    The listing of all pairs is what is asked for, so its size is the product
    of both sides. The distance of an incomparable pair is null.
    """

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        flat = read_distances(list(left["seq"]), list(right["seq"])).ravel()
        distance = pd.array(flat, dtype="Int32")
        distance[flat < 0] = pd.NA
        of_left = lambda c: np.repeat(left[c].to_numpy(), len(right))
        of_right = lambda c: np.tile(right[c].to_numpy(), len(left))
        return pd.DataFrame({
            "sample_id": of_left("seq_id"), "ref_id": of_right("seq_id"), "ref_class": of_right("ref_class"),
            "distance": distance, "copies": of_left("copies") * of_right("copies"),
        })

    copies = F.count(F.lit(1)).alias("copies")
    pairs = _block_pairs(
        samples.groupBy("seq_id", "seq").agg(copies), refs.groupBy("seq_id", "ref_class", "seq").agg(copies), block_reads
    ).applyInPandas(compare, "sample_id STRING, ref_id STRING, ref_class STRING, distance INT, copies LONG")
    each = F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
    return pairs.withColumn("_copy", each).drop("_copy", "copies")


def classify_reads(
    samples: DataFrame, refs: DataFrame, classes: tuple[str, str] = ("Clean", "Bacteria"), block_reads: int = BLOCK_READS
) -> DataFrame:
    """``(sample_id, verdict)``: the class of the nearest references.

    For each class, ``m`` is the smallest distance to its references (infinite
    when none is comparable). The smaller ``m`` wins; on equal ``m`` the class
    with more references at that distance wins (at infinity: more
    incomparable references); otherwise ``Not Sure``.
    """

    def nearest(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        distances = read_distances(list(left["seq"]), list(right["seq"]))
        found = []
        for name in classes:
            of_class = (right["ref_class"] == name).to_numpy()
            if len(left) and of_class.any():
                d = distances[:, of_class]
                d = np.where(d < 0, np.iinfo(np.int64).max, d)
                m = d.min(axis=1)
                n = (d == m[:, None]) @ right["copies"].to_numpy()[of_class]
                found += [(s, name, x, k) for s, x, k in zip(left["seq"], m, n) if x < np.iinfo(np.int64).max]
        return pd.DataFrame(found, columns=["seq", "ref_class", "distance", "n"])

    panel = refs.where(F.col("ref_class").isin(*classes)).groupBy("ref_class", "seq").agg(F.count(F.lit(1)).alias("copies"))
    near = _block_pairs(samples.select("seq").distinct(), panel, block_reads).applyInPandas(
        nearest, "seq STRING, ref_class STRING, distance LONG, n LONG"
    )
    per_distance = near.groupBy("seq", "ref_class", "distance").agg(F.sum("n").alias("n"))
    best = lambda name: F.min(F.when(F.col("ref_class") == name, F.struct("distance", "n")))
    per_read = per_distance.groupBy("seq").agg(best(classes[0]).alias("a"), best(classes[1]).alias("b"))
    sizes = {r["ref_class"]: r["n"] for r in panel.groupBy("ref_class").agg(F.sum("copies").alias("n")).collect()}

    def side(column: str, name: str) -> tuple[Column, Column]:
        """The least distance to a class and the number of references there."""
        return F.coalesce(F.col(column)["distance"], F.lit(2**63 - 1)), F.coalesce(F.col(column)["n"], F.lit(sizes.get(name, 0)))

    (m_a, n_a), (m_b, n_b) = side("a", classes[0]), side("b", classes[1])
    verdict = (
        F.when((m_a < m_b) | ((m_a == m_b) & (n_a > n_b)), classes[0])
        .when((m_b < m_a) | (n_b > n_a), classes[1])
        .otherwise("Not Sure")
    )
    return samples.select(F.col("seq_id").alias("sample_id"), "seq").join(per_read, "seq", "left").select("sample_id", verdict.alias("verdict"))
