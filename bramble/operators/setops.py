"""Set-style operators whose SQL and RDD semantics differ from the obvious call."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(left: DataFrame, right: DataFrame, col: str, right_col: str | None = None) -> DataFrame:
    """Rows of ``left`` whose ``col`` is ``NOT IN`` the right column (SQL rules).

    One NULL on the right makes the predicate unknown for every row, so the
    result is empty; a NULL on the left never qualifies (unless the right side
    is empty). Planned as a null-aware anti join.
    """
    rc = right_col or col
    tag = uuid.uuid4().hex
    left.createOrReplaceTempView(f"not_in_left_{tag}")
    right.select(F.col(rc).alias("_v")).createOrReplaceTempView(f"not_in_right_{tag}")
    return left.sparkSession.sql(
        f"SELECT * FROM not_in_left_{tag} WHERE `{col}` NOT IN (SELECT _v FROM not_in_right_{tag})"
    )


def remove_matching(left: DataFrame, right: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop every row of ``left`` that has a match in ``right``; keep the rest.

    Unmatched duplicates stay (unlike ``subtract``, which de-duplicates, and
    ``exceptAll``, which removes one copy per match). NULLs match NULLs.
    """
    keys = list(cols or left.columns)
    cond = [left[c].eqNullSafe(right[c]) for c in keys]
    return left.join(right.select(*keys).distinct(), cond, "left_anti")


def update_from(target: DataFrame, source: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """``target`` with ``cols`` replaced from ``source`` where ``key`` matches.

    Rows without a match keep their values; ``source`` must hold one row per
    key.
    """
    src = source.select(key, *[F.col(c).alias(f"_new_{c}") for c in cols]).withColumn("_hit", F.lit(True))
    joined = target.join(src, key, "left")
    return joined.select(
        *[
            F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
            for c in target.columns
        ]
    )


def shuffle_rows(df: DataFrame, seed: int, id_col: str = "id") -> DataFrame:
    """Rows in a reproducible pseudo-random order (a hash of ``seed`` and the id)."""
    return df.orderBy(F.xxhash64(F.lit(seed), F.col(id_col)), F.col(id_col))
