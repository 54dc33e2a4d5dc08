"""Top-k: global and per group, always with a total order.

Both keep only ``k`` rows per partition before any global step, so the final
merge handles ``k x partitions`` rows however large the input is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, numbered 1..k in ``rank_col``.

    ``orderBy().limit()`` plans as TakeOrderedAndProject (a per-partition heap);
    numbering the at most ``k`` survivors needs no further shuffle of the input.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k.

    ``row_number() <= k`` over a partitioned window is planned with a
    WindowGroupLimit, which trims each group to ``k`` rows before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_with_ties(df: DataFrame, value_col: str) -> DataFrame:
    """Every row whose ``value_col`` equals the column's maximum."""
    best = df.select(F.max(value_col)).scalar()
    return df.where(F.col(value_col) == best)
