"""Row versions: the latest of each key, and the history of all of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_col: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``, that with the greatest ``order_col``: ``key`` and ``columns``.

    One scan that reads only the columns asked for, and one aggregate with a
    map-side partial step, so repeated deliveries of a key collapse before the
    shuffle. Spark sorts for aggregates that hold strings; that is still
    faster than finding the greatest version with a hash aggregate and
    joining it back. Rows tied on ``(key, order_col)`` must be identical copies.
    """
    kept = [c for c in (df.columns if columns is None else columns) if c != key]
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*kept), F.col(order_col)).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in kept])
    )


def version_history(df: DataFrame, key: str, order_col: str, columns: Sequence[str]) -> DataFrame:
    """Every distinct version of each key, with the time span in which it was valid.

    ``version`` counts from 1; ``valid_to`` is NULL for the last one; ``changed``
    names the ``columns`` that differ from the version before, NULL for the
    first. Copies collapse before the rows of a key meet.
    """
    rows = df.select(key, order_col, *columns).distinct()
    versions = Window.partitionBy(key).orderBy(order_col)
    before = F.lag(F.struct(*columns)).over(versions)
    marked = rows.select(
        "*", F.row_number().over(versions).alias("version"), F.lead(order_col).over(versions).alias("valid_to"), before.alias("_before")
    )
    differs = [F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in columns]
    return marked.select(
        key, "version", *columns, F.col(order_col).alias("valid_from"), "valid_to",
        F.when(F.col("version") > 1, F.concat_ws(",", *differs)).alias("changed"),
    )
