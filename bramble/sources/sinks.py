"""Sinks: text lines and Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(df: DataFrame, path: str, single_file: bool = False, col: str = "line") -> None:
    """Write one text line per row to the new folder ``path``.

    Existing data is never replaced: writing to a folder that already holds
    output fails.

    ``single_file`` coalesces to one partition first; use it only for results
    known to be small, since all rows then pass through one task.
    """
    out = df.select(col)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, optionally partitioned by columns.

    By default the folder must not exist yet, so no earlier output is ever
    removed; jobs write each run into a fresh folder.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
