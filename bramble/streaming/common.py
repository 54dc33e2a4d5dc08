"""Shared pieces of the streaming jobs: sources and versioned snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    File stream sources watch folders or globs; naming one landed file as a
    one-file glob lets a job stream a single Parquet file too.
    """
    path = path.rstrip("/")
    return path[:-1] + "[" + path[-1] + "]"


def parquet_stream(
    spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a landing folder (or glob) with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _snapshots(spark: SparkSession, table: str) -> dict[int, str]:
    """Committed snapshots of a versioned table: those with Spark's success marker."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(table)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return {}
    found = [s.getPath() for s in files.listStatus(folder) if s.getPath().getName().startswith("version=")]
    marked = [p for p in found if files.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return {int(p.getName().split("=")[1]): p.toString() for p in marked}


def write_version(df: DataFrame, table: str, version: int) -> None:
    """Write ``df`` as snapshot ``version`` of a versioned table.

    A micro-batch that runs again after a failure recomputes the same
    snapshot: if that version was committed it is left as it is; otherwise
    only the unfinished attempt of this same batch is replaced.
    """
    if version not in _snapshots(df.sparkSession, table):
        df.write.mode("overwrite").parquet(f"{table}/version={version:010d}")


def previous_version(spark: SparkSession, table: str, before: int, schema: str) -> DataFrame:
    """The latest committed snapshot older than ``before`` (empty if there is none).

    A storage error raises; it is never taken for a missing snapshot.
    """
    older = {v: path for v, path in _snapshots(spark, table).items() if v < before}
    if not older:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(older[max(older)])


def latest_version(spark: SparkSession, table: str, schema: str) -> DataFrame:
    return previous_version(spark, table, 1 << 62, schema)
