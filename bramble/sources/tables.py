"""Typed scans of the Parquet tables the jobs read.

Every table is read with a declared schema, so a drifted file fails loudly
instead of silently changing types, and Catalyst can prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "flowers": T.StructType([
        T.StructField("flow_id", T.LongType()),
        T.StructField("genus", T.StringType()),
        T.StructField("species", T.StringType()),
        T.StructField("comname", T.StringType()),
    ]),
    "features": T.StructType([
        T.StructField("loc_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("class", T.StringType()),
        T.StructField("latitude", T.IntegerType()),
        T.StructField("longitude", T.IntegerType()),
        T.StructField("map", T.StringType()),
        T.StructField("elev", T.IntegerType()),
    ]),
    "people": T.StructType([
        T.StructField("person_id", T.LongType()),
        T.StructField("person", T.StringType()),
    ]),
    "sightings": T.StructType([
        T.StructField("sight_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("person", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("sighted", T.DateType()),
        T.StructField("recorded", T.TimestampNTZType()),
    ]),
    "rx_lines": T.StructType([T.StructField("line", T.StringType())]),
    "genes": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("symbol", T.StringType()),
    ]),
    "interactions": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("ref_id", T.LongType()),
    ]),
    "news_lines": T.StructType([T.StructField("line", T.StringType())]),
    "tagged_lines": T.StructType([T.StructField("line", T.StringType())]),
    "seq_lines": T.StructType([
        T.StructField("file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
    "flips": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("successes", T.IntegerType()),
        T.StructField("trials", T.IntegerType()),
    ]),
    "points": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("vec", T.ArrayType(T.DoubleType())),
    ]),
    "journal_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
