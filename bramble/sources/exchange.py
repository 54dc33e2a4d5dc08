"""Tables as separated text that comes back exactly as it was.

One row is one line, so the text can be split and read by many tasks. A
backslash marks what plain text cannot hold: ``\\N`` is NULL, ``\\p`` the
separator, ``\\n`` and ``\\r`` line breaks and ``\\s`` the backslash itself.
Everything else, white space included, stands as it is, and an empty field is an
empty string. Values take the text form of their type, which for a timestamp
without a zone is independent of the session's zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bramble.sources.sinks import write_lines

SEPARATOR = "|"
#: Characters and the marks that stand for them; the backslash is marked first.
MARKS = (("\\", "\\s"), (SEPARATOR, "\\p"), ("\n", "\\n"), ("\r", "\\r"))
NULL = "\\N"


def _marked(value: Column) -> Column:
    text = value.cast("string")
    for plain, mark in MARKS:
        text = F.replace(text, F.lit(plain), F.lit(mark))
    return F.coalesce(text, F.lit(NULL))


def _plain(text: Column) -> Column:
    value = text
    for plain, mark in reversed(MARKS):
        value = F.replace(value, F.lit(mark), F.lit(plain))
    return F.when(text != NULL, value)


def write_exchange(df: DataFrame, path: str) -> None:
    """Write the columns of ``df`` to the new folder ``path``, a line for each row.

    Columns hold numbers, texts, dates, booleans or timestamps without a zone.
    """
    write_lines(df.select(F.concat_ws(SEPARATOR, *[_marked(F.col(c)) for c in df.columns]).alias("line")), path)


def read_exchange(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a folder written by :func:`write_exchange`, with declared types.

    A field that does not fit its type fails the read.
    """
    fields = spark.read.text(path).select(F.split("value", "[|]", -1).alias("f"))
    return fields.select(*[_plain(F.col("f")[k]).cast(c.dataType).alias(c.name) for k, c in enumerate(schema)])
