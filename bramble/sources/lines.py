"""Readers for raw line formats: tagged corpora and one-line FASTA.

Each parser takes a DataFrame with a ``line`` column (from a Parquet table or
``spark.read.text``) and returns typed records. Parsing is done with built-in
string expressions, so it stays inside whole-stage code generation and scales
with the number of input partitions; lines that are not records are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files (a file, a folder or a glob) as one ``line`` per row."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def _substr_from(s: Column, start: Column) -> Column:
    return F.substr(s, start, F.length(s) + F.lit(1))


def parse_bare_docs(lines: DataFrame) -> DataFrame:
    """``<doc id=Label/123> text`` lines into ``(doc_id, label, text)``.

    Identical lines count once. A line is a document when, after its first
    ``id=``, it holds ``"> "``; ``doc_id`` is what lies between them, ``label``
    the part of ``doc_id`` before its first ``/`` and ``text`` the rest of the
    line, unchanged.
    """
    line = F.col("line")
    p_id = F.locate("id=", line)
    rest = _substr_from(line, p_id + 3)
    p_gt = F.locate("> ", rest)
    return (
        lines.select("line").distinct()
        .where((p_id > 0) & (p_gt > 0))
        .select(
            F.substr(rest, F.lit(1), p_gt - 1).alias("doc_id"),
            _substr_from(rest, p_gt + 2).alias("text"),
        )
        .select(
            "doc_id",
            F.substring_index("doc_id", "/", 1).alias("label"),
            "text",
        )
    )


# Leading white space in the Unicode sense (tabs, ideographic space, ...).
_LEADING_WS = r"(?U)^\s+"


def is_positive(doc_id: str) -> Column:
    """1 for ids of the positive class, which start with ``1``, else 0."""
    return F.col(doc_id).startswith("1").cast("int")


def parse_closed_docs(lines: DataFrame) -> DataFrame:
    """``<doc id="ID">`` TAB padding TEXT ``</doc>`` lines into documents.

    Identical lines count once. ``doc_id`` lies between the first ``id="`` and
    the next ``">``, which must be followed by a tab; ``text`` is what follows
    the tab with leading white space removed, up to the first ``</doc>``.
    ``label`` is 1 when the id starts with ``1``; ``is_test`` marks ids ending
    in 0 or 1, the held-out part of the corpus.
    """
    line = F.col("line")
    p_id = F.locate('id="', line)
    rest = _substr_from(line, p_id + 4)
    p_close = F.locate('">', rest)
    after_tab = _substr_from(rest, p_close + 3)
    p_end = F.locate("</doc>", after_tab)
    doc_id = F.substr(rest, F.lit(1), p_close - 1)
    return (
        lines.select("line").distinct()
        .where(
            (p_id > 0) & (p_close > 0)
            & (F.substr(rest, p_close + 2, F.lit(1)) == F.lit("\t"))
            & (p_end > 0)
        )
        .select(
            doc_id.alias("doc_id"),
            F.regexp_replace(F.substr(after_tab, F.lit(1), p_end - 1), _LEADING_WS, "").alias("text"),
        )
        .select(
            "doc_id",
            is_positive("doc_id").alias("label"),
            "text",
            F.col("doc_id").rlike("[01]$").alias("is_test"),
        )
    )


def is_fasta_record(line: Column) -> Column:
    """Whether a line is a record ``>SOURCE|ID DESCRIPTION<BASES``."""
    return line.startswith(">") & (F.locate("|", line) > 0) & (F.locate("<", line) > 0)


def fasta_bases(line: Column) -> Column:
    """What follows the first ``<`` of a record line."""
    return F.substr(line, F.locate("<", line) + 1)


def parse_site_docs(lines: DataFrame) -> DataFrame:
    """``<doc id="ID" url="URL">BODY`` lines into ``(url, body)``, one row for each line.

    The url ends at the first ``">`` after it and the body is everything that
    follows; lines without either mark are dropped.
    """
    opening = '" url="'
    rest = lines.where(F.locate(opening, "line") > 0).select(F.substr("line", F.locate(opening, "line") + len(opening)).alias("rest"))
    end = F.locate('">', "rest")
    return rest.where(end > 0).select(F.substr("rest", F.lit(1), end - 1).alias("url"), F.substr("rest", end + 2).alias("body"))


def parse_fasta(lines: DataFrame) -> DataFrame:
    """One-line FASTA rows ``(file, line)`` into sequence records.

    A record line starts with ``>`` and holds ``|`` and ``<``: ``>SOURCE|ID
    DESCRIPTION<BASES``. Identical ``(file, line)`` rows count once; bases are
    kept as written (case included).
    """
    line = F.col("line")
    p_bar = F.locate("|", line)
    p_lt = F.locate("<", line)
    header = F.substr(line, p_bar + 1, p_lt - p_bar - 1)
    return (
        lines.select("file", "line").distinct()
        .where(line.startswith(">") & (p_bar > 0) & (p_lt > 0))
        .select(
            "file",
            F.substr(line, F.lit(2), p_bar - 2).alias("source"),
            header.alias("header"),
            _substr_from(line, p_lt + 1).alias("seq"),
        )
        .select(
            "file",
            "source",
            F.regexp_extract("header", r"(?s)^\s*(\S*)", 1).alias("seq_id"),
            F.regexp_replace(
                F.regexp_extract("header", r"(?s)^\s*\S*(.*)$", 1), r"(?s)^\s+|\s+$", ""
            ).alias("description"),
            "seq",
        )
    )


def parse_url_docs(lines: DataFrame) -> DataFrame:
    """``<doc id="ID" url="URL">text`` lines into ``(doc_id, url, text)``.

    Identical lines count once; lines without both attributes and the closing
    ``">`` are dropped. ``text`` runs to the end of the line, or to the first
    ``</doc>`` when the line has one.
    """
    pattern = r'^.*?<doc id="([^"]*)" url="([^"]*)">(.*?)(</doc>.*)?$'
    return (
        lines.select("line").distinct()
        .where(F.col("line").rlike("(?s)" + pattern))
        .select(
            F.regexp_extract("line", "(?s)" + pattern, 1).alias("doc_id"),
            F.regexp_extract("line", "(?s)" + pattern, 2).alias("url"),
            F.regexp_extract("line", "(?s)" + pattern, 3).alias("text"),
        )
    )


def read_labeled_lines(spark: SparkSession, files: dict[str, object]) -> DataFrame:
    """Lines of several text files, each file standing for one label.

    ``files`` maps a path (file, folder or glob) to its label; the result is
    ``(label, line)`` over all of them.
    """
    parts = [read_lines(spark, path).select(F.lit(label).alias("label"), "line") for path, label in files.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = "|") -> DataFrame:
    """A delimited lookup file with white space kept exactly.

    Leading and trailing spaces are data (a space can be a cipher symbol), so
    neither is trimmed and no quoting is applied.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", "\u0000")
        .csv(path)
    )
