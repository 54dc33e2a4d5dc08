"""Character encodings of the news corpus for line classifiers.

Each document's text is a labelled line; its class is the position of its
label among the sorted labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.operators import charmodels as cm
from bramble.plans.news import news_docs

MAX_LEN = 400


def sample_char_lines(spark: SparkSession, tables_dir: str, n_per_class: int = 1000, seed: int = 42) -> DataFrame:
    """Class-balanced sample of lines, with replacement, blank draws dropped."""
    return cm.sample_per_class(news_docs(spark, tables_dir), "label", n_per_class, seed)


def encoded_lines(spark: SparkSession, tables_dir: str, max_len: int = MAX_LEN) -> tuple[DataFrame, int]:
    return cm.encode_lines(news_docs(spark, tables_dir), max_len)


def encode_char_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encoded_lines(spark, tables_dir)[0]


def char_minibatches(
    spark: SparkSession, tables_dir: str, batch_size: int = 200, n_batches: int = 50, seed: int = 42
) -> DataFrame:
    encoded, _ = encoded_lines(spark, tables_dir)
    return cm.draw_minibatches(encoded, batch_size, n_batches, seed)


def flatten_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    encoded, length = encoded_lines(spark, tables_dir)
    return cm.flatten_lines(encoded, length)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

ENCODE_CHAR_LINES_SQL = """
WITH lines AS (SELECT DISTINCT line FROM news_lines),
cut AS (SELECT substr(line, strpos(line, 'id=') + 3) AS rest FROM lines WHERE strpos(line, 'id=') > 0),
docs AS (
  SELECT substr(rest, 1, strpos(rest, '> ') - 1) AS doc_id,
         split_part(substr(rest, 1, strpos(rest, '> ') - 1), '/', 1) AS label,
         substr(rest, strpos(rest, '> ') + 2) AS text
  FROM cut WHERE strpos(rest, '> ') > 0
),
c AS (
  SELECT doc_id, label,
         list_slice(list_filter(list_transform(string_split(text, ''), lambda ch: unicode(ch)),
                                lambda x: x >= 0 AND x < 256), 1, 400) AS codes
  FROM docs
),
m AS (SELECT max(len(codes)) AS l FROM c),
cls AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS class FROM (SELECT DISTINCT label FROM docs))
SELECT doc_id, class,
       CAST(list_concat(list_transform(range((SELECT l FROM m) - len(codes)), lambda i: -1), codes) AS INTEGER[]) AS codes
FROM c JOIN cls USING (label)
"""
