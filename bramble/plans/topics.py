"""Count-tensor reports over the news corpus.

The tensor has one cell ``(doc_id, topic, idx, n)`` per in-vocabulary term
count, the topic being the document's label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.operators import tensor as ts
from bramble.plans.news import _NEWS_VOCAB_CTES, NewsFeatures

TOP_WORDS = 100


def _tensor(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    f = NewsFeatures(spark, tables_dir)
    return ts.count_tensor(f.counts), f.vocab


def topic_slice_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, _ = _tensor(spark, tables_dir)
    return ts.slice_sums(t, TOP_WORDS)


def topic_word_marginal(spark: SparkSession, tables_dir: str, topic: str = "Alpine") -> DataFrame:
    t, vocab = _tensor(spark, tables_dir)
    return ts.marginal(t, topic).join(F.broadcast(vocab.select("idx", "word")), "idx").select("idx", "word", "n")


def dominant_topic_per_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, _ = _tensor(spark, tables_dir)
    return ts.dominant_topic(t)


def peak_word_count_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, _ = _tensor(spark, tables_dir)
    return ts.peak_word_count(t)


def term_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents holding both words, for pairs of the 100 most frequent words."""
    f = NewsFeatures(spark, tables_dir)
    return ts.gram_matrix(f.counts, TOP_WORDS, binary=True).select("idx1", "idx2", F.col("value").alias("n"))


def gram_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-by-word Gram matrix of document-term counts, 100 most frequent words."""
    f = NewsFeatures(spark, tables_dir)
    return ts.gram_matrix(f.counts, TOP_WORDS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_TENSOR_CTES = f"{_NEWS_VOCAB_CTES}, t AS (SELECT doc_id, split_part(doc_id, '/', 1) AS topic, idx, n FROM counts)"

TOPIC_SLICE_SUMS_SQL = f"""
WITH {_TENSOR_CTES}
SELECT topic, CAST(sum(n) AS BIGINT) AS total,
       CAST(coalesce(sum(n) FILTER (WHERE idx < 100), 0) AS BIGINT) AS top100,
       CAST(coalesce(sum(n) FILTER (WHERE idx % 2 = 0), 0) AS BIGINT) AS even_idx,
       count(DISTINCT doc_id) AS doc_count
FROM t GROUP BY topic
"""

TOPIC_WORD_MARGINAL_SQL = f"""
WITH {_TENSOR_CTES}
SELECT idx, word, CAST(sum(n) AS BIGINT) AS n FROM t JOIN vocab USING (idx) WHERE topic = 'Alpine'
GROUP BY idx, word HAVING sum(n) > 0
"""

DOMINANT_TOPIC_PER_WORD_SQL = f"""
WITH {_TENSOR_CTES}, tw AS (SELECT idx, topic, sum(n) AS n FROM t GROUP BY idx, topic)
SELECT idx, topic, CAST(n AS BIGINT) AS n FROM tw
QUALIFY row_number() OVER (PARTITION BY idx ORDER BY n DESC, topic) = 1
"""

PEAK_WORD_COUNT_PER_TOPIC_SQL = f"""
WITH {_TENSOR_CTES}, tw AS (SELECT topic, idx, sum(n) AS n FROM t GROUP BY topic, idx)
SELECT topic, CAST(max(n) AS BIGINT) AS max_n FROM tw GROUP BY topic
"""

TERM_COOCCURRENCE_SQL = f"""
WITH {_NEWS_VOCAB_CTES}, c AS (SELECT doc_id, idx FROM counts WHERE idx < 100)
SELECT a.idx AS idx1, b.idx AS idx2, count(DISTINCT a.doc_id) AS n
FROM c a JOIN c b ON a.doc_id = b.doc_id GROUP BY a.idx, b.idx
"""

GRAM_MATRIX_SQL = f"""
WITH {_NEWS_VOCAB_CTES}, c AS (SELECT doc_id, idx, n FROM counts WHERE idx < 100)
SELECT a.idx AS idx1, b.idx AS idx2, CAST(sum(a.n * b.n) AS BIGINT) AS value
FROM c a JOIN c b ON a.doc_id = b.doc_id GROUP BY a.idx, b.idx
"""
