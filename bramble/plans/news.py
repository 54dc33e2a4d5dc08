"""Jobs over the labelled news corpus (``news_lines``).

Raw lines ``<doc id=Label/N> text`` are parsed into documents, tokenised into
lower-case ASCII words and turned into a 20,000-word vocabulary, term counts,
TF, DF, IDF and TF-IDF in long form. The flagship report is
:func:`top_terms_per_doc`, the five words that best characterise each document.

Each job is ``job(spark, tables_dir)`` and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over tables
registered under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.operators.iterate import materialize
from bramble.operators import text as tx
from bramble.operators.themes import fit_topics, leading_words, load_topics, with_topic
from bramble.session import work_dir
from bramble.sources.lines import parse_bare_docs
from bramble.sources.sinks import write_lines, write_table
from bramble.sources.tables import read_table

VOCAB_SIZE = 20000


def news_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, label, text)`` documents of the corpus."""
    return parse_bare_docs(read_table(spark, tables_dir, "news_lines"))


def held_out(doc_id: str = "doc_id"):
    """Held-out documents: the number after the last ``/`` is divisible by 10."""
    return F.col(doc_id).rlike("/[0-9]*0$")


class NewsFeatures:
    """Vocabulary, counts and TF-IDF of the whole corpus, built once per job."""

    def __init__(self, spark: SparkSession, tables_dir: str, size: int = VOCAB_SIZE):
        self.docs = news_docs(spark, tables_dir)
        # One pass over the corpus; every report below reads this bag.
        self.bag = materialize(tx.bag_of_words(self.docs), "word-bag")
        self.vocab = materialize(tx.vocabulary(self.bag, size), "vocabulary")
        self.counts = tx.term_counts(self.bag, self.vocab)

    def idf(self) -> DataFrame:
        return tx.inverse_document_frequency(
            tx.document_frequency(self.counts, self.vocab), tx.document_count(self.bag)
        )

    def tfidf(self) -> DataFrame:
        return tx.tfidf(tx.term_frequency(self.counts), self.idf())


def parse_news_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents parsed from the raw corpus lines; other lines are dropped."""
    return news_docs(spark, tables_dir)


def word_count_top(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    """The ``k`` most frequent space-separated tokens over every raw line."""
    return tx.word_count(read_table(spark, tables_dir, "news_lines"), k)


def news_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return NewsFeatures(spark, tables_dir).vocab


def write_vocabulary_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the vocabulary as ``('word', idx)`` text lines; return what was written."""
    out = out_dir or f"{work_dir(spark, 'vocabulary-lines')}/lines"
    write_lines(tx.vocabulary_lines(news_vocabulary(spark, tables_dir)), out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def news_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return NewsFeatures(spark, tables_dir).counts


def news_term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tx.term_frequency(NewsFeatures(spark, tables_dir).counts)


def news_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = NewsFeatures(spark, tables_dir)
    return tx.document_frequency(f.counts, f.vocab)


def news_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return NewsFeatures(spark, tables_dir).idf()


def news_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return NewsFeatures(spark, tables_dir).tfidf()


def top_terms_per_doc(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` words with the highest TF-IDF in each document."""
    f = NewsFeatures(spark, tables_dir)
    return tx.top_terms(f.tfidf(), f.vocab, k)


def training_model(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, tx.TfidfModel]:
    """Training documents, held-out documents and the model fitted on training."""
    docs = news_docs(spark, tables_dir)
    train = docs.where(~held_out())
    test = docs.where(held_out())
    return train, test, tx.TfidfModel.fit(train, VOCAB_SIZE)


def tfidf_transform_new_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out documents vectorised with the training vocabulary and IDF."""
    _, test, model = training_model(spark, tables_dir)
    return model.transform(test)


def discover_news_topics(spark: SparkSession, tables_dir: str, out_dir: str | None = None, topics: int = 11) -> DataFrame:
    """``(doc_id, label, topic)``: topics found in the texts alone, without the labels.

    Saves ``model``, which places later documents, and ``leading_words``, the
    ten words that stand out most in every topic.
    """
    out = out_dir or work_dir(spark, "news-topics")
    docs = news_docs(spark, tables_dir)
    model = fit_topics(docs.select("text"), topics)
    if model is None:
        return docs.select("doc_id", "label", F.lit(0).alias("topic"))
    model.save(f"{out}/model")
    write_table(leading_words(spark, model), f"{out}/leading_words")
    return with_topic(docs, load_topics(f"{out}/model")).select("doc_id", "label", "topic")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the results above.

NEWS_DOCS_SQL = """
WITH lines AS (SELECT DISTINCT line FROM news_lines),
cut AS (
  SELECT substr(line, strpos(line, 'id=') + 3) AS rest FROM lines WHERE strpos(line, 'id=') > 0
)
SELECT substr(rest, 1, strpos(rest, '> ') - 1) AS doc_id,
       split_part(substr(rest, 1, strpos(rest, '> ') - 1), '/', 1) AS label,
       substr(rest, strpos(rest, '> ') + 2) AS text
FROM cut WHERE strpos(rest, '> ') > 0
"""

_NEWS_VOCAB_CTES = f"""
docs AS ({NEWS_DOCS_SQL}),
toks AS (SELECT doc_id, lower(unnest(regexp_extract_all(text, '[A-Za-z]+'))) AS word FROM docs),
freq AS (SELECT word, count(*) AS freq FROM toks GROUP BY word),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY freq DESC, word) - 1 AS INTEGER) AS idx, word, freq
  FROM freq QUALIFY idx < {VOCAB_SIZE}
),
counts AS (
  SELECT doc_id, idx, count(*) AS n FROM toks JOIN vocab USING (word) GROUP BY doc_id, idx
),
tf AS (SELECT doc_id, idx, n / sum(n) OVER (PARTITION BY doc_id) AS tf FROM counts),
dfreq AS (SELECT idx, count(*) AS df FROM counts GROUP BY idx),
idf AS (
  SELECT idx, word, ln((SELECT count(DISTINCT doc_id) FROM docs) / df) AS idf
  FROM dfreq JOIN vocab USING (idx)
),
tfidf AS (SELECT doc_id, idx, tf * idf AS tfidf FROM tf JOIN idf USING (idx))
"""

NEWS_VOCABULARY_SQL = f"WITH {_NEWS_VOCAB_CTES} SELECT idx, word, freq FROM vocab"
NEWS_TERM_COUNTS_SQL = f"WITH {_NEWS_VOCAB_CTES} SELECT doc_id, idx, n FROM counts"
NEWS_TERM_FREQUENCY_SQL = f"WITH {_NEWS_VOCAB_CTES} SELECT doc_id, idx, tf FROM tf"
NEWS_DOCUMENT_FREQUENCY_SQL = (
    f"WITH {_NEWS_VOCAB_CTES} SELECT idx, word, df FROM dfreq JOIN vocab USING (idx)"
)
NEWS_IDF_SQL = f"WITH {_NEWS_VOCAB_CTES} SELECT idx, word, idf FROM idf"
NEWS_TFIDF_SQL = f"WITH {_NEWS_VOCAB_CTES} SELECT doc_id, idx, tfidf FROM tfidf"
TOP_TERMS_PER_DOC_SQL = f"""
WITH {_NEWS_VOCAB_CTES}
SELECT doc_id, CAST(rk AS INTEGER) AS rank, word, tfidf FROM (
  SELECT doc_id, word, tfidf,
         row_number() OVER (PARTITION BY doc_id ORDER BY round(tfidf, 9) DESC, word) AS rk
  FROM tfidf JOIN vocab USING (idx)
) WHERE rk <= 5
"""
WORD_COUNT_TOP_SQL = """
WITH toks AS (SELECT unnest(string_split(line, ' ')) AS word FROM news_lines),
counts AS (SELECT word, count(*) AS n FROM toks GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM counts QUALIFY rank <= 200
"""
WRITE_VOCABULARY_LINES_SQL = f"""
WITH {_NEWS_VOCAB_CTES}
SELECT '(''' || word || ''', ' || CAST(idx AS VARCHAR) || ')' AS line FROM vocab
"""

_TRAIN_TEST_CTES = f"""
docs AS ({NEWS_DOCS_SQL}),
train AS (SELECT * FROM docs WHERE NOT regexp_matches(doc_id, '/[0-9]*0$')),
test AS (SELECT * FROM docs WHERE regexp_matches(doc_id, '/[0-9]*0$')),
ttoks AS (SELECT doc_id, lower(unnest(regexp_extract_all(text, '[A-Za-z]+'))) AS word FROM train),
freq AS (SELECT word, count(*) AS freq FROM ttoks GROUP BY word),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY freq DESC, word) - 1 AS INTEGER) AS idx, word
  FROM freq QUALIFY idx < {VOCAB_SIZE}
),
tcounts AS (SELECT doc_id, idx, count(*) AS n FROM ttoks JOIN vocab USING (word) GROUP BY doc_id, idx),
idf AS (
  SELECT idx, ln((SELECT count(DISTINCT doc_id) FROM train) / count(*)) AS idf FROM tcounts GROUP BY idx
),
train_vec AS (
  SELECT doc_id, idx, n / sum(n) OVER (PARTITION BY doc_id) * idf AS tfidf FROM tcounts JOIN idf USING (idx)
),
qtoks AS (SELECT doc_id, lower(unnest(regexp_extract_all(text, '[A-Za-z]+'))) AS word FROM test),
qcounts AS (SELECT doc_id, idx, count(*) AS n FROM qtoks JOIN vocab USING (word) GROUP BY doc_id, idx),
test_vec AS (
  SELECT doc_id, idx, n / sum(n) OVER (PARTITION BY doc_id) * idf AS tfidf FROM qcounts JOIN idf USING (idx)
)
"""
TFIDF_TRANSFORM_NEW_DOCS_SQL = f"WITH {_TRAIN_TEST_CTES} SELECT doc_id, idx, tfidf FROM test_vec"


# ---------------------------------------------------------------------------
# Nearest neighbours of held-out documents.


def _split_vectors(spark: SparkSession, tables_dir: str):
    _, test, model = training_model(spark, tables_dir)
    q = model.vectors(test).withColumnRenamed("doc_id", "qid")
    c = model.training_vectors().withColumnRenamed("doc_id", "cid")
    # The search first measures the vectors, then deals them out.
    return materialize(q, "query-vectors"), materialize(c, "training-vectors")


def news_knn_neighbours(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest training documents of every held-out document.

    Every training document is scored, including those sharing no word with
    the query; distances equal to 9 decimals are ordered by document id.
    """
    from bramble.operators.neighbors import knn

    q, c = _split_vectors(spark, tables_dir)
    nn = knn(q, c, k, layout="sparse", decimals=9)
    return nn.select(
        F.col("qid").alias("query_id"), F.col("rank").cast("int"), F.col("cid").alias("neighbour_id"), "distance"
    )


def news_knn_classify(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Topic of each held-out document by majority vote of its ``k`` neighbours."""
    from bramble.operators.neighbors import vote

    nn = news_knn_neighbours(spark, tables_dir, k).select(
        F.col("query_id").alias("qid"), "rank", F.substring_index("neighbour_id", "/", 1).alias("label")
    )
    pred = vote(nn)
    return pred.select(
        F.col("qid").alias("doc_id"), F.substring_index("qid", "/", 1).alias("label"), "predicted"
    )


NEWS_KNN_NEIGHBOURS_SQL = f"""
WITH {_TRAIN_TEST_CTES},
qn AS (SELECT doc_id, sum(tfidf * tfidf) AS n2 FROM test_vec GROUP BY doc_id),
cn AS (SELECT doc_id, sum(tfidf * tfidf) AS n2 FROM train_vec GROUP BY doc_id),
dots AS (
  SELECT q.doc_id AS qid, c.doc_id AS cid, sum(q.tfidf * c.tfidf) AS dot
  FROM test_vec q JOIN train_vec c USING (idx) GROUP BY q.doc_id, c.doc_id
),
pairs AS (
  SELECT q.doc_id AS qid, c.doc_id AS cid,
         sqrt(greatest(coalesce(qn.n2, 0) + coalesce(cn.n2, 0) - 2 * coalesce(dots.dot, 0), 0)) AS distance
  FROM (SELECT DISTINCT doc_id FROM test) q CROSS JOIN (SELECT DISTINCT doc_id FROM train) c
  LEFT JOIN qn ON qn.doc_id = q.doc_id LEFT JOIN cn ON cn.doc_id = c.doc_id
  LEFT JOIN dots ON dots.qid = q.doc_id AND dots.cid = c.doc_id
)
SELECT qid AS query_id, CAST(rk AS INTEGER) AS rank, cid AS neighbour_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY qid ORDER BY round(distance, 9), cid) AS rk FROM pairs
) WHERE rk <= 10
"""

NEWS_KNN_CLASSIFY_SQL = f"""
WITH nn AS ({NEWS_KNN_NEIGHBOURS_SQL}),
v AS (
  SELECT query_id, split_part(neighbour_id, '/', 1) AS label, count(*) AS votes, min(rank) AS best
  FROM nn GROUP BY 1, 2
)
SELECT query_id AS doc_id, split_part(query_id, '/', 1) AS label, label AS predicted FROM v
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, best) = 1
"""


def approx_news_knn_classify(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Topic prediction by vote of approximate neighbours (SimHash LSH).

    For corpora where exact all-pairs scoring is too costly: candidates come
    from hash buckets, are scored exactly, and vote as in the exact job.
    """
    from bramble.operators.neighbors import approx_knn, vote

    q, c = _split_vectors(spark, tables_dir)
    nn = approx_knn(q, c, k).select("qid", "rank", F.substring_index("cid", "/", 1).alias("label"))
    return vote(nn).select(
        F.col("qid").alias("doc_id"), F.substring_index("qid", "/", 1).alias("label"), "predicted"
    )
