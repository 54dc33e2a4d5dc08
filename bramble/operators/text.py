"""Text features: bag of words, vocabulary, TF, DF, IDF, TF-IDF and top terms.

Everything stays in long form ``(doc_id, idx, value)``: a document's vector is
the set of its non-zero entries, so nothing is densified over the vocabulary.
The vocabulary is bounded by its ``size`` parameter, which is what makes it
safe to broadcast into the joins below.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bramble.operators.iterate import materialize
from bramble.functions.text import space_tokens, tokenize
from bramble.operators.topk import top_k, top_k_per_group


def bag_of_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, word, n)``: occurrences of each word in each document.

    Documents sharing an id are pooled. A document without any word keeps one
    row with a NULL word and ``n = 0``, so the bag alone still lists every
    document (it is the one pass over the corpus that counts ``N`` too). The
    partial aggregate runs map-side, so a very common word or a very long
    document never reaches one task as raw tokens.
    """
    return (
        docs.select(F.col(id_col).alias("doc_id"), F.explode_outer(tokenize(text_col)).alias("word"))
        .groupBy("doc_id", "word")
        .agg(F.count("word").alias("n"))
    )


def document_count(bag: DataFrame) -> int:
    """Number of distinct documents in a bag (word-less documents included)."""
    return bag.select(F.count_distinct("doc_id")).first()[0]


def vocabulary(bag: DataFrame, size: int = 20000) -> DataFrame:
    """``(idx, word, freq)``: the ``size`` most frequent words, index 0 first.

    ``freq`` counts all occurrences; ties go to the word first in code-point
    order. The top-k runs per partition before one bounded merge.
    """
    freq = bag.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("n").alias("freq"))
    top = top_k(freq, [F.desc("freq"), F.asc("word")], size, rank_col="rank")
    return top.select((F.col("rank") - 1).cast("int").alias("idx"), "word", F.col("freq").cast("long"))


def term_counts(bag: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(doc_id, idx, n)``: in-vocabulary counts; zero counts are absent.

    A bag has one row for each word of a document and a vocabulary one index for
    each word, so nothing is left to add up.
    """
    return bag.join(F.broadcast(vocab.select("word", "idx")), "word").select("doc_id", "idx", "n")


def term_frequency(counts: DataFrame) -> DataFrame:
    """``(doc_id, idx, tf)``: count over the document's in-vocabulary tokens."""
    per_doc = Window.partitionBy("doc_id")
    return counts.select("doc_id", "idx", (F.col("n") / F.sum("n").over(per_doc)).alias("tf"))


def document_frequency(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(idx, word, df)``: number of documents holding each vocabulary word."""
    df = counts.groupBy("idx").agg(F.count(F.lit(1)).alias("df"))
    return df.join(F.broadcast(vocab.select("idx", "word")), "idx").select("idx", "word", "df")


def inverse_document_frequency(doc_freq: DataFrame, n_docs) -> DataFrame:
    """``(idx, word, idf)`` with ``idf = ln(N / df)``, unsmoothed.

    ``n_docs`` is a number or a scalar Column (e.g. a scalar subquery), so the
    count of documents stays inside the plan.
    """
    n = n_docs if not isinstance(n_docs, (int, float)) else F.lit(n_docs)
    return doc_freq.select("idx", "word", F.log(n.cast("double") / F.col("df")).alias("idf"))


def tfidf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """``(doc_id, idx, tfidf)``: TF times IDF, not length-normalised."""
    return tf.join(F.broadcast(idf.select("idx", "idf")), "idx").select(
        "doc_id", "idx", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def top_terms(scores: DataFrame, vocab: DataFrame, k: int = 5) -> DataFrame:
    """``(doc_id, rank, word, tfidf)``: each document's ``k`` best words.

    Scores equal to 9 decimals are ordered by word.
    """
    named = scores.join(F.broadcast(vocab.select("idx", "word")), "idx")
    ranked = top_k_per_group(
        named, ["doc_id"], [F.desc(F.round("tfidf", 9)), F.asc("word")], k, rank_col="rank"
    )
    return ranked.select("doc_id", F.col("rank").cast("int"), "word", "tfidf")


def word_count(lines: DataFrame, k: int = 200, line_col: str = "line") -> DataFrame:
    """``(rank, word, n)``: the ``k`` most frequent space-separated tokens.

    Every line counts, repeats included; tokens keep case and punctuation and
    an empty token counts as ``''``. Ties go to the token first in code-point
    order.
    """
    counts = (
        lines.select(F.explode(space_tokens(line_col)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return top_k(counts, [F.desc("n"), F.asc("word")], k, rank_col="rank").select(
        F.col("rank").cast("int"), "word", "n"
    )


def vocabulary_lines(vocab: DataFrame) -> DataFrame:
    """Vocabulary rendered as text lines ``('word', idx)``."""
    return vocab.select(F.format_string("('%s', %d)", "word", "idx").alias("line"))


@dataclass
class TfidfModel:
    """Vocabulary and IDF fitted on one set of documents.

    ``transform`` vectorises any other documents with them: TF over the
    tokens that are in the fitted vocabulary, times the fitted IDF.
    """

    vocab: DataFrame  # (idx, word, freq)
    idf: DataFrame  # (idx, word, idf)
    train_bag: DataFrame | None = None  # bag of the fitting documents, written once

    @classmethod
    def fit(cls, docs: DataFrame, size: int = 20000) -> "TfidfModel":
        bag = materialize(bag_of_words(docs), "word-bag")
        vocab = materialize(vocabulary(bag, size), "vocabulary")
        counts = term_counts(bag, vocab)
        idf = inverse_document_frequency(document_frequency(counts, vocab), document_count(bag))
        return cls(vocab, materialize(idf, "idf"), bag)

    def counts(self, docs: DataFrame) -> DataFrame:
        return term_counts(bag_of_words(docs), self.vocab)

    def transform(self, docs: DataFrame) -> DataFrame:
        return tfidf(term_frequency(self.counts(docs)), self.idf)

    def training_vectors(self) -> DataFrame:
        """``(doc_id, idxs, vals)``: TF-IDF of every fitting document, from the bag kept by ``fit``.

        One row for each document, with empty arrays if it has no vocabulary word.
        """
        return self._vectors(self.train_bag)

    def vectors(self, docs: DataFrame) -> DataFrame:
        """``(doc_id, idxs, vals)``: TF-IDF of other documents, one row for each as in ``training_vectors``."""
        return self._vectors(bag_of_words(docs))

    def _vectors(self, bag: DataFrame) -> DataFrame:
        terms = bag.join(F.broadcast(self.idf.select("word", "idx", "idf")), "word", "left")
        known = F.when(F.col("idx").isNotNull(), F.struct("idx", "n", "idf"))  # collect_list drops NULL
        docs = terms.groupBy("doc_id").agg(
            F.array_sort(F.collect_list(known)).alias("_e"), F.sum(F.when(F.col("idx").isNotNull(), F.col("n"))).alias("_n")
        )
        value = F.transform("_e", lambda e: e["n"] / F.col("_n") * e["idf"])
        return docs.select("doc_id", F.col("_e.idx").alias("idxs"), value.alias("vals"))


def site_vocabularies(docs: DataFrame, size: int = 20000) -> DataFrame:
    """``(url, idx, word, n)``: the ``size`` most frequent words of every site, from ``docs(url, body)``.

    Words are counted before a site's words meet, and each task passes on at most
    ``size`` of them, so a site that holds most of the text is no heavier than
    its dictionary.
    """
    counts = docs.select("url", F.explode(tokenize("body")).alias("word")).groupBy("url", "word").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("url").orderBy(F.desc("n"), "word")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    return ranked.select("url", (F.col("rank") - 1).alias("idx"), "word", "n")
