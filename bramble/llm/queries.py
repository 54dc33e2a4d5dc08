"""Reports of the training-data operators over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.llm import chat_format, line_dedup, mixing, near_duplicates, packing, personal_data, quality_classifier, quality_rules, secret_scan, source_divergence, toxicity, vector_tree
from bramble.llm.common import fold, materialize, words_of
from bramble.llm.labels import labelled_sample
from bramble.sources.tables import read_table


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measurements, failed rules and verdict."""
    m = F.col("ledger")
    judged = quality_rules.with_ledger(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"), m["n_dup_lines"].alias("n_dup_lines"),
        m["n_repeat_words"].alias("n_repeat_words"), (~quality_rules.accepted(version=1)).alias("base_failed"),
        quality_rules.accepted(version=2).alias("kept"), m["bits"].alias("failed_rules"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in every document, with a digest of the pattern matches."""
    found = secret_scan.with_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in secret_scan.BASE_KINDS],
        F.sha2(secret_scan.span_list(of(*secret_scan.BASE_KINDS)), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets")).alias("spans"),
        F.array_max(F.transform("secrets", lambda s: s["log10_guesses"])).alias("hardest_log10_guesses"),
    )


def chat_digest(turns: DataFrame) -> DataFrame:
    """What the training examples of every conversation hold when read back."""
    return chat_format.digest(chat_format.expand(chat_format.render(turns)))


def balanced_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of 150% of the corpus takes."""
    docs = read_table(spark, tables_dir, "documents")
    units = docs.select(F.col("doc_id").alias("unit_id"), "source", F.size(words_of(F.col("text"))).cast("long").alias("size"))
    return mixing.mix(units).select(
        F.col("unit_id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs).select("doc_id", "class_id", "n_links")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by cosine."""
    return vector_tree.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of good quality; a fifth is held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    part = fold(F.col("doc_id"), 5)
    examples = labelled_sample(
        docs, read_table(spark, tables_dir, "labels"), "quality", part != 0, quality_classifier.MAX_EXAMPLES
    )
    scored = quality_classifier.with_scores(docs, quality_classifier.fit(examples))
    return scored.select("doc_id", (part == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of toxicity; a third is held out of the examples."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    part = fold(F.col("doc_id"), 3)
    examples = labelled_sample(docs, read_table(spark, tables_dir, "labels"), "toxic", part != 1, toxicity.MAX_EXAMPLES)
    scored = toxicity.with_toxicity(docs, toxicity.fit(materialize(examples, "toxicity-examples"), docs))
    return scored.select(
        "doc_id", (part == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence"
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with a digest of the strict matches."""
    found = personal_data.with_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    of = lambda *kinds: F.filter("personal_data", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in personal_data.BASE_KINDS],
        F.sha2(secret_scan.span_list(of(*personal_data.BASE_KINDS)), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("personal_data")).alias("spans"),
    )


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines every document loses to others that share them, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.sha2(F.encode(F.coalesce("text", F.lit("")), "utf-8"), 256).alias("kept_sha256")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", kept)


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every source's words differ from other sources' and from its language's."""
    return source_divergence.source_divergence(read_table(spark, tables_dir, "documents"))
