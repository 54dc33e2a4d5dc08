"""Prepares a documents table for training: filter, deduplicate, redact, mix, pack.

Run it with ``run(spark, tables_dir)``. Each stage is written as Parquet in the
shared folder that ``spark.checkpoint.dir`` names and read again by the next,
so a lost executor never repeats an earlier stage. All stages but the last
return the columns of ``documents``; the last returns where every piece of
every document lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.llm import mixing, near_duplicates, packing, quality_rules, secret_scan
from bramble.llm.common import materialize
from bramble.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the current policy rejects."""
    judged = quality_rules.with_ledger(docs, out="_ledger")
    return judged.where(quality_rules.accepted("_ledger")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate class."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials in the texts; every document stays."""
    redacted = secret_scan.redact_secrets(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take every document as often as its source's target weight asks."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences of 2,048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("mixing sources", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
