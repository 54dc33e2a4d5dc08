"""DNA read classification jobs over one-line FASTA files (``seq_lines``).

Sample reads (``samples.fa``) are labelled Clean, Bacteria or Not Sure by
their nearest reads in two reference files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.operators.iterate import materialize
from bramble.operators.sequence import all_pair_distances, classify_reads
from bramble.session import work_dir
from bramble.sources.lines import fasta_bases, is_fasta_record
from bramble.sources.lines import parse_fasta as parse_fasta_lines
from bramble.sources.sinks import write_lines, write_table
from bramble.sources.tables import read_table

log = logging.getLogger(__name__)

SAMPLE_FILE = "samples.fa"
# Reference files and the class each one stands for.
REFERENCE_FILES = {"ref_bacteria.fa": "Bacteria", "ref_clean.fa": "Clean"}


def parse_fasta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_fasta_lines(read_table(spark, tables_dir, "seq_lines"))


def _samples_and_refs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    records = parse_fasta(spark, tables_dir)
    samples = records.where(F.col("file") == SAMPLE_FILE)
    ref_class = F.create_map(*[F.lit(x) for kv in REFERENCE_FILES.items() for x in kv])[F.col("file")]
    refs = records.where(F.col("file").isin(*REFERENCE_FILES)).withColumn("ref_class", ref_class)
    return samples, refs


def sequence_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples, refs = _samples_and_refs(spark, tables_dir)
    return all_pair_distances(samples, refs)


def classify_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples, refs = _samples_and_refs(spark, tables_dir)
    return classify_reads(samples, refs, ("Clean", "Bacteria"))


def verdict_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_sequences(spark, tables_dir).groupBy("verdict").agg(F.count(F.lit(1)).alias("n"))


def decontaminated_reads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The sample record lines without those of bacteria, as written to ``samples``.

    Each line is judged by its own bases, so equal bases are compared once and
    all their lines share the verdict. ``report`` holds the number of removed reads.
    """
    out = out_dir or work_dir(spark, "decontaminated")
    table = read_table(spark, tables_dir, "seq_lines")
    lines = table.where((F.col("file") == SAMPLE_FILE) & is_fasta_record(F.col("line"))).select("line", fasta_bases(F.col("line")).alias("seq"))
    _, refs = _samples_and_refs(spark, tables_dir)
    distinct = lines.select(F.col("seq").alias("seq_id"), "seq").distinct()
    verdicts = materialize(classify_reads(distinct, refs, ("Clean", "Bacteria")), "read-verdicts")
    dirty = verdicts.where(F.col("verdict") == "Bacteria").select(F.col("sample_id").alias("seq"))
    write_table(lines.join(dirty, "seq", "left_semi").agg(F.count(F.lit(1)).alias("removed_reads")), f"{out}/report")
    write_lines(lines.join(dirty, "seq", "left_anti"), f"{out}/samples")
    log.info("removed %d reads", spark.read.parquet(f"{out}/report").first()["removed_reads"])
    return spark.read.text(f"{out}/samples").withColumnRenamed("value", "line")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

PARSE_FASTA_SQL = r"""
WITH l AS (SELECT DISTINCT file, line FROM seq_lines),
r AS (
  SELECT file,
         substr(line, 2, strpos(line, '|') - 2) AS source,
         substr(line, strpos(line, '|') + 1, strpos(line, '<') - strpos(line, '|') - 1) AS header,
         substr(line, strpos(line, '<') + 1) AS seq
  FROM l WHERE starts_with(line, '>') AND strpos(line, '|') > 0 AND strpos(line, '<') > 0
)
SELECT file, source, regexp_extract(header, '^\s*(\S*)', 1) AS seq_id,
       regexp_replace(regexp_extract(header, '^\s*\S*(.*)$', 1), '^\s+|\s+$', '', 'g') AS description, seq
FROM r
"""

SEQUENCE_DISTANCES_SQL = f"""
WITH rec AS ({PARSE_FASTA_SQL}),
s AS (SELECT seq_id, seq FROM rec WHERE file = 'samples.fa'),
r AS (
  SELECT seq_id, seq, CASE file WHEN 'ref_bacteria.fa' THEN 'Bacteria' ELSE 'Clean' END AS ref_class
  FROM rec WHERE file IN ('ref_bacteria.fa', 'ref_clean.fa')
)
SELECT s.seq_id AS sample_id, r.seq_id AS ref_id, r.ref_class,
       CASE WHEN length(s.seq) = length(r.seq) AND regexp_full_match(s.seq, '[ACGT]*')
                 AND regexp_full_match(r.seq, '[ACGT]*')
            THEN CAST((SELECT count(*) FROM range(1, length(s.seq) + 1) t(i)
                       WHERE substr(s.seq, i::INTEGER, 1) <> substr(r.seq, i::INTEGER, 1)) AS INTEGER)
       END AS distance
FROM s CROSS JOIN r
"""

CLASSIFY_SEQUENCES_SQL = f"""
WITH d AS ({SEQUENCE_DISTANCES_SQL}),
m AS (
  SELECT sample_id,
         min(distance) FILTER (WHERE ref_class = 'Clean') AS mc,
         min(distance) FILTER (WHERE ref_class = 'Bacteria') AS mb
  FROM d GROUP BY sample_id
),
c AS (
  SELECT d.sample_id, m.mc, m.mb,
         count(*) FILTER (WHERE ref_class = 'Clean' AND distance IS NOT DISTINCT FROM m.mc) AS cc,
         count(*) FILTER (WHERE ref_class = 'Bacteria' AND distance IS NOT DISTINCT FROM m.mb) AS cb
  FROM d JOIN m USING (sample_id) GROUP BY d.sample_id, m.mc, m.mb
)
SELECT sample_id,
  CASE WHEN mc IS NOT NULL AND (mb IS NULL OR mc < mb) THEN 'Clean'
       WHEN mb IS NOT NULL AND (mc IS NULL OR mb < mc) THEN 'Bacteria'
       WHEN cc > cb THEN 'Clean' WHEN cb > cc THEN 'Bacteria' ELSE 'Not Sure' END AS verdict
FROM c
"""

VERDICT_COUNTS_SQL = f"""
WITH v AS ({CLASSIFY_SEQUENCES_SQL}) SELECT verdict, count(*) AS n FROM v GROUP BY verdict
"""

# Lines that share an id are judged apart, so the verdicts are stated by bases.
DECONTAMINATED_READS_SQL = f"""
WITH l AS (SELECT line, substr(line, strpos(line, '<') + 1) AS seq FROM seq_lines
           WHERE file = 'samples.fa' AND starts_with(line, '>') AND strpos(line, '|') > 0 AND strpos(line, '<') > 0),
r AS (SELECT seq, file FROM ({PARSE_FASTA_SQL}) WHERE file <> 'samples.fa'),
d AS (
  SELECT s.seq, r.file, CASE WHEN length(s.seq) = length(r.seq) AND regexp_full_match(s.seq || r.seq, '[ACGT]*')
                             THEN hamming(s.seq, r.seq) END AS distance
  FROM (SELECT DISTINCT seq FROM l WHERE seq <> '') s CROSS JOIN r WHERE r.seq <> ''
),
m AS (SELECT seq, file, min(distance) AS least FROM d GROUP BY ALL),
c AS (SELECT seq, file, least, count(*) AS n FROM d JOIN m USING (seq, file) WHERE distance IS NOT DISTINCT FROM least GROUP BY ALL),
b AS (
  SELECT x.seq FROM (SELECT * FROM c WHERE file = 'ref_bacteria.fa') x LEFT JOIN (SELECT * FROM c WHERE file = 'ref_clean.fa') y USING (seq)
  WHERE (x.least IS NOT NULL AND (y.least IS NULL OR x.least < y.least)) OR (x.least IS NOT DISTINCT FROM y.least AND x.n > coalesce(y.n, 0))
)
SELECT line FROM l WHERE seq NOT IN (SELECT seq FROM b)
"""
