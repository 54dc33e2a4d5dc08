"""Streaming jobs give the batch answer across micro-batches, stops and restarts."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from bramble.plans.prescribing import cost_by_period, prescriptions
from bramble.sources.tables import read_table
from bramble.streaming.common import latest_version
from bramble.streaming.prescribing import TOTALS_SCHEMA, stream_period_totals
from bramble.streaming.sightings import COUNTS_SCHEMA, stream_daily_counts, stream_dedup
from tests.oracle import canon

SIGHTINGS = "sight_id BIGINT, name STRING, person STRING, location STRING, sighted DATE, recorded TIMESTAMP_NTZ"


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` files landing one after another, in row order."""
    os.makedirs(folder, exist_ok=True)
    chunks = df.randomSplit([1.0] * parts, seed=1)
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part-{i:03d}"))


def _land_in_order(df, folder, parts, col):
    """Write ``df`` as ``parts`` files covering consecutive ranges of ``col``."""
    ranked = df.withColumn("_r", F.ntile(parts).over(Window.orderBy(col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_r") == i).drop("_r").coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))


def _sightings(spark, tables):
    return read_table(spark, tables, "sightings")


def test_dedup_survives_restarts(spark, odd, tmp_path):
    rows = _sightings(spark, odd)
    land = str(tmp_path / "landing")
    # Files land in recorded order: the first run sees the older half.
    ordered = rows.withColumn("_half", F.ntile(2).over(Window.orderBy("recorded")))
    _land_in_order(ordered.where("_half = 1").drop("_half"), land + "/a", 3, "recorded")
    stream_dedup(spark, land + "/*/*", str(tmp_path / "bronze"), str(tmp_path / "ck"), max_files_per_trigger=1)
    _land_in_order(ordered.where("_half = 2").drop("_half"), land + "/b", 3, "recorded")
    stream_dedup(spark, land + "/*/*", str(tmp_path / "bronze"), str(tmp_path / "ck"), max_files_per_trigger=1)
    stream_dedup(spark, land + "/*/*", str(tmp_path / "bronze"), str(tmp_path / "ck"), max_files_per_trigger=1)
    got = spark.read.parquet(str(tmp_path / "bronze"))
    assert canon(got.collect()) == canon(rows.distinct().collect())


def test_dedup_without_watermark_accepts_any_order(spark, odd, tmp_path):
    rows = _sightings(spark, odd)
    land = str(tmp_path / "landing")
    first, second = rows.randomSplit([1.0, 1.0], seed=3)
    _land(first, land + "/a", 2)
    stream_dedup(spark, land + "/*/*", str(tmp_path / "bronze"), str(tmp_path / "ck"), 1, max_delay=None)
    _land(second, land + "/b", 2)
    stream_dedup(spark, land + "/*/*", str(tmp_path / "bronze"), str(tmp_path / "ck"), 1, max_delay=None)
    got = spark.read.parquet(str(tmp_path / "bronze"))
    assert canon(got.collect()) == canon(rows.distinct().collect())


def test_daily_counts_survive_restarts(spark, odd, tmp_path):
    rows = _sightings(spark, odd)
    land = str(tmp_path / "landing")
    first, second = rows.randomSplit([1.0, 1.0], seed=4)
    _land(first, land + "/a", 3)
    stream_daily_counts(spark, land + "/*/*", str(tmp_path / "out"), max_files_per_trigger=1)
    _land(second, land + "/b", 3)
    stream_daily_counts(spark, land + "/*/*", str(tmp_path / "out"), max_files_per_trigger=2)
    got = latest_version(spark, str(tmp_path / "out" / "counts"), COUNTS_SCHEMA)

    ok = rows.where(F.col("sighted").isNotNull() & F.col("name").isNotNull()).where(
        F.col("recorded") <= F.col("sighted").cast("timestamp_ntz") + F.expr("INTERVAL 7 DAYS")
    )
    latest = ok.groupBy("sight_id").agg(F.max_by(F.struct("name", "sighted"), "recorded").alias("r"))
    want = latest.groupBy("r.sighted", "r.name").agg(F.count("*").alias("n"))
    assert canon(got.collect()) == canon(want.collect())
    late = spark.read.parquet(str(tmp_path / "out" / "late"))
    assert late.count() == rows.count() - ok.count()


def test_period_totals_survive_restarts(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "rx_lines")
    land = str(tmp_path / "landing")
    first, second = lines.randomSplit([1.0, 2.0], seed=5)
    _land(first, land + "/a", 2)
    stream_period_totals(spark, land + "/*/*", str(tmp_path / "out"), max_files_per_trigger=1)
    _land(second, land + "/b", 3)
    stream_period_totals(spark, land + "/*/*", str(tmp_path / "out"), max_files_per_trigger=1)
    got = latest_version(spark, str(tmp_path / "out" / "totals"), TOTALS_SCHEMA)
    want = cost_by_period(prescriptions(spark, sf0001))
    assert canon(got.collect()) == canon(want.collect())


def test_collapse_copies_keeps_one_of_each_row(spark):
    from bramble.streaming.sightings import collapse_copies

    # made-up deliveries: one row delivered many times, one NULL-holding row twice
    rows = [(1, "a", None, "p", None, None)] * 2 + [(2, "b", "x", "q", None, None)] * 50 + [(3, "c", "y", "r", None, None)]
    df = spark.createDataFrame(rows, SIGHTINGS).repartition(3)
    got = collapse_copies(df).collect()
    assert len(got) <= 3 * 3
    assert sorted({tuple(r) for r in got}, key=repr) == sorted({tuple(r) for r in rows}, key=repr)
