"""Streaming ingest of delivered sightings.

* :func:`stream_dedup` appends every distinct delivered row once to a bronze
  table, dropping identical re-deliveries.
* :func:`stream_daily_counts` keeps counts per (day, flower) over the latest
  version of each sighting, diverting late rows to a side output.

Both run with ``trigger(availableNow=True)``: they process everything that
has landed, in micro-batches, and stop; run again, they resume from their
checkpoint without losing or repeating rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bramble.session import ship_package, work_dir
from bramble.sources.tables import SCHEMAS, table_path
from bramble.streaming.common import file_glob, latest_version, parquet_stream, previous_version, write_version

SIGHTINGS_SCHEMA = SCHEMAS["sightings"]
COUNTS_SCHEMA = "sighted DATE, name STRING, n BIGINT"


def _use_rocksdb(spark: SparkSession) -> None:
    # Keyed state can outgrow executor memory; RocksDB keeps it on local disk
    # and checkpoints it with the query.
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )


def _drop_batch_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop repeated rows within each Arrow batch.

    Stateless and bounded by the batch, so it may run before the stateful
    operators: of a large group of identical deliveries only a few rows reach
    the shuffle by key.
    """
    for pdf in batches:
        yield pdf.drop_duplicates()


def collapse_copies(rows: DataFrame) -> DataFrame:
    """Per-batch removal of identical rows (see :func:`_drop_batch_copies`)."""
    ship_package(rows.sparkSession)
    return rows.mapInPandas(_drop_batch_copies, rows.schema)


def stream_dedup(
    spark: SparkSession, source: str, bronze: str, checkpoint: str,
    max_files_per_trigger: int | None = None, max_delay: str | None = None,
) -> None:
    """Append each distinct sightings row once to the ``bronze`` Parquet table.

    A row is a re-delivery when a row with the same ``(sight_id, recorded)``
    was already appended. Every key is kept, so files may land in any order.
    A source that is known to land in ``recorded`` order may set
    ``max_delay``: a watermark then forgets keys that far behind the newest
    row, and drops rows that arrive later than that.
    """
    _use_rocksdb(spark)
    rows = collapse_copies(parquet_stream(spark, source, SIGHTINGS_SCHEMA, max_files_per_trigger))
    if max_delay is None:
        distinct = rows.dropDuplicates(["sight_id", "recorded"])
    else:
        # Watermarks need a zoned timestamp; ``recorded`` is zone-less.
        distinct = (
            rows.withColumn("_event", F.col("recorded").cast("timestamp"))
            .withWatermark("_event", max_delay)
            .dropDuplicates(["sight_id", "recorded", "_event"])
            .drop("_event")
        )
    q = (
        distinct.writeStream.format("parquet")
        .option("path", bronze)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def sightings_stream_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bronze table of the distinct delivered sightings."""
    out = out_dir or work_dir(spark, "sightings-bronze")
    stream_dedup(spark, file_glob(table_path(tables_dir, "sightings")), f"{out}/bronze", f"{out}/_checkpoint")
    return spark.read.schema(SIGHTINGS_SCHEMA).parquet(f"{out}/bronze")


def is_late(max_days: int = 7):
    """Late: recorded more than ``max_days`` after midnight starting ``sighted``."""
    return F.col("recorded") > F.col("sighted").cast("timestamp_ntz") + F.make_dt_interval(F.lit(max_days))


def _bucket_deltas(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge a bucket's new rows into its latest versions; emit count moves.

    State holds, for every sight_id of the bucket, the latest ``rec``
    (microseconds), ``name`` and ``day``. A row replaces the stored version
    only with a strictly greater ``rec``; then the old (day, name) loses one
    and the new one gains one.
    """
    frames = [pdf for pdf in batches if not pdf.empty]
    if not frames:
        return
    new = pd.concat(frames, ignore_index=True)
    new = new.sort_values(["sight_id", "rec"]).drop_duplicates("sight_id", keep="last")
    if state.exists:
        ids, rec, names, days = state.get
        old = pd.DataFrame({"sight_id": ids, "rec": rec, "name": names, "day": days})
    else:
        old = pd.DataFrame({"sight_id": pd.Series([], dtype="int64"), "rec": pd.Series([], dtype="int64"),
                            "name": pd.Series([], dtype="object"), "day": pd.Series([], dtype="int64")})
    both = new.merge(old, on="sight_id", how="left", suffixes=("", "_old"))
    wins = both[both["rec_old"].isna() | (both["rec"] > both["rec_old"])]
    if wins.empty:
        return
    moved_out = wins[wins["rec_old"].notna()]
    deltas = pd.concat(
        [
            pd.DataFrame({"day": moved_out["day_old"].astype("int64"), "name": moved_out["name_old"], "delta": -1}),
            pd.DataFrame({"day": wins["day"].astype("int64"), "name": wins["name"], "delta": 1}),
        ],
        ignore_index=True,
    )
    kept = old[~old["sight_id"].isin(wins["sight_id"])]
    merged = pd.concat([kept, wins[["sight_id", "rec", "name", "day"]]], ignore_index=True)
    state.update((
        merged["sight_id"].astype("int64").tolist(),
        merged["rec"].astype("int64").tolist(),
        merged["name"].tolist(),
        merged["day"].astype("int64").tolist(),
    ))
    yield deltas.groupby(["day", "name"], as_index=False)["delta"].sum()


def diverted(max_late_days: int) -> Column:
    """Rows that daily counts leave out: late ones and those without a day or flower."""
    return F.coalesce(is_late(max_late_days), F.lit(True)) | F.col("name").isNull()


def write_late_rows(rows: DataFrame, out: str, max_late_days: int) -> StreamingQuery:
    """Start appending the diverted rows of a stream to ``out/late``, each as delivered."""
    return (
        rows.where(diverted(max_late_days)).writeStream.format("parquet")
        .option("path", f"{out}/late").option("checkpointLocation", f"{out}/_checkpoint_late")
        .trigger(availableNow=True).start()
    )


def late_sightings(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_late_days: int = 7) -> DataFrame:
    """The sightings that the daily counts divert, after the whole table has streamed.

    A run with the same ``out_dir`` goes on where the last one stopped.
    """
    out = out_dir or work_dir(spark, "late-sightings")
    rows = parquet_stream(spark, file_glob(table_path(tables_dir, "sightings")), SIGHTINGS_SCHEMA)
    write_late_rows(rows, out, max_late_days).awaitTermination()
    return spark.read.schema(SIGHTINGS_SCHEMA).parquet(f"{out}/late")


def stream_daily_counts(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None,
    max_late_days: int = 7, state_buckets: int = 1024,
) -> None:
    """Count sightings per (day, flower) as they land; late rows go aside.

    Rows that are late, or have no day or flower, are appended to
    ``out/late``. For the others the latest version of each ``sight_id`` is
    kept in streaming state (``applyInPandasWithState``), which emits a
    ``-1`` for the group a sighting leaves and ``+1`` for the one it joins.
    State is keyed by a hash bucket of ``sight_id`` (``state_buckets`` of
    them), so each micro-batch makes one vectorised call per touched bucket
    rather than one per sighting; raise the bucket count with the number of
    sightings to keep every bucket's state small.
    Each micro-batch folds its moves into a new snapshot of ``out/counts``
    keyed by the batch id, so a re-run batch rewrites the same snapshot.
    """
    _use_rocksdb(spark)
    ship_package(spark)
    rows = parquet_stream(spark, source, SIGHTINGS_SCHEMA, max_files_per_trigger)
    late = diverted(max_late_days)
    late_q = write_late_rows(rows, out, max_late_days)

    deltas = (
        collapse_copies(rows.where(~late))
        .select(
            "sight_id",
            F.unix_micros(F.col("recorded").cast("timestamp")).alias("rec"),
            "name",
            F.unix_date("sighted").cast("long").alias("day"),
            F.pmod(F.xxhash64("sight_id"), F.lit(state_buckets)).alias("bucket"),
        )
        .groupBy("bucket")
        .applyInPandasWithState(
            _bucket_deltas,
            "day BIGINT, name STRING, delta BIGINT",
            "ids ARRAY<BIGINT>, rec ARRAY<BIGINT>, names ARRAY<STRING>, days ARRAY<BIGINT>",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .select(F.date_from_unix_date(F.col("day").cast("int")).alias("sighted"), "name", "delta")
    )
    counts_table = f"{out}/counts"

    def fold(batch: DataFrame, batch_id: int) -> None:
        prev = previous_version(spark, counts_table, batch_id, COUNTS_SCHEMA)
        moved = batch.groupBy("sighted", "name").agg(F.sum("delta").alias("n"))
        merged = (
            prev.unionByName(moved)
            .groupBy("sighted", "name")
            .agg(F.sum("n").cast("long").alias("n"))
            .where(F.col("n") != 0)
        )
        write_version(merged, counts_table, batch_id)

    counts_q = (
        deltas.writeStream.foreachBatch(fold)
        .option("checkpointLocation", f"{out}/_checkpoint_counts")
        .trigger(availableNow=True)
        .start()
    )
    late_q.awaitTermination()
    counts_q.awaitTermination()


def sightings_stream_daily(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final daily counts per flower after the whole table has streamed."""
    out = out_dir or work_dir(spark, "sightings-daily")
    stream_daily_counts(spark, file_glob(table_path(tables_dir, "sightings")), out)
    return latest_version(spark, f"{out}/counts", COUNTS_SCHEMA)


SIGHTINGS_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM sightings"

SIGHTINGS_STREAM_DAILY_SQL = """
WITH ok AS (
  SELECT DISTINCT * FROM sightings
  WHERE sighted IS NOT NULL AND name IS NOT NULL
    AND recorded <= CAST(sighted AS TIMESTAMP) + INTERVAL 7 DAY
),
cur AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY sight_id ORDER BY recorded DESC) = 1)
SELECT sighted, name, count(*) AS n FROM cur GROUP BY sighted, name
"""

LATE_SIGHTINGS_SQL = """
SELECT * FROM sightings
WHERE sighted IS NULL OR name IS NULL OR recorded > CAST(sighted AS TIMESTAMP) + INTERVAL 7 DAY
"""
