"""Streaming roll-up of prescribing lines as monthly files land.

Each line is checked exactly as in the batch loader; bad lines and headers go
to a quarantine sink, good rows feed a streaming aggregation of cost per
period. The aggregation's state is checkpointed with the query and each
micro-batch writes a full snapshot keyed by its batch id, so stops, restarts
and re-run batches never count a line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.session import work_dir
from bramble.sources.prescriptions import check_rx_lines
from bramble.sources.tables import SCHEMAS, table_path
from bramble.streaming.common import file_glob, latest_version, parquet_stream, write_version

TOTALS_SCHEMA = "period STRING, total_nic DECIMAL(38,2), n_rows BIGINT"


def stream_period_totals(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Run the roll-up over everything landed in ``source``; results under ``out``."""
    lines = parquet_stream(spark, source, SCHEMAS["rx_lines"], max_files_per_trigger)
    checked = check_rx_lines(lines)

    quarantine_q = (
        checked.where(F.col("problem").isNotNull())
        .select("line", "problem")
        .writeStream.format("parquet")
        .option("path", f"{out}/quarantine")
        .option("checkpointLocation", f"{out}/_checkpoint_quarantine")
        .trigger(availableNow=True)
        .start()
    )
    totals = (
        checked.where(F.col("problem").isNull())
        .groupBy("period")
        .agg(F.sum("nic").cast("decimal(38,2)").alias("total_nic"), F.count(F.lit(1)).alias("n_rows"))
    )
    table = f"{out}/totals"
    totals_q = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: write_version(batch, table, batch_id))
        .option("checkpointLocation", f"{out}/_checkpoint_totals")
        .trigger(availableNow=True)
        .start()
    )
    quarantine_q.awaitTermination()
    totals_q.awaitTermination()


def rx_stream_period_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cost per period after the whole prescribing table has streamed."""
    out = out_dir or work_dir(spark, "rx-stream")
    stream_period_totals(spark, file_glob(table_path(tables_dir, "rx_lines")), out)
    return latest_version(spark, f"{out}/totals", TOTALS_SCHEMA)
