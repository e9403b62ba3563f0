"""Hourly change volume per change code over the change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming.sinks import publish_once

from tidemark.tables import OP_COL, TIME_COL


def hourly_volume(changes: DataFrame, time_col: str = TIME_COL, op_col: str = OP_COL) -> DataFrame:
    """Rows per one-hour window of change time and per code as written (null its own group).

    No watermark: a row counts in the window of its own time however late it
    arrives. The state is one count per hour and code, so it grows with the
    time span, not with the rows.
    """
    timed = changes.where(F.col(time_col).isNotNull())
    return timed.groupBy(F.window(time_col, "1 hour").start.alias("window_start"), F.col(op_col)).agg(
        F.count(F.lit(1)).alias("row_count"))


def run_hourly_volume(spark: SparkSession, changes: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Run until the landed files are consumed; keep the latest count of each window and code.

    Each micro-batch's updated counts are written under its batch id; the
    final table keeps, per window and code, the count from the latest batch id.
    """
    def sink(updates: DataFrame, batch_id: int) -> None:
        publish_once(updates, out, batch_id)

    query = (hourly_volume(changes).writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_counts(spark, out)


def latest_counts(spark: SparkSession, out: str) -> DataFrame:
    from tidemark.sources import storage

    if not storage.list_dirs(spark, out):
        return spark.createDataFrame([], "window_start timestamp_ntz, Op string, row_count bigint")
    updates = spark.read.parquet(out)
    latest = updates.groupBy("window_start", OP_COL).agg(F.max_by("row_count", "batch").alias("row_count"))
    return latest.select("window_start", OP_COL, "row_count")
