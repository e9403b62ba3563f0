"""Land rows appended to the source as change batches, one batch per micro-batch."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import format_batch_label, parse_event_time
from tidemark.operators.changes import tag_changes
from tidemark.sources import storage
from tidemark.sources.batches import LandedBatch, change_folder
from tidemark.sources.csv import write_csv
from tidemark.tables import TIME_COL

_OWNER = "_owner-"


def land_micro_batch(df: DataFrame, root: str, table: str, owner: str) -> LandedBatch | None:
    """Land one micro-batch's rows as a batch named after their greatest time.

    The rows are staged under the micro-batch's own name. The first micro-batch of
    a label moves its staged folder into place whole; a later one adds its part
    files to that folder one by one and never touches those that lie there. A
    hidden marker then names the micro-batch as landed. After a stop at any step,
    the same micro-batch run again moves what is still staged, so no row is lost
    or landed twice.
    """
    spark = df.sparkSession
    base = root.rstrip("/")
    summary = df.agg(F.count(F.lit(1)).alias("n"),
                     format_batch_label(F.max(parse_event_time(F.col(TIME_COL)))).alias("label")).first()
    if summary["n"] == 0 or summary["label"] is None:
        return None
    relative = f"{change_folder(table)}{summary['label']}.csv"
    target = f"{base}/{relative}"
    if storage.exists(spark, f"{target}/{_OWNER}{owner}"):
        return LandedBatch(summary["label"], relative, int(summary["n"]))
    staged = f"{base}/_staging/{table}-{owner}"
    if not storage.exists(spark, staged):
        attempt = f"{base}/_staging/{uuid.uuid4().hex}"
        write_csv(df, attempt)
        storage.rename(spark, attempt, staged)
    if storage.exists(spark, target):
        for name in storage.list_names(spark, staged):
            if name.startswith("part-"):
                storage.rename(spark, f"{staged}/{name}", f"{target}/{name}")
        storage.touch(spark, f"{target}/{_OWNER}{owner}")
    else:
        storage.touch(spark, f"{staged}/{_OWNER}{owner}")
        storage.rename(spark, staged, target)
    return LandedBatch(summary["label"], relative, int(summary["n"]))


def run_land_inserts(spark: SparkSession, appended: DataFrame, root: str, table: str, initial_mark: str,
                     checkpoint: str) -> None:
    """Land every appended row whose time is after ``initial_mark``, tagged ``I``, micro-batch by micro-batch.

    Rows with null or unparsable times are never landed. Late rows (older
    times, still after the mark) are landed in the micro-batch that brings them.
    """
    mark = F.lit(initial_mark).cast("timestamp_ntz")

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is read twice (its label, then its rows); keep it for the sink's duration.
        rows = tag_changes(batch.where(parse_event_time(F.col(TIME_COL)) > mark)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            land_micro_batch(rows, root, table, f"{checkpoint.rstrip('/').rsplit('/', 1)[-1]}-{batch_id}")
        finally:
            rows.unpersist()

    query = (appended.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
