"""Drop repeated deliveries of the same change, keeping the earliest batch that carried it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming.sinks import publish_once

from tidemark.tables import BATCH_TIME_COL, FILE_COL


def first_deliveries(changes: DataFrame, content: Sequence[str]) -> DataFrame:
    """Per distinct content (nulls equal): the file of its earliest batch time."""
    return changes.groupBy(*content).agg(
        F.min(F.struct(F.col(BATCH_TIME_COL), F.col(FILE_COL))).alias("_first"))


def run_first_deliveries(spark: SparkSession, changes: DataFrame, content: Sequence[str], out: str,
                         checkpoint: str) -> DataFrame:
    """Run until the landed files are consumed; returns one row per content with its first file.

    Each micro-batch writes its own first deliveries under ``out``. These files are what is
    remembered of the contents seen, across restarts too: they are folded at the end, so the
    answer does not depend on which files share a micro-batch or arrive first, and no
    micro-batch has to look up and store every whole row in streaming state.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        publish_once(first_deliveries(batch, content), out, batch_id)

    query = (changes.writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return settled(spark, out, content)


def settled(spark: SparkSession, out: str, content: Sequence[str]) -> DataFrame:
    """The first deliveries of all micro-batches folded to one row per content."""
    emitted = spark.read.parquet(out)
    best = emitted.groupBy(*content).agg(F.min("_first").alias("_first"))
    return best.select(*content, F.col(f"_first.{FILE_COL}").alias(FILE_COL))
