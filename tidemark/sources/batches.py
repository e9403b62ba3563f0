"""Landing layout of the raw zone: full snapshots and change batches.

* ``raw/full-load/<table>/`` -- one CSV dataset per table, replaced by each snapshot.
* ``raw/cdc/<table>/<yyyy-MM-dd HH_mm_ss>.csv`` -- one change batch, named after
  the greatest time of its rows. Spark writes a batch as a folder of part
  files; a single file of that name (as other tools land it) reads the same.

A batch is staged in a hidden folder, summarised from what was actually
written (so label and rows agree even if the source moves on), and only then
moved under its label: the label is the high-water mark, so a batch must
never be visible half-written.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.times import batch_time_from_path, format_batch_label
from tidemark.sources import storage
from tidemark.sources.csv import apply_types, read_text_fields, scan_csv_typed, write_csv
from tidemark.sources.files import list_files, under_prefix
from tidemark.tables import BATCH_TIME_COL, FILE_COL, PART_FILE_COL

FULL_LOAD = "raw/full-load"
CDC = "raw/cdc"


def snapshot_folder(table: str) -> str:
    return f"{FULL_LOAD}/{table}/"


def change_folder(table: str) -> str:
    return f"{CDC}/{table}/"


def write_snapshot(df: DataFrame, root: str, table: str) -> str:
    """Write ``df`` as the table's CSV snapshot, replacing the previous snapshot entirely.

    The new snapshot is written to a staging folder first and moved into place
    once complete; the previous one is moved aside under ``_replaced/`` (kept,
    hidden from readers), so a reader sees the old or the new snapshot, never
    a partial one or none.
    """
    spark = df.sparkSession
    base = root.rstrip("/")
    path = f"{base}/{snapshot_folder(table)}"
    staging = f"{base}/_staging/{uuid.uuid4().hex}"
    write_csv(df, staging)
    if storage.exists(spark, path):
        storage.rename(spark, path.rstrip("/"), f"{base}/_replaced/{uuid.uuid4().hex}/{snapshot_folder(table)}".rstrip("/"))
    storage.rename(spark, staging, path.rstrip("/"))
    return path


@dataclass
class LandedBatch:
    label: str
    path: str
    row_count: int


def write_change_batch(df: DataFrame, root: str, table: str, time: Column) -> LandedBatch | None:
    """Land ``df`` as one change batch named after its greatest ``time`` (cut to seconds).

    ``time`` is an expression over the written columns (re-evaluated on the
    staged rows). Nothing is published for an empty input. A batch of the same
    name is replaced; the replaced batch is kept under ``_replaced/``.
    """
    spark = df.sparkSession
    base = root.rstrip("/")
    staging = f"{base}/_staging/{uuid.uuid4().hex}"
    write_csv(df, staging)
    staged = read_text_fields(spark, staging, df.columns)
    staged = apply_types(staged, df.schema)
    summary = staged.agg(F.count(F.lit(1)).alias("n"), format_batch_label(F.max(time)).alias("label")).first()
    if summary["n"] == 0 or summary["label"] is None:
        storage.remove_own(spark, staging)
        return None
    relative = f"{change_folder(table)}{summary['label']}.csv"
    target = f"{base}/{relative}"
    if storage.exists(spark, target):
        storage.rename(spark, target, f"{base}/_replaced/{uuid.uuid4().hex}/{relative}")
    storage.rename(spark, staging, target)
    return LandedBatch(summary["label"], relative, int(summary["n"]))


def batch_files(spark: SparkSession, root: str, table: str, after=None) -> DataFrame:
    """Listed files of the table's change folder that belong to a batch, with their batch time."""
    listing = under_prefix(list_files(spark, root, change_folder(table)), change_folder(table))
    files = listing.withColumn(BATCH_TIME_COL, batch_time_from_path(F.col("path"))).where(
        F.col(BATCH_TIME_COL).isNotNull())
    if after is not None:
        files = files.where(F.col(BATCH_TIME_COL) > F.lit(after).cast("timestamp_ntz"))
    return files


def scan_change_log(spark: SparkSession, root: str, table: str, schema: StructType, op_col: str = "Op",
                    after=None, multi_line: bool = True) -> DataFrame:
    """Read the table's change batches with the table schema plus the change code.

    Files not named as batch times are skipped before reading. With ``after``
    (a time), only batches later than it are read: Spark lists the folder once and
    drops the other files by their paths, so earlier batches aren't opened. Rows get ``sourceFile``
    (the batch's path under ``root``), ``partFile`` (the file in it) and ``batchTime``. Without ``multi_line`` large
    files are split over tasks, but no value may hold a newline.
    """
    base = root.rstrip("/")
    folder = f"{base}/{change_folder(table)}"
    names = schema.fieldNames() + [op_col]
    if not storage.exists(spark, folder):
        empty = spark.createDataFrame([], StructType(list(schema.fields)).add(op_col, "string"))
        return empty.withColumns({FILE_COL: F.lit(None).cast("string"), PART_FILE_COL: F.lit(None).cast("string"),
                                  BATCH_TIME_COL: F.lit(None).cast("timestamp_ntz")})
    landed = batch_time_from_path(F.col("_metadata.file_path"))
    text = read_text_fields(spark, folder, names, multi_line, nested=True)
    text = text.where(landed.isNotNull() if after is None else landed > F.lit(after).cast("timestamp_ntz"))
    located = text.withColumn(FILE_COL, F.col("_metadata.file_path"))
    typed = apply_types(located, schema)
    # The batch's path under the root: a batch folder's part files all map to the folder.
    under_root = F.regexp_extract(F.col(FILE_COL), r"(raw/cdc/.*)$", 1)
    part = F.regexp_replace(under_root, "%20", " ")
    typed = typed.withColumn(PART_FILE_COL, part).withColumn(FILE_COL, F.regexp_replace(part, "/part-[^/]*$", ""))
    return typed.withColumn(BATCH_TIME_COL, batch_time_from_path(F.col(FILE_COL)))


def read_snapshot(spark: SparkSession, root: str, table: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Read a table's snapshot with its declared schema (the header must match).

    Without ``multi_line`` large files are split over tasks, but no value may hold a newline.
    """
    return scan_csv_typed(spark, f"{root.rstrip('/')}/{snapshot_folder(table)}", schema, multi_line)
