"""Inspections of a landed change log: per-file profiles, repeats, ties and labels.

All are aggregations that Spark combines map-side before the shuffle, so a file
or key holding a large share of the rows costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import floor_to_second, format_batch_label
from tidemark.operators.reconcile import row_fingerprint
from tidemark.operators.changes import (
    DELETE, INSERT, UPDATE, all_present, any_null, earliest_per_key, latest_per_key, valid_batches,
)
from tidemark.tables import BATCH_TIME_COL, FILE_COL, MATCH_KEYS, OP_COL, TIME_COL


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def batch_summary(changes: DataFrame, file_col: str = FILE_COL, time_col: str = TIME_COL) -> DataFrame:
    """Rows and greatest time per landed file, stray files included."""
    return changes.groupBy(file_col).agg(F.count(F.lit(1)).alias("row_count"), F.max(time_col).alias("max_time"))


def profile_change_log(changes: DataFrame, keys: Sequence[str] = MATCH_KEYS, file_col: str = FILE_COL,
                       op_col: str = OP_COL, time_col: str = TIME_COL) -> DataFrame:
    """Per file: rows by exact change code, null keys, null times and repeated rows.

    Rows are first counted per (file, 128-bit row fingerprint, flags), so only
    small columns cross the shuffle; identical rows (nulls equal) share a
    fingerprint, which gives the distinct-row count in the same pass.
    """
    op = F.col(op_col)
    flags = changes.select(
        F.col(file_col), *row_fingerprint(changes.columns),
        F.when(op.eqNullSafe(INSERT), "I").when(op.eqNullSafe(UPDATE), "U").when(op.eqNullSafe(DELETE), "D")
        .alias("_code"),
        any_null(keys).alias("_null_key"), F.col(time_col).isNull().alias("_null_time"))
    grouped = flags.groupBy(file_col, "_h1", "_h2", "_code", "_null_key", "_null_time").agg(
        F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("bigint")

    code = F.col("_code")
    return grouped.groupBy(file_col).agg(
        F.sum(n).cast("bigint").alias("row_count"),
        weighted(code.eqNullSafe("I")).alias("inserts"),
        weighted(code.eqNullSafe("U")).alias("updates"),
        weighted(code.eqNullSafe("D")).alias("deletes"),
        weighted(code.isNull()).alias("other_codes"),
        weighted(F.col("_null_key")).alias("null_keys"),
        weighted(F.col("_null_time")).alias("null_times"),
        (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def duplicate_change_rows(changes: DataFrame, content: Sequence[str], file_col: str = FILE_COL) -> DataFrame:
    """Contents (nulls equal) delivered more than once, with copies and distinct files.

    Repeats are found on 128-bit fingerprints of the content (a shuffle of two
    hashes and the file name per row). Only rows whose fingerprint repeats are
    then grouped by their full content, joined to the repeated fingerprints.
    """
    from tidemark.session import materialize

    printed = changes.select(*content, file_col, *row_fingerprint(content))
    repeated = materialize(
        printed.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("copies"), F.countDistinct(file_col).alias("files"))
        .where(F.col("copies") > 1), "repeats")
    rows = printed.join(repeated, ["_h1", "_h2"], "inner")
    return (rows.groupBy(*content).agg(F.max("copies").alias("copies"), F.max("files").alias("files")))


def tied_latest_changes(changes: DataFrame, content: Sequence[str], keys: Sequence[str] = MATCH_KEYS,
                        time_col: str = TIME_COL) -> DataFrame:
    """Keys whose latest change time is shared by different contents.

    Contents are compared through 128-bit fingerprints, so only keys, times
    and hashes cross the shuffles.
    """
    usable = changes.where(~any_null(keys) & F.col(time_col).isNotNull())
    variants = (usable.select(*keys, time_col, *row_fingerprint(content)).distinct()
                .groupBy(*keys, time_col).agg(F.count(F.lit(1)).alias("variants")))
    latest = variants.groupBy(*keys).agg(
        F.max(time_col).alias(time_col), F.max_by("variants", time_col).alias("variants"))
    return latest.where(F.col("variants") >= 2)


def verify_batch_labels(changes: DataFrame, file_col: str = FILE_COL, time_col: str = TIME_COL) -> DataFrame:
    """Per batch file: its label time, its greatest row time in whole seconds, and whether they agree."""
    valid = valid_batches(changes, file_col, "batch_time")
    per_file = valid.groupBy(file_col).agg(
        F.first("batch_time").alias("batch_time"),
        F.max(floor_to_second(F.col(time_col))).alias("max_time"),
        F.count(F.lit(1)).alias("row_count"))
    return per_file.withColumn("ok", F.coalesce(F.col("max_time") == F.col("batch_time"), F.lit(False)))


def label_times(changes: DataFrame, time_col: str = TIME_COL) -> DataFrame:
    """Each distinct non-null time with its batch label."""
    times = changes.select(time_col).where(F.col(time_col).isNotNull()).distinct()
    return times.withColumn("label", format_batch_label(F.col(time_col)))


def top_keys_by_rows(df: DataFrame, key: str, k: int, out: str) -> DataFrame:
    """The ``k`` most frequent non-null keys: rank, key and count (ties: smaller key first)."""
    from pyspark.sql import Window

    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))
    top = counts.orderBy(F.col(out).desc(), F.col(key).asc()).limit(k)
    # At most k rows reach this window, so one partition is enough.
    rank = F.row_number().over(Window.orderBy(F.col(out).desc(), F.col(key).asc())).cast("int")
    return top.select(rank.alias("rank"), key, out)


def approx_distinct_per_batch(changes: DataFrame, key: str, file_col: str = FILE_COL,
                              rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null ``key`` values per batch file (HyperLogLog++)."""
    valid = valid_batches(changes, file_col, "batch_time")
    return valid.groupBy(file_col).agg(
        F.first("batch_time").alias("batch_time"),
        F.approx_count_distinct(key, rsd).cast("double").alias("approx_players"))


def approx_lag_quantiles(changes: DataFrame, file_col: str = FILE_COL, op_col: str = OP_COL,
                         time_col: str = TIME_COL, accuracy: int = 10_000) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99 of batch time minus change time, in seconds, per exact code."""
    valid = valid_batches(changes, file_col, BATCH_TIME_COL).where(
        F.col(time_col).isNotNull() & F.col(op_col).isin(INSERT, UPDATE, DELETE))
    lag = (F.unix_micros(F.col(BATCH_TIME_COL).cast("timestamp")) -
           F.unix_micros(F.col(time_col).cast("timestamp"))).cast("double") / 1e6
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return valid.groupBy(op_col).agg(q.alias("_q")).select(
        op_col, F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def heavy_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows with a non-null key, with their share.

    One grouped count (combined map-side); the total is a scalar subquery
    summing the grouped counts, computed once.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    shares = counts.select(key, (F.col("_n") / total).alias("share"))
    return shares.where(F.col("share") >= min_share)


def change_lifecycles(changes: DataFrame, keys: Sequence[str] = MATCH_KEYS, op_col: str = OP_COL,
                      time_col: str = TIME_COL, file_col: str = FILE_COL) -> DataFrame:
    """Keys of the valid batches counted by their first and last change code.

    The last change of a key is the one a whole-log merge applies (greatest
    time, then batch time, nulls last, remaining ties by the other columns); the
    first is the one ranked last in that same order. A key whose history starts
    with ``U`` or ``D`` was inserted before the log began; one that starts with
    ``I`` and ends with ``D`` never reaches bronze; one that ends with ``I``
    after an earlier change is a re-insert the merge ignores if the key exists.

    Both picks are per-key top-1 windows that Spark cuts to one row per key and
    task before the shuffle, and the per-key change counts are combined
    map-side, so a hot key costs one row per task in each; the three
    one-row-per-key results join on the key. Keys with a null part are left out,
    as the merge sets them aside.
    """
    usable = valid_batches(changes, file_col, BATCH_TIME_COL).where(all_present(keys))
    order = [time_col, BATCH_TIME_COL]
    last = latest_per_key(usable, keys, order).select(*keys, F.col(op_col).alias("last_op"))
    first = earliest_per_key(usable, keys, order).select(*keys, F.col(op_col).alias("first_op"))
    counts = usable.groupBy(*keys).agg(F.count(F.lit(1)).alias("_changes"))
    per_key = counts.join(first, list(keys)).join(last, list(keys))
    return per_key.groupBy("first_op", "last_op").agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum("_changes").cast("bigint").alias("change_rows"),
        F.max("_changes").alias("most_changes"))
