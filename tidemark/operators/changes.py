"""Change-log operators: batch times, null keys and the latest change per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import batch_time_from_path
from tidemark.tables import BATCH_TIME_COL, FILE_COL, MATCH_KEYS, OP_COL, TIME_COL

# Change codes the merge understands; matching is exact and case-sensitive.
INSERT, UPDATE, DELETE = "I", "U", "D"


def with_batch_time(changes: DataFrame, file_col: str = FILE_COL, out: str = BATCH_TIME_COL) -> DataFrame:
    """Add the batch time parsed from each change's file name (null for stray files)."""
    return changes.withColumn(out, batch_time_from_path(F.col(file_col)))


def valid_batches(changes: DataFrame, file_col: str = FILE_COL, out: str = BATCH_TIME_COL) -> DataFrame:
    """Keep changes from files named as batch times, with that time in ``out``."""
    return with_batch_time(changes, file_col, out).where(F.col(out).isNotNull())


def any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def all_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def filter_complete_keys(df: DataFrame, keys: Sequence[str] = MATCH_KEYS) -> DataFrame:
    """Keep rows in which no key column is null."""
    return df.where(all_present(keys))


def null_key_reason(keys: Sequence[str] = MATCH_KEYS) -> Column:
    """Which key part is null: the column's name if only one is, else ``both``."""
    first, second = keys
    return (F.when(F.col(first).isNull() & F.col(second).isNull(), F.lit("both"))
            .when(F.col(first).isNull(), F.lit(first))
            .when(F.col(second).isNull(), F.lit(second)))


def quarantine_null_keys(df: DataFrame, keys: Sequence[str] = MATCH_KEYS, reason_col: str = "reason") -> DataFrame:
    """Rows with a null key part, with the reason; these are set aside, never merged."""
    return df.where(any_null(keys)).withColumn(reason_col, null_key_reason(keys))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   tie_break: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key: the greatest ``order_by`` values, nulls last.

    Remaining ties are broken by ``tie_break`` columns (all other columns by
    default) in ascending order with nulls first, so the pick is the same on
    every run and every partitioning. Null key parts group together. Spark plans
    this as a per-partition top-1 before the shuffle and a final top-1 after it,
    so even a hot key sends at most one row per input partition.
    """
    if tie_break is None:
        tie_break = [c for c in df.columns if c not in set(keys) | set(order_by)]
    ordering = [F.col(c).desc_nulls_last() for c in order_by] + [F.col(c).asc_nulls_first() for c in tie_break]
    window = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                     tie_break: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key: the row ``latest_per_key`` would rank last.

    The order is the exact reverse of ``latest_per_key``'s (smallest ``order_by``
    values with nulls first, then ``tie_break`` descending with nulls last), so
    the two picks bracket every key's history under one total order. Planned
    the same way, as a per-partition top-1 before the shuffle.
    """
    if tie_break is None:
        tie_break = [c for c in df.columns if c not in set(keys) | set(order_by)]
    ordering = [F.col(c).asc_nulls_first() for c in order_by] + [F.col(c).desc_nulls_last() for c in tie_break]
    window = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def latest_changes(changes: DataFrame, keys: Sequence[str] = MATCH_KEYS, time_col: str = TIME_COL,
                   batch_col: str = BATCH_TIME_COL) -> DataFrame:
    """Latest change per key: greatest time (nulls last), then the latest batch."""
    return latest_per_key(changes, keys, [time_col, batch_col])


def tag_changes(df: DataFrame, op: str = INSERT, op_col: str = OP_COL) -> DataFrame:
    """Add a constant change code as the last column."""
    return df.withColumn(op_col, F.lit(op))


def filter_after_mark(df: DataFrame, time: Column, mark) -> DataFrame:
    """Keep rows whose time (already cut to whole seconds) is strictly after the mark.

    A row at 12:00:00.400 against a 12:00:00 mark is not after it; null times never pass.
    """
    return df.where(time > F.lit(mark).cast("timestamp_ntz"))


def project_restamp(df: DataFrame, columns: Sequence[str], now, time_col: str = TIME_COL,
                    as_text: bool = False) -> DataFrame:
    """Keep ``columns`` in order, drop helper columns and stamp every row with ``now``.

    ``now`` is cut to whole seconds. With ``as_text`` the time is written as
    ``yyyy-MM-dd HH:mm:ss`` text, as the operational source stores it.
    """
    from tidemark.functions.times import floor_to_second

    stamp = floor_to_second(F.lit(now).cast("timestamp_ntz"))
    if as_text:
        stamp = F.substring(stamp.cast("string"), 1, 19)  # date_format would pass through the session's time zone
    return df.select(*[stamp.alias(c) if c == time_col else F.col(c) for c in columns])
