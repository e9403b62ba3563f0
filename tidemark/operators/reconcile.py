"""Reconciliation of two versions of a keyed table, and referential checks between tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.changes import all_present


def row_fingerprint(columns: Sequence[str]) -> list:
    """Two independent 64-bit hashes of a whole row; nulls are encoded explicitly."""
    parts = []
    for c in columns:
        parts.extend([F.col(c).isNull(), F.col(c)])
    return [F.xxhash64(*parts).alias("_h1"), F.xxhash64(F.lit("second"), *parts).alias("_h2")]


def compare_keyed_multisets(left: DataFrame, right: DataFrame, keys: Sequence[str],
                            left_name: str, right_name: str) -> DataFrame:
    """Keys whose multisets of whole rows differ between two tables (nulls equal).

    Each side is reduced to (key, row fingerprint, count) before the join, so
    only three small columns per distinct row cross the shuffle; a 128-bit
    fingerprint makes two different rows of one key collide with negligible
    probability. Status is ``missing`` (key only on the left), ``extra`` (only
    on the right) or ``different``.
    """
    columns = left.columns

    def counted(df, name):
        return (df.where(all_present(keys)).select(*keys, *row_fingerprint(columns))
                .groupBy(*keys, "_h1", "_h2").agg(F.count(F.lit(1)).alias(name)))

    joined = counted(left, "_l").join(counted(right, "_r"), [*keys, "_h1", "_h2"], "full")
    per_key = joined.groupBy(*keys).agg(
        F.sum(F.coalesce(F.col("_l"), F.lit(0))).cast("bigint").alias(left_name),
        F.sum(F.coalesce(F.col("_r"), F.lit(0))).cast("bigint").alias(right_name),
        F.max(F.coalesce(F.col("_l"), F.lit(0)) != F.coalesce(F.col("_r"), F.lit(0))).alias("_differs"))
    status = (F.when(F.col(right_name) == 0, F.lit("missing"))
              .when(F.col(left_name) == 0, F.lit("extra"))
              .otherwise(F.lit("different")))
    return per_key.where(F.col("_differs")).select(*keys, status.alias("status"), left_name, right_name)


def version_changes(older: DataFrame, newer: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose rows differ between two versions of a table, null key parts compared like any value.

    Per key the multisets of whole rows are compared (nulls equal). ``change`` is
    ``inserted`` (only the newer version has the key), ``deleted`` (only the older
    one has it) or ``updated``; ``old_rows`` and ``new_rows`` count the key's rows.
    Only keys, fingerprints and counts cross the shuffle, combined in each task first.
    """
    def counted(df, old, new):
        return df.select(*keys, *row_fingerprint(older.columns), F.lit(old).alias("_old"), F.lit(new).alias("_new"))

    per_row = counted(older, 1, 0).union(counted(newer, 0, 1)).groupBy(*keys, "_h1", "_h2").agg(
        F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    per_key = per_row.groupBy(*keys).agg(F.sum("_old").alias("old_rows"), F.sum("_new").alias("new_rows"),
                                         F.max(F.col("_old") != F.col("_new")).alias("_differs"))
    change = F.when(F.col("old_rows") == 0, "inserted").when(F.col("new_rows") == 0, "deleted").otherwise("updated")
    return per_key.where("_differs").select(*keys, change.alias("change"), "old_rows", "new_rows")


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one row, with the row count and whether all rows are identical.

    One aggregation on the key: rows are identical exactly when the smallest and
    greatest 128-bit fingerprints of the key agree, so only the key, two hashes
    and a count per key and task cross the shuffle.
    """
    printed = df.where(all_present(keys)).select(*keys, *row_fingerprint(df.columns))
    per_key = printed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.min(F.struct("_h1", "_h2")) == F.max(F.struct("_h1", "_h2"))).alias("identical"))
    return per_key.where(F.col("rows") > 1)


def unknown_references(df: DataFrame, column: str, known: DataFrame, known_column: str) -> DataFrame:
    """Non-null values of ``column`` with no match in ``known``, with their row counts."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    catalogue = known.select(F.col(known_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return counts.join(catalogue, column, "left_anti")
