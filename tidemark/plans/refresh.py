"""Lake tables brought up to date from new full snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.reconcile import version_changes
from tidemark.session import materialize
from tidemark.sources import lake


def refresh_from_snapshot(spark: SparkSession, namespace: str, table: str, table_root: str, snapshot: DataFrame, key: str) -> DataFrame:
    """Make the lake table equal to the snapshot, repeated rows and null keys included; returns (key, change) of what differed.

    ``change`` is inserted, deleted or updated. Columns bind by name. A table cut into
    parts by ``key`` has only the parts with changed keys written anew, others are
    written whole. Without differences the table keeps its version, so a second run
    writes nothing and returns no rows.
    """
    lake.register_existing(spark, namespace, table, table_root)
    current = spark.table(lake.qualified(namespace, table))
    snapshot = snapshot.select(*current.columns)
    changes = materialize(version_changes(current, snapshot, [key]).select(key, "change"), "snapshot-changes")
    if changes.isEmpty():
        return changes
    ranges = lake.read_ranges(spark, table_root)
    if ranges is None or ranges.column != key:
        lake.publish_version(snapshot, namespace, table, table_root)
        return changes
    changed = changes.select(F.col(key).alias("changed key"))
    same = F.col(key).eqNullSafe(F.col("changed key"))
    lake.rewrite_parts(spark, namespace, table, table_root, changes,
                       lambda old: old.join(changed, same, "left_anti").unionByName(snapshot.join(changed, same, "left_semi")))
    return changes
