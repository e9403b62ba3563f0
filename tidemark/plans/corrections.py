"""Corrections of the bronze table that change batches can't give: late, updated and deleted source rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.changes import DELETE, INSERT, UPDATE, all_present, any_null
from tidemark.operators.merge import actions_from_changes
from tidemark.operators.reconcile import row_fingerprint, version_changes
from tidemark.plans.lake import MergeResult, merge_into_lake, set_rows_aside
from tidemark.plans.quality import typed_source
from tidemark.plans.sqltext import BRONZE_COLUMNS, cols, event_time_sql
from tidemark.session import materialize
from tidemark.sources import lake
from tidemark.tables import MATCH_KEYS, OP_COL, TIME_COL

MATCH = "idLobbyGame"


def greatest_row_per_key(rows: DataFrame, keys=MATCH_KEYS, time: str = TIME_COL) -> DataFrame:
    """One row per key: the latest, then the greatest by its columns in order; nulls are lowest."""
    order = [F.col(c).desc_nulls_last() for c in (time, *rows.columns)]
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where("_rank = 1").drop("_rank")


def missing_changes(source: DataFrame, target: DataFrame, keys=MATCH_KEYS) -> DataFrame:
    """The inserts, updates and deletes that make ``target`` hold one row of ``source`` per key.

    Both have the same columns; rows with a null key part are left out. First only keys
    and row fingerprints are shuffled, to find the keys whose rows aren't all equal;
    whole source rows then follow for these keys alone.
    """
    print_ = F.struct(*row_fingerprint(source.columns))

    def printed(rows: DataFrame, side: str) -> DataFrame:
        return rows.where(all_present(keys)).select(*keys, print_.alias("_print"), F.lit(side).alias("_side"))

    in_target = F.when(F.col("_side") == "target", F.col("_print"))
    compared = printed(source, "source").union(printed(target, "target")).groupBy(*keys).agg(
        F.min("_print").alias("_least"), F.max("_print").alias("_most"), F.min("_side").alias("_first"),
        F.min(in_target).alias("_target_least"), F.max(in_target).alias("_target_most"))
    # Sides sort as source, target: a key that only the target has starts with "target".
    unequal = materialize(compared.where("_least <> _most OR _target_least IS NULL OR _first = 'target'"), "unequal-keys")
    rows = greatest_row_per_key(source.join(unequal, list(keys), "left_semi"), keys)
    rows = rows.select(*keys, F.struct(*source.columns).alias("_row"), print_.alias("_print"))
    op = (F.when(F.col("_first") == "target", DELETE).when(F.col("_target_least").isNull(), INSERT)
          .when((F.col("_target_least") != F.col("_print")) | (F.col("_target_most") != F.col("_print")), UPDATE))
    changes = unequal.join(rows, list(keys), "left").withColumn(OP_COL, op).where(F.col(OP_COL).isNotNull())
    return changes.select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in source.columns], OP_COL)


@dataclass
class Sync:
    changes: DataFrame
    merged: MergeResult


def sync_by_comparison(spark: SparkSession, namespace: str, table: str, table_root: str, source: DataFrame) -> Sync:
    """Compare the lake table with the whole source and merge what it lacks; a second run finds nothing.

    Extraction by time never sees late rows, updates and deletes in the source; this
    does. Source rows with a null key part are written beside the table and counted.
    """
    lake.register_existing(spark, namespace, table, table_root)
    rows = typed_source(source)
    aside = set_rows_aside(spark, table_root, rows.where(any_null(MATCH_KEYS)))
    changes = materialize(missing_changes(rows, spark.table(lake.qualified(namespace, table))), "missing-changes")
    actions = actions_from_changes(changes, MATCH_KEYS, rows.columns)
    return Sync(changes, merge_into_lake(spark, namespace, table, table_root, actions, aside))


_TYPED_SOURCE_SQL = f"""SELECT {', '.join(event_time_sql(keep_fraction=True) + ' AS dtCreatedAt' if c == 'dtCreatedAt' else c
                                        for c in BRONZE_COLUMNS)} FROM lobby_stats_source"""

SYNC_BRONZE_BY_COMPARISON_SQL = f"""
WITH s AS (
  SELECT * FROM ({_TYPED_SOURCE_SQL}) WHERE idLobbyGame IS NOT NULL AND idPlayer IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY idLobbyGame, idPlayer ORDER BY dtCreatedAt DESC NULLS LAST,
                             {', '.join(f'{c} DESC NULLS LAST' for c in BRONZE_COLUMNS)}) = 1
), b AS (
  SELECT * FROM lobby_stats_bronze WHERE idLobbyGame IS NOT NULL AND idPlayer IS NOT NULL
)
SELECT {cols(BRONZE_COLUMNS)}, 'I' AS Op FROM s ANTI JOIN b USING (idLobbyGame, idPlayer)
UNION ALL
SELECT {cols(BRONZE_COLUMNS)}, 'U' FROM s WHERE EXISTS (
  SELECT 1 FROM b WHERE b.idLobbyGame = s.idLobbyGame AND b.idPlayer = s.idPlayer
  AND NOT ({' AND '.join(f's.{c} IS NOT DISTINCT FROM b.{c}' for c in BRONZE_COLUMNS)}))
UNION ALL
SELECT DISTINCT {', '.join(c if c in MATCH_KEYS else f'NULL AS {c}' for c in BRONZE_COLUMNS)}, 'D'
FROM b ANTI JOIN s USING (idLobbyGame, idPlayer)
"""


def matches_between(rows: DataFrame, start: str, end: str) -> DataFrame:
    """The matches with a row in the period."""
    time = F.col(TIME_COL)
    return rows.where((time >= F.lit(start).cast("timestamp_ntz")) & (time < F.lit(end).cast("timestamp_ntz"))
                      & F.col(MATCH).isNotNull()).select(MATCH)


def reload_matches(spark: SparkSession, namespace: str, table: str, table_root: str, source: DataFrame,
                   start: str = "2024-04-01 00:00:00", end: str = "2024-05-01 00:00:00") -> str:
    """Replace the matches of a period with the source's rows of them; returns the table's version.

    A match belongs to the period if the source or the table has a row of it there; all
    its rows are then replaced, those with another or no time too. Of these matches only
    the ones whose rows differ are written, with the parts that hold them; a second run
    writes nothing. A match that the source no longer has disappears.
    """
    lake.register_existing(spark, namespace, table, table_root)
    rows, current = typed_source(source), spark.table(lake.qualified(namespace, table))
    period = materialize(matches_between(rows, start, end).union(matches_between(current, start, end)).distinct(), "period")
    new = rows.join(period, MATCH, "left_semi").select(*current.columns)
    changed = materialize(version_changes(current.join(period, MATCH, "left_semi").select(*current.columns), new, [MATCH])
                          .select(MATCH), "changed-matches")
    if changed.isEmpty():
        return lake.current_location(spark, namespace, table)
    # The source is read once more, for the changed matches alone.
    reloaded = rows.join(changed, MATCH, "left_semi").select(*current.columns)
    return lake.rewrite_parts(spark, namespace, table, table_root, changed,
                              lambda old: old.join(changed, MATCH, "left_anti").select(*old.columns).unionByName(reloaded))


RELOAD_MATCH_PERIOD_SQL = f"""
WITH s AS ({_TYPED_SOURCE_SQL}), period AS (
  SELECT idLobbyGame FROM (SELECT idLobbyGame, dtCreatedAt FROM s UNION ALL SELECT idLobbyGame, dtCreatedAt FROM lobby_stats_bronze)
  WHERE dtCreatedAt >= TIMESTAMP '2024-04-01' AND dtCreatedAt < TIMESTAMP '2024-05-01' AND idLobbyGame IS NOT NULL
)
SELECT {cols(BRONZE_COLUMNS)} FROM lobby_stats_bronze
WHERE idLobbyGame IS NULL OR idLobbyGame NOT IN (SELECT idLobbyGame FROM period)
UNION ALL
SELECT {cols(BRONZE_COLUMNS)} FROM s WHERE idLobbyGame IN (SELECT idLobbyGame FROM period)
"""
