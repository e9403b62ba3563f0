"""Jobs that reduce the change log and merge it into the bronze match table.

These return the merged table as a DataFrame without writing; the lake jobs in
``tidemark.plans.lake`` write it and switch the lake table to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.changes import (
    DELETE,
    INSERT,
    UPDATE,
    all_present,
    any_null,
    latest_changes,
    valid_batches,
    with_batch_time,
)
from tidemark.operators.merge import CDC, UPSERT, merge_changes as merge
from tidemark.plans.sqltext import BRONZE_COLUMNS, batch_time_sql, cols, latest_change_order
from tidemark.session import read_table
from tidemark.tables import BATCH_TIME_COL, FILE_COL, MATCH_KEYS, OP_COL, TIME_COL


def reduced_log(changes: DataFrame, valid_only: bool = False, complete_keys: bool = False) -> DataFrame:
    """Latest change per key (time, then batch time, nulls last), with its batch time."""
    timed = valid_batches(changes) if valid_only else with_batch_time(changes)
    if complete_keys:
        timed = timed.where(all_present(MATCH_KEYS))
    return latest_changes(timed)


def _merge_whole_log(spark, tables_dir, mode) -> DataFrame:
    bronze = read_table(spark, tables_dir, "lobby_stats_bronze")
    latest = reduced_log(read_table(spark, tables_dir, "lobby_stats_changes"))
    return merge(bronze, latest.drop(FILE_COL, BATCH_TIME_COL), MATCH_KEYS, OP_COL, mode)


def merge_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest change per key merged into bronze: matched delete, matched update, unmatched insert."""
    return _merge_whole_log(spark, tables_dir, CDC)


def merge_changes_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest change per key merged into bronze as an upsert: I and U write, D deletes."""
    return _merge_whole_log(spark, tables_dir, UPSERT)


def _merge_sql(write_codes: str, insert_codes: str, valid_only: bool = False,
               changes: str = "lobby_stats_changes") -> str:
    where = f"WHERE {batch_time_sql()} IS NOT NULL" if valid_only else ""
    key_filter = "AND idLobbyGame IS NOT NULL AND idPlayer IS NOT NULL" if valid_only else ""
    loose = "" if valid_only else f"""
UNION ALL
SELECT {cols(BRONZE_COLUMNS)} FROM latest
WHERE (idLobbyGame IS NULL OR idPlayer IS NULL) AND Op IN ({insert_codes})"""
    return f"""
WITH latest AS (
  SELECT * FROM (SELECT *, {batch_time_sql()} AS bt FROM {changes} {where})
  WHERE true {key_filter}
  QUALIFY row_number() OVER (PARTITION BY idLobbyGame, idPlayer ORDER BY {latest_change_order()}) = 1
), keyed AS (
  SELECT * FROM latest WHERE idLobbyGame IS NOT NULL AND idPlayer IS NOT NULL
)
SELECT {cols(BRONZE_COLUMNS, 'b.')} FROM lobby_stats_bronze b
LEFT JOIN keyed k ON k.idLobbyGame = b.idLobbyGame AND k.idPlayer = b.idPlayer
WHERE k.Op IS NULL OR k.Op NOT IN ('D', {write_codes})
UNION ALL
SELECT {cols(BRONZE_COLUMNS, 'k.')} FROM lobby_stats_bronze b
JOIN keyed k ON k.idLobbyGame = b.idLobbyGame AND k.idPlayer = b.idPlayer
WHERE k.Op IN ({write_codes})
UNION ALL
SELECT {cols(BRONZE_COLUMNS, 'k.')} FROM keyed k
WHERE k.Op IN ({insert_codes}) AND NOT EXISTS (
  SELECT 1 FROM lobby_stats_bronze b WHERE b.idLobbyGame = k.idLobbyGame AND b.idPlayer = k.idPlayer)
{loose}
"""


MERGE_CHANGES_SQL = _merge_sql("'U'", "'I'")
MERGE_CHANGES_UPSERT_SQL = _merge_sql("'I', 'U'", "'I', 'U'")
APPLY_MATCH_CHANGE_LOG_SQL = _merge_sql("'U'", "'I'", valid_only=True)
APPLY_MATCH_CHANGE_LOG_UPSERT_SQL = _merge_sql("'I', 'U'", "'I', 'U'", valid_only=True)


def compacted_log(changes: DataFrame) -> DataFrame:
    """One latest change per key of the valid batches: bronze columns, Op and batch time."""
    latest = reduced_log(changes, valid_only=True, complete_keys=True)
    return latest.select(*BRONZE_COLUMNS, OP_COL, BATCH_TIME_COL)


def compact_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the change log compacted to its latest change per key; return the written rows."""
    from tidemark.plans.lake import compact_log
    from tidemark.session import fresh_run_root

    changes = read_table(spark, tables_dir, "lobby_stats_changes")
    _, written = compact_log(spark, changes, fresh_run_root(spark, "compacted"))
    return written


COMPACT_CHANGE_LOG_SQL = f"""
SELECT {cols(BRONZE_COLUMNS)}, Op, bt AS batchTime FROM (
  SELECT *, {batch_time_sql()} AS bt FROM lobby_stats_changes)
WHERE bt IS NOT NULL AND idLobbyGame IS NOT NULL AND idPlayer IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY idLobbyGame, idPlayer ORDER BY {latest_change_order()}) = 1
"""


def outcome_summary(bronze: DataFrame, changes: DataFrame) -> DataFrame:
    """What a whole-log merge does, per latest code and presence: keys and target rows touched."""
    valid = valid_batches(changes)
    aside = valid.where(any_null(MATCH_KEYS)).groupBy(F.col(OP_COL).alias("op")).agg(
        F.count(F.lit(1)).alias("keys")).select(
        "op", F.lit(None).cast("boolean").alias("in_target"), F.lit("set_aside").alias("outcome"), "keys",
        F.lit(0).cast("bigint").alias("target_rows"))
    latest = latest_changes(valid.where(all_present(MATCH_KEYS))).select(*MATCH_KEYS, OP_COL)
    per_key = bronze.where(all_present(MATCH_KEYS)).groupBy(*MATCH_KEYS).agg(F.count(F.lit(1)).alias("_rows"))
    joined = latest.join(per_key, list(MATCH_KEYS), "left")
    op = F.col(OP_COL)
    present = F.col("_rows").isNotNull()
    outcome = (F.when(op.eqNullSafe(INSERT) & ~present, "inserted")
               .when(op.eqNullSafe(UPDATE) & present, "updated")
               .when(op.eqNullSafe(DELETE) & present, "deleted")
               .otherwise("ignored"))
    touched = F.when(present & (op.eqNullSafe(UPDATE) | op.eqNullSafe(DELETE)), F.col("_rows")).otherwise(0)
    merged = joined.groupBy(op.alias("op"), present.alias("in_target")).agg(
        F.first(outcome).alias("outcome"), F.count(F.lit(1)).alias("keys"),
        F.sum(touched).cast("bigint").alias("target_rows"))
    return merged.unionByName(aside)


def merge_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys inserted, updated, deleted, ignored and set aside by the change-log merge."""
    return outcome_summary(read_table(spark, tables_dir, "lobby_stats_bronze"),
                           read_table(spark, tables_dir, "lobby_stats_changes"))


MERGE_OUTCOME_SUMMARY_SQL = f"""
WITH valid AS (
  SELECT *, {batch_time_sql()} AS bt FROM lobby_stats_changes WHERE {batch_time_sql()} IS NOT NULL
), latest AS (
  SELECT * FROM valid WHERE idLobbyGame IS NOT NULL AND idPlayer IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY idLobbyGame, idPlayer ORDER BY {latest_change_order()}) = 1
), per_key AS (
  SELECT idLobbyGame, idPlayer, count(*) AS n FROM lobby_stats_bronze
  WHERE idLobbyGame IS NOT NULL AND idPlayer IS NOT NULL GROUP BY 1, 2
), classified AS (
  SELECT l.Op AS op, p.n IS NOT NULL AS in_target, p.n AS n FROM latest l
  LEFT JOIN per_key p ON p.idLobbyGame = l.idLobbyGame AND p.idPlayer = l.idPlayer
)
SELECT op, in_target,
       CASE WHEN op = 'I' AND NOT in_target THEN 'inserted' WHEN op = 'U' AND in_target THEN 'updated'
            WHEN op = 'D' AND in_target THEN 'deleted' ELSE 'ignored' END AS outcome,
       count(*) AS keys,
       sum(CASE WHEN in_target AND op IN ('U', 'D') THEN n ELSE 0 END) AS target_rows
FROM classified GROUP BY op, in_target
UNION ALL
SELECT Op AS op, NULL AS in_target, 'set_aside' AS outcome, count(*) AS keys, 0 AS target_rows
FROM valid WHERE idLobbyGame IS NULL OR idPlayer IS NULL GROUP BY Op
"""


def stale_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest updates older than the bronze row they would overwrite."""
    changes = read_table(spark, tables_dir, "lobby_stats_changes")
    latest = reduced_log(changes, valid_only=True, complete_keys=True)
    updates = latest.where((F.col(OP_COL) == UPDATE) & F.col(TIME_COL).isNotNull()).select(
        *MATCH_KEYS, F.col(TIME_COL).alias("change_time"))
    bronze = read_table(spark, tables_dir, "lobby_stats_bronze").where(all_present(MATCH_KEYS))
    newest = bronze.groupBy(*MATCH_KEYS).agg(F.max(TIME_COL).alias("target_time"))
    return (updates.join(newest, list(MATCH_KEYS), "inner")
            .where(F.col("change_time") < F.col("target_time")))


STALE_UPDATES_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, {batch_time_sql()} AS bt FROM lobby_stats_changes)
  WHERE bt IS NOT NULL AND idLobbyGame IS NOT NULL AND idPlayer IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY idLobbyGame, idPlayer ORDER BY {latest_change_order()}) = 1
), newest AS (
  SELECT idLobbyGame, idPlayer, max(dtCreatedAt) AS target_time FROM lobby_stats_bronze GROUP BY 1, 2
)
SELECT l.idLobbyGame, l.idPlayer, l.dtCreatedAt AS change_time, n.target_time
FROM latest l JOIN newest n ON n.idLobbyGame = l.idLobbyGame AND n.idPlayer = l.idPlayer
WHERE l.Op = 'U' AND l.dtCreatedAt IS NOT NULL AND l.dtCreatedAt < n.target_time
"""


def replay_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose table rows differ between one whole-log merge and a merge after each batch.

    Both merges start from bronze restricted to the keys that have changes (a
    semi join), take valid batches and complete keys only, and are compared as
    per-key multisets of rows. ``status`` is ``missing`` when only the
    whole-log merge keeps rows for the key, ``extra`` when only the batch-by-batch
    merge does, ``different`` otherwise. These keys are where a run after every
    landing and a catch-up run over the whole log disagree.
    """
    from tidemark.operators.changes import latest_per_key
    from tidemark.operators.merge import actions_from_batches, actions_from_changes, apply_actions
    from tidemark.operators.reconcile import compare_keyed_multisets

    changes = valid_batches(read_table(spark, tables_dir, "lobby_stats_changes")).where(all_present(MATCH_KEYS))
    bronze = read_table(spark, tables_dir, "lobby_stats_bronze")
    touched = bronze.join(changes.select(*MATCH_KEYS).distinct(), list(MATCH_KEYS), "left_semi")
    columns = bronze.columns
    whole = apply_actions(touched, actions_from_changes(latest_changes(changes), MATCH_KEYS, columns, OP_COL, CDC),
                          MATCH_KEYS)
    per_batch = latest_per_key(changes, [*MATCH_KEYS, BATCH_TIME_COL], [TIME_COL])
    replayed = apply_actions(touched, actions_from_batches(per_batch, MATCH_KEYS, columns, OP_COL, BATCH_TIME_COL),
                             MATCH_KEYS)
    return compare_keyed_multisets(whole, replayed, MATCH_KEYS, "whole_log_rows", "replay_rows")
