"""History of the bronze table: every row it ever held, with the batches that started and ended it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.changes import DELETE, INSERT, UPDATE, all_present, any_null, valid_batches
from tidemark.plans.sqltext import BRONZE_COLUMNS, batch_time_sql, cols
from tidemark.session import fresh_run_root, materialize, read_table, run_namespace
from tidemark.sources import lake
from tidemark.tables import BATCH_TIME_COL, MATCH_KEYS, OP_COL, TIME_COL


def one_change_per_batch(changes: DataFrame, columns: list[str], keys=MATCH_KEYS) -> DataFrame:
    """Each key's latest change in every batch, then the greatest by its columns and code; nulls are lowest."""
    order = [F.col(c).desc_nulls_last() for c in (TIME_COL, *columns, OP_COL)]
    ranked = changes.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys, BATCH_TIME_COL).orderBy(*order)))
    return ranked.where("_rank = 1").select(*columns, OP_COL, BATCH_TIME_COL)


def row_history(copy: DataFrame, changes: DataFrame, keys=MATCH_KEYS) -> DataFrame:
    """All rows that were ever current: those of ``copy``, and those that the change batches started.

    Adds valid_from (null for the copy's rows) and valid_to (null while current), both
    batch times. Batches count in ascending time. An insert starts a row if the key has
    none; an update ends the key's rows and starts as many with its values; a delete ends
    them. Rows with a null key part stay as they are. An insert or delete tells whether
    the key is present after it, so one window over a key's changes finds those that take
    effect; whole rows of the copy are joined with one time per key only.
    """
    columns = copy.columns
    found = one_change_per_batch(valid_batches(changes).where(all_present(keys)), columns, keys)
    found = found.where(F.col(OP_COL).isin(INSERT, UPDATE, DELETE))
    copies = copy.where(all_present(keys)).groupBy(*keys).agg(F.count("*").alias("_copies"))
    in_order = Window.partitionBy(*keys).orderBy(BATCH_TIME_COL)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    decisive = F.when(F.col(OP_COL) != UPDATE, F.col(OP_COL) == INSERT)
    found = found.join(copies, list(keys), "left").withColumn(
        "_present", F.coalesce(F.last(decisive, ignorenulls=True).over(earlier), F.col("_copies").isNotNull()))
    found = found.where((F.col(OP_COL) == INSERT) != F.col("_present"))
    found = found.withColumn("_deleted", F.coalesce(F.max(F.col(OP_COL) == DELETE).over(earlier), F.lit(False))).withColumn(
        "valid_to", F.lead(BATCH_TIME_COL).over(in_order))
    effective = materialize(found, "effective-changes")

    repeats = F.when(F.col("_deleted"), 1).otherwise(F.coalesce("_copies", F.lit(1)))
    started = effective.where(F.col(OP_COL) != DELETE).select(
        *columns, F.col(BATCH_TIME_COL).alias("valid_from"), "valid_to", F.explode(F.sequence(F.lit(1).cast("long"), repeats)).alias("_n")
    ).drop("_n")
    ended = effective.groupBy(*keys).agg(F.min(BATCH_TIME_COL).alias("valid_to"))
    no_time = F.lit(None).cast("timestamp_ntz")
    kept = copy.where(all_present(keys)).join(ended, list(keys), "left").select(*columns, no_time.alias("valid_from"), "valid_to")
    loose = copy.where(any_null(keys)).select(*columns, no_time.alias("valid_from"), no_time.alias("valid_to"))
    return kept.unionByName(started).unionByName(loose)


def build_match_row_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history of the bronze table as a lake table of its own, cut into parts by match, and return it."""
    root = fresh_run_root(spark, "history")
    history = row_history(read_table(spark, tables_dir, "lobby_stats_bronze"), read_table(spark, tables_dir, "lobby_stats_changes"))
    return lake.save_table(history, run_namespace(root), "lobby_stats_history", root, part_by="idLobbyGame")


# The same history by a walk from change to change.
BUILD_MATCH_ROW_HISTORY_SQL = f"""
WITH RECURSIVE c AS (
  SELECT {cols(BRONZE_COLUMNS)}, Op, {batch_time_sql()} AS t FROM lobby_stats_changes
  WHERE {batch_time_sql()} IS NOT NULL AND idLobbyGame IS NOT NULL AND idPlayer IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY idLobbyGame, idPlayer, {batch_time_sql()} ORDER BY dtCreatedAt DESC NULLS LAST,
                             {', '.join(f'{c} DESC NULLS LAST' for c in BRONZE_COLUMNS)}, Op DESC NULLS LAST) = 1
), steps AS (
  SELECT *, row_number() OVER (PARTITION BY idLobbyGame, idPlayer ORDER BY t) AS i FROM c WHERE Op IN ('I', 'U', 'D')
), b AS (
  SELECT idLobbyGame, idPlayer, count(*) AS n FROM lobby_stats_bronze
  WHERE idLobbyGame IS NOT NULL AND idPlayer IS NOT NULL GROUP BY ALL
), walk AS (
  SELECT DISTINCT s.idLobbyGame, s.idPlayer, CAST(0 AS BIGINT) AS i, coalesce(b.n, 0) AS n, false AS acts
  FROM steps s LEFT JOIN b USING (idLobbyGame, idPlayer)
  UNION ALL
  SELECT s.idLobbyGame, s.idPlayer, s.i, CASE s.Op WHEN 'D' THEN 0 WHEN 'I' THEN greatest(w.n, 1) ELSE w.n END,
         (s.Op = 'I') = (w.n = 0)
  FROM walk w JOIN steps s ON s.idLobbyGame = w.idLobbyGame AND s.idPlayer = w.idPlayer AND s.i = w.i + 1
), effective AS (
  SELECT s.*, w.n, lead(s.t) OVER (PARTITION BY s.idLobbyGame, s.idPlayer ORDER BY s.t) AS until
  FROM steps s JOIN walk w USING (idLobbyGame, idPlayer, i) WHERE w.acts
)
SELECT {cols(BRONZE_COLUMNS)}, CAST(NULL AS TIMESTAMP) AS valid_from,
       (SELECT min(t) FROM effective e WHERE e.idLobbyGame = o.idLobbyGame AND e.idPlayer = o.idPlayer) AS valid_to
FROM lobby_stats_bronze o
UNION ALL
SELECT {cols(BRONZE_COLUMNS)}, t, until FROM effective, range(n) WHERE Op <> 'D'
"""
