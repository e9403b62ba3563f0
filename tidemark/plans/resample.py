"""Resampled match traffic: copies of random players' rows with fresh ids and time.

Used to produce realistic new source rows (for load tests of the incremental
path): n players drawn uniformly, one of each player's rows drawn uniformly,
renumbered after the greatest match id and stamped with a given time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import sampling
from tidemark.operators.changes import INSERT, project_restamp as restamp
from tidemark.session import read_table
from tidemark.tables import FILE_COL, MATCH_KEYS, OP_COL, TIME_COL, bronze_columns

DEFAULT_NOW = "2024-06-30 12:00:00"
CHANGE_COLUMNS = bronze_columns() + [OP_COL, FILE_COL]
CHANGE_REST = [c for c in CHANGE_COLUMNS if c not in ("idLobbyGame", "idPlayer", TIME_COL, FILE_COL)]


def project_restamp(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Change rows reduced to the bronze columns, in order, stamped with ``now``."""
    changes = read_table(spark, tables_dir, "lobby_stats_changes")
    return restamp(changes, bronze_columns(), now)


PROJECT_RESTAMP_SQL = """
SELECT * EXCLUDE (Op, sourceFile) REPLACE (TIMESTAMP '2024-06-30 12:00:00' AS dtCreatedAt)
FROM lobby_stats_changes
"""


def renumber_inserts(changes: DataFrame, source: DataFrame) -> DataFrame:
    """Insert changes renumbered with fresh match ids after the source's greatest id.

    Order: old match id, player, time (each nulls first), then file; rows tied
    on all four are ordered by their remaining columns, so a rerun numbers them
    the same way.
    """
    inserts = changes.where(F.col(OP_COL) == INSERT).withColumn("oldIdLobbyGame", F.col("idLobbyGame"))
    leading = ["oldIdLobbyGame", "idPlayer", TIME_COL, FILE_COL]
    rest = [c for c in changes.columns if c not in set(leading) | {"idLobbyGame"}]
    order = [F.col(c).asc_nulls_first() for c in leading + rest]
    numbered = sampling.assign_next_ids(inserts, source, "idLobbyGame", order, out="_newId")
    return numbered.withColumn("idLobbyGame", F.col("_newId")).select(*changes.columns, "oldIdLobbyGame")


def assign_next_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert changes numbered with fresh match ids after the source's greatest id, without gaps."""
    return renumber_inserts(read_table(spark, tables_dir, "lobby_stats_changes"),
                            read_table(spark, tables_dir, "lobby_stats_source"))


def resample_rows(source: DataFrame, n: int, seed: int, now: str) -> DataFrame:
    """Pick ``min(n, eligible)`` players and one row of each; fresh ids after the greatest; time = now.

    Eligible players have a row with both ids present. The chosen players'
    rows are found with a semi join against at most ``n`` keys, then one row
    per player is drawn uniformly (rows with a null match id may be drawn).
    New ids follow the old match id (nulls first), then the player.
    """
    columns = source.columns
    eligible = sampling.distinct_keys(source, MATCH_KEYS, "idPlayer")
    chosen = sampling.sample_keys(eligible, "idPlayer", n, seed)
    rows = source.join(chosen, "idPlayer", "left_semi").select(*columns)
    picked = sampling.sample_row_per_key(rows, "idPlayer", seed)
    order = [F.col("idLobbyGame").asc_nulls_first(), F.col("idPlayer").asc_nulls_first()]
    numbered = sampling.assign_next_ids(picked, source, "idLobbyGame", order, out="_newId")
    fresh = numbered.withColumn("idLobbyGame", F.col("_newId")).select(*columns)
    return restamp(fresh, columns, now, as_text=True)


def resample_match_traffic(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = 42,
                           now: str = DEFAULT_NOW) -> DataFrame:
    """n random players' match rows, copied with fresh match ids and the given time."""
    return resample_rows(read_table(spark, tables_dir, "lobby_stats_source"), n, seed, now)


def resample_into(spark: SparkSession, table: str, n: int, seed: int, now: str) -> DataFrame:
    """Resample a catalog table's rows and append the copies to it, binding columns by name.

    The sample is written once (``materialize``) before the append, so the
    appended rows are exactly the returned ones even though the table they were
    drawn from grows. Repeated runs append new copies each time.
    """
    from tidemark.session import materialize

    target = spark.table(table)
    rows = materialize(resample_rows(target, n, seed, now), "resampled")
    rows.select(*target.columns).write.insertInto(table)
    return rows


ASSIGN_NEXT_IDS_SQL = f"""
WITH top AS (SELECT coalesce(max(idLobbyGame), 0) AS m FROM lobby_stats_source)
SELECT {', '.join('(SELECT m FROM top) + row_number() OVER (ORDER BY idLobbyGame NULLS FIRST, idPlayer NULLS FIRST, '
                  'dtCreatedAt NULLS FIRST, sourceFile NULLS FIRST, '
                  + ', '.join(f'{c} NULLS FIRST' for c in CHANGE_REST) + ') AS idLobbyGame'
                  if c == 'idLobbyGame' else c for c in CHANGE_COLUMNS)},
       idLobbyGame AS oldIdLobbyGame
FROM lobby_stats_changes WHERE Op = 'I'
"""
