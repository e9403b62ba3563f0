"""Data-quality jobs: reconciliation of bronze with the source, late rows, repeats, references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import parse_event_time
from tidemark.operators.changes import all_present
from tidemark.operators.reconcile import compare_keyed_multisets, duplicate_keys, unknown_references, version_changes
from tidemark.plans.sqltext import BRONZE_COLUMNS, cols, event_time_sql
from tidemark.session import read_table
from tidemark.tables import MATCH_KEYS, TIME_COL, bronze_schema

BRONZE_CUT = "2024-06-01 00:00:00"


def typed_source(source: DataFrame) -> DataFrame:
    """Source rows in bronze types: text time parsed (keeping fractions), other columns cast."""
    schema = bronze_schema()
    return source.select(*[
        (parse_event_time(F.col(f.name), keep_fraction=True) if f.name == TIME_COL
         else F.col(f.name).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def reconcile_bronze_with_source(spark: SparkSession, tables_dir: str, cut: str = BRONZE_CUT) -> DataFrame:
    """Keys whose bronze rows differ from the source's rows before the bronze copy time."""
    source = typed_source(read_table(spark, tables_dir, "lobby_stats_source"))
    source = source.where(F.col(TIME_COL) < F.lit(cut).cast("timestamp_ntz"))
    bronze = read_table(spark, tables_dir, "lobby_stats_bronze")
    return compare_keyed_multisets(source, bronze, MATCH_KEYS, "source_rows", "bronze_rows")


RECONCILE_BRONZE_WITH_SOURCE_SQL = f"""
WITH src AS (
  SELECT {', '.join(event_time_sql(keep_fraction=True) + ' AS dtCreatedAt' if c == 'dtCreatedAt' else c
                    for c in BRONZE_COLUMNS)}
  FROM lobby_stats_source
), s AS (
  SELECT {cols(BRONZE_COLUMNS)}, count(*) AS n FROM src
  WHERE dtCreatedAt < TIMESTAMP '2024-06-01 00:00:00' AND idLobbyGame IS NOT NULL AND idPlayer IS NOT NULL
  GROUP BY ALL
), b AS (
  SELECT {cols(BRONZE_COLUMNS)}, count(*) AS n FROM lobby_stats_bronze
  WHERE idLobbyGame IS NOT NULL AND idPlayer IS NOT NULL GROUP BY ALL
), j AS (
  SELECT coalesce(s.idLobbyGame, b.idLobbyGame) AS idLobbyGame, coalesce(s.idPlayer, b.idPlayer) AS idPlayer,
         coalesce(s.n, 0) AS sn, coalesce(b.n, 0) AS bn
  FROM s FULL JOIN b ON {' AND '.join(f's.{c} IS NOT DISTINCT FROM b.{c}' for c in BRONZE_COLUMNS)}
)
SELECT idLobbyGame, idPlayer,
       CASE WHEN sum(bn) = 0 THEN 'missing' WHEN sum(sn) = 0 THEN 'extra' ELSE 'different' END AS status,
       sum(sn) AS source_rows, sum(bn) AS bronze_rows
FROM j GROUP BY 1, 2 HAVING bool_or(sn <> bn)
"""


def late_source_rows(spark: SparkSession, tables_dir: str, cut: str = BRONZE_CUT) -> DataFrame:
    """Source keys from before the bronze copy found neither in bronze nor in the change log."""
    source = read_table(spark, tables_dir, "lobby_stats_source").where(all_present(MATCH_KEYS))
    timed = source.select(*MATCH_KEYS, parse_event_time(F.col(TIME_COL)).alias("_t"))
    early = timed.where(F.col("_t") < F.lit(cut).cast("timestamp_ntz"))
    per_key = early.groupBy(*MATCH_KEYS).agg(F.count(F.lit(1)).alias("rows"), F.min("_t").alias("first_time"))
    bronze_keys = read_table(spark, tables_dir, "lobby_stats_bronze").select(*MATCH_KEYS)
    change_keys = read_table(spark, tables_dir, "lobby_stats_changes").select(*MATCH_KEYS)
    known = bronze_keys.unionByName(change_keys).where(all_present(MATCH_KEYS)).distinct()
    return per_key.join(known, list(MATCH_KEYS), "left_anti")


LATE_SOURCE_ROWS_SQL = f"""
WITH early AS (
  SELECT idLobbyGame, idPlayer, {event_time_sql()} AS t FROM lobby_stats_source
  WHERE idLobbyGame IS NOT NULL AND idPlayer IS NOT NULL
)
SELECT idLobbyGame, idPlayer, count(*) AS rows, min(t) AS first_time FROM early e
WHERE t < TIMESTAMP '2024-06-01 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM lobby_stats_bronze b WHERE b.idLobbyGame = e.idLobbyGame AND b.idPlayer = e.idPlayer)
  AND NOT EXISTS (SELECT 1 FROM lobby_stats_changes c WHERE c.idLobbyGame = e.idLobbyGame AND c.idPlayer = e.idPlayer)
GROUP BY 1, 2
"""


def duplicate_bronze_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze keys held by several rows, and whether those rows are identical."""
    return duplicate_keys(read_table(spark, tables_dir, "lobby_stats_bronze"), MATCH_KEYS)


DUPLICATE_BRONZE_KEYS_SQL = f"""
WITH d AS (
  SELECT {cols(BRONZE_COLUMNS)}, count(*) AS n FROM lobby_stats_bronze
  WHERE idLobbyGame IS NOT NULL AND idPlayer IS NOT NULL GROUP BY ALL
)
SELECT idLobbyGame, idPlayer, sum(n) AS rows, count(*) = 1 AS identical FROM d
GROUP BY 1, 2 HAVING sum(n) > 1
"""

REFERENCING_TABLES = ("lobby_stats_source", "lobby_stats_bronze", "lobby_stats_changes", "player_medals")


def check_player_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player ids used in match or medal rows that have no row in the players table."""
    players = read_table(spark, tables_dir, "players")
    parts = [unknown_references(read_table(spark, tables_dir, name), "idPlayer", players, "idPlayer")
             .select(F.lit(name).alias("table_name"), "idPlayer", "rows")
             for name in REFERENCING_TABLES]
    return reduce(DataFrame.unionByName, parts)


CHECK_PLAYER_REFERENCES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS table_name, idPlayer, count(*) AS rows FROM {name} t
WHERE idPlayer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM players p WHERE p.idPlayer = t.idPlayer)
GROUP BY idPlayer""" for name in REFERENCING_TABLES)


def check_medal_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medal ids held by players that are missing from the medal catalogue."""
    held = read_table(spark, tables_dir, "player_medals").where(F.col("idMedal").isNotNull())
    medals = read_table(spark, tables_dir, "medals").select("idMedal").where(F.col("idMedal").isNotNull()).distinct()
    return (held.join(medals, "idMedal", "left_anti").groupBy("idMedal")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("idPlayer").alias("players")))


CHECK_MEDAL_REFERENCES_SQL = """
SELECT idMedal, count(*) AS rows, count(DISTINCT idPlayer) AS players FROM player_medals pm
WHERE idMedal IS NOT NULL AND NOT EXISTS (SELECT 1 FROM medals m WHERE m.idMedal = pm.idMedal)
GROUP BY idMedal
"""


def bronze_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys inserted, updated and deleted between two kept versions of the bronze table."""
    return version_changes(read_table(spark, tables_dir, "lobby_stats_bronze"),
                           read_table(spark, tables_dir, "lobby_stats_bronze_next"), MATCH_KEYS)


BRONZE_VERSION_DIFF_SQL = f"""
WITH rows AS (
  SELECT {cols(BRONZE_COLUMNS)}, count(*) FILTER (WHERE v = 1) AS o, count(*) FILTER (WHERE v = 2) AS n
  FROM (SELECT {cols(BRONZE_COLUMNS)}, 1 AS v FROM lobby_stats_bronze
        UNION ALL SELECT {cols(BRONZE_COLUMNS)}, 2 FROM lobby_stats_bronze_next)
  GROUP BY {cols(BRONZE_COLUMNS)}
)
SELECT idLobbyGame, idPlayer,
       CASE WHEN sum(o) = 0 THEN 'inserted' WHEN sum(n) = 0 THEN 'deleted' ELSE 'updated' END AS change,
       CAST(sum(o) AS BIGINT) AS old_rows, CAST(sum(n) AS BIGINT) AS new_rows
FROM rows GROUP BY 1, 2 HAVING bool_or(o <> n)
"""
