"""Jobs that inspect the landed change log of the match table and the lake listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import times
from tidemark.operators import inspect
from tidemark.operators.changes import (
    filter_complete_keys as complete_keys,
    latest_changes,
    quarantine_null_keys,
    valid_batches,
    with_batch_time,
)
from tidemark.plans.sqltext import BRONZE_COLUMNS, batch_time_sql, cols, latest_change_order
from tidemark.session import read_table
from tidemark.tables import BATCH_TIME_COL, MATCH_KEYS, OP_COL

CHANGE_FOLDER = "raw/cdc/lobby_stats_source/"
CONTENT = BRONZE_COLUMNS + [OP_COL]


def _changes(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "lobby_stats_changes")


def _valid(spark, tables_dir) -> DataFrame:
    return valid_batches(_changes(spark, tables_dir)).drop(BATCH_TIME_COL)


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest change per match and player over all files; null times rank last."""
    changes = with_batch_time(_changes(spark, tables_dir))
    return latest_changes(changes).drop(BATCH_TIME_COL)


LATEST_PER_KEY_SQL = f"""
SELECT {cols(BRONZE_COLUMNS)}, Op, sourceFile FROM (
  SELECT *, {batch_time_sql()} AS bt FROM lobby_stats_changes)
QUALIFY row_number() OVER (PARTITION BY idLobbyGame, idPlayer ORDER BY {latest_change_order()}) = 1
"""


def filter_complete_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows whose match and player ids are both present."""
    return complete_keys(_changes(spark, tables_dir), MATCH_KEYS)


FILTER_COMPLETE_KEYS_SQL = """
SELECT * FROM lobby_stats_changes WHERE idLobbyGame IS NOT NULL AND idPlayer IS NOT NULL
"""


def quarantine_null_key_changes(spark: SparkSession, tables_dir: str, counted: Observation | None = None) -> DataFrame:
    """Change rows of valid batches with a null key part, and which part is null.

    Whatever writes the rows also counts them: ``counted`` then holds ``set_aside``.
    """
    rows = quarantine_null_keys(_valid(spark, tables_dir), MATCH_KEYS)
    return rows.observe(counted or Observation("quarantine"), F.count(F.lit(1)).alias("set_aside"))


QUARANTINE_NULL_KEY_CHANGES_SQL = f"""
SELECT *, CASE WHEN idLobbyGame IS NULL AND idPlayer IS NULL THEN 'both'
               WHEN idLobbyGame IS NULL THEN 'idLobbyGame' ELSE 'idPlayer' END AS reason
FROM lobby_stats_changes
WHERE {batch_time_sql()} IS NOT NULL AND (idLobbyGame IS NULL OR idPlayer IS NULL)
"""


def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and greatest change time of every landed file."""
    return inspect.batch_summary(_changes(spark, tables_dir))


BATCH_SUMMARY_SQL = """
SELECT sourceFile, count(*) AS row_count, max(dtCreatedAt) AS max_time
FROM lobby_stats_changes GROUP BY sourceFile
"""


def profile_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows by change code, null keys, null times and repeated rows."""
    return inspect.profile_change_log(_changes(spark, tables_dir))


PROFILE_CHANGE_LOG_SQL = f"""
SELECT sourceFile, count(*) AS row_count,
       count(*) FILTER (WHERE Op = 'I') AS inserts,
       count(*) FILTER (WHERE Op = 'U') AS updates,
       count(*) FILTER (WHERE Op = 'D') AS deletes,
       count(*) FILTER (WHERE Op IS NULL OR Op NOT IN ('I', 'U', 'D')) AS other_codes,
       count(*) FILTER (WHERE idLobbyGame IS NULL OR idPlayer IS NULL) AS null_keys,
       count(*) FILTER (WHERE dtCreatedAt IS NULL) AS null_times,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lobby_stats_changes d
                                         WHERE d.sourceFile = c.sourceFile)) AS repeated_rows
FROM lobby_stats_changes c GROUP BY sourceFile
"""


def duplicate_change_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change contents delivered more than once, with copies and the files they came in."""
    return inspect.duplicate_change_rows(_changes(spark, tables_dir), CONTENT)


DUPLICATE_CHANGE_ROWS_SQL = f"""
SELECT {cols(CONTENT)}, count(*) AS copies, count(DISTINCT sourceFile) AS files
FROM lobby_stats_changes GROUP BY ALL HAVING count(*) > 1
"""


def tied_latest_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose latest change time is shared by differing changes."""
    return inspect.tied_latest_changes(_valid(spark, tables_dir), CONTENT)


TIED_LATEST_CHANGES_SQL = f"""
WITH usable AS (
  SELECT DISTINCT {cols(CONTENT)} FROM lobby_stats_changes
  WHERE {batch_time_sql()} IS NOT NULL AND idLobbyGame IS NOT NULL AND idPlayer IS NOT NULL
    AND dtCreatedAt IS NOT NULL
), latest AS (
  SELECT idLobbyGame, idPlayer, max(dtCreatedAt) AS dtCreatedAt FROM usable GROUP BY 1, 2
)
SELECT l.idLobbyGame, l.idPlayer, l.dtCreatedAt, count(*) AS variants
FROM latest l JOIN usable u USING (idLobbyGame, idPlayer, dtCreatedAt)
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def change_lifecycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the change log counted by first and last change code, with change rows per key."""
    return inspect.change_lifecycles(_changes(spark, tables_dir))


def _earliest_change_order() -> str:
    """The exact reverse of the latest-change order: the first change of a key ranks first."""
    flipped = []
    for term in latest_change_order().split(", "):
        column, direction, _, nulls = term.split(" ")
        flipped.append(f"{column} {'ASC' if direction == 'DESC' else 'DESC'} NULLS {'FIRST' if nulls == 'LAST' else 'LAST'}")
    return ", ".join(flipped)


CHANGE_LIFECYCLES_SQL = f"""
WITH valid AS (
  SELECT *, {batch_time_sql()} AS bt FROM lobby_stats_changes
  WHERE idLobbyGame IS NOT NULL AND idPlayer IS NOT NULL AND {batch_time_sql()} IS NOT NULL
), per_key AS (
  SELECT DISTINCT idLobbyGame, idPlayer,
    count(*) OVER (PARTITION BY idLobbyGame, idPlayer) AS changes,
    first_value(Op) OVER (PARTITION BY idLobbyGame, idPlayer ORDER BY {_earliest_change_order()}) AS first_op,
    first_value(Op) OVER (PARTITION BY idLobbyGame, idPlayer ORDER BY {latest_change_order()}) AS last_op
  FROM valid
)
SELECT first_op, last_op, count(*) AS keys, CAST(sum(changes) AS BIGINT) AS change_rows,
       max(changes) AS most_changes
FROM per_key GROUP BY first_op, last_op
"""


def verify_batch_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each batch file is named after the greatest time of its rows."""
    return inspect.verify_batch_labels(_changes(spark, tables_dir))


VERIFY_BATCH_LABELS_SQL = f"""
SELECT sourceFile, any_value(bt) AS batch_time, max(date_trunc('second', dtCreatedAt)) AS max_time,
       count(*) AS row_count, coalesce(max(date_trunc('second', dtCreatedAt)) = any_value(bt), false) AS ok
FROM (SELECT *, {batch_time_sql()} AS bt FROM lobby_stats_changes) WHERE bt IS NOT NULL
GROUP BY sourceFile
"""


def format_batch_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct change time with the path-safe batch label it would give."""
    return inspect.label_times(_changes(spark, tables_dir))


FORMAT_BATCH_LABEL_SQL = """
SELECT DISTINCT dtCreatedAt, strftime(dtCreatedAt, '%Y-%m-%d %H_%M_%S') AS label
FROM lobby_stats_changes WHERE dtCreatedAt IS NOT NULL
"""


def top_players_by_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten players with the most change rows in valid batches."""
    return inspect.top_keys_by_rows(_valid(spark, tables_dir), "idPlayer", 10, "changes")


TOP_PLAYERS_BY_CHANGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, idPlayer) AS INTEGER) AS rank, idPlayer,
       count(*) AS changes
FROM lobby_stats_changes WHERE {batch_time_sql()} IS NOT NULL AND idPlayer IS NOT NULL
GROUP BY idPlayer ORDER BY changes DESC, idPlayer LIMIT 10
"""


def approx_distinct_players_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct players per batch file."""
    return inspect.approx_distinct_per_batch(_changes(spark, tables_dir), "idPlayer")


def approx_change_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated quantiles of landing delay (batch time minus change time) per change code."""
    return inspect.approx_lag_quantiles(_changes(spark, tables_dir))


def parse_batch_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch time of every listed file; null for names that are not batch labels."""
    files = read_table(spark, tables_dir, "landed_files")
    return files.select("path", times.parse_batch_label(F.col("path")).alias("batchTime"))


PARSE_BATCH_LABEL_SQL = f"""
SELECT path, {batch_time_sql('path')} AS batchTime FROM landed_files
"""


def scan_landed_files(spark: SparkSession, tables_dir: str, prefix: str = CHANGE_FOLDER) -> DataFrame:
    """Listed files under a path prefix (exact, case-sensitive); an empty prefix lists all."""
    from tidemark.sources.files import under_prefix

    return under_prefix(read_table(spark, tables_dir, "landed_files"), prefix)


SCAN_LANDED_FILES_SQL = """
SELECT path, size, modifiedAt FROM landed_files WHERE starts_with(path, 'raw/cdc/lobby_stats_source/')
"""


def landed_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The high-water mark: greatest batch time among listed change file names."""
    from tidemark.sources.files import landed_mark as mark_of

    return mark_of(read_table(spark, tables_dir, "landed_files"), CHANGE_FOLDER)


LANDED_MARK_SQL = f"""
SELECT max({batch_time_sql('path')}) AS mark FROM landed_files
WHERE starts_with(path, 'raw/cdc/lobby_stats_source/')
"""


def reconcile_landed_files_with_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed change files against the files the change log names, with row counts."""
    from tidemark.sources.files import reconcile_listing

    listing = read_table(spark, tables_dir, "landed_files")
    return reconcile_listing(listing, _changes(spark, tables_dir), CHANGE_FOLDER)


RECONCILE_LANDED_FILES_WITH_LOG_SQL = f"""
WITH listed AS (
  SELECT DISTINCT path FROM landed_files WHERE starts_with(path, 'raw/cdc/lobby_stats_source/')
), logged AS (
  SELECT sourceFile AS path, count(*) AS log_rows FROM lobby_stats_changes GROUP BY 1
), paths AS (SELECT path FROM listed UNION SELECT path FROM logged)
SELECT p.path, l.path IS NOT NULL AS listed, coalesce(g.log_rows, 0) AS log_rows,
       {batch_time_sql('p.path')} AS batch_time
FROM paths p LEFT JOIN listed l ON l.path = p.path LEFT JOIN logged g ON g.path = p.path
"""
