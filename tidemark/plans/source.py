"""Jobs over the operational match table: time parsing, extraction filters and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import parse_event_time as parse_time, text_time_after_prefilter
from tidemark.operators import inspect, sampling
from tidemark.operators.changes import INSERT, filter_after_mark as after_mark, tag_changes as tag
from tidemark.plans.sqltext import SOURCE_COLUMNS, event_time_sql
from tidemark.session import read_table
from tidemark.tables import MATCH_KEYS, TIME_COL

DEFAULT_MARK = "2024-06-20 12:00:00"
DEFAULT_SEED = 42
DEFAULT_N = 100


def _source(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "lobby_stats_source")


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source's text times as whole-second timestamps; text that is not a time is null."""
    src = _source(spark, tables_dir)
    return src.select("idLobbyGame", "idPlayer", TIME_COL, parse_time(F.col(TIME_COL)).alias("eventTime"))


PARSE_EVENT_TIME_SQL = f"""
SELECT idLobbyGame, idPlayer, dtCreatedAt, {event_time_sql()} AS eventTime FROM lobby_stats_source
"""


def filter_after_mark(spark: SparkSession, tables_dir: str, mark: str = DEFAULT_MARK) -> DataFrame:
    """Source rows whose time, cut to whole seconds, is strictly after the mark."""
    src = _source(spark, tables_dir).where(text_time_after_prefilter(F.col(TIME_COL), mark))
    return after_mark(src, parse_time(F.col(TIME_COL)), mark)


FILTER_AFTER_MARK_SQL = f"""
SELECT * FROM lobby_stats_source WHERE {event_time_sql()} > TIMESTAMP '2024-06-20 12:00:00'
"""


def tag_changes(spark: SparkSession, tables_dir: str, op: str = INSERT) -> DataFrame:
    """Every source row with a constant change code as the last column."""
    return tag(_source(spark, tables_dir), op)


TAG_CHANGES_SQL = """
SELECT *, 'I' AS Op FROM lobby_stats_source
"""


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player once, from rows whose match and player ids are both present."""
    return sampling.distinct_keys(_source(spark, tables_dir), MATCH_KEYS, "idPlayer")


DISTINCT_KEYS_SQL = """
SELECT DISTINCT idPlayer FROM lobby_stats_source WHERE idLobbyGame IS NOT NULL AND idPlayer IS NOT NULL
"""


def with_max_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player row with the greatest match id of the source attached."""
    players = read_table(spark, tables_dir, "players")
    return sampling.with_max_id(players, _source(spark, tables_dir), "idLobbyGame", "maxLobbyGame")


WITH_MAX_ID_SQL = """
SELECT *, (SELECT max(idLobbyGame) FROM lobby_stats_source) AS maxLobbyGame FROM players
"""


def expand_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All match rows of the players with a linked streaming account; players without rows once."""
    players = read_table(spark, tables_dir, "players").where(F.col("flTwitch") == 1)
    return sampling.expand_keys(players, _source(spark, tables_dir), "idPlayer")


EXPAND_KEYS_SQL = f"""
WITH chosen AS (SELECT DISTINCT idPlayer FROM players WHERE flTwitch = 1 AND idPlayer IS NOT NULL)
SELECT {', '.join('c.idPlayer' if c == 'idPlayer' else 's.' + c for c in SOURCE_COLUMNS)}
FROM chosen c LEFT JOIN lobby_stats_source s ON s.idPlayer = c.idPlayer
"""


def sample_keys(spark: SparkSession, tables_dir: str, n: int = DEFAULT_N, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, eligible) distinct eligible players, uniformly, repeatably for a seed."""
    keys = sampling.distinct_keys(_source(spark, tables_dir), MATCH_KEYS, "idPlayer")
    return sampling.sample_keys(keys, "idPlayer", n, seed)


def sample_row_per_key(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One source row per player, uniformly among that player's rows, repeatably for a seed."""
    return sampling.sample_row_per_key(_source(spark, tables_dir), "idPlayer", seed)


def approx_hot_players(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Players holding at least one percent of the source's match rows, with their share."""
    return inspect.heavy_keys(_source(spark, tables_dir), "idPlayer", min_share)


SCAN_SQL_QUERY_PARAM = "2024-06-20 00:00:00"


def scan_sql_query(spark: SparkSession, tables_dir: str, cdc_date: str = SCAN_SQL_QUERY_PARAM) -> DataFrame:
    """Run the stored recent-rows query over the source with the time bound as a parameter."""
    from tidemark.sources.sql import run_stored_query

    return run_stored_query(spark, "recent_rows", {"cdc_date": cdc_date}, source=_source(spark, tables_dir))


SCAN_SQL_QUERY_SQL = f"""
SELECT * FROM lobby_stats_source WHERE {event_time_sql()} > TIMESTAMP '2024-06-20 00:00:00'
"""
