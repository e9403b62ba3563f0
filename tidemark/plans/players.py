"""Reports about players: profiles, frequent teammates, and retention by week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.changes import all_present
from tidemark.session import fresh_run_root, read_table, run_namespace
from tidemark.sources import lake
from tidemark.tables import MATCH_KEYS, TIME_COL


def player_profiles(players: DataFrame, matches: DataFrame, medals: DataFrame) -> DataFrame:
    """One row per player of ``players`` or ``matches``: matches, wins, shooting, favourite map, last match, active medals.

    A player's rows of one match count once, with each column's greatest value. Rows are
    brought together per player and match, then per player and map, then per player, so
    that a player in nearly every match is spread over tasks until few rows are left.
    Players without matches have counts of 0 and no ratios, map or time.
    """
    matches = matches.where("idPlayer IS NOT NULL")
    name = F.lower(F.trim("descMapName"))
    per_match = matches.where("idLobbyGame IS NOT NULL").groupBy(*MATCH_KEYS).agg(
        F.max("flWinner").alias("won"), F.max("qtKill").alias("kills"), F.max("qtDeath").alias("deaths"), F.max("qtHs").alias("hits"),
        F.max(name).alias("map"), F.max(TIME_COL).alias("time"))
    sums = [F.sum(F.coalesce(F.col(c), F.lit(0)).cast("long")).alias(c) for c in ("kills", "deaths", "hits")]
    per_map = per_match.groupBy("idPlayer", "map").agg(
        F.count("*").alias("matches"), F.count_if(F.col("won") == 1).alias("wins"), *sums, F.max("time").alias("time"))
    most_played = F.min(F.when(F.col("map").isNotNull(), F.struct((-F.col("matches")).alias("n"), "map")))
    per_player = per_map.groupBy("idPlayer").agg(
        *[F.sum(c).alias(c) for c in ("matches", "wins", "kills", "deaths", "hits")], most_played.alias("played"), F.max("time").alias("last_match"))
    active = medals.where("flActive = 1 AND idPlayer IS NOT NULL AND idMedal IS NOT NULL")
    held = active.groupBy("idPlayer").agg(F.count_distinct("idMedal").alias("medals"))
    everyone = players.select("idPlayer").where("idPlayer IS NOT NULL").union(matches.select("idPlayer")).distinct()
    found = everyone.join(per_player, "idPlayer", "left").join(held, "idPlayer", "left").fillna(
        0, ["matches", "wins", "kills", "deaths", "hits", "medals"])
    return found.select(
        "idPlayer", "matches", "wins", "kills", "deaths",
        F.try_divide("kills", "deaths").alias("kill_death_ratio"), F.try_divide("hits", "kills").alias("headshot_share"),
        F.col("played.map").alias("favourite_map"), "last_match", "medals")


def build_player_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the player profiles as a lake table and return it."""
    root = fresh_run_root(spark, "profiles")
    profiles = player_profiles(*(read_table(spark, tables_dir, t) for t in ("players", "lobby_stats_bronze", "player_medals")))
    return lake.save_table(profiles, run_namespace(root), "player_profiles", root, part_by="idPlayer")


BUILD_PLAYER_PROFILES_SQL = """
WITH m AS (
  SELECT idPlayer, idLobbyGame, max(flWinner) AS w, coalesce(max(qtKill), 0) AS k, coalesce(max(qtDeath), 0) AS d,
         coalesce(max(qtHs), 0) AS h, max(lower(trim(descMapName))) AS map, max(dtCreatedAt) AS t
  FROM lobby_stats_bronze WHERE idLobbyGame IS NOT NULL AND idPlayer IS NOT NULL GROUP BY ALL
), p AS (
  SELECT idPlayer, count(*) AS matches, count(*) FILTER (WHERE w = 1) AS wins, sum(k) AS kills, sum(d) AS deaths, sum(h) AS hits,
         max(t) AS last_match FROM m GROUP BY idPlayer
), f AS (
  SELECT idPlayer, map FROM m WHERE map IS NOT NULL GROUP BY idPlayer, map
  QUALIFY row_number() OVER (PARTITION BY idPlayer ORDER BY count(*) DESC, map) = 1
)
SELECT idPlayer, coalesce(matches, 0) AS matches, coalesce(wins, 0) AS wins, CAST(coalesce(kills, 0) AS BIGINT) AS kills,
       CAST(coalesce(deaths, 0) AS BIGINT) AS deaths, kills / nullif(deaths, 0) AS kill_death_ratio,
       hits / nullif(kills, 0) AS headshot_share, map AS favourite_map, last_match,
       (SELECT count(DISTINCT idMedal) FROM player_medals h WHERE h.idPlayer = e.idPlayer AND flActive = 1) AS medals
FROM (SELECT idPlayer FROM players UNION SELECT idPlayer FROM lobby_stats_bronze) e
LEFT JOIN p USING (idPlayer) LEFT JOIN f USING (idPlayer) WHERE idPlayer IS NOT NULL
"""


def frequent_teammates(matches: DataFrame, min_matches: int = 10) -> DataFrame:
    """Pairs of players on the same side in at least ``min_matches`` matches: player_a < player_b, matches, wins.

    Players with fewer matches are dropped before pairs are formed. Pairs form within a
    match, so a player found in nearly every match is as spread as the matches are.
    """
    sides = matches.where("idLobbyGame IS NOT NULL AND idPlayer IS NOT NULL AND flWinner IS NOT NULL").select(*MATCH_KEYS, "flWinner").distinct()
    often = sides.select(*MATCH_KEYS).distinct().groupBy("idPlayer").agg(F.count("*").alias("n")).where(F.col("n") >= min_matches)
    sides = sides.join(often.select("idPlayer"), "idPlayer", "left_semi").repartition("idLobbyGame")
    one, other = (sides.withColumnRenamed("idPlayer", name) for name in ("player_a", "player_b"))
    together = one.join(other, ["idLobbyGame", "flWinner"]).where("player_a < player_b")
    per_match = together.groupBy("idLobbyGame", "player_a", "player_b").agg(F.max(F.col("flWinner") == 1).alias("won"))
    pairs = per_match.groupBy("player_a", "player_b").agg(F.count("*").alias("matches"), F.count_if("won").alias("wins"))
    return pairs.where(F.col("matches") >= min_matches)


def find_frequent_teammates(spark: SparkSession, tables_dir: str, min_matches: int = 10) -> DataFrame:
    """Pairs of players who often play on the same side, and how often they win together."""
    return frequent_teammates(read_table(spark, tables_dir, "lobby_stats_bronze"), min_matches)


FIND_FREQUENT_TEAMMATES_SQL = """
SELECT a.idPlayer AS player_a, b.idPlayer AS player_b, count(DISTINCT a.idLobbyGame) AS matches,
       count(DISTINCT a.idLobbyGame) FILTER (WHERE a.flWinner = 1) AS wins
FROM lobby_stats_bronze a JOIN lobby_stats_bronze b
  ON a.idLobbyGame = b.idLobbyGame AND a.flWinner = b.flWinner AND a.idPlayer < b.idPlayer
GROUP BY ALL HAVING count(DISTINCT a.idLobbyGame) >= 10
"""


def retention_by_week(matches: DataFrame) -> DataFrame:
    """How many players of each cohort play in each week: cohort_week, weeks_later, players, share.

    A cohort is the players whose first match lies in one week, from Monday to Sunday.
    """
    day = F.to_date(TIME_COL)
    active = matches.where(all_present(["idPlayer", TIME_COL])).select("idPlayer", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("idPlayer"))
    weeks = active.withColumn("cohort_week", first).groupBy("cohort_week", "week").agg(F.count("*").alias("players"))
    size = F.first("players").over(Window.partitionBy("cohort_week").orderBy("week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    return weeks.select("cohort_week", later.alias("weeks_later"), "players", (F.col("players") / size).alias("share"))


def weekly_player_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players grouped by the week of their first match, and how many of them play again in each later week."""
    return retention_by_week(read_table(spark, tables_dir, "lobby_stats_bronze"))


WEEKLY_PLAYER_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT idPlayer, CAST(date_trunc('week', dtCreatedAt) AS DATE) AS week FROM lobby_stats_bronze
  WHERE idPlayer IS NOT NULL AND dtCreatedAt IS NOT NULL
), c AS (SELECT idPlayer, min(week) AS cohort_week FROM a GROUP BY idPlayer),
size AS (SELECT cohort_week, count(*) AS n FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INT) AS weeks_later, count(*) AS players, count(*) / n AS share
FROM a JOIN c USING (idPlayer) JOIN size USING (cohort_week) GROUP BY cohort_week, week, n
"""
