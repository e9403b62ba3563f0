"""Matches and what they tell of players: the table of matches, and ratings from who won with and against whom."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from math import log

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.changes import all_present
from tidemark.session import fresh_run_root, materialize, read_table, run_namespace
from tidemark.sources import lake
from tidemark.tables import MATCH_KEYS, TIME_COL

MATCH, PLAYER = MATCH_KEYS
WON, LOST, UNPLACED = 1, -1, 0


def players_of_matches(rows: DataFrame) -> DataFrame:
    """One row per match and player: ``side`` (WON, LOST, or UNPLACED if their rows disagree or don't tell), kills, time, rounds."""
    won, lost = (F.max(F.coalesce(F.col("flWinner") == x, F.lit(False))) for x in (1, 0))
    return rows.where(all_present(MATCH_KEYS)).groupBy(*MATCH_KEYS).agg(
        F.when(won & ~lost, WON).when(lost & ~won, LOST).otherwise(UNPLACED).alias("side"),
        F.coalesce(F.max("qtKill"), F.lit(0)).cast("long").alias("kills"),
        F.min(TIME_COL).alias("time"), F.max("qtRoundsPlayed").alias("rounds"))


def match_table(rows: DataFrame) -> DataFrame:
    """One row per match: time, map, rounds, the players of each side and their kills.

    The map is the one that most players of the match have on a row, the first by
    code point among equals. Rows are reduced to one per match and player (and map)
    before a match is brought together, so repeated rows change nothing.
    """
    names = (rows.where(all_present(MATCH_KEYS)).select(*MATCH_KEYS, F.lower(F.trim("descMapName")).alias("map"))
             .where("map IS NOT NULL").distinct().groupBy(MATCH, "map").agg(F.count("*").alias("n"))
             .groupBy(MATCH).agg(F.min(F.struct(-F.col("n"), "map"))["map"].alias("map_name")))

    def players(side: int) -> F.Column:
        return F.sort_array(F.collect_list(F.when(F.col("side") == side, F.col(PLAYER))))

    def kills(side: int) -> F.Column:
        return F.sum(F.when(F.col("side") == side, F.col("kills")).otherwise(0))

    matches = players_of_matches(rows).groupBy(MATCH).agg(
        F.min("time").alias("played_at"), F.max("rounds").alias("rounds"),
        players(WON).alias("winners"), players(LOST).alias("losers"), players(UNPLACED).alias("unplaced"),
        kills(WON).alias("winner_kills"), kills(LOST).alias("loser_kills"))
    return matches.join(names, MATCH, "left").select(
        MATCH, "played_at", "map_name", "rounds", "winners", "losers", "unplaced", "winner_kills", "loser_kills")


def build_match_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the matches as a lake table and return it."""
    root = fresh_run_root(spark, "matches")
    matches = match_table(read_table(spark, tables_dir, "lobby_stats_bronze"))
    return lake.save_table(matches, run_namespace(root), "matches", root, part_by=MATCH)


BUILD_MATCH_TABLE_SQL = """
WITH r AS (
  SELECT *, lower(trim(descMapName)) AS map FROM lobby_stats_bronze WHERE idLobbyGame IS NOT NULL AND idPlayer IS NOT NULL
), p AS (
  SELECT idLobbyGame, idPlayer, coalesce(max(qtKill), 0) AS kills, min(dtCreatedAt) AS t, max(qtRoundsPlayed) AS rounds,
         count(*) FILTER (WHERE flWinner = 1) > 0 AS won, count(*) FILTER (WHERE flWinner = 0) > 0 AS lost
  FROM r GROUP BY ALL
), m AS (
  SELECT idLobbyGame, map FROM r WHERE map IS NOT NULL GROUP BY idLobbyGame, map
  QUALIFY row_number() OVER (PARTITION BY idLobbyGame ORDER BY count(DISTINCT idPlayer) DESC, map) = 1
)
SELECT idLobbyGame, min(t) AS played_at, any_value(map) AS map_name, max(rounds) AS rounds,
       coalesce(list(idPlayer ORDER BY idPlayer) FILTER (WHERE won AND NOT lost), []) AS winners,
       coalesce(list(idPlayer ORDER BY idPlayer) FILTER (WHERE lost AND NOT won), []) AS losers,
       coalesce(list(idPlayer ORDER BY idPlayer) FILTER (WHERE won = lost), []) AS unplaced,
       CAST(coalesce(sum(kills) FILTER (WHERE won AND NOT lost), 0) AS BIGINT) AS winner_kills,
       CAST(coalesce(sum(kills) FILTER (WHERE lost AND NOT won), 0) AS BIGINT) AS loser_kills
FROM p LEFT JOIN m USING (idLobbyGame) GROUP BY idLobbyGame
"""


@contextmanager
def dealt_by(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """The rows shuffled and sorted by the column once and kept by the executors: joins on it inside the block move only the other side."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = rows.repartition(partitions, column).sortWithinPartitions(column).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


def fit_strengths(sides: DataFrame, tolerance: float = 2.5e-3, rounds: int = 200) -> DataFrame:
    """(idPlayer, strength) from (idLobbyGame, idPlayer, side), with both sides in every match.

    The chance to win a match is logistic in the difference of the sides' summed
    strengths. The strengths minimise minus the log chances of all results plus half of
    their squares: a convex sum with one minimum. It is found by conjugate gradients,
    scaled by each player's number of matches. A round sums over the players of each
    match, then over the matches of each player; nothing but totals reaches the driver.
    The sides are kept in both orders, so a round shuffles only these sums.

    The second derivative is at least 1 in every direction, so no strength is further
    from its exact value than the length of the gradient, which ends at ``tolerance``.
    """
    with dealt_by(sides, PLAYER) as by_player, dealt_by(sides, MATCH) as by_match:
        return descend(by_player, by_match, tolerance, rounds)


def descend(by_player: DataFrame, by_match: DataFrame, tolerance: float, rounds: int) -> DataFrame:
    """The strengths that ``fit_strengths`` describes, from the same sides in two orders."""
    # Before the first round all chances are a half.
    state = materialize(by_player.groupBy(PLAYER).agg((-F.sum("side") / 2.0).alias("slope"), (1 + F.count("*") / 4.0).alias("scale"))
                        .withColumns({"strength": F.lit(0.0), "before": F.lit(0.0), "step": F.lit(0.0)}), "strengths")
    slope, scaled, before, step = F.col("slope"), F.col("slope") / F.col("scale"), F.col("before"), F.col("step")
    for _ in range(rounds):
        total = state.agg(*[F.sum(value).alias(name) for name, value in {
            "length": slope * slope, "new": slope * scaled, "mixed": before * scaled, "old": before * before / F.col("scale"),
            "along": slope * step, "size": scaled * scaled, "across": scaled * step, "last": step * step}.items()]).first()
        if total.length is None or total.length <= tolerance ** 2:
            return state.select(PLAYER, "strength")
        turn = max(0.0, (total.new - total.mixed) / total.old) if total.old else 0.0
        if turn * total.along >= total.new:  # wouldn't go down
            turn = 0.0
        onward = state.withColumn("step", turn * step - scaled)
        leads = materialize(by_player.join(onward, PLAYER).groupBy(MATCH).agg(
            F.sum(F.col("side") * F.col("strength")).alias("lead"), F.sum(F.col("side") * step).alias("gain")), "leads")
        # A quarter bounds the logistic curve's second derivative, so a step never goes too far.
        bend = total.size - 2 * turn * total.across + turn ** 2 * total.last + leads.agg(F.sum(F.col("gain") * F.col("gain"))).first()[0] / 4
        far = (total.new - turn * total.along) / bend
        surprise = 1 / (1 + F.exp(F.col("lead") + far * F.col("gain")))
        pull = (by_match.join(leads.select(MATCH, surprise.alias("surprise")), MATCH)
                .groupBy(PLAYER).agg(F.sum(F.col("side") * F.col("surprise")).alias("pull")))
        moved = F.col("strength") + far * step
        state = materialize(onward.join(pull, PLAYER).select(
            PLAYER, "scale", moved.alias("strength"), (moved - F.col("pull")).alias("slope"), slope.alias("before"), "step"), "strengths")
    raise RuntimeError(f"no strengths within {tolerance} after {rounds} rounds")


def player_ratings(rows: DataFrame) -> DataFrame:
    """Matches, wins and rating of every player who won or lost a match that has a winner and a loser.

    An average player has 1500; 400 points more are ten times the odds to win. Each rating
    is within 0.5 of its exact value.
    """
    placed = players_of_matches(rows).where(F.col("side") != UNPLACED).select(*MATCH_KEYS, "side")
    decided = placed.groupBy(MATCH).agg(F.min("side").alias("least"), F.max("side").alias("most")).where("least < most")
    sides = materialize(placed.join(decided.select(MATCH), MATCH), "sides")
    played = sides.groupBy(PLAYER).agg(F.count("*").alias("matches"), F.count_if(F.col("side") == WON).alias("wins"))
    return played.join(fit_strengths(sides), PLAYER).select(
        PLAYER, "matches", "wins", (1500 + F.col("strength") * (400 / log(10))).alias("rating"))


def rate_player_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings of all players, to balance matches and find players on a wrong level."""
    return player_ratings(read_table(spark, tables_dir, "lobby_stats_bronze"))
