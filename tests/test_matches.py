"""The table of matches and the ratings, with results written by hand or fitted plainly."""

import datetime as dt
from math import log

import numpy as np

from tidemark.plans.matches import dealt_by, match_table, player_ratings

ROW = """idLobbyGame bigint, idPlayer bigint, flWinner int, qtKill int, qtRoundsPlayed int, descMapName string, dtCreatedAt timestamp_ntz"""
T = dt.datetime(2024, 3, 4)


def test_match_table(spark):
    rows = [(1, 5, 1, 3, 20, " Nuke", T), (1, 5, 1, 7, None, "nuke", None), (1, 2, 1, None, 22, "mirage", T - dt.timedelta(1)),
            (1, 3, 0, 4, None, "mirage", None), (1, 4, 0, 1, None, "NUKE ", None), (1, 4, 1, 9, None, None, None), (1, 6, None, 5, None, None, None),
            (1, None, 1, 99, 99, "x", T), (None, 5, 1, 99, 99, "x", T), (2, 5, 2, None, None, None, None)]
    for given in (rows, rows * 3):
        got = {r[0]: tuple(r)[1:] for r in match_table(spark.createDataFrame(given, ROW)).collect()}
        # Two players each have mirage and nuke: the first by name counts.
        assert got == {1: (T - dt.timedelta(1), "mirage", 22, [2, 5], [3], [4, 6], 7, 4), 2: (None, None, None, [], [], [5], 0, 0)}


def plain_ratings(matches):
    """Newton's method over all players at once; a match is a pair of lists."""
    players = sorted({p for sides in matches for side in sides for p in side})
    a = np.array([[(p in w) - (p in l) for p in players] for w, l in matches], float)
    s = np.zeros(len(players))
    for _ in range(50):
        miss = 1 / (1 + np.exp(a @ s))
        s -= np.linalg.solve(np.eye(len(s)) + a.T @ (a * (miss * (1 - miss))[:, None]), s - a.T @ miss)
    return {p: 1500 + 400 * x / log(10) for p, x in zip(players, s)}


def test_ratings_equal_a_plain_fit(spark):
    rng = np.random.default_rng(3)
    matches = []
    for _ in range(150):  # player 0 is in every match and wins more often than not
        others = rng.choice(np.arange(1, 25), 5, replace=False).tolist()
        sides = [0, *others[:2]], others[2:]
        matches.append(sides if rng.random() < 0.8 else sides[::-1])
    rows = [(game, p, int(side == 0), *[None] * 4) for game, sides in enumerate(matches) for side in (0, 1) for p in sides[side]]
    # Without a winner, a loser or a verdict a match or player doesn't count.
    rows += [(900, 1, 1, *[None] * 4), (901, 2, 0, *[None] * 4), (0, 99, None, *[None] * 4), (1, 98, 1, *[None] * 4), (1, 98, 0, *[None] * 4)]
    want = plain_ratings(matches)
    got = {r.idPlayer: r for r in player_ratings(spark.createDataFrame(rows + rows[:40], ROW)).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[p].rating - want[p]) for p in want) < 0.5
    assert (got[0].matches, got[0].wins) == (150, sum(0 in w for w, _ in matches))


def test_no_decided_match_gives_no_ratings(spark):
    assert player_ratings(spark.createDataFrame([(1, 1, 1, None, None, None, None)], ROW)).isEmpty()


def test_joins_on_the_kept_order_shuffle_only_the_other_side(spark):
    sides = spark.range(1000).selectExpr("id % 7 AS idPlayer", "id AS idLobbyGame")
    strengths = spark.createDataFrame([(player, 1.0) for player in range(7)], "idPlayer bigint, strength double")
    with dealt_by(sides, "idPlayer") as kept:
        joined = kept.join(strengths.hint("merge"), "idPlayer")
        assert len(joined.collect()) == 1000
        final = joined._jdf.queryExecution().executedPlan().toString().partition("\n+- == Initial Plan ==")[0]
        assert final.count("ENSURE_REQUIREMENTS") == 1  # a shuffle for the join
    assert not kept.is_cached
