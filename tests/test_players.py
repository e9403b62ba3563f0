"""Player reports, with results written by hand."""

import datetime as dt

from tidemark.plans.players import frequent_teammates, player_profiles, retention_by_week

MATCH_ROW = """idLobbyGame bigint, idPlayer bigint, flWinner int, qtKill int, qtDeath int, qtHs int, descMapName string,
               dtCreatedAt timestamp_ntz"""
T = dt.datetime(2024, 3, 4)  # a Monday


def matches(spark, rows):
    return spark.createDataFrame([(*row, *[None] * (8 - len(row))) for row in rows], MATCH_ROW)


def test_profiles_count_a_match_once(spark):
    rows = [(1, 7, 0, 4, None, 1, " Nuke ", T), (1, 7, 1, 3, 2, None, "nuke", None), (2, 7, 1, None, 0, 1, "mirage", None), (3, 7, 0, 2, 1, 0, None, T),
            (None, 7, 1, 99, 99, 99, "x", T), (1, None, 1, 9, 9, 9, "x", T), (None, 8, 1, 1, 1, 1, "x", T), (5, 9, None, 0, 0, 0, "", None)]
    players = spark.createDataFrame([(7,), (7,), (6,), (None,)], "idPlayer bigint")
    medals = spark.createDataFrame([(7, 1, 1), (7, 1, 1), (7, 2, 1), (7, 3, 0), (7, None, 1), (6, 4, 1), (None, 4, 1), (5, 4, 1)],
                                   "idPlayer bigint, idMedal bigint, flActive int")
    got = {r.idPlayer: tuple(r)[1:] for df in (matches(spark, rows), matches(spark, rows + rows)) for r in player_profiles(players, df, medals).collect()}
    assert got == {7: (3, 2, 6, 3, 2.0, 2 / 6, "mirage", T, 2), 6: (0, 0, 0, 0, None, None, None, None, 1),
                   8: (0, 0, 0, 0, None, None, None, None, 0), 9: (1, 0, 0, 0, None, None, "", None, 0)}


def test_teammates_with_a_player_in_every_match(spark):
    rows = []
    for game in range(300):
        # Player 1007 plays every match, 1 and 2 always together, the others once or twice.
        rows += [(game, 1007, 1), (game, 1000 + game // 2, 1), (game, 1, game % 2), (game, 2, game % 2), (game, 5000 + game, 0)]
    rows += [(0, 1007, 0), (1, 1, 1), (None, 1, 1), (None, 1007, 1), (4, None, 1), (4, 3, None)]
    got = {tuple(r) for r in frequent_teammates(matches(spark, rows + rows)).collect()}
    # Match 0 has 1007 on both sides, so there 1 and 2 were on their side, and lost.
    assert got == {(1, 2, 300, 150), (1, 1007, 151, 150), (2, 1007, 151, 150)}
    assert frequent_teammates(matches(spark, rows), 301).isEmpty()


def test_retention_by_week(spark):
    day = dt.timedelta(days=1)
    rows = [(1, 1, T), (2, 1, T + 6.99 * day), (3, 1, T + 7 * day), (4, 2, T + 3 * day), (5, 2, T + 21 * day), (6, 3, T + 8 * day), (None, 4, T),
            (7, None, T), (8, 5, None), (9, 6, T - 0.001 * day)]
    df = matches(spark, [(game, player, *[None] * 5, time) for game, player, time in rows * 2])
    monday = T.date()
    assert sorted(map(tuple, retention_by_week(df).collect())) == [
        (monday - 7 * day, 0, 1, 1.0), (monday, 0, 3, 1.0), (monday, 1, 1, 1 / 3), (monday, 3, 1, 1 / 3),
        (monday + 7 * day, 0, 1, 1.0)]
