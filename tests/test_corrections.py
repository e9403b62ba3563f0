"""Corrections and history of a lake table, with results written by hand."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.plans import corrections, lake as jobs
from tidemark.plans.history import row_history
from tidemark.session import fresh_run_root
from tidemark.sources import lake
from tidemark.tables import bronze_schema, load_schema

KEPT = ["idLobbyGame", "idPlayer", "qtKill", "dtCreatedAt"]
MAY, APRIL = "2024-05-03 10:00:00", "2024-04-03 10:00:00"


def table(spark, rows, schema):
    """Rows with only a match, a player, kills and a time; all other columns are null."""
    given = spark.createDataFrame(rows, "idLobbyGame bigint, idPlayer bigint, qtKill int, dtCreatedAt string")
    return given.select(*[(F.col(f.name) if f.name in KEPT else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])


def bronze(spark, rows, name):
    root = f"{fresh_run_root(spark, 't-fix')}/{name}"
    lake.create_table_if_absent(table(spark, rows, bronze_schema()), "tfix", name, root, part_by="idLobbyGame", parts=4)
    return "tfix", name, root


def source(spark, rows):
    return table(spark, rows, load_schema("lobby_stats_source"))


def values(df, *more):
    return sorted(((r.idLobbyGame, r.idPlayer, r.qtKill, r.dtCreatedAt and str(r.dtCreatedAt), *(r[m] for m in more)) for r in df.collect()), key=repr)


def files(spark, name):
    return {r[0] for r in spark.table(f"tfix.{name}").select(F.input_file_name()).distinct().collect()}


def test_comparison_finds_and_merges_what_is_missing_once(spark):
    where = bronze(spark, [(1, 1, 5, MAY), (1, 1, 5, MAY), (2, 1, 5, MAY), (2, 1, 6, MAY), (3, 1, 5, MAY), (4, 1, None, MAY), (9, None, 1, MAY),
                           (80, 1, 1, MAY)], "sync")
    rows = source(spark, [
        (1, 1, 5, MAY), (2, 1, 5, MAY), (2, 1, 6, MAY),  # two rows in the source: the greater one counts
        (4, 1, None, MAY), (5, 1, 1, "junk"), (5, 1, None, "2024-05-03"), (None, 1, 1, MAY), (7, None, 1, MAY), (80, 1, 1, MAY)])
    kept = {f for f in files(spark, "sync")}
    found = corrections.sync_by_comparison(spark, *where, rows)
    assert values(found.changes, "Op") == [(2, 1, 6, MAY, "U"), (3, 1, None, None, "D"), (5, 1, None, "2024-05-03 00:00:00", "I")]
    assert found.merged.set_aside == 2
    assert values(spark.table("tfix.sync")) == sorted([(1, 1, 5, MAY)] * 2 + [(2, 1, 6, MAY)] * 2 + [
        (4, 1, None, MAY), (5, 1, None, "2024-05-03 00:00:00"), (9, None, 1, MAY), (80, 1, 1, MAY)], key=repr)
    assert len(kept & files(spark, "sync")) == 1  # the part with match 80
    assert corrections.sync_by_comparison(spark, *where, rows).changes.isEmpty()


def test_reloading_a_period_replaces_whole_matches_only(spark):
    where = bronze(spark, [(1, 1, 1, APRIL), (1, 2, 1, MAY), (2, 1, 1, MAY), (3, 1, 1, APRIL), (None, 1, 1, APRIL), (None, None, 2, APRIL),
                           (60, 1, 1, APRIL), (90, 1, 1, MAY)], "period")
    rows = source(spark, [(1, 1, 7, MAY), (1, 1, 7, MAY), (1, None, 8, "junk"), (2, 1, 9, MAY), (60, 1, 1, APRIL), (95, 5, 5, APRIL), (None, 3, 3, APRIL)])
    before = files(spark, "period")
    corrections.reload_matches(spark, *where, rows)
    want = [(1, 1, 7, MAY), (1, 1, 7, MAY), (1, None, 8, None), (2, 1, 1, MAY), (None, 1, 1, APRIL), (None, None, 2, APRIL), (60, 1, 1, APRIL),
            (90, 1, 1, MAY), (95, 5, 5, APRIL)]
    assert values(spark.table("tfix.period")) == sorted(want, key=repr)
    after = files(spark, "period")
    assert len(before & after) == 3  # the parts with match 60, with 90 and without a match
    corrections.reload_matches(spark, *where, rows)
    assert files(spark, "period") == after


def test_history_of_every_kind_of_row(spark):
    copy = table(spark, [(1, 1, 1, MAY), (1, 1, 1, MAY), (2, 1, 1, MAY), (None, 1, 1, MAY), (3, 1, 1, MAY)], bronze_schema())
    log = [(day, *row) for day, row in [
        (2, (1, 1, 2, "U")), (2, (9, 1, 0, "U")), (2, (9, 1, 5, "D")),  # absent: nothing
        (3, (1, 1, 3, "D")), (4, (1, 1, 4, "I")), (5, (1, 1, 5, "I")), (6, (1, 1, 6, "U")), (3, (2, 1, 2, "I")), (4, (2, 1, 3, "u")),
        (4, (None, 1, 3, "D")), (2, (4, 1, 2, "I")), (2, (4, 1, 3, "I")), (3, (4, 1, 4, "D")), (3, (4, 1, 5, None))]]
    changes = None
    for day, game, player, kills, op in log:
        row = table(spark, [(game, player, kills, MAY)], bronze_schema()).withColumns(
            {"Op": F.lit(op).cast("string"), "sourceFile": F.lit(f"raw/cdc/s/2024-06-0{day} 00_00_00.csv")})
        changes = row if changes is None else changes.union(row)
    stray = changes.limit(1).withColumn("sourceFile", F.lit("raw/cdc/s/batch copy (2).csv"))
    history = row_history(copy, changes.union(stray))
    days = [(r.idLobbyGame, r.qtKill, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.collect()]
    assert sorted(days, key=repr) == sorted([
        (1, 1, None, 2), (1, 1, None, 2), (1, 2, 2, 3), (1, 2, 2, 3), (1, 4, 4, 6), (1, 6, 6, None), (2, 1, None, None), (None, 1, None, None),
        (3, 1, None, None), (4, 3, 2, None)], key=repr)
    # The rows that are current in the end are those of a replay, where no two changes of a batch tie.
    tied = "idLobbyGame <=> 4"
    root = f"{fresh_run_root(spark, 't-history')}/t"
    lake.create_table_if_absent(copy, "tfix", "replayed", root, part_by="idLobbyGame")
    jobs.replay_change_batches(spark, "tfix", "replayed", root, changes.where(f"NOT {tied}"))
    assert values(spark.table("tfix.replayed")) == values(history.where(f"valid_to IS NULL AND NOT {tied}"))
