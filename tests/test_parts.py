"""Tables cut into parts: merges write only the parts that change, and stops lose and repeat nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators.changes import project_restamp
from tidemark.plans import lake as jobs
from tidemark.session import fresh_run_root
from tidemark.sources import lake
from tidemark.sources.batches import scan_change_log
from tidemark.sources.csv import write_csv

ROW = "idLobbyGame bigint, idPlayer bigint, qtKill int, dtCreatedAt timestamp_ntz"
CHANGE = f"{ROW}, Op string, sourceFile string"
T = dt.datetime(2024, 6, 1)
FILE = "raw/cdc/src/2024-06-{:02d} 00_00_00.csv".format


def table(spark, rows, name, **layout):
    root = f"{fresh_run_root(spark, 't-parts')}/{name}"
    assert lake.create_table_if_absent(spark.createDataFrame(rows, ROW), "tparts", name, root, **layout)
    return "tparts", name, root


def files(spark, name):
    return {r[0] for r in spark.table(f"tparts.{name}").select(F.input_file_name()).distinct().collect()}


def rows(spark, name):
    return sorted(map(tuple, spark.table(f"tparts.{name}").collect()), key=repr)


def changes(spark, *found):
    return spark.createDataFrame([(g, p, k, T + dt.timedelta(days=day), op, FILE(day)) for g, p, k, op, day in found], CHANGE)


def test_a_merge_writes_only_the_parts_that_change(spark):
    start = [(g, 1, g, T) for g in range(-10, 90)] + [(None, 1, 5, T), (55, None, 5, T)]
    where = table(spark, start, "few", part_by="idLobbyGame", parts=10)
    before, reader = files(spark, "few"), spark.table("tparts.few")
    assert len(before) == 11 and rows(spark, "few") == sorted(start, key=repr)
    log = changes(spark, (-1, 1, 7, "U", 2), (50, 1, 0, "D", 2), (200, 1, 1, "I", 2), (20, 9, 1, "U", 2), (30, 1, 1, "I", 2), (40, 1, 40, "U", 2))
    log = log.withColumn("dtCreatedAt", F.when(F.col("idLobbyGame") == 40, F.lit(T)).otherwise(F.col("dtCreatedAt")))
    jobs.apply_change_log(spark, *where, log)
    day = T + dt.timedelta(days=2)
    want = [r for r in start if r[:2] not in ((-1, 1), (50, 1))] + [(-1, 1, 7, day), (200, 1, 1, day)]
    assert rows(spark, "few") == sorted(want, key=repr)
    # Match 20 has no such player, 30 has its row already and 40 keeps its values: their parts aren't written.
    after = files(spark, "few")
    assert len(before - after) == 2 and len(after - before) == 3
    assert reader.count() == len(start)  # a reader from before still has the old table
    version = lake.current_location(spark, *where[:2])
    assert jobs.apply_change_log(spark, *where, log).changes_applied == 0
    assert lake.current_location(spark, *where[:2]) == version and files(spark, "few") == after


def test_a_table_created_in_place_is_not_shuffled(spark):
    held = spark.range(0, 300, 1, 3).selectExpr("id % 2 AS idLobbyGame", "id AS idPlayer")
    root = f"{fresh_run_root(spark, 't-parts')}/placed"
    assert lake.create_table_if_absent(held, "tparts", "placed", root, part_by="idLobbyGame", parts=2, in_place=True)
    by_file = spark.table("tparts.placed").groupBy(F.input_file_name()).agg(F.min("idPlayer"), F.max("idPlayer"), F.count("*"))
    assert sorted(r[1:] for r in by_file.collect()) == [(k, k + 98, 50) for k in (0, 1, 100, 101, 200, 201)]


@pytest.mark.parametrize("layout", [{"part_by": "idLobbyGame", "parts": 3}, {"bucket_by": ["idLobbyGame", "idPlayer"], "buckets": 2}, {}])
def test_a_stop_before_the_switch_repeats_nothing_in_a_new_session(spark, monkeypatch, layout):
    name = f"stop{len(layout)}{layout.get('buckets', '')}"
    where = table(spark, [(9, 9, 0, T)], name, **layout)
    log = changes(spark, (1, 1, 1, "I", 2), (1, 1, 2, "U", 3), (1, 1, 3, "D", 4), (1, 1, 4, "I", 5))

    def stopped(*_):
        raise InterruptedError

    for step in ("record_batches", "mark_complete", "switch_to"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(lake, step, stopped)
            jobs.replay_change_batches(spark, *where, log)
        assert rows(spark, name) == [(9, 9, 0, T)]
    # A new session's catalog has forgotten the table; only the last version is whole, with its record.
    spark.sql(f"DROP {'VIEW' if 'part_by' in layout else 'TABLE'} tparts.{name}")
    late = changes(spark, (1, 1, 8, "U", 1))
    jobs.replay_change_batches(spark, *where, log)
    assert [r[2] for r in rows(spark, name)] == [4, 0]
    jobs.replay_change_batches(spark, *where, log.union(late))
    assert [r[2] for r in rows(spark, name)] == [8, 0]
    assert jobs.replay_change_batches(spark, *where, log.union(late)).changes_applied == 0


def test_replay_after_an_apply_merges_nothing_twice(spark):
    where = table(spark, [(1, 1, 0, T)], "twice", part_by="idLobbyGame")
    log = changes(spark, (1, 1, 5, "U", 2), (1, 1, 4, "U", 3)).withColumn(
        "dtCreatedAt", F.when(F.col("qtKill") == 5, F.lit(T + dt.timedelta(days=9))).otherwise(F.col("dtCreatedAt")))
    jobs.apply_change_log(spark, *where, log)
    jobs.replay_change_batches(spark, *where, log)
    assert [r[2] for r in rows(spark, "twice")] == [5]


def test_files_added_to_a_merged_batch_are_merged(spark):
    where = table(spark, [(1, 1, 0, T)], "added", part_by="idLobbyGame")
    root = fresh_run_root(spark, "t-added")
    for game in (2, 3):
        # A later landing adds a part file to a batch that exists already.
        write_csv(changes(spark, (game, 1, game, "I", 2)).drop("sourceFile").coalesce(1), f"{root}/_new{game}")
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{FILE(2)}")
        store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        store.mkdirs(folder)
        for file in store.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/_new{game}/part-*")):
            store.rename(file.getPath(), folder)
        log = scan_change_log(spark, root, "src", spark.createDataFrame([], ROW).schema)
        jobs.replay_change_batches(spark, *where, log)
        assert [r[0] for r in rows(spark, "added")] == list(range(1, game + 1))


def test_times_as_text_are_the_same_in_every_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # This time doesn't exist in New York.
        got = project_restamp(spark.range(1).selectExpr("'x' AS dtCreatedAt"), ["dtCreatedAt"], "2024-03-10 02:30:00", as_text=True).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in got] == ["2024-03-10 02:30:00"]
