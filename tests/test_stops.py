"""Jobs stopped at each step and run again, and tables that several jobs write."""

import pytest
from pyspark.sql import Observation

from tidemark.operators.reconcile import version_changes
from tidemark.plans.changelog import quarantine_null_key_changes
from tidemark.session import fresh_run_root, table_path
from tidemark.sources import batches, storage
from tidemark.sources.csv import read_text_fields, scan_csv_typed, write_csv
from tidemark.streaming.land import land_micro_batch

ROW = "id bigint, dtCreatedAt string, Op string"


@pytest.mark.parametrize("step", range(6))
def test_landing_stopped_at_any_step_loses_and_repeats_nothing(spark, monkeypatch, step):
    root = fresh_run_root(spark, "t-stop")
    parts = [spark.createDataFrame([(10 * k + i, "2024-06-20 10:00:00", "I") for i in range(2)], ROW).repartition(2)
             for k in range(2)]
    calls = []

    def stopping(action):
        def run(*args):
            calls.append(args)
            if len(calls) == step + 1:
                raise KeyboardInterrupt
            return action(*args)
        return run

    land_micro_batch(parts[0], root, "src", "q-0")
    with monkeypatch.context() as m:
        m.setattr(storage, "rename", stopping(storage.rename))
        m.setattr(storage, "touch", stopping(storage.touch))
        try:
            land_micro_batch(parts[1], root, "src", "q-1")
        except KeyboardInterrupt:
            pass
    for k in (1, 0):
        land_micro_batch(parts[k], root, "src", f"q-{k}")
    rows = read_text_fields(spark, f"{root}/raw/cdc/src/2024-06-20 10_00_00.csv", ["id", "dtCreatedAt", "Op"])
    assert sorted(int(r["id"]) for r in rows.collect()) == [0, 1, 10, 11]


def test_empty_text_and_null_stay_apart_in_csv(spark):
    path = f"{fresh_run_root(spark, 't-empty')}/csv"
    rows = spark.createDataFrame([(1, ""), (2, None), (3, " "), (4, '"'), (5, "null")], "id bigint, name string")
    write_csv(rows, path)
    assert sorted(map(tuple, scan_csv_typed(spark, path, rows.schema).collect())) == sorted(map(tuple, rows.collect()))


def test_a_large_snapshot_file_is_split_without_newlines_in_values(spark):
    root = fresh_run_root(spark, "t-split")
    rows = spark.range(200_000).selectExpr("id", "repeat('x', 40) AS v").coalesce(1)
    batches.write_snapshot(rows, root, "t")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        whole = batches.read_snapshot(spark, root, "t", rows.schema)
        split = batches.read_snapshot(spark, root, "t", rows.schema, multi_line=False)
        assert whole.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() > 1
        assert split.count() == split.distinct().count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_large_change_batch_is_split_without_newlines_in_values(spark):
    root = fresh_run_root(spark, "t-split-log")
    rows = spark.range(200_000).selectExpr("id", "repeat('x', 40) AS v", "'I' AS Op").coalesce(1)
    write_csv(rows, f"{root}/raw/cdc/src/2024-06-20 10_00_00.csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        split = batches.scan_change_log(spark, root, "src", rows.drop("Op").schema, multi_line=False)
        assert split.rdd.getNumPartitions() > 1
        assert split.select("id").distinct().count() == split.count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def land(spark, root, label, rows):
    write_csv(spark.createDataFrame(rows, "g bigint, p bigint, dtCreatedAt string, v string, Op string"),
              f"{root}/raw/cdc/src/{label}.csv")


def test_version_changes_by_key(spark):
    schema = "g int, p int, v string"
    older = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (2, 1, "b"), (3, 1, None), (None, 1, "x")], schema)
    newer = spark.createDataFrame([(1, 1, "a"), (3, 1, None), (None, 1, "y"), (4, None, "n")], schema)
    found = {tuple(r) for r in version_changes(older, newer, ["g", "p"]).collect()}
    assert found == {(1, 1, "updated", 2, 1), (2, 1, "deleted", 1, 0), (None, 1, "updated", 1, 1), (4, None, "inserted", 0, 1)}
    assert version_changes(older, older, ["g", "p"]).isEmpty()


def test_rows_set_aside_are_counted(spark, tmp_path):
    spark.sql("""SELECT * FROM VALUES (NULL, 1, 'I', 'raw/cdc/s/2024-06-20 10_00_00.csv'), (1, 1, 'I', 'raw/cdc/s/2024-06-20 10_00_00.csv')
                 AS t(idLobbyGame, idPlayer, Op, sourceFile)""").write.parquet(table_path(str(tmp_path), "lobby_stats_changes"))
    counted = Observation()
    assert len(quarantine_null_key_changes(spark, str(tmp_path), counted).collect()) == 1
    assert counted.get == {"set_aside": 1}


def test_the_change_folder_is_listed_once(spark):
    root = fresh_run_root(spark, "t-listed-once")
    for name in ("2024-06-20 10_00_00", "2024-06-20 11_00_00", "copy"):
        land(spark, root, name, [(1, 1, "2024-06-20 10:00:00", name[11:13], "I")])
    write_csv(spark.range(1), f"{root}/raw/cdc/src/stray.csv")  # other columns: reading it would fail
    schema = spark.createDataFrame([], "g bigint, p bigint, dtCreatedAt timestamp_ntz, v string").schema
    for after, want in ((None, ["10", "11"]), ("2024-06-20 10:00:00", ["11"])):
        log = batches.scan_change_log(spark, root, "src", schema, after=after)
        assert "InMemoryFileIndex(1 paths)" in log._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["v"] for r in log.collect()) == want


def test_no_file_of_a_dataset_has_too_many_rows_for_one_task(spark, monkeypatch):
    monkeypatch.setattr("tidemark.sources.csv.ROWS_PER_FILE", 10)
    root = fresh_run_root(spark, "t-rows-per-file")
    write_csv(spark.range(25).coalesce(1), root)
    read = batches.read_text_fields(spark, root, ["id"])
    assert len(read.inputFiles()) == 3 and read.distinct().count() == 25
