"""Replays and collisions: micro-batches run twice, batches with one label, hot keys."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators.changes import latest_per_key
from tidemark.session import fresh_run_root
from tidemark.sources import batches
from tidemark.sources.csv import read_text_fields
from tidemark.streaming.land import land_micro_batch


def landed(spark, root, label):
    return sorted(tuple(r) for r in read_text_fields(
        spark, f"{root}/raw/cdc/src/{label}.csv", ["id", "dtCreatedAt", "Op"]).collect())


def test_micro_batches_with_one_label_are_combined_and_replays_add_nothing(spark):
    root = fresh_run_root(spark, "t-land")
    schema = "id bigint, dtCreatedAt string, Op string"
    first = spark.createDataFrame([(1, "2024-06-20 10:00:00", "I"), (2, "2024-06-20 09:00:00", "I")], schema)
    second = spark.createDataFrame([(3, "2024-06-20 10:00:00.5", "I")], schema)
    assert land_micro_batch(first, root, "src", "q-0").label == "2024-06-20 10_00_00"
    land_micro_batch(second, root, "src", "q-1")
    land_micro_batch(second, root, "src", "q-1")
    land_micro_batch(first, root, "src", "q-0")
    assert [r[0] for r in landed(spark, root, "2024-06-20 10_00_00")] == ["1", "2", "3"]


def test_batch_of_the_same_name_is_replaced_and_kept_aside(spark):
    root = fresh_run_root(spark, "t-replace")
    t = dt.datetime(2024, 6, 10, 23, 59, 58, 250000)
    old = spark.createDataFrame([(1, t), (2, t)], "id bigint, dtCreatedAt timestamp_ntz")
    new = spark.createDataFrame([(3, t)], "id bigint, dtCreatedAt timestamp_ntz")
    a = batches.write_change_batch(old, root, "src", F.col("dtCreatedAt"))
    b = batches.write_change_batch(new, root, "src", F.col("dtCreatedAt"))
    assert a.path == b.path == "raw/cdc/src/2024-06-10 23_59_58.csv" and b.row_count == 1
    now = read_text_fields(spark, f"{root}/{b.path}", ["id", "dtCreatedAt"]).collect()
    assert [r["id"] for r in now] == ["3"]
    kept = spark.read.option("recursiveFileLookup", "true").option("header", "true").csv(f"{root}/_replaced")
    assert sorted(r["id"] for r in kept.collect()) == ["1", "2"]


def test_latest_change_with_a_hot_key(spark):
    # Made-up changes: one key holds a third of the rows; its latest row is unique.
    rows = [(1, 1, i, f"r{i}") for i in range(0, 3000, 3)] + [(i, 2, i, f"r{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, p int, t int, v string").repartition(7)
    got = {(r["g"], r["p"]): r["v"] for r in latest_per_key(df, ["g", "p"], ["t"]).collect()}
    assert got[(1, 1)] == "r2997" and got[(1, 2)] == "r1" and len(got) == 2001
