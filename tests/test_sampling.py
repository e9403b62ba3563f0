"""Repeatable sampling and gap-free numbering: exact counts, partition independence, fixtures."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark.operators import sampling
from tidemark.plans.resample import resample_rows


def test_sample_keys_count_and_partitioning(spark):
    keys = spark.range(0, 500).withColumnRenamed("id", "k")
    for n in (0, 1, 37, 500, 900):
        a = sampling.sample_keys(keys, "k", n, seed=3).collect()
        b = sampling.sample_keys(keys.repartition(7), "k", n, seed=3).collect()
        assert len(a) == min(n, 500)
        assert sorted(r["k"] for r in a) == sorted(r["k"] for r in b)
        assert len({r["k"] for r in a}) == len(a)


def test_sample_keys_is_roughly_uniform(spark):
    keys = spark.range(0, 20).withColumnRenamed("id", "k")
    hits = {}
    for seed in range(80):
        for r in sampling.sample_keys(keys, "k", 5, seed).collect():
            hits[r["k"]] = hits.get(r["k"], 0) + 1
    # Each key is expected 20 times; a fair draw stays well within these bounds.
    assert len(hits) == 20 and min(hits.values()) >= 6 and max(hits.values()) <= 38


def test_sample_row_per_key_one_row_each_and_weighted(spark):
    # Made-up rows: key 1 has a row repeated three times and one other row.
    rows = [(1, "a")] * 3 + [(1, "b"), (2, "c"), (None, "d")]
    df = spark.createDataFrame(rows, "k int, v string")
    picks = {"a": 0, "b": 0}
    for seed in range(80):
        got = sampling.sample_row_per_key(df, "k", seed).collect()
        assert sorted(r["k"] for r in got) == [1, 2]
        picks[[r["v"] for r in got if r["k"] == 1][0]] += 1
        if seed < 3:
            again = sampling.sample_row_per_key(df.repartition(4), "k", seed).collect()
            assert sorted(got) == sorted(again)
    assert 45 < picks["a"] < 75   # three of four rows are "a": 60 expected


def test_number_rows_is_gapless_and_ordered(spark):
    df = spark.createDataFrame([(i % 13 if i % 5 else None, i) for i in range(200)], "g int, i int")
    numbered = sampling.number_rows(df, [F.col("g").asc_nulls_first(), F.col("i").asc()], "n", start_after=40,
                                    partitions=6).collect()
    ns = sorted(r["n"] for r in numbered)
    assert ns == list(range(41, 241))
    ordered = sorted(numbered, key=lambda r: r["n"])
    keys = [((r["g"] is not None), r["g"] or 0, r["i"]) for r in ordered]
    assert keys == sorted(keys)


def test_resample_fixture(spark):
    source = spark.createDataFrame(
        [(1, 1, "x"), (2, 1, "x"), (3, 2, "x"), (None, 3, "x"), (9, None, "x")],
        "idLobbyGame bigint, idPlayer bigint, dtCreatedAt string")
    for seed in range(5):
        assert resample_rows(source, 0, seed, "2024-06-30 12:00:00").count() == 0
        one = [(r[0], r[1]) for r in resample_rows(source, 1, seed, "2024-06-30 12:00:00").collect()]
        assert one in ([(10, 1)], [(10, 2)])
        two = sorted((r[0], r[1], r[2]) for r in resample_rows(source, 5, seed, "2024-06-30 12:00:00.7").collect())
        assert two == [(10, 1, "2024-06-30 12:00:00"), (11, 2, "2024-06-30 12:00:00")]


def test_resample_on_tables(spark, data_root):
    source = spark.read.parquet(os.path.join(data_root, "odd", "lobby_stats_source.parquet"))
    out = resample_rows(source, 100, 11, "2024-06-30 12:00:00")
    again = resample_rows(source.repartition(5), 100, 11, "2024-06-30 12:00:00")
    rows = out.collect()
    top = source.agg(F.max("idLobbyGame")).first()[0]
    assert len(rows) == 100 and len({r["idPlayer"] for r in rows}) == 100
    assert sorted(r["idLobbyGame"] for r in rows) == list(range(top + 1, top + 101))
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again.collect()))
    assert {r["dtCreatedAt"] for r in rows} == {"2024-06-30 12:00:00"}
    assert dt.datetime  # time stamps are text, as the source stores them
