"""Column functions: strict time parsing, batch labels and seeded random numbers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions import times
from tidemark.functions import (
    batch_time_from_path,
    floor_to_second,
    format_batch_label,
    parse_batch_label,
    parse_event_time,
    seeded_uniform,
)

T = dt.datetime

TIME_CASES = [
    ("2024-01-01 09:59:59", T(2024, 1, 1, 9, 59, 59)),
    ("  2024-01-01 10:00:00.400 ", T(2024, 1, 1, 10, 0, 0)),
    ("2024-01-02T08:30:15.123456", T(2024, 1, 2, 8, 30, 15)),
    ("1999-05-06", T(1999, 5, 6)),
    ("2024-02-30", None),
    ("0000-00-00 00:00:00", None),
    ("31/05/2024 10:00", None),
    ("2024-06-01 10:00", None),
    ("2024-06-01 10:00:00.1234567", None),
    ("junk", None),
    ("", None),
    (None, None),
]
from tidemark.sources.sql import run_stored_query


def test_parse_event_time_whole_seconds(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "t string")
    got = [r[0] for r in df.select(parse_event_time(F.col("t"))).collect()]
    assert got == [want for _, want in TIME_CASES]


def test_parse_event_time_keeps_fraction(spark):
    df = spark.createDataFrame([("2024-01-01 10:00:00.4",), ("2024-01-01T10:00:00.123456",)], "t string")
    got = [r[0] for r in df.select(parse_event_time("t", keep_fraction=True)).collect()]
    assert got == [T(2024, 1, 1, 10, 0, 0, 400000), T(2024, 1, 1, 10, 0, 0, 123456)]


def test_floor_and_label(spark):
    df = spark.createDataFrame([(T(2024, 6, 1, 7, 5, 9, 999999),), (None,)], "t timestamp_ntz")
    rows = df.select(floor_to_second("t").alias("f"), format_batch_label("t").alias("l")).collect()
    assert rows[0]["f"] == T(2024, 6, 1, 7, 5, 9) and rows[0]["l"] == "2024-06-01 07_05_09"
    assert rows[1]["f"] is None and rows[1]["l"] is None


@pytest.mark.parametrize("path,want", [
    ("raw/cdc/t/2024-01-01 10_00_00.csv", T(2024, 1, 1, 10)),
    ("raw/cdc/t/2024-01-01%2010_00_00.csv", T(2024, 1, 1, 10)),
    ("raw/cdc/t/2024-02-30 10_00_00.csv", None),
    ("raw/cdc/t/notes.txt", None),
    ("raw/cdc/t/batch copy (2).csv", None),
    ("raw/full-load/players/full-load.csv", None),
])
def test_parse_batch_label(spark, path, want):
    assert spark.createDataFrame([(path,)], "p string").select(parse_batch_label("p")).first()[0] == want


def test_batch_folder_of_part_files(spark):
    paths = ["raw/cdc/t/2024-01-01 10_00_00.csv/part-00000-x.csv", "raw/cdc/t/2024-01-01 10_00_00.csv/notes.txt"]
    got = [r[0] for r in spark.createDataFrame([(p,) for p in paths], "p string")
           .select(batch_time_from_path("p")).collect()]
    assert got == [T(2024, 1, 1, 10), None]


def test_seeded_uniform_is_deterministic_and_null_aware(spark):
    df = spark.createDataFrame([(1, None), (None, 1), (1, None)], "a bigint, b bigint")
    once = [r[0] for r in df.select(seeded_uniform(7, "a", "b")).collect()]
    again = [r[0] for r in df.repartition(3).select(seeded_uniform(7, "a", "b")).collect()]
    assert sorted(once) == sorted(again)
    assert once[0] == once[2] and once[0] != once[1]
    assert all(0.0 <= u < 1.0 for u in once)


@pytest.mark.parametrize("path,want", [
    ("raw/cdc/t/2024-01-01 10_00_00.csv", T(2024, 1, 1, 10)),
    ("2024-01-01 10_00_00.csv", T(2024, 1, 1, 10)),
    ("2024-01-01 10_00_00.csv/part-00000", T(2024, 1, 1, 10)),
    ("raw/cdc/t/2024-01-01%2010_00_00.csv/part-00001-y.csv", T(2024, 1, 1, 10)),
    ("raw/cdc/t/2024-01-01 10_00_00.csv/", None),
    ("raw/cdc/t/2024-01-01 10_00_00.csv/sub/part-00000", None),
    ("raw/cdc/t/2024-01-01 10_00_00.csv//part-00000", None),
    ("part-00000.csv", None),
    ("raw/cdc/t/part-1/part-2", None),
    ("", None),
])
def test_batch_time_of_odd_paths(spark, path, want):
    assert spark.createDataFrame([(path,)], "p string").select(batch_time_from_path("p")).first()[0] == want


def test_times_end_with_the_text(spark):
    row = spark.createDataFrame([("2024-06-01 10:00:00\n", "raw/2024-06-01 10_00_00.csv\n")], "t string, p string").select(
        times.parse_event_time("t"), times.parse_batch_label("p")).first()
    assert tuple(row) == (None, None)


def test_batch_label_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        label = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:05.5' AS t").select(times.format_batch_label("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert label == "2024-03-10 02_30_05"


def test_recent_rows_for_every_spelling_of_the_mark(spark):
    source = spark.createDataFrame([("2024-06-19",), ("2024-06-20 00:00:01",), (" 2024-06-21",), ("2024-10-01\n",)], "dtCreatedAt string")
    for mark in ("2024-06-20 00:00:00", "2024-6-20 00:00:00", "2024-06-20"):
        assert run_stored_query(spark, "recent_rows", {"cdc_date": mark}, source=source).count() == 2
