"""CSV dialect, lake tables and change batches on small inputs written by the tests."""

import datetime as dt
import os

import pytest

from tidemark.plans import lake as jobs
from tidemark.sources import batches, lake
from tidemark.sources.csv import HeaderMismatch, scan_csv_typed, write_csv
from tidemark.session import fresh_run_root

T = dt.datetime


def test_csv_round_trip_keeps_values(spark):
    root = fresh_run_root(spark, "t-csv")
    rows = [(1, " a ", 'x "y", z', T(2024, 1, 1, 1, 2, 3, 456789)), (2, "b\nc", None, None)]
    df = spark.createDataFrame(rows, "id bigint, s string, q string, t timestamp_ntz")
    write_csv(df, f"{root}/d")
    back = scan_csv_typed(spark, f"{root}/d", df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows


def test_csv_header_mismatch_is_refused(spark):
    root = fresh_run_root(spark, "t-hdr")
    df = spark.createDataFrame([(1, 2)], "b int, a int")
    write_csv(df, f"{root}/d")
    with pytest.raises(HeaderMismatch):
        scan_csv_typed(spark, f"{root}/d", spark.createDataFrame([], "a int, b int").schema)


def test_foreign_integers(spark):
    root = fresh_run_root(spark, "t-int")
    # Made-up foreign file content: integers written as decimals, plus values that do not fit.
    texts = ["3.0", "3.5", "", "junk", "-12.00", None]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, n string") \
        .write.option("header", True).csv(f"{root}/d")
    schema = spark.createDataFrame([], "i int, n int").schema
    got = sorted((r[1] for r in scan_csv_typed(spark, f"{root}/d", schema).collect()),
                 key=lambda v: (v is None, v))
    assert got == [-12, 3, None, None, None, None]


def test_create_table_if_absent_survives_a_forgetful_catalog(spark):
    root = fresh_run_root(spark, "t-create")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    assert lake.create_table_if_absent(first, "tlake", "t1", f"{root}/t1")
    assert not lake.create_table_if_absent(first.limit(1), "tlake", "t1", f"{root}/t1")
    spark.sql("DROP TABLE tlake.t1")
    assert not lake.create_table_if_absent(first.limit(1), "tlake", "t1", f"{root}/t1")
    assert sorted(map(tuple, spark.table("tlake.t1").collect())) == [(1, "a"), (2, "b")]


def test_incomplete_version_is_never_read(spark):
    root = fresh_run_root(spark, "t-partial")
    df = spark.createDataFrame([(1,)], "id bigint")
    lake.create_table_if_absent(df, "tlake", "t2", f"{root}/t2")
    spark.createDataFrame([(9,)], "id bigint").write.parquet(lake.next_version_path(spark, f"{root}/t2"))
    spark.sql("DROP TABLE tlake.t2")
    assert lake.register_existing(spark, "tlake", "t2", f"{root}/t2")
    assert [r[0] for r in spark.table("tlake.t2").collect()] == [1]
    path = lake.publish_version(spark.createDataFrame([(2,)], "id bigint"), "tlake", "t2", f"{root}/t2")
    assert path.endswith("v000003")


def test_high_water_mark_extraction(spark):
    root = fresh_run_root(spark, "t-mark")
    listing = spark.createDataFrame(
        [("raw/cdc/src/2024-01-01 09_00_00.csv", 1, T(2024, 1, 1)), ("raw/cdc/src/2024-01-01 10_00_00.csv", 1,
                                                                      T(2024, 1, 1)),
         ("raw/cdc/src/notes.txt", 1, T(2024, 1, 1))], "path string, size bigint, modifiedAt timestamp_ntz")
    texts = ["2024-01-01 09:59:59", "2024-01-01 10:00:00", "2024-01-01 10:00:00.400", "2024-01-01 10:00:01",
             "2024-01-02 08:30:15", "junk", None]
    source = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id bigint, dtCreatedAt string")
    landed = jobs.extract_increment(spark, source, listing, root, table="src")
    assert landed.label == "2024-01-02 08_30_15" and landed.row_count == 2
    rows = jobs.landed_rows(spark, root, landed, source.schema).collect()
    assert sorted((r["id"], r["Op"]) for r in rows) == [(3, "I"), (4, "I")]
    again = jobs.extract_increment(spark, source, jobs.lake_listing(spark, root, listing), root, table="src")
    assert again is None


def test_bootstrap_creates_once_and_checks_every_schema_first(spark):
    root = fresh_run_root(spark, "t-boot")
    players = spark.createDataFrame([(1, " br "), (2, None)], "idPlayer bigint, descCountry string")
    medals = spark.createDataFrame([(7, "gold")], "idMedal bigint, descMedal string")
    batches.write_snapshot(players, root, "players")
    batches.write_snapshot(medals, root, "medals")
    schemas = {"players": players.schema, "medals": medals.schema}
    first = {r["table_name"]: r for r in jobs.bootstrap_tables(spark, root, "tboot", f"{root}/bronze", schemas).collect()}
    assert first["players"]["created"] and first["players"]["row_count"] == 2 and first["players"]["key_sum"] == 3
    again = {r["table_name"]: r for r in jobs.bootstrap_tables(spark, root, "tboot", f"{root}/bronze", schemas).collect()}
    assert not again["players"]["created"] and not again["medals"]["created"]
    assert sorted(map(tuple, spark.table("tboot.players").collect()), key=repr) == sorted(
        map(tuple, players.collect()), key=repr)

    batches.write_snapshot(medals, root, "unknown_table")
    with pytest.raises(jobs.MissingSchema):
        jobs.bootstrap_tables(spark, root, "tboot2", f"{root}/bronze2", schemas)
    assert not spark.catalog.tableExists("tboot2.players")


def test_bootstrap_refuses_a_mismatched_header(spark):
    root = fresh_run_root(spark, "t-boot-hdr")
    swapped = spark.createDataFrame([(1, 0, 1)], "idPlayer bigint, flTwitter int, flFacebook int")
    batches.write_snapshot(swapped, root, "players")
    declared = spark.createDataFrame([], "idPlayer bigint, flFacebook int, flTwitter int").schema
    with pytest.raises(ValueError):
        jobs.bootstrap_tables(spark, root, "tboot3", f"{root}/bronze", {"players": declared})
    assert not spark.catalog.tableExists("tboot3.players")


def test_integer_texts_of_every_shape(spark):
    from tidemark.sources.csv import apply_types

    # Made-up field texts: whole numbers in decimal form and values that must not become integers.
    cases = [("7", 7), ("007", 7), ("-0.0", 0), ("5.000", 5), ("2147483647", 2147483647),
             ("2147483648", None), ("2147483648.0", None), ("1.", None), (".0", None), ("1.01", None),
             (" 4", None), ("4 ", None), ("1e3", None), ("+4", None), ("1.0.0", None), ("", None), (None, None)]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, n string")
    typed = apply_types(df, spark.createDataFrame([], "i int, n int").schema)
    got = {r["i"]: r["n"] for r in typed.collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]
