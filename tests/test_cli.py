"""The command line runs the pipeline end to end on small made-up tables."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.cli import run
from tidemark.session import fresh_run_root
from tidemark.sources import batches, lake
from tidemark.tables import load_schema


def test_snapshot_bootstrap_extract_apply(spark):
    root = fresh_run_root(spark, "t-cli")
    lake.ensure_namespace(spark, "cli_src")
    # Made-up source rows: two matches, text times as the operational source stores them.
    rows = [(1, 10, "2024-06-01 10:00:00", 5), (2, 10, "2024-06-02 11:00:00", 7)]
    spark.createDataFrame(rows, "idLobbyGame bigint, idPlayer bigint, dtCreatedAt string, qtKill int") \
        .write.parquet(f"{root}/src")
    spark.catalog.createTable("cli_src.games", path=f"{root}/src", source="parquet")
    out = run(["snapshot", "--source-namespace", "cli_src", "--root", root], spark)
    assert out["tables"][0]["row_count"] == 2
    out = run(["extract", "--source-table", "cli_src.games", "--root", root, "--table", "games",
               "--initial-mark", "2024-06-01 12:00:00"], spark)
    assert out["landed"]["label"] == "2024-06-02 11_00_00" and out["landed"]["row_count"] == 1
    again = run(["extract", "--source-table", "cli_src.games", "--root", root, "--table", "games"], spark)
    assert again["landed"] is None
    base = spark.createDataFrame([(1, 10, dt.datetime(2024, 6, 1, 10), 5)],
                                 "idLobbyGame bigint, idPlayer bigint, dtCreatedAt timestamp_ntz, qtKill int")
    lake.create_table_if_absent(base, "cli_lake", "games", f"{root}/bronze/games", bucket_by=["idLobbyGame", "idPlayer"])
    out = run(["apply", "--root", root, "--table", "games", "--namespace", "cli_lake", "--lake-table", "games",
               "--table-root", f"{root}/bronze/games"], spark)
    assert out["changes"] == 1 and out["set_aside"] == 0
    assert sorted(r["idLobbyGame"] for r in spark.table("cli_lake.games").collect()) == [1, 2]


def test_bootstrap_cuts_a_table_into_parts(spark):
    root = fresh_run_root(spark, "t-cli-parts")
    players = spark.createDataFrame([(k, None) for k in range(40)], "idPlayer bigint, descCountry string")
    columns = [f for f in load_schema("players") if f.name not in players.columns]
    full = players.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in columns]).select(*load_schema("players").names)
    batches.write_snapshot(full, root, "players")
    out = run(["bootstrap", "--root", root, "--namespace", "cli_parts", "--tables-root", f"{root}/bronze", "--part", "players=idPlayer"], spark)
    assert out["tables"][0]["row_count"] == 40
    assert len(lake.parts_of(spark, lake.current_location(spark, "cli_parts", "players"))) == 4  # as many as shuffle partitions
