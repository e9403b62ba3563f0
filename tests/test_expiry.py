"""Old versions expire and snapshots refresh tables; what is still read keeps its files."""

import datetime as dt

from pyspark.sql import functions as F

from tests.test_parts import ROW, T, changes, files, rows, table
from tidemark.plans.refresh import refresh_from_snapshot
from tidemark.sources import lake, storage


def test_refresh_writes_only_parts_with_changes(spark):
    start = [(g, 1, g, T) for g in range(30)] + [(None, 1, 1, T), (None, 1, 1, T), (25, 2, 0, None)]
    where = table(spark, start, "refreshed", part_by="idLobbyGame", parts=3)
    before = files(spark, "refreshed")
    new = [r for r in start if r[0] != 3][:-1] + [(28, 7, None, None), (40, 1, 1, T), (None, 1, 1, T)]
    snapshot = spark.createDataFrame(new, ROW).select("dtCreatedAt", "qtKill", "idPlayer", "idLobbyGame")
    got = {tuple(r) for r in refresh_from_snapshot(spark, *where, snapshot, "idLobbyGame").collect()}
    assert got == {(3, "deleted"), (25, "updated"), (28, "updated"), (40, "inserted"), (None, "updated")}
    assert rows(spark, "refreshed") == sorted(new, key=repr)
    after, version = files(spark, "refreshed"), lake.current_location(spark, *where[:2])
    assert len(before & after) == 1  # matches 10 to 19
    assert refresh_from_snapshot(spark, *where, snapshot, "idLobbyGame").isEmpty()
    assert lake.current_location(spark, *where[:2]) == version


def test_a_part_is_named_by_the_last_two_folders_of_its_file(spark):
    paths = spark.createDataFrame([("file:/lake/a%20b/v000002/_part=-3/part-0.parquet",), ("s3://b/t/v1/_part=__HIVE_DEFAULT_PARTITION__/x",)], "p string")
    assert [r[0] for r in paths.select(lake.folder_of(F.col("p"))).collect()] == ["v000002/_part=-3", "v1/_part=__HIVE_DEFAULT_PARTITION__"]
