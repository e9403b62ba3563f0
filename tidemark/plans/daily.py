"""A report of matches per day and map that follows the bronze table without recounting it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import lake, storage
from tidemark.tables import FILE_COL, TIME_COL

GROUP = ["day", "map_name"]
COUNTS = ["matches", "player_rows", "kills"]


def daily_counts(rows: DataFrame) -> DataFrame:
    """(day, map_name, matches, player_rows, kills) of match rows; a null day or map is a group of its own."""
    return rows.groupBy(F.to_date(TIME_COL).alias("day"), F.lower(F.trim("descMapName")).alias("map_name")).agg(
        F.count_distinct("idLobbyGame").alias("matches"), F.count("*").alias("player_rows"),
        F.sum(F.coalesce(F.col("qtKill"), F.lit(0)).cast("long")).alias("kills"))


def follow_daily_report(spark: SparkSession, table: tuple[str, str, str], report: tuple[str, str, str]) -> DataFrame:
    """Bring the report up to the table's current version and return it; both are (namespace, name, folder).

    The table is cut into parts by match, and its versions share the parts that a merge left
    alone. So the report changes by the counts of the parts that are new since the version
    it was last made from, less the counts of those they replaced. The report's own version
    records that version: one switch publishes both, and a run after a stop counts nothing
    twice, however many merges there were in between. If the recorded version has expired,
    the report is made afresh.
    """
    for where in (table, report):
        lake.register_existing(spark, *where)
    root, ranges = table[2], lake.read_ranges(spark, table[2])
    if ranges is None or ranges.column != "idLobbyGame":
        raise ValueError(f"{root}: the table must be cut into parts by match")
    empty = daily_counts(spark.createDataFrame([], ranges.schema))
    lake.create_table_if_absent(empty, *report)
    name = lake.qualified(*report[:2])

    current = lake.current_location(spark, *table[:2]).rsplit("/", 1)[1]
    record = lake.merged_batches(spark, *report[:2])
    last = record.agg(F.max(FILE_COL)).first()[0] if record is not None else None
    if last == current:
        return spark.table(name)
    new, old, counted = set(lake.parts_of(spark, f"{root}/{current}").values()), set(), empty
    if last is not None and storage.exists(spark, f"{root}/{last}/{lake.VERSION_FILE}"):
        old, counted = set(lake.parts_of(spark, f"{root}/{last}").values()), spark.table(name)

    def counts(folders: set[str], sign: int) -> DataFrame:
        found = daily_counts(lake.read_folders(spark, root, ranges, sorted(folders)))
        return found.select(*GROUP, *[(F.col(c) * sign).alias(c) for c in COUNTS])

    summed = counted.unionAll(counts(new - old, 1)).unionAll(counts(old - new, -1)).groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in COUNTS])
    lake.publish_version(summed.where("player_rows > 0"), *report, merged_now=spark.createDataFrame([(current,)], f"{FILE_COL} string"))
    return spark.table(name)
