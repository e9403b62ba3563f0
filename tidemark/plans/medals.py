"""Medals held over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.changes import all_present
from tidemark.session import read_table


def month_number(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time) - 1


def medal_holders(held: DataFrame, medals: DataFrame, last_month: str = "2024-06-01") -> DataFrame:
    """Players who hold each type of medal in a month, and how many were gained and lost: month, medal_type, holders, gained, lost.

    A medal is held from dtCreatedAt until just before its expiry or removal. What a player
    holds of a type becomes spans of months without a gap; each starts with a gain and ends
    with a loss, and the holders are the gains less the losses so far. So no row is made for
    every month that a medal is held, and a player's rows are reduced to one per first
    month before they are brought together.
    """
    last = int(last_month[:4]) * 12 + int(last_month[5:7]) - 1
    end = F.least("dtExpiration", "dtRemove")
    spans = held.where(all_present(["idPlayer", "idMedal", "dtCreatedAt"])).where(end.isNull() | (end > F.col("dtCreatedAt"))).select(
        "idPlayer", "idMedal", month_number(F.col("dtCreatedAt")).alias("start"),
        F.least(F.coalesce(month_number(end - F.expr("INTERVAL 1 MICROSECOND")), F.lit(last)), F.lit(last)).alias("end"))
    spans = spans.where(F.col("start") <= last).groupBy("idPlayer", "idMedal", "start").agg(F.max("end").alias("end"))
    types = medals.where("idMedal IS NOT NULL").select("idMedal", F.lower(F.trim("descTypeMedal")).alias("medal_type")).distinct()
    spans = spans.join(types, "idMedal", "left").groupBy("idPlayer", "medal_type", "start").agg(F.max("end").alias("end"))

    months = Window.partitionBy("idPlayer", "medal_type").orderBy("start")
    spans = spans.withColumn("before", F.max("end").over(months.rowsBetween(Window.unboundedPreceding, -1)))
    starts = F.col("before").isNull() | (F.col("start") > F.col("before") + 1)
    spans = spans.withColumn("starts", starts)
    # A gap before a span ends the one before it; the last span of all ends after its greatest month.
    gained = spans.where("starts").select("medal_type", F.col("start").alias("at"), F.lit(1).alias("gained"), F.lit(0).alias("lost"))
    ended = spans.where("starts AND before IS NOT NULL").select("medal_type", F.col("before").alias("end"))
    final = spans.groupBy("idPlayer", "medal_type").agg(F.max("end").alias("end")).select("medal_type", "end")
    lost = ended.unionAll(final).where(F.col("end") < last).select("medal_type", (F.col("end") + 1).alias("at"), F.lit(0), F.lit(1))
    changes = gained.unionAll(lost).groupBy("medal_type", "at").agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost"))

    # From here on there is at most one row per type and month.
    by_type = Window.partitionBy("medal_type").orderBy("at")
    changes = changes.withColumns({"holders": F.sum(F.col("gained") - F.col("lost")).over(by_type),
                                   "until": F.coalesce(F.lead("at").over(by_type) - 1, F.lit(last))})
    monthly = changes.withColumn("in month", F.explode(F.sequence("at", "until")))
    changed = F.col("in month") == F.col("at")
    return monthly.select(
        F.make_date(F.floor(F.col("in month") / 12).cast("int"), (F.col("in month") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        "medal_type", "holders", *[F.when(changed, F.col(c)).otherwise(0).alias(c) for c in ("gained", "lost")],
    ).where("holders > 0 OR lost > 0")


def report_medal_holders_by_month(spark: SparkSession, tables_dir: str, last_month: str = "2024-06-01") -> DataFrame:
    """How many players hold each type of medal, subscriptions included, month by month."""
    return medal_holders(*(read_table(spark, tables_dir, t) for t in ("player_medals", "medals")), last_month)


REPORT_MEDAL_HOLDERS_BY_MONTH_SQL = """
WITH h AS (
  SELECT idPlayer, idMedal, dtCreatedAt AS a, least(coalesce(dtExpiration, TIMESTAMP '9999-01-01'), coalesce(dtRemove, TIMESTAMP '9999-01-01')) AS z
  FROM player_medals WHERE idPlayer IS NOT NULL AND idMedal IS NOT NULL AND dtCreatedAt IS NOT NULL
), m AS (
  SELECT CAST(unnest(generate_series((SELECT date_trunc('month', min(a)) FROM h), TIMESTAMP '2024-06-01', INTERVAL 1 MONTH)) AS DATE) AS month
), held AS (
  SELECT DISTINCT month, lower(trim(descTypeMedal)) AS medal_type, idPlayer
  FROM m JOIN h ON a < month + INTERVAL 1 MONTH AND z > month AND a < z LEFT JOIN medals USING (idMedal)
), months AS (
  SELECT month, medal_type, idPlayer, 1 AS now, 0 AS before FROM held
  UNION ALL SELECT CAST(month + INTERVAL 1 MONTH AS DATE), medal_type, idPlayer, 0, 1 FROM held WHERE month < DATE '2024-06-01'
), p AS (SELECT month, medal_type, idPlayer, max(now) AS now, max(before) AS before FROM months GROUP BY ALL)
SELECT month, medal_type, CAST(sum(now) AS BIGINT) AS holders, count(*) FILTER (WHERE now > before) AS gained,
       count(*) FILTER (WHERE now < before) AS lost
FROM p GROUP BY month, medal_type
"""
