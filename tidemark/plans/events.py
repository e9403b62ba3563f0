"""Change-log merge on a generic event stream.

The latest event per (user, event type) before a cut date is the table; the
later events, each given a change code derived from its id, are the changes.
It exercises the same latest-per-key reduction and merge as the match tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.changes import latest_per_key
from tidemark.operators.merge import merge_changes
from tidemark.session import read_table

EVENT_KEYS = ("user_id", "event_type")
EVENT_COLUMNS = ("user_id", "event_type", "event_id", "ts", "value")
CUT = "2024-01-03 00:00:00"


def event_change_code(event_id) -> F.Column:
    """Change code of an event from its id's last digit: 0-2 insert, 3-5 update, 6-7 delete."""
    digit = F.pmod(event_id, F.lit(10))
    return (F.when(digit < 3, F.lit("I")).when(digit < 6, F.lit("U")).when(digit < 8, F.lit("D")))


def merge_event_changes(events: DataFrame, cut: str = CUT) -> DataFrame:
    """Merge the coded events from ``cut`` on into the latest events before it."""
    cut_ts = F.lit(cut).cast("timestamp_ntz")
    timed = events.select(*EVENT_COLUMNS).where(F.col("ts").isNotNull())
    order = ["ts", "event_id"]
    target = latest_per_key(timed.where(F.col("ts") < cut_ts), EVENT_KEYS, order, tie_break=["value"])
    changes = latest_per_key(timed.where(F.col("ts") >= cut_ts), EVENT_KEYS, order, tie_break=["value"])
    changes = changes.withColumn("op", event_change_code(F.col("event_id")))
    return merge_changes(target, changes, EVENT_KEYS, op_col="op")


def merge_events_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest event per user and type before 2024-01-03, with later events merged in."""
    return merge_event_changes(read_table(spark, tables_dir, "events"))


# Expected result in SQL, written independently of the DataFrame plan.
MERGE_EVENTS_CHANGE_LOG_SQL = """
WITH timed AS (
  SELECT user_id, event_type, event_id, ts, value FROM events WHERE ts IS NOT NULL
), base AS (
  SELECT * FROM timed WHERE ts < TIMESTAMP '2024-01-03'
  QUALIFY row_number() OVER (PARTITION BY user_id, event_type
                             ORDER BY ts DESC, event_id DESC, value ASC NULLS FIRST) = 1
), latest AS (
  SELECT *, CASE WHEN ((event_id % 10) + 10) % 10 < 3 THEN 'I'
                 WHEN ((event_id % 10) + 10) % 10 < 6 THEN 'U'
                 WHEN ((event_id % 10) + 10) % 10 < 8 THEN 'D' END AS op
  FROM timed WHERE ts >= TIMESTAMP '2024-01-03'
  QUALIFY row_number() OVER (PARTITION BY user_id, event_type
                             ORDER BY ts DESC, event_id DESC, value ASC NULLS FIRST) = 1
)
SELECT b.* FROM base b
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.user_id = b.user_id AND l.event_type = b.event_type
                  AND l.op IN ('U', 'D'))
UNION ALL
SELECT l.user_id, l.event_type, l.event_id, l.ts, l.value FROM latest l
WHERE l.op = 'U' AND EXISTS (SELECT 1 FROM base b WHERE b.user_id = l.user_id AND b.event_type = l.event_type)
UNION ALL
SELECT l.user_id, l.event_type, l.event_id, l.ts, l.value FROM latest l
WHERE l.op = 'I' AND NOT EXISTS (SELECT 1 FROM base b WHERE b.user_id = l.user_id
                                 AND b.event_type = l.event_type)
"""
