"""Physical plans: one shuffle for the latest change, pruned and pushed scans, no Python UDFs."""

import os

from pyspark.sql import functions as F

from tidemark.plans import changelog, merging, source


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_change_takes_one_shuffle_with_partial_top1(spark, data_root):
    df = changelog.latest_per_key(spark, os.path.join(data_root, "sf0.001"))
    text = plan(df)
    assert text.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in text


def test_filter_on_a_bare_time_reaches_the_scan(spark, data_root):
    changes = spark.read.parquet(os.path.join(data_root, "sf0.001", "lobby_stats_changes.parquet"))
    df = changes.where(F.col("dtCreatedAt") > F.lit("2024-06-20 00:00:00").cast("timestamp_ntz")).select(
        "idLobbyGame", "dtCreatedAt")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(dtCreatedAt), GreaterThan(dtCreatedAt" in text
    assert "ReadSchema: struct<idLobbyGame:bigint,dtCreatedAt:timestamp_ntz>" in text


def test_narrow_jobs_read_only_needed_columns(spark, data_root):
    df = source.distinct_keys(spark, os.path.join(data_root, "sf0.001"))
    assert "ReadSchema: struct<idLobbyGame:bigint,idPlayer:bigint>" in plan(df)


def test_no_python_udf_in_plans(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for job in (changelog.latest_per_key, merging.merge_changes, source.sample_row_per_key,
                changelog.profile_change_log):
        text = plan(job(spark, tables))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_extraction_prefilter_reaches_the_scan(spark, data_root):
    df = source.filter_after_mark(spark, os.path.join(data_root, "sf0.001"))
    text = plan(df)
    assert "PushedFilters: [Or(GreaterThanOrEqual(dtCreatedAt,2024-06-20),LessThan(dtCreatedAt,0))]" in text
