"""Every job with expected-result SQL returns the same multiset of rows as DuckDB over the same tables."""

import os

import pytest

from tests.compare import diff, duckdb_rows, spark_rows
from tidemark.plans import changelog, events, matches, medals, merging, quality, resample, source

CASES = [
    (events.merge_events_change_log, events.MERGE_EVENTS_CHANGE_LOG_SQL),
    (changelog.latest_per_key, changelog.LATEST_PER_KEY_SQL),
    (changelog.filter_complete_keys, changelog.FILTER_COMPLETE_KEYS_SQL),
    (changelog.quarantine_null_key_changes, changelog.QUARANTINE_NULL_KEY_CHANGES_SQL),
    (changelog.batch_summary, changelog.BATCH_SUMMARY_SQL),
    (changelog.profile_change_log, changelog.PROFILE_CHANGE_LOG_SQL),
    (changelog.duplicate_change_rows, changelog.DUPLICATE_CHANGE_ROWS_SQL),
    (changelog.tied_latest_changes, changelog.TIED_LATEST_CHANGES_SQL),
    (changelog.change_lifecycles, changelog.CHANGE_LIFECYCLES_SQL),
    (changelog.verify_batch_labels, changelog.VERIFY_BATCH_LABELS_SQL),
    (changelog.format_batch_label, changelog.FORMAT_BATCH_LABEL_SQL),
    (changelog.top_players_by_changes, changelog.TOP_PLAYERS_BY_CHANGES_SQL),
    (changelog.parse_batch_label, changelog.PARSE_BATCH_LABEL_SQL),
    (changelog.scan_landed_files, changelog.SCAN_LANDED_FILES_SQL),
    (changelog.landed_mark, changelog.LANDED_MARK_SQL),
    (changelog.reconcile_landed_files_with_log, changelog.RECONCILE_LANDED_FILES_WITH_LOG_SQL),
    (source.parse_event_time, source.PARSE_EVENT_TIME_SQL),
    (source.filter_after_mark, source.FILTER_AFTER_MARK_SQL),
    (source.tag_changes, source.TAG_CHANGES_SQL),
    (source.distinct_keys, source.DISTINCT_KEYS_SQL),
    (source.with_max_id, source.WITH_MAX_ID_SQL),
    (source.expand_keys, source.EXPAND_KEYS_SQL),
    (source.scan_sql_query, source.SCAN_SQL_QUERY_SQL),
    (merging.merge_changes, merging.MERGE_CHANGES_SQL),
    (merging.merge_changes_upsert, merging.MERGE_CHANGES_UPSERT_SQL),
    (merging.compact_change_log, merging.COMPACT_CHANGE_LOG_SQL),
    (merging.merge_outcome_summary, merging.MERGE_OUTCOME_SUMMARY_SQL),
    (merging.stale_updates, merging.STALE_UPDATES_SQL),
    (quality.reconcile_bronze_with_source, quality.RECONCILE_BRONZE_WITH_SOURCE_SQL),
    (quality.late_source_rows, quality.LATE_SOURCE_ROWS_SQL),
    (quality.duplicate_bronze_keys, quality.DUPLICATE_BRONZE_KEYS_SQL),
    (quality.check_player_references, quality.CHECK_PLAYER_REFERENCES_SQL),
    (quality.check_medal_references, quality.CHECK_MEDAL_REFERENCES_SQL),
    (matches.build_match_table, matches.BUILD_MATCH_TABLE_SQL),
    (medals.report_medal_holders_by_month, medals.REPORT_MEDAL_HOLDERS_BY_MONTH_SQL),
    (resample.project_restamp, resample.PROJECT_RESTAMP_SQL),
    (resample.assign_next_ids, resample.ASSIGN_NEXT_IDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_expected_sql(spark, data_root, scale, job, sql):
    tables = os.path.join(data_root, scale)
    cols, got = spark_rows(job(spark, tables))
    want_cols, want = duckdb_rows(sql, tables)
    assert cols == want_cols
    assert got == want, diff(got, want)
