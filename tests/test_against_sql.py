"""Every deterministic job against its plain SQL statement, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, data_folder, duck
from tablewatch.plans import jobs, queries as q, expected_sql as sql

CASES = [
    (jobs.stage_feed_batch, sql.STAGED_FIRST_BATCH_SQL),
    (jobs.replay_current, sql.REPLAYED_CURRENT_SQL),
    (jobs.replay_history, sql.REPLAYED_HISTORY_SQL),
    (jobs.resume_replay_current, sql.RESUMED_CURRENT_SQL),
    (jobs.resume_replay_history, sql.RESUMED_HISTORY_SQL),
    (jobs.refresh_current, sql.REFRESHED_CURRENT_SQL),
    (jobs.refresh_history, sql.REFRESHED_HISTORY_SQL),
    (q.top_largest_tables, sql.TOP_LARGEST_TABLES_SQL),
    (q.schema_size_rollup, sql.SCHEMA_SIZE_ROLLUP_SQL),
    (q.group_size_rollup, sql.GROUP_SIZE_ROLLUP_SQL),
    (q.vacuum_candidates, sql.VACUUM_CANDIDATES_SQL),
    (q.skew_alert, sql.SKEW_ALERT_SQL),
    (q.stale_stats_alert, sql.STALE_STATS_ALERT_SQL),
    (q.size_growth_rate, sql.SIZE_GROWTH_RATE_SQL),
    (q.schema_size_by_batch, sql.SCHEMA_SIZE_BY_BATCH_SQL),
    (q.capacity_by_batch, sql.CAPACITY_BY_BATCH_SQL),
    (q.risk_event_parse, sql.RISK_EVENT_PARSE_SQL),
    (q.risk_events_by_type, sql.RISK_EVENTS_BY_TYPE_SQL),
    (q.feed_validation, sql.FEED_VALIDATION_SQL),
    (q.late_rows_report, sql.LATE_ROWS_REPORT_SQL),
    (q.duplicate_observations, sql.DUPLICATE_OBSERVATIONS_SQL),
    (q.exact_repeat_rows, sql.EXACT_REPEAT_ROWS_SQL),
    (q.unmonitored_schemas, sql.UNMONITORED_SCHEMAS_SQL),
    (q.key_collisions, sql.KEY_COLLISIONS_SQL),
    (q.catalog_coverage, sql.CATALOG_COVERAGE_SQL),
    (q.batch_completeness, sql.BATCH_COMPLETENESS_SQL),
    (q.history_integrity_check, sql.HISTORY_INTEGRITY_CHECK_SQL),
    (q.current_history_consistency, sql.CURRENT_HISTORY_CONSISTENCY_SQL),
    (jobs.dedupe_batch_rows, sql.DEDUPED_READINGS_SQL),
    (q.history_as_of, sql.HISTORY_AS_OF_SQL),
    (q.history_daily_calendar, sql.HISTORY_DAILY_CALENDAR_SQL),
    (q.change_events, sql.CHANGE_EVENTS_SQL),
    (q.change_counts_by_column, sql.CHANGE_COUNTS_BY_COLUMN_SQL),
    (q.recreated_tables, sql.RECREATED_TABLES_SQL),
    (q.dist_style_changes, sql.DIST_STYLE_CHANGES_SQL),
    (q.table_lifecycle, sql.TABLE_LIFECYCLE_SQL),
    (q.version_durations, sql.VERSION_DURATIONS_SQL),
    (q.changed_between, sql.CHANGED_BETWEEN_SQL),
    (q.dropped_tables, sql.DROPPED_TABLES_SQL),
    (q.schema_churn_by_week, sql.SCHEMA_CHURN_BY_WEEK_SQL),
    (q.stale_then_vacuumed, sql.STALE_THEN_VACUUMED_SQL),
    (q.size_change_causes, sql.SIZE_CHANGE_CAUSES_SQL),
    (q.alert_episodes, sql.ALERT_EPISODES_SQL),
    (jobs.retire_dropped_tables, sql.RETIRED_HISTORY_SQL),
    (jobs.repair_stored_history, sql.REPAIRED_HISTORY_SQL),
    (jobs.normalize_feed, sql.NORMALIZED_FEED_SQL),
    (jobs.stamp_feed_observed_at, sql.OBSERVED_AT_SQL),
    (jobs.filter_monitored_feed, sql.MONITORED_FEED_SQL),
    (jobs.select_largest_batch, sql.LARGEST_BATCH_SQL),
    (jobs.filter_feed_after_mark, sql.AFTER_MARK_SQL),
    (jobs.project_current_history, sql.PROJECTED_HISTORY_SQL),
    (jobs.upsert_first_batch, sql.UPSERTED_FIRST_BATCH_SQL),
    (jobs.detect_first_batch_changes, sql.FIRST_BATCH_CHANGES_SQL),
    (jobs.apply_first_batch_scd2, sql.FIRST_BATCH_SCD2_SQL),
    (jobs.feed_entity_keys, sql.ENTITY_KEYS_SQL),
    (jobs.scan_feed_table, sql.FEED_SQL),
    (jobs.read_current_state, sql.STATE_CURRENT_SQL),
    (jobs.load_catalog_table, sql.CATALOG_SQL),
    (jobs.drop_incomplete_catalog, sql.COMPLETE_CATALOG_SQL),
    (jobs.replace_staged_table, sql.STAGED_FIRST_BATCH_SQL),
    (jobs.append_feed_batches, sql.FEED_SQL),
    (jobs.compact_feed, sql.COMPACTED_FEED_SQL),
    (jobs.write_replayed_history, sql.REPLAYED_HISTORY_SQL),
    (jobs.feed_batches, sql.BATCHES_SQL),
    (jobs.feed_pending_batches, sql.PENDING_BATCHES_SQL),
    (jobs.stored_mark, sql.MARK_SQL),
    (q.approx_heavy_keys, sql.HEAVY_KEYS_SQL),
    (q.size_anomalies, sql.SIZE_ANOMALIES_SQL),
    (q.risk_events_with_table_state, sql.RISK_EVENTS_WITH_TABLE_STATE_SQL),
    (jobs.backfill_late_readings, sql.BACKFILLED_HISTORY_SQL),
    (q.overdue_loads, sql.OVERDUE_LOADS_SQL),
    (q.storage_usage_by_day, sql.STORAGE_USAGE_BY_DAY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, statement, scale):
    folder = data_folder(scale)
    got = job(spark, folder).collect()
    expected = duck(folder).execute(statement).fetchall()
    assert_same_rows(got, expected, job.__name__)
