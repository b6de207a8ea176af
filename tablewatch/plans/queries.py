"""Reports and checks over a monitoring folder, each a function of ``(spark, folder)``.

Reports over the current table or the history use the state obtained by
replaying the folder's whole feed from empty state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import quality, reports, sketches
from ..plans.tracking import accepted_readings, replay, stage_feed
from ..sources.dataset import Dataset
from ..sources.store import fresh_dir

# Parameters of the reports, as a monitoring team would configure them.
TOP_N = 10
MIN_UNSORTED_PERCENT = 20.0
MIN_VACUUM_SIZE_MB = 100
MAX_SKEW = 4.0
MAX_STALE = 10.0
AS_OF = dt.datetime(2026, 9, 11)
CHANGED_FROM = dt.datetime(2026, 9, 5)
CHANGED_TO = dt.datetime(2026, 9, 15)
MIN_MISSED_BATCHES = 3
HEAVY_SHARE = 0.01
MIN_UNSORTED_DROP = 20.0
FORECAST_HORIZON_DAYS = 30.0
GROWTH_PROFILES = 4
MIN_LOAD_PAUSES = 5


def _replayed(spark: SparkSession, folder: str):
    ds = Dataset(spark, folder)
    return ds, replay(None, ds.feed(), ds.allow_list, ds.spec)


def top_largest_tables(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _replayed(spark, folder)
    return reports.top_largest_tables(r.current, TOP_N)


def schema_size_rollup(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _replayed(spark, folder)
    return reports.schema_size_rollup(r.current)


def group_size_rollup(spark: SparkSession, folder: str) -> DataFrame:
    ds, r = _replayed(spark, folder)
    return reports.group_size_rollup(r.current, ds.allow_list_table())


def vacuum_candidates(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _replayed(spark, folder)
    return reports.vacuum_candidates(r.current, MIN_UNSORTED_PERCENT, MIN_VACUUM_SIZE_MB)


def skew_alert(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _replayed(spark, folder)
    return reports.skew_alert(r.current, MAX_SKEW)


def stale_stats_alert(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _replayed(spark, folder)
    return reports.stale_stats_alert(r.current, MAX_STALE)


def size_growth_rate(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _replayed(spark, folder)
    return reports.size_growth_rate(r.history)


def schema_size_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    ds = Dataset(spark, folder)
    return reports.schema_size_by_batch(accepted_readings(ds.feed(), ds.allow_list, ds.spec))


def capacity_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.capacity_by_batch(Dataset(spark, folder).feed())


def risk_event_parse(spark: SparkSession, folder: str) -> DataFrame:
    return reports.risk_events(Dataset(spark, folder).feed())


def risk_events_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.risk_events_by_type(Dataset(spark, folder).feed())


def feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the feed, write the failing rows with reasons to a quarantine table, read it back."""
    ds = Dataset(spark, folder)
    validated = quality.feed_validation(ds.feed(), ds.allow_list)
    location = fresh_dir(spark, "quarantine")
    quality.quarantine(validated).write.mode("errorifexists").parquet(location)
    return spark.read.parquet(location)


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_rows_report(Dataset(spark, folder).feed())


def duplicate_observations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_observations(Dataset(spark, folder).feed())


def exact_repeat_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.exact_repeat_rows(Dataset(spark, folder).feed())


def unmonitored_schemas(spark: SparkSession, folder: str) -> DataFrame:
    ds = Dataset(spark, folder)
    return quality.unmonitored_schemas(ds.feed(), ds.allow_list)


def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.staging import stage

    ds = Dataset(spark, folder)
    return quality.key_collisions(stage(ds.feed(), ds.allow_list, ds.spec))


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    ds = Dataset(spark, folder)
    return quality.catalog_coverage(ds.catalog(), ds.feed())


def batch_completeness(spark: SparkSession, folder: str) -> DataFrame:
    ds = Dataset(spark, folder)
    return quality.batch_completeness(ds.catalog(), ds.feed(), ds.allow_list)


def history_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.history_integrity_check(Dataset(spark, folder).state_history())


def current_history_consistency(spark: SparkSession, folder: str) -> DataFrame:
    ds = Dataset(spark, folder)
    return quality.current_history_consistency(ds.state_current(), ds.state_history())


def history_as_of(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _replayed(spark, folder)
    return reports.history_as_of(r.history, AS_OF)


def history_daily_calendar(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _replayed(spark, folder)
    return reports.history_daily_calendar(r.history.checkpoint())


def change_events(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _replayed(spark, folder)
    return reports.change_events(r.history)


def change_counts_by_column(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _replayed(spark, folder)
    return reports.change_counts_by_column(r.history)


def recreated_tables(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _replayed(spark, folder)
    return reports.recreated_tables(r.history)


def dist_style_changes(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _replayed(spark, folder)
    return reports.dist_style_changes(r.history)


def table_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _replayed(spark, folder)
    return reports.table_lifecycle(r.history, r.current)


def version_durations(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _replayed(spark, folder)
    return reports.version_durations(r.history)


def changed_between(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _replayed(spark, folder)
    return reports.changed_between(r.history, CHANGED_FROM, CHANGED_TO)


def dropped_tables(spark: SparkSession, folder: str) -> DataFrame:
    ds, r = _replayed(spark, folder)
    return reports.dropped_tables(r.current, ds.feed(), MIN_MISSED_BATCHES)


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    ds = Dataset(spark, folder)
    accepted = accepted_readings(ds.feed(), ds.allow_list, ds.spec)
    return reports.alert_episodes(accepted, MIN_UNSORTED_PERCENT, MIN_VACUUM_SIZE_MB, MAX_SKEW, MAX_STALE)


def stale_then_vacuumed(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _replayed(spark, folder)
    return reports.stale_then_vacuumed(r.history, MIN_UNSORTED_DROP)


def size_change_causes(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _replayed(spark, folder)
    return reports.size_change_causes(r.history)


def schema_churn_by_week(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _replayed(spark, folder)
    return reports.schema_churn_by_week(r.history)


def size_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    ds = Dataset(spark, folder)
    return reports.size_anomalies(accepted_readings(ds.feed(), ds.allow_list, ds.spec))


def risk_events_with_table_state(spark: SparkSession, folder: str) -> DataFrame:
    ds, r = _replayed(spark, folder)
    return reports.risk_events_with_table_state(ds.feed(), r.history, ds.allow_list)


def overdue_loads(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _replayed(spark, folder)
    return reports.overdue_loads(r.history, r.current, MIN_LOAD_PAUSES)


def storage_usage_by_day(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _replayed(spark, folder)
    return reports.storage_usage_by_day(r.history, r.current)


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    _, r = _replayed(spark, folder)
    return sketches.approx_size_quantiles(r.current)


def approx_distinct_tables(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_tables(Dataset(spark, folder).feed())


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_keys(Dataset(spark, folder).feed(), HEAVY_SHARE)


def size_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from . import models

    ds = Dataset(spark, folder)
    return models.size_forecast(accepted_readings(ds.feed(), ds.allow_list, ds.spec), FORECAST_HORIZON_DAYS)


def risk_event_classifier(spark: SparkSession, folder: str) -> DataFrame:
    from . import models

    return models.risk_event_classifier(Dataset(spark, folder).feed())


def growth_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from . import models

    ds = Dataset(spark, folder)
    return models.growth_profile_clusters(accepted_readings(ds.feed(), ds.allow_list, ds.spec), GROWTH_PROFILES)
