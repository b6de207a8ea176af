"""Reports over the current table, the history and the accepted readings.

Each function takes DataFrames in the staged/history shape and returns a
DataFrame; none collects data. Groupings run as partial aggregations, and
per-key windows only span one table's versions, which the batch schedule
bounds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.clock import ntz_literal, seconds_between
from ..functions.risk import parse_risk_event
from ..spec import TABLE_STATS, Spec


def _by_version(spec: Spec) -> Window:
    return Window.partitionBy(*spec.key).orderBy(F.col(spec.valid_from).asc())


def top_largest_tables(current: DataFrame, n: int = 10, spec: Spec = TABLE_STATS) -> DataFrame:
    """The ``n`` largest tables of each schema: size descending (NULL last), then names.

    The rank filter lets Spark keep at most ``n`` rows per schema in each task
    before the exchange, so a schema with most of the tables still ships only
    ``n`` rows per task.
    """
    w = Window.partitionBy("schema_name").orderBy(
        F.col("table_size_mb").desc_nulls_last(),
        F.col("database_name").asc_nulls_last(),
        F.col("table_name").asc_nulls_last(),
    )
    ranked = current.select("schema_name", "database_name", "table_name", "table_size_mb").withColumn(
        "rank", F.row_number().over(w)
    )
    return ranked.where(F.col("rank") <= n).select(
        "schema_name", F.col("rank").cast("int").alias("rank"), "database_name", "table_name", "table_size_mb"
    )


def schema_size_rollup(current: DataFrame) -> DataFrame:
    """Tables, total size, total rows and the largest size per database and schema."""
    return current.groupBy("database_name", "schema_name").agg(
        F.count(F.lit(1)).alias("tables"),
        F.sum("table_size_mb").cast("bigint").alias("total_size_mb"),
        F.sum("table_rows_estimate").cast("bigint").alias("total_rows_estimate"),
        F.max("table_size_mb").alias("max_size_mb"),
    )


def group_size_rollup(current: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Schemas, tables and total size per allow-list group, plus a grand-total row (NULL group).

    The allow-list is configuration of a few dozen rows and is broadcast.
    """
    groups = allow_list.select("group_name", "schema_name").distinct()
    joined = current.select("schema_name", "table_size_mb").join(F.broadcast(groups), "schema_name")
    out = joined.rollup("group_name").agg(
        F.countDistinct("schema_name").alias("schemas"),
        F.count(F.lit(1)).alias("tables"),
        F.sum("table_size_mb").cast("bigint").alias("total_size_mb"),
        F.grouping_id().alias("__g"),
    )
    return out.select(
        F.when(F.col("__g") == 0, F.col("group_name")).alias("group_name"), "schemas", "tables", "total_size_mb"
    )


def _needs_vacuum(min_unsorted: float, min_size_mb: int) -> Column:
    share = F.lit(min_unsorted).cast(T.DecimalType(5, 2))
    return (F.col("table_unsorted_percent") >= share) & (F.col("table_size_mb") >= F.lit(min_size_mb))


def _is_skewed(max_skew: float) -> Column:
    return F.col("table_skew_rows") > F.lit(max_skew).cast(T.DecimalType(19, 2))


def _has_stale_statistics(max_stale: float) -> Column:
    return F.col("table_statistics_freshness") > F.lit(max_stale).cast(T.DecimalType(5, 2))


def vacuum_candidates(current: DataFrame, min_unsorted: float = 20.0, min_size_mb: int = 100) -> DataFrame:
    """Tables whose unsorted share and size make a sort vacuum worthwhile."""
    unsorted_mb = (
        F.col("table_size_mb").cast(T.DecimalType(20, 0)) * F.col("table_unsorted_percent") / F.lit(100)
    ).cast(T.DecimalType(38, 4))
    return current.where(_needs_vacuum(min_unsorted, min_size_mb)).select(
        "database_name",
        "schema_name",
        "table_name",
        "table_size_mb",
        "table_unsorted_percent",
        unsorted_mb.alias("unsorted_mb"),
    )


def skew_alert(current: DataFrame, max_skew: float = 4.0) -> DataFrame:
    """Tables whose rows are unevenly spread across slices (skew above ``max_skew``)."""
    return current.where(_is_skewed(max_skew)).select(
        "database_name", "schema_name", "table_name", "table_dist_style", "table_skew_rows", "table_size_mb"
    )


def stale_stats_alert(current: DataFrame, max_stale: float = 10.0) -> DataFrame:
    """Tables whose planner statistics staleness is above ``max_stale`` (higher is worse)."""
    return current.where(_has_stale_statistics(max_stale)).select(
        "database_name", "schema_name", "table_name", "table_statistics_freshness", "last_analyzed_at"
    )


def size_growth_rate(history: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """Size growth per day between each table's first version and its open version."""
    vf = F.col(spec.valid_from)
    first = F.min_by(F.struct(F.col("table_size_mb").alias("size"), vf.alias("at")), vf)
    latest = F.max_by(
        F.struct(F.col("table_size_mb").alias("size"), vf.alias("at")),
        F.when(F.col(spec.valid_to).isNull(), vf),
    )
    agg = history.groupBy(*spec.key).agg(first.alias("__f"), latest.alias("__l"))
    days = seconds_between(F.col("__f.at"), F.col("__l.at")) / F.lit(86400.0)
    rate = F.when(
        (days != 0) & F.col("__f.size").isNotNull() & F.col("__l.size").isNotNull(),
        (F.col("__l.size") - F.col("__f.size")).cast("double") / days,
    )
    return agg.select(
        *spec.key,
        F.col("__f.size").alias("first_size_mb"),
        F.col("__l.size").alias("latest_size_mb"),
        days.alias("days"),
        rate.alias("mb_per_day"),
    )


def schema_size_by_batch(accepted: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """Accepted tables and their total size per schema and batch, with the batch's time."""
    return accepted.groupBy("schema_name", spec.batch).agg(
        F.max(spec.time).alias("batch_time"),
        F.count(F.lit(1)).alias("tables"),
        F.sum("table_size_mb").cast("bigint").alias("total_size_mb"),
    ).select("schema_name", spec.batch, "batch_time", "tables", "total_size_mb")


def history_as_of(history: DataFrame, at: dt.datetime, spec: Spec = TABLE_STATS) -> DataFrame:
    """Every version valid at ``at``: started at or before it and not yet ended."""
    t = ntz_literal(at)
    return history.where(
        (F.col(spec.valid_from) <= t) & (F.col(spec.valid_to).isNull() | (F.col(spec.valid_to) > t))
    )


def history_daily_calendar(history: DataFrame, spec: Spec = TABLE_STATS, last_day: dt.date | None = None) -> DataFrame:
    """One row per table and calendar day with the state at the end of that day.

    A version is the end-of-day state for the days from its own start date up
    to the day before the next version's start date (the last version runs to
    the last day, the date of the latest version start in the whole history).
    Days are generated per version, so the work is the size of the output.
    ``last_day`` may be given when the caller knows it more cheaply.
    """
    vf = F.col(spec.valid_from)
    if last_day is None:
        last_day = history.agg(F.to_date(F.max(vf))).first()[0]
    nxt = F.lead(vf).over(_by_version(spec))
    spans = history.select(*spec.key, "table_id", "table_size_mb", "table_rows_estimate", vf).withColumn(
        "__next", nxt
    )
    start = F.to_date(vf)
    end = F.when(F.col("__next").isNull(), F.lit(last_day).cast("date")).otherwise(
        F.date_sub(F.to_date("__next"), 1)
    )
    days = spans.where(start <= end).withColumn("day", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY"))))
    return days.select(*spec.key, "day", "table_id", "table_size_mb", "table_rows_estimate", vf)


def _pairs(history: DataFrame, spec: Spec, cols: Iterable[str]) -> DataFrame:
    w = _by_version(spec)
    out = history
    for c in cols:
        out = out.withColumn("__prev_" + c, F.lag(F.col(c)).over(w))
    return out.withColumn("__has_prev", F.row_number().over(w) > 1)


def change_events(history: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """Each version with a predecessor: which tracked columns changed, and whether re-created."""
    pairs = _pairs(history, spec, spec.tracked).where(F.col("__has_prev"))
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col("__prev_" + c)), F.lit(c)) for c in spec.tracked])
    )
    return pairs.select(
        *spec.key,
        F.col(spec.valid_from),
        changed.alias("changed_columns"),
        (~F.col("table_id").eqNullSafe(F.col("__prev_table_id"))).alias("recreated"),
    )


def change_counts_by_column(history: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """How many version changes of each schema changed each tracked column."""
    events = change_events(history, spec)
    return (
        events.select("schema_name", F.explode("changed_columns").alias("column_name"))
        .groupBy("schema_name", "column_name")
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def recreated_tables(history: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """Versions whose table id differs from the previous version's: a re-creation."""
    pairs = _pairs(history, spec, ["table_id", "table_created_at"]).where(F.col("__has_prev"))
    return pairs.where(~F.col("table_id").eqNullSafe(F.col("__prev_table_id"))).select(
        *spec.key,
        F.col(spec.valid_from).alias("recreated_at"),
        F.col("__prev_table_id").alias("old_table_id"),
        F.col("table_id").alias("new_table_id"),
        F.col("__prev_table_created_at").alias("old_created_at"),
        F.col("table_created_at").alias("new_created_at"),
    )


def dist_style_changes(history: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """Changes of distribution style between consecutive versions of a table."""
    pairs = _pairs(history, spec, ["table_dist_style"]).where(F.col("__has_prev"))
    return pairs.where(~F.col("table_dist_style").eqNullSafe(F.col("__prev_table_dist_style"))).select(
        *spec.key,
        F.col(spec.valid_from).alias("changed_at"),
        F.col("__prev_table_dist_style").alias("old_style"),
        F.col("table_dist_style").alias("new_style"),
    )


def table_lifecycle(history: DataFrame, current: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """First observation, last observation, versions and re-creations per table."""
    pairs = _pairs(history, spec, ["table_id"])
    recreated = F.col("__has_prev") & ~F.col("table_id").eqNullSafe(F.col("__prev_table_id"))
    agg = pairs.groupBy(*spec.key).agg(
        F.min(spec.valid_from).alias("first_seen"),
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(recreated, F.lit(1))).alias("recreations"),
    )
    last = current.groupBy(*spec.key).agg(F.max(spec.time).alias("last_seen"))
    return agg.join(last, on=list(spec.key), how="left").select(
        *spec.key, "first_seen", "last_seen", "versions", "recreations"
    )


def version_durations(history: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """Versions, closed versions, and the mean and longest closed duration per table.

    Durations are summed as whole microseconds (exact) and divided once.
    """
    micros = F.timestamp_diff("MICROSECOND", F.col(spec.valid_from), F.col(spec.valid_to))
    agg = history.groupBy(*spec.key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.col(spec.valid_to)).alias("closed_versions"),
        F.sum(micros).alias("__sum_us"),
        F.max(micros).alias("__max_us"),
    )
    mean = F.col("__sum_us").cast("double") / F.col("closed_versions").cast("double") / F.lit(1_000_000.0)
    return agg.select(
        *spec.key,
        "versions",
        "closed_versions",
        F.when(F.col("closed_versions") > 0, mean).alias("mean_closed_seconds"),
        F.floor(F.col("__max_us") / F.lit(1_000_000)).cast("bigint").alias("max_closed_seconds"),
    )


def changed_between(history: DataFrame, t1: dt.datetime, t2: dt.datetime, spec: Spec = TABLE_STATS) -> DataFrame:
    """Tables valid at ``t2`` that were absent at ``t1`` (added) or have another version (changed)."""
    key = list(spec.key)
    v1 = history_as_of(history, t1, spec).select(
        *key, F.col(spec.valid_from).alias("__vf1"), F.col("table_size_mb").alias("size_t1")
    )
    v2 = history_as_of(history, t2, spec).select(
        *key, F.col(spec.valid_from).alias("__vf2"), F.col("table_size_mb").alias("size_t2")
    )
    joined = v2.join(v1, on=key, how="left")
    status = F.when(F.col("__vf1").isNull(), F.lit("added")).when(
        F.col("__vf1") != F.col("__vf2"), F.lit("changed")
    )
    return (
        joined.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(*key, "status", "size_t1", "size_t2", (F.col("size_t2") - F.col("size_t1")).alias("delta_mb"))
    )


def batch_times(feed: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """Each batch's time: the greatest collection time of its rows."""
    return feed.groupBy(spec.batch).agg(F.max(spec.source_time).alias("batch_time"))


def dropped_tables(current: DataFrame, feed: DataFrame, min_missed: int = 3, spec: Spec = TABLE_STATS) -> DataFrame:
    """Current tables not observed in at least ``min_missed`` batches after their last reading.

    A batch's time is the greatest collection time of its rows. The times of
    batches and of last readings are put in one order, with one row per distinct
    time, and each time counts the batches after it: those of later days, summed
    over one row per day, and those later on its own day.
    """
    t = F.col(spec.time)
    batches = batch_times(feed, spec).select(F.col("batch_time").alias(spec.time), F.lit(1).alias("__n"))
    times = batches.unionByName(current.select(t, F.lit(0).alias("__n"))).where(t.isNotNull())
    times = times.groupBy(t).agg(F.sum("__n").alias("__n")).withColumn("__day", F.to_date(t))
    later_days = Window.orderBy(F.col("__day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later_that_day = Window.partitionBy("__day").orderBy(t.desc()).rowsBetween(Window.unboundedPreceding, -1)
    count_over = lambda window: F.coalesce(F.sum("__n").over(window), F.lit(0))
    days = times.groupBy("__day").agg(F.sum("__n").alias("__n")).select("__day", count_over(later_days).alias("__later"))
    missed = (
        times.withColumn("__same_day", count_over(later_that_day))
        .join(days, on="__day")
        .select(t, (F.col("__later") + F.col("__same_day")).cast("bigint").alias("missed_batches"))
        .where(F.col("missed_batches") >= min_missed)
    )
    return current.select(*spec.key, t).join(missed, on=spec.time).select(*spec.key, t, "missed_batches")


def size_anomalies(accepted: DataFrame, min_steps: int = 10, threshold: float = 3.0, spec: Spec = TABLE_STATS) -> DataFrame:
    """Readings whose log size step is more than ``threshold`` sample deviations from zero.

    Steps are ln(size) - ln(previous size) between consecutive accepted
    readings of a table (both sizes positive); tables need ``min_steps`` steps.
    """
    key = list(spec.key)
    w = Window.partitionBy(*key).orderBy(F.col(spec.time).asc())
    prev = F.lag("table_size_mb").over(w)
    seq = accepted.select(*key, spec.time, "table_size_mb").withColumn("previous_size_mb", prev)
    step = F.when(
        (F.col("previous_size_mb") > 0) & (F.col("table_size_mb") > 0),
        F.log(F.col("table_size_mb").cast("double")) - F.log(F.col("previous_size_mb").cast("double")),
    )
    seq = seq.withColumn("__step", step)
    kw = Window.partitionBy(*key)
    seq = seq.withColumn("__n", F.count("__step").over(kw)).withColumn("__s", F.stddev_samp("__step").over(kw))
    flagged = seq.where(
        (F.col("__n") >= min_steps) & (F.col("__s") > 0) & (F.abs(F.col("__step")) > F.lit(threshold) * F.col("__s"))
    )
    return flagged.select(
        *key, spec.time, "previous_size_mb", "table_size_mb", (F.col("__step") / F.col("__s")).alias("z")
    )


def risk_events(feed: DataFrame) -> DataFrame:
    """Feed rows with a risk event, parsed into type, number, time and message."""
    parsed = feed.where(F.col("risk_event").isNotNull()).select(
        "database", "schema", "table", "mock_id", parse_risk_event("risk_event").alias("__r")
    )
    return parsed.select(
        "database",
        "schema",
        "table",
        "mock_id",
        F.col("__r.risk_type").alias("risk_type"),
        F.col("__r.risk_number").alias("risk_number"),
        F.col("__r.risk_at").alias("risk_at"),
        F.col("__r.message").alias("message"),
    )


def risk_events_by_type(feed: DataFrame) -> DataFrame:
    """Distinct risk events and distinct tables per risk type and UTC day."""
    ev = risk_events(feed).where(F.col("risk_type").isNotNull() & F.col("risk_at").isNotNull())
    per_table = ev.groupBy(
        "risk_type", F.to_date("risk_at").alias("day"), "database", "schema", "table"
    ).agg(F.countDistinct(F.struct("risk_number", "risk_at")).alias("__events"))
    return per_table.groupBy("risk_type", "day").agg(
        F.sum("__events").cast("bigint").alias("events"), F.count(F.lit(1)).alias("tables")
    )


def risk_events_with_table_state(
    feed: DataFrame, history: DataFrame, allow_list, spec: Spec = TABLE_STATS
) -> DataFrame:
    """Each distinct risk event of a monitored table with the table's version valid at the event."""
    from ..operators.lookup import versions_at
    from ..operators.staging import filter_monitored

    ev = risk_events(filter_monitored(feed, allow_list, spec.filter_column)).select(
        F.substring("database", 1, 255).alias("database_name"),
        F.substring("schema", 1, 255).alias("schema_name"),
        F.substring("table", 1, 255).alias("table_name"),
        "risk_type",
        "risk_number",
        "risk_at",
    ).distinct()
    found = versions_at(ev, history, "risk_at", ["table_id", "table_size_mb", spec.valid_from], spec)
    return found.select(
        *ev.columns, "version.table_id", "version.table_size_mb", F.col(f"version.{spec.valid_from}").alias("valid_from")
    )


def overdue_loads(
    history: DataFrame, current: DataFrame, min_pauses: int = 5, spec: Spec = TABLE_STATS
) -> DataFrame:
    """Tables whose row count has stood still for longer than between any two loads before.

    A version with another row count than the one before it is a load. The silence since
    the last load ends at the table's last reading, so a table that is no longer reported
    isn't blamed for the time since. Tables with fewer than ``min_pauses`` pauses between
    loads have no rhythm to break and are left out.
    """
    key, start = list(spec.key), F.col(spec.valid_from)
    count = F.struct("table_rows_estimate")
    loads = history.withColumn("_before", F.lag(count).over(_by_version(spec)))
    loads = loads.where(F.col("_before").isNotNull() & (count != F.col("_before")))
    pause = F.timestamp_diff("MICROSECOND", F.lag(start).over(_by_version(spec)), start)
    rhythm = loads.withColumn("_pause", pause).groupBy(*key).agg(
        F.count(F.lit(1)).alias("loads"), F.max(start).alias("last_load_at"), F.max("_pause").alias("_longest")
    )
    silent = F.timestamp_diff("MICROSECOND", F.col("last_load_at"), F.col(spec.time))
    rhythm = rhythm.where(F.col("loads") > min_pauses).join(current.select(*key, spec.time), key)
    return rhythm.withColumn("_silent", silent).where("_silent > _longest").select(
        *key,
        "loads",
        "last_load_at",
        F.expr("_silent div 1000000").alias("silent_seconds"),
        F.expr("_longest div 1000000").alias("longest_pause_seconds"),
    )


def storage_usage_by_day(history: DataFrame, current: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """Megabyte-hours that each schema occupied on each day, and how many tables it had then.

    A version occupies its size while it is valid, an open one until its table's last
    reading; a NULL size counts as 0. Time is shared out to the days it falls on. Sums are
    exact, in megabyte-microseconds, until the last step.
    """
    key = list(spec.key)
    seen = current.select(*key, F.col(spec.time).alias("_seen"))
    held = history.join(seen, key, "left").select(
        *key,
        F.coalesce("table_size_mb", F.lit(0)).alias("_size"),
        F.col(spec.valid_from).alias("_start"),
        F.coalesce(spec.valid_to, "_seen").alias("_stop"),
    )
    days = F.sequence(F.col("_start").cast("date"), F.col("_stop").cast("date"))
    daily = held.where("_start < _stop").withColumn("day", F.explode(days))
    begins = F.greatest("_start", F.col("day").cast("timestamp_ntz"))
    ends = F.least("_stop", F.date_add("day", 1).cast("timestamp_ntz"))
    daily = daily.withColumn("_held", F.timestamp_diff("MICROSECOND", begins, ends)).where("_held > 0")
    used = F.sum(F.col("_size").cast("decimal(19,0)") * F.col("_held").cast("decimal(12,0)"))
    by_table = daily.groupBy(*key, "day").agg(used.cast("decimal(38,0)").alias("_used"))
    return by_table.groupBy("database_name", "schema_name", "day").agg(
        F.count(F.lit(1)).alias("tables"), (F.sum("_used").cast("double") / 3.6e9).alias("mb_hours")
    )


def alert_episodes(
    accepted: DataFrame,
    min_unsorted: float = 20.0,
    min_size_mb: int = 100,
    max_skew: float = 4.0,
    max_stale: float = 10.0,
    spec: Spec = TABLE_STATS,
) -> DataFrame:
    """Runs of a table's consecutive readings that raise the same alert; ``ended_at`` is NULL while one lasts.

    A reading that does not raise the alert ends the run, one that is missing does
    not. Each run is known by how many readings before it did not raise the alert,
    so one exchange by key serves the windows and the grouping.
    """
    alerts = {
        "unsorted": _needs_vacuum(min_unsorted, min_size_mb),
        "skew": _is_skewed(max_skew),
        "stale_stats": _has_stale_statistics(max_stale),
    }
    time = F.col(spec.time)
    ordered = Window.partitionBy(*spec.key).orderBy(time.asc())
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    raised = [
        F.when(cond, F.struct(F.lit(name).alias("alert"), F.count(F.when(~F.coalesce(cond, F.lit(False)), 1)).over(so_far).alias("run")))
        for name, cond in alerts.items()
    ]
    readings = accepted.select(
        *spec.key, time, F.lead(time).over(ordered).alias("__next"), F.array_compact(F.array(*raised)).alias("__raised")
    )
    runs = readings.select(*spec.key, time, "__next", F.inline("__raised"))
    return runs.groupBy(*spec.key, "alert", "run").agg(
        F.min(time).alias("started_at"),
        F.max(time).alias("last_raised_at"),
        F.max_by("__next", time).alias("ended_at"),
        F.count(F.lit(1)).alias("readings"),
    ).drop("run")


def stale_then_vacuumed(history: DataFrame, min_drop: float = 20.0, spec: Spec = TABLE_STATS) -> DataFrame:
    """Versions whose unsorted share fell by ``min_drop`` points or more while the table id stayed: a vacuum ran."""
    pairs = _pairs(history, spec, ["table_id", "table_unsorted_percent", "table_size_mb"])
    drop = F.col("__prev_table_unsorted_percent") - F.col("table_unsorted_percent")
    same = F.col("table_id").eqNullSafe(F.col("__prev_table_id"))
    return pairs.where(F.col("__has_prev") & same & (drop >= F.lit(min_drop).cast(T.DecimalType(5, 2)))).select(
        *spec.key,
        F.col(spec.valid_from).alias("vacuumed_at"),
        F.col("__prev_table_unsorted_percent").alias("unsorted_before"),
        F.col("table_unsorted_percent").alias("unsorted_after"),
        F.col("__prev_table_size_mb").alias("size_before_mb"),
        F.col("table_size_mb").alias("size_after_mb"),
    )


def size_change_causes(history: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """Per schema and day, how much storage new, re-created, grown and shrunk tables added or freed.

    A missing previous version or size counts as 0, so a schema's changes add up
    to the size of its open versions.
    """
    pairs = _pairs(history, spec, ["table_id", "table_size_mb"])
    change = F.coalesce("table_size_mb", F.lit(0)) - F.coalesce("__prev_table_size_mb", F.lit(0))
    cause = (
        F.when(~F.col("__has_prev"), "new")
        .when(~F.col("table_id").eqNullSafe(F.col("__prev_table_id")), "recreated")
        .when(change > 0, "grown")
        .when(change < 0, "shrunk")
    )
    changes = pairs.select("schema_name", F.to_date(spec.valid_from).alias("day"), cause.alias("cause"), change.alias("change"))
    return (
        changes.where("cause is not null")
        .groupBy("schema_name", "day", "cause")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("change").cast("bigint").alias("change_mb"))
    )


def schema_churn_by_week(history: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """Versions opened per schema and week (from Monday), with those of newly tracked tables apart.

    Versions are counted per table first, so a noisy schema is not gathered in one task.
    """
    day = F.to_date(spec.valid_from)
    first = F.row_number().over(_by_version(spec)) == 1
    versions = history.select(*spec.key, F.date_sub(day, F.weekday(day)).alias("week_start"), first.cast("long").alias("first"))
    per_table = versions.groupBy(*spec.key, "week_start").agg(F.count(F.lit(1)).alias("versions"), F.sum("first").alias("first"))
    return per_table.groupBy("schema_name", "week_start").agg(
        F.sum("versions").alias("versions"), F.sum("first").alias("first_versions"), F.count(F.lit(1)).alias("tables")
    )
