"""The tracking jobs over a monitoring folder, each returning a DataFrame.

Every function takes ``(spark, folder)``, where ``folder`` holds the
monitoring tables (see :class:`~tablewatch.sources.dataset.Dataset`). Jobs that
publish state write it under a fresh folder below ``spark.checkpoint.dir``
and return what they read back from the committed version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.history import apply_scd2, detect_changes, project_history, retire
from ..operators.incremental import (
    dedupe_readings,
    filter_after_mark,
    high_water_mark,
    list_batches,
    mark_value,
    pending_batches,
    upsert,
)
from ..operators.repair import repair_history
from ..operators.staging import complete_keys, normalize, select_batch, stage, stamp_observed_at, with_position
from ..sources.dataset import Dataset
from ..sources.store import StateStore, fresh_dir, read_history, replace_table, write_history
from ..sources.tables import drop_incomplete
from .compaction import compact
from .tracking import TrackedState, backfill, refresh, refresh_live, replay, stage_feed

# The check batch for single-batch jobs is a parameter; these pick it from the feed.


def smallest_batch(feed: DataFrame, batch: str = "mock_id") -> int | None:
    row = feed.agg(F.min(batch)).first()
    return None if row is None else row[0]


def largest_batch(feed: DataFrame, batch: str = "mock_id") -> int | None:
    row = feed.agg(F.max(batch)).first()
    return None if row is None else row[0]


def stage_feed_batch(spark: SparkSession, folder: str, batch_id: int | str | None = None) -> DataFrame:
    """Stage one feed batch (default: the smallest id), store it as a full-refresh table, read it back."""
    ds = Dataset(spark, folder)
    feed = ds.feed()
    if batch_id is None:
        batch_id = smallest_batch(feed)
    staged = stage(feed, ds.allow_list, ds.spec, batch_id=batch_id)
    name = replace_table(spark, staged, "table_info_tmp", "monitoring", warehouse=fresh_dir(spark, "warehouse"))
    return spark.table(name).select(*ds.spec.staged_columns).orderBy(
        *[F.col(k).asc_nulls_last() for k in ds.spec.key]
    )


def stage_live_snapshot(spark: SparkSession, folder: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Stage the live view with one UTC run time and store it as a full-refresh table."""
    ds = Dataset(spark, folder)
    now = run_time or dt.datetime.now(dt.UTC).replace(tzinfo=None)
    staged = stage(ds.live(), ds.allow_list, ds.spec, now=now)
    name = replace_table(spark, staged, "table_info_tmp", "monitoring", warehouse=fresh_dir(spark, "warehouse"))
    return spark.table(name).select(*ds.spec.staged_columns)


def _replay_into_store(spark: SparkSession, ds: Dataset, state: TrackedState | None) -> StateStore:
    """Replay from ``state`` (or empty state) and publish into a new store."""
    store = StateStore(spark, fresh_dir(spark, "state"), ds.spec)
    store.commit(replay(state, ds.feed(), ds.allow_list, ds.spec))
    return store


def _seed_store(store: StateStore, state: TrackedState) -> None:
    """Publish given state tables as a store's first version."""
    import uuid

    spec = store.spec
    attempt = uuid.uuid4().hex
    state.current.select(*spec.staged_columns).write.mode("errorifexists").parquet(
        f"{store.root}/current/attempt={attempt}"
    )
    hist = state.history
    write_history(hist.where(F.col(spec.valid_to).isNull()), f"{store.root}/history_open/attempt={attempt}", spec)
    write_history(
        hist.where(F.col(spec.valid_to).isNotNull()), f"{store.root}/history_closed/attempt={attempt}", spec
    )
    store.log.commit((store.version() or 0) + 1, attempt)


def replay_history_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The type-2 history after replaying the whole feed from empty state (lazy, not stored)."""
    ds = Dataset(spark, folder)
    return replay(None, ds.feed(), ds.allow_list, ds.spec).history


def replay_current(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every batch from empty state, publish, and return the committed current table."""
    ds = Dataset(spark, folder)
    return _replay_into_store(spark, ds, None).read().current


def replay_history(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every batch from empty state, publish, and return the committed history."""
    ds = Dataset(spark, folder)
    return _replay_into_store(spark, ds, None).read().history


def backfill_late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Work readings that tracking rejected as late into both tables, publish them, return the history."""
    ds = Dataset(spark, folder)
    store = StateStore(spark, fresh_dir(spark, "state"), ds.spec)
    store.commit(backfill(ds.feed(), ds.allow_list, ds.spec))
    return store.read().history


def _stored_state(ds: Dataset) -> TrackedState:
    return TrackedState(ds.state_current(), ds.state_history())


def resume_replay_current(spark: SparkSession, folder: str) -> DataFrame:
    """Catch up on pending batches from the stored state and return the new current table."""
    ds = Dataset(spark, folder)
    return _replay_into_store(spark, ds, _stored_state(ds)).read().current


def resume_replay_history(spark: SparkSession, folder: str) -> DataFrame:
    """Catch up on pending batches from the stored state and return the new history."""
    ds = Dataset(spark, folder)
    return _replay_into_store(spark, ds, _stored_state(ds)).read().history


def _refresh_into_store(spark: SparkSession, ds: Dataset, as_of: dt.datetime | None = None) -> StateStore:
    store = StateStore(spark, fresh_dir(spark, "state"), ds.spec)
    store.commit(refresh(_stored_state(ds), ds.feed(), ds.allow_list, ds.spec, as_of=as_of))
    return store


def refresh_current(spark: SparkSession, folder: str) -> DataFrame:
    """One cycle on the earliest pending batch over the stored state: the new current table."""
    return _refresh_into_store(spark, Dataset(spark, folder)).read().current


def refresh_history(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """One cycle on the earliest pending batch over the stored state: the new history."""
    return _refresh_into_store(spark, Dataset(spark, folder), as_of).read().history


def _live_into_store(spark: SparkSession, ds: Dataset, run_time: dt.datetime | None) -> StateStore:
    store = StateStore(spark, fresh_dir(spark, "state"), ds.spec)
    now = run_time or dt.datetime.now(dt.UTC).replace(tzinfo=None)
    store.commit(refresh_live(_stored_state(ds), ds.live(), ds.allow_list, now, ds.spec))
    return store


def live_refresh_current(spark: SparkSession, folder: str, run_time: dt.datetime | None = None) -> DataFrame:
    """One production cycle on the live view at the run's UTC time: the new current table."""
    return _live_into_store(spark, Dataset(spark, folder), run_time).read().current


def live_refresh_history(spark: SparkSession, folder: str, run_time: dt.datetime | None = None) -> DataFrame:
    """One production cycle on the live view at the run's UTC time: the new history."""
    return _live_into_store(spark, Dataset(spark, folder), run_time).read().history


RETIRED_AT = dt.datetime(2026, 10, 1)


def retire_dropped_tables(spark: SparkSession, folder: str, retired_at: dt.datetime = RETIRED_AT) -> DataFrame:
    """Stop tracking tables that the live view no longer lists, publish both tables, return the history."""
    ds = Dataset(spark, folder)
    current, history = retire(ds.state_current(), ds.state_history(), normalize(ds.live(), ds.spec), retired_at, ds.spec)
    store = StateStore(spark, fresh_dir(spark, "state"), ds.spec)
    _seed_store(store, TrackedState(current, history))
    return store.read().history


def repair_stored_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the stored history so that no versions overlap, store it and read it back."""
    ds = Dataset(spark, folder)
    location = fresh_dir(spark, "history")
    write_history(repair_history(ds.state_history(), ds.spec), location, ds.spec)
    return read_history(spark, location, ds.spec)


# Single operators over the folder's tables.


def normalize_feed(spark: SparkSession, folder: str) -> DataFrame:
    ds = Dataset(spark, folder)
    return normalize(ds.feed(), ds.spec)


def stamp_feed_observed_at(spark: SparkSession, folder: str) -> DataFrame:
    ds = Dataset(spark, folder)
    return stamp_observed_at(ds.feed(), ds.spec).select("database", "schema", "table", "mock_id", ds.spec.time)


def filter_monitored_feed(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.staging import filter_monitored

    ds = Dataset(spark, folder)
    return filter_monitored(ds.feed(), ds.allow_list, ds.spec.filter_column)


def select_largest_batch(spark: SparkSession, folder: str, batch_id: int | str | None = None) -> DataFrame:
    ds = Dataset(spark, folder)
    feed = ds.feed()
    if batch_id is None:
        batch_id = str(largest_batch(feed))
    return select_batch(feed, batch_id, ds.spec.batch)


def filter_feed_after_mark(spark: SparkSession, folder: str) -> DataFrame:
    ds = Dataset(spark, folder)
    staged = stage(ds.feed(), ds.allow_list, ds.spec)
    mark = mark_value(ds.state_current(), ds.spec.time)
    return filter_after_mark(staged, mark, ds.spec.time)


def project_current_history(spark: SparkSession, folder: str) -> DataFrame:
    ds = Dataset(spark, folder)
    return project_history(ds.state_current(), ds.spec)


def _first_batch_staged(ds: Dataset) -> DataFrame:
    feed = ds.feed()
    return stage(feed, ds.allow_list, ds.spec, batch_id=smallest_batch(feed))


def upsert_first_batch(spark: SparkSession, folder: str) -> DataFrame:
    ds = Dataset(spark, folder)
    return upsert(ds.state_current(), _first_batch_staged(ds), ds.spec.key)


def detect_first_batch_changes(spark: SparkSession, folder: str) -> DataFrame:
    ds = Dataset(spark, folder)
    labelled = detect_changes(_first_batch_staged(ds), ds.state_history(), ds.spec)
    return labelled.select(*ds.spec.key, ds.spec.time, "change")


def apply_first_batch_scd2(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    ds = Dataset(spark, folder)
    staged = _first_batch_staged(ds)
    source = dedupe_readings(staged.where(complete_keys(staged, ds.spec.key) & F.col(ds.spec.time).isNotNull()), ds.spec)
    return apply_scd2(ds.state_history(), source, ds.spec, as_of)


def order_first_batch_by_key(spark: SparkSession, folder: str) -> DataFrame:
    ds = Dataset(spark, folder)
    return with_position(_first_batch_staged(ds), ds.spec.key)


def feed_entity_keys(spark: SparkSession, folder: str) -> DataFrame:
    from ..functions.keys import entity_key

    ds = Dataset(spark, folder)
    triples = ds.feed().select("database", "schema", "table").distinct()
    return triples.withColumn("entity_key", entity_key("database", "schema", "table"))


def stored_mark(spark: SparkSession, folder: str) -> DataFrame:
    ds = Dataset(spark, folder)
    return high_water_mark(ds.state_current(), ds.spec.time)


def feed_batches(spark: SparkSession, folder: str) -> DataFrame:
    ds = Dataset(spark, folder)
    return list_batches(ds.feed(), ds.spec)


def feed_pending_batches(spark: SparkSession, folder: str) -> DataFrame:
    ds = Dataset(spark, folder)
    mark = mark_value(ds.state_current(), ds.spec.time)
    return pending_batches(ds.feed(), mark, ds.spec)


def dedupe_batch_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One staged reading per table and batch by the tie rule, with its batch id."""
    ds = Dataset(spark, folder)
    rows = dedupe_readings(stage_feed(ds.feed(), ds.allow_list, ds.spec), ds.spec, ds.spec.batch)
    return rows.withColumnRenamed(ds.spec.batch, "batch_id")


def scan_feed_table(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).feed()


def read_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the folder's stored state into a store, then read its current table back."""
    ds = Dataset(spark, folder)
    store = StateStore(spark, fresh_dir(spark, "state"), ds.spec)
    _seed_store(store, _stored_state(ds))
    from ..sources.store import read_state

    return read_state(spark, store.root, "current", ds.spec)


def load_catalog_table(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).catalog()


def drop_incomplete_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return drop_incomplete(Dataset(spark, folder).catalog())


def replace_staged_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the first staged batch twice as a full-refresh table in ' monitoring '; read it back."""
    ds = Dataset(spark, folder)
    staged = _first_batch_staged(ds)
    warehouse = fresh_dir(spark, "warehouse")
    replace_table(spark, staged, "table_info_tmp", " monitoring ", warehouse=warehouse)
    name = replace_table(spark, staged, "table_info_tmp", " monitoring ", warehouse=warehouse)
    return spark.table(name).select(*ds.spec.staged_columns)


def append_feed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Append every batch of the feed to a new feed store, then read the store back.

    Each batch is one append call (one write job), in batch-id order; the
    first call starts the store with ``recreate``. The feed is laid out by batch
    once, so each call reads only its own batch.
    """
    from ..sources.store import FeedStore

    ds = Dataset(spark, folder)
    whole, by_batch = ds.feed(), fresh_dir(spark, "batches")
    whole.hint("rebalance", ds.spec.batch).write.partitionBy(ds.spec.batch).parquet(by_batch)
    feed = spark.read.schema(whole.schema).parquet(by_batch).select(*whole.columns)
    store = FeedStore(spark, fresh_dir(spark, "feed"), ds.spec.batch)
    ids = [r[0] for r in feed.select(ds.spec.batch).distinct().orderBy(ds.spec.batch).collect()]
    for i, b in enumerate(ids):
        store.append_batch(feed.where(F.col(ds.spec.batch) == F.lit(b)), recreate=(i == 0))
    return store.read()


def compact_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Split the feed into the rows that tracking needs, which are returned, and an archive of all others."""
    ds = Dataset(spark, folder)
    return compact(ds.feed(), ds.allow_list, fresh_dir(spark, "feed"), fresh_dir(spark, "archive"), ds.spec)


def write_replayed_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store the replayed history clustered by validity end and key; read it back."""
    ds = Dataset(spark, folder)
    location = fresh_dir(spark, "history")
    write_history(replay_history_frame(spark, folder), location, ds.spec)
    return read_history(spark, location, ds.spec)


# Statistics collection over Spark tables.

# Declared layout of the measured shared tables: distribution key and sort key.
SHARED_TABLE_LAYOUTS = {
    "region": (None, None),
    "nation": (None, None),
    "orders": ("o_orderkey", "o_orderdate"),
    "lineitem": ("l_orderkey", "l_shipdate"),
    "events": ("user_id", "ts"),
}
COLLECTION_TIME = dt.datetime(2026, 10, 1)
CAPACITY_MB = 1_000_000


def _shared_tables(folder: str):
    from ..sources.collect import TableLayout

    return {
        name: (f"{folder.rstrip('/')}/{name}.parquet", TableLayout(dist, sort))
        for name, (dist, sort) in SHARED_TABLE_LAYOUTS.items()
    }


def collect_shared_table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the folder's shared tables: one statistics-feed row per table."""
    from ..sources.collect import collect_table_stats

    return collect_table_stats(spark, _shared_tables(folder))


def stamp_first_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Stamp the smallest batch's rows as a new batch collected at the collection time."""
    from ..operators.stamp import stamp_batch

    feed = Dataset(spark, folder).feed()
    rows = feed.where(F.col("mock_id") == F.lit(smallest_batch(feed)))
    return stamp_batch(rows, COLLECTION_TIME, CAPACITY_MB)


def collect_and_track(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled monitoring job: measure, stamp, append to the feed store, track current state."""
    from ..operators.stamp import stamp_batch
    from ..sources.collect import collect_table_stats
    from ..sources.store import FeedStore

    stats = collect_table_stats(spark, _shared_tables(folder), created_from_files=True)
    batch = stamp_batch(stats, COLLECTION_TIME, CAPACITY_MB)
    feed_store = FeedStore(spark, fresh_dir(spark, "feed"))
    feed_store.append_batch(batch)
    state = StateStore(spark, fresh_dir(spark, "state"))
    result = refresh(state.state(), feed_store.read(), ["shared"])
    state.commit(result)
    return state.read().current
