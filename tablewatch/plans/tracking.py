"""The tracking jobs: replay every pending batch, refresh one cycle, or refresh from a live view.

Each job turns a feed (or one live snapshot) plus the stored state into the
next state: the current table (the last accepted reading per key) and the
type-2 history of the tracked columns. Replay handles all pending batches in
one plan, without a driver loop, and gives the same result as refreshing one
batch at a time, oldest first:

1. stage the feed, drop rows without a complete key or a time;
2. index the batches (one row per batch): processing order and late-row gate;
3. keep rows strictly after their batch's gate, one reading per key and batch;
4. sequence each key's readings by time (one exchange by key, one sort);
5. current: the last reading per key, upserted into the stored current table;
6. history: readings that differ from their predecessor open versions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import ntz_literal
from ..operators.history import HistoryUpdate, current_rows, evolve, sequence_readings
from ..operators.incremental import batch_index, dedupe_readings, mark_value, upsert
from ..operators.staging import complete_keys, stage
from ..spec import TABLE_STATS, Spec, flatten_allow_list

# Largest batch index that is broadcast to the join with the staged rows. The
# index has one small row per batch, so this bounds the broadcast at a few MB.
BROADCAST_BATCH_LIMIT = 200_000

# Most pending batches that are named in a filter; more are joined instead.
INLINE_BATCH_LIMIT = 10_000

AllowList = Mapping[str, Iterable[str]] | Iterable[str] | DataFrame


@dataclass
class TrackedState:
    """A current table and its history; either may be absent (first load)."""

    current: DataFrame | None
    history: DataFrame | None


@dataclass
class CycleResult:
    """The outcome of one tracking job, as lazy DataFrames.

    ``sequenced`` holds the accepted readings ordered per key; both outputs
    derive from it, so a writer can persist it once and :meth:`rebuild`.
    """

    current: DataFrame
    update: HistoryUpdate
    sequenced: DataFrame
    state: TrackedState | None
    spec: Spec
    as_of: dt.datetime | None = None

    @property
    def history(self) -> DataFrame:
        return self.update.history()

    def rebuild(self, sequenced: DataFrame) -> CycleResult:
        return apply_sequenced(self.state, sequenced, self.spec, self.as_of)


def staged_filter(allow_list: AllowList, spec: Spec) -> object:
    """The staging predicate on raw feed columns (monitored, complete key, timed)."""
    if isinstance(allow_list, DataFrame):
        return None
    cond = F.col(spec.filter_column).isin(flatten_allow_list(allow_list))
    for src in spec.source_key:
        cond = cond & F.col(src).isNotNull()
    return cond & F.col(spec.source_time).isNotNull()


def stage_feed(
    feed: DataFrame, allow_list: AllowList, spec: Spec = TABLE_STATS, carry: Iterable[str] = ()
) -> DataFrame:
    """Staged rows of every batch with their batch id; rows without key or time dropped."""
    staged = stage(feed, allow_list, spec, keep_batch=True, carry=carry)
    return staged.where(complete_keys(staged, spec.key) & F.col(spec.time).isNotNull())


def _small_index(index: DataFrame) -> DataFrame:
    """The batch index as a local table when it has at most BROADCAST_BATCH_LIMIT rows.

    The index holds one row per batch, a bound set by the batch schedule and not
    by the data volume. Taking it once as a local table lets Spark broadcast it
    with a known size and keeps the feed aggregation from running twice; past
    the limit it stays distributed and is joined without a broadcast.
    """
    rows = index.limit(BROADCAST_BATCH_LIMIT + 1).collect()
    if len(rows) > BROADCAST_BATCH_LIMIT:
        return index
    return F.broadcast(index.sparkSession.createDataFrame(rows, index.schema))


def _pending_rows(feed: DataFrame, mark: dt.datetime, spec: Spec) -> DataFrame:
    """All rows of the batches that hold a row after the mark.

    Both scans filter on stored columns: the first on the time, the second on the
    batch, which also prunes the partitions of a feed store.
    """
    pending = feed.where(F.col(spec.source_time) > ntz_literal(mark)).select(spec.batch).distinct()
    ids = [r[0] for r in pending.limit(INLINE_BATCH_LIMIT + 1).collect()]
    if len(ids) > INLINE_BATCH_LIMIT:
        return feed.join(pending, on=spec.batch, how="left_semi")
    return feed.where(F.col(spec.batch).isin(ids))


def accepted_readings(
    feed: DataFrame,
    allow_list: AllowList,
    spec: Spec = TABLE_STATS,
    mark: dt.datetime | None = None,
    first_pending_only: bool = False,
    carry: Iterable[str] = (),
) -> DataFrame:
    """Rows that pass the late-row gate, one per key and batch, with their batch id.

    ``mark`` is the stored high-water mark (``None`` for first load). With
    ``first_pending_only`` only the earliest pending batch is taken, gated by
    the mark alone: one refresh cycle. Batches without a row after the mark can
    add nothing and are not read. Feed columns named in ``carry`` stay with their
    reading; of rows that stage alike the one with their greatest values counts.
    """
    if mark is not None:
        feed = _pending_rows(feed, mark, spec)
    pred = staged_filter(allow_list, spec)
    staged = stage_feed(feed, allow_list, spec, carry)
    index = _small_index(batch_index(feed, spec, pred, mark, staged=staged if pred is None else None))
    if first_pending_only:
        first = index.where(F.col("pending")).orderBy("seq").select(spec.batch).first()
        if first is None:
            return staged.limit(0)
        batch_id = first[0]
        rows = staged.where(F.col(spec.batch) == F.lit(batch_id))
        if mark is not None:
            rows = rows.where(F.col(spec.time) > ntz_literal(mark))
    else:
        gates = index.select(spec.batch, "gate")
        rows = staged.join(gates, on=spec.batch, how="inner")
        rows = rows.where(F.col("gate").isNull() | (F.col(spec.time) > F.col("gate"))).drop("gate")
    return dedupe_readings(rows, spec, spec.batch, carry)


def _stored(state: TrackedState | None) -> tuple[DataFrame | None, DataFrame | None]:
    """The stored tables, as given: an empty table behaves like an absent one
    because its mark is NULL (first load) and the joins find nothing in it."""
    if state is None:
        return None, None
    return state.current, state.history


def apply_readings(
    state: TrackedState | None,
    accepted: DataFrame,
    spec: Spec = TABLE_STATS,
    as_of: dt.datetime | None = None,
) -> CycleResult:
    """Apply gated readings to the stored state: upsert current, evolve history."""
    return apply_sequenced(state, sequence_readings(accepted, spec), spec, as_of)


def apply_sequenced(
    state: TrackedState | None,
    sequenced: DataFrame,
    spec: Spec = TABLE_STATS,
    as_of: dt.datetime | None = None,
) -> CycleResult:
    current, history = _stored(state)
    new_current = upsert(current, current_rows(sequenced, spec), spec.key)
    update = evolve(history, sequenced, spec, as_of)
    return CycleResult(new_current, update, sequenced, state, spec, as_of)


def replay(
    state: TrackedState | None,
    feed: DataFrame,
    allow_list: AllowList,
    spec: Spec = TABLE_STATS,
) -> CycleResult:
    """Catch up on every pending batch, oldest first, in one plan.

    An empty stored current table counts as first load. The result equals
    refreshing one batch at a time; a second replay over the same feed finds
    nothing after the new mark and leaves the state unchanged.
    """
    current, _ = _stored(state)
    mark = mark_value(current, spec.time)
    accepted = accepted_readings(feed, allow_list, spec, mark)
    return apply_readings(state, accepted, spec)


def backfill(feed: DataFrame, allow_list: AllowList, spec: Spec = TABLE_STATS) -> CycleResult:
    """Track the whole feed anew by the time of its readings, late ones included.

    Replay rejects a reading that is older than an earlier batch, and with it whole
    batches that arrive late. Here each reading counts at its own time, whatever batch
    brought it, so the order of arrival doesn't matter. Of a key's readings with the same
    time one counts, by the usual tie rule. Where no row was late the result is replay's.
    """
    staged = stage_feed(feed, allow_list, spec).drop(spec.batch).withColumn("_at", F.col(spec.time))
    return apply_readings(None, dedupe_readings(staged, spec, "_at").drop("_at"), spec)


def refresh(
    state: TrackedState | None,
    feed: DataFrame,
    allow_list: AllowList,
    spec: Spec = TABLE_STATS,
    as_of: dt.datetime | None = None,
) -> CycleResult:
    """One cycle: the earliest pending batch, gated by the stored mark, applied to the state."""
    current, _ = _stored(state)
    mark = mark_value(current, spec.time)
    accepted = accepted_readings(feed, allow_list, spec, mark, first_pending_only=True)
    return apply_readings(state, accepted, spec, as_of)


def refresh_live(
    state: TrackedState | None,
    live: DataFrame,
    allow_list: AllowList,
    run_time: dt.datetime,
    spec: Spec = TABLE_STATS,
) -> CycleResult:
    """One production cycle on a live statistics snapshot taken at ``run_time`` (UTC).

    Every staged row carries ``run_time``; rows without a complete key are
    dropped and one reading per key is kept by the usual tie rule. The stored
    mark still gates the rows, so a clock that went backwards loads nothing.
    """
    current, _ = _stored(state)
    mark = mark_value(current, spec.time)
    staged = stage(live, allow_list, spec, now=run_time)
    staged = staged.where(complete_keys(staged, spec.key))
    if mark is not None and run_time <= mark:
        staged = staged.limit(0)
    accepted = dedupe_readings(staged, spec)
    return apply_readings(state, accepted, spec)
