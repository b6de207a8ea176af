"""Incremental loading: high-water mark, late-row gate, batch discovery, upsert, de-duplication."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import ntz_literal
from ..spec import TABLE_STATS, Spec


def high_water_mark(current: DataFrame | None, time: str = "last_analyzed_at") -> DataFrame:
    """One row with the greatest observation time of ``current`` (NULL if there is none)."""
    if current is None:
        raise ValueError("current table is absent")
    return current.agg(F.max(F.col(time)).alias("mark"))


def mark_value(current: DataFrame | None, time: str = "last_analyzed_at") -> dt.datetime | None:
    """The mark as a value; an absent or empty table gives ``None`` (first load)."""
    if current is None:
        return None
    return high_water_mark(current, time).first()["mark"]


def filter_after_mark(df: DataFrame, mark: dt.datetime | None, time: str = "last_analyzed_at") -> DataFrame:
    """Keep rows strictly newer than the mark; keep all timed rows on first load.

    The mark is global, not per key: a row at or before it is dropped even if its
    key is new. Rows without a time never pass, since they cannot start a version.
    """
    cond = F.col(time).isNotNull()
    if mark is not None:
        cond = cond & (F.col(time) > ntz_literal(mark))
    return df.where(cond)


def upsert(current: DataFrame | None, incoming: DataFrame, key: Iterable[str] = TABLE_STATS.key) -> DataFrame:
    """Replace every current row whose key is incoming, add new keys, keep the rest.

    Keys compare exactly on the separate columns and a NULL part never matches.
    Every incoming row is kept, so repeated incoming keys give several rows.
    Nothing is deleted. The anti join only needs the distinct incoming keys.
    """
    key = list(key)
    if current is None:
        return incoming
    cols = current.columns
    keys = incoming.select(*key).where(_complete(key)).distinct()
    kept = current.join(keys, on=key, how="left_anti")
    return kept.select(*cols).unionByName(incoming.select(*cols))


def _complete(key: Iterable[str]):
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def dedupe_readings(
    staged: DataFrame, spec: Spec = TABLE_STATS, batch: str | None = None, carry: Iterable[str] = ()
) -> DataFrame:
    """Keep one row per key (and batch): latest time, then the greatest other columns.

    The remaining staged columns are compared in staged order with NULL lowest.
    This is a ``max`` over a struct. A 64-bit hash of the group leads the grouping
    columns: the sort-based aggregation then orders rows by a number instead of by
    long names that share their first bytes.

    That aggregation sorts all rows of a task in memory, and a well compressed file
    gives a task millions of them. So rows are dealt out by group before it, not
    after a partial step; a table reported very often is spread by batch.

    Columns named in ``carry`` come last in the comparison and in the result.
    """
    group = list(spec.key) + ([batch] if batch else [])
    order = [spec.time, *spec.order_columns, *carry]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("__best")
    out = staged.withColumn("__h", F.xxhash64(*group)).repartition("__h").groupBy("__h", *group).agg(best)
    picked = {c: F.col("__best." + c).alias(c) for c in order}
    cols = [picked.get(c, F.col(c)) for c in spec.staged_columns]
    if batch:
        cols.append(F.col(batch))
    return out.select(*cols, *(picked[c] for c in carry))


def batch_index(
    feed: DataFrame,
    spec: Spec = TABLE_STATS,
    staged_filter=None,
    mark: dt.datetime | None = None,
    staged: DataFrame | None = None,
) -> DataFrame:
    """One row per batch with its processing position and late-row gate.

    ``first_created_at`` is the earliest collection time over all the batch's
    rows; batches are processed by it (NULL last), then by batch id. ``gate`` is
    the greatest staged time of every earlier batch, or the stored mark if that
    is greater: a row is accepted only when strictly after its batch's gate. A
    rejected row never raises the mark, and including it in the running maximum
    cannot change the result, so the gate equals a batch-by-batch loop.
    ``pending`` marks batches with a staged row after the stored mark, so one with
    only unmonitored, nameless or late rows never holds up later ones. The staged
    maximum comes from ``staged_filter`` on the raw rows (one scan), or from the
    ``staged`` rows when the allow-list is itself a table.

    The index has one row per batch, so its unpartitioned windows are cheap.
    """
    t = F.col(spec.source_time)
    aggs = [F.min(t).alias("first_created_at")]
    if staged is None:
        staged_t = F.when(staged_filter, t) if staged_filter is not None else t
        aggs.append(F.max(staged_t).alias("__staged_max"))
    idx = feed.groupBy(F.col(spec.batch)).agg(*aggs)
    if staged is not None:
        smax = staged.groupBy(F.col(spec.batch)).agg(F.max(spec.time).alias("__staged_max"))
        idx = idx.join(smax, on=spec.batch, how="left")
    w = Window.orderBy(F.col("first_created_at").asc_nulls_last(), F.col(spec.batch).asc())
    idx = idx.withColumn("seq", F.row_number().over(w))
    staged_max = F.col("__staged_max")
    pending = staged_max.isNotNull() if mark is None else F.coalesce(staged_max > ntz_literal(mark), F.lit(False))
    gate = F.max("__staged_max").over(w.rowsBetween(Window.unboundedPreceding, -1))
    if mark is not None:
        gate = F.greatest(gate, ntz_literal(mark))
    return idx.withColumn("gate", gate).withColumn("pending", pending).drop("__staged_max")


def list_batches(feed: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """Every batch with its earliest collection time, oldest first (NULL last, ties by id)."""
    idx = feed.groupBy(F.col(spec.batch)).agg(F.min(spec.source_time).alias("first_created_at"))
    w = Window.orderBy(F.col("first_created_at").asc_nulls_last(), F.col(spec.batch).asc())
    return idx.withColumn("position", F.row_number().over(w).cast("int"))


def pending_batches(feed: DataFrame, mark: dt.datetime | None, spec: Spec = TABLE_STATS) -> DataFrame:
    """Batches with rows after the mark, ordered by their earliest such row.

    The rows are filtered first and grouped after, ignoring the allow-list; with
    nothing pending the result is empty.
    """
    rows = feed if mark is None else feed.where(F.col(spec.source_time) > ntz_literal(mark))
    return list_batches(rows, spec)
