"""Type-2 history: change detection and version maintenance.

A version holds the columns of the row that opened it. It is valid from that
row's observation time (inclusive) until the observation that changed one of
the tracked columns (exclusive), and open (``valid_to`` NULL) until then.
Only open versions take part in any join; closed versions are never touched.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import ntz_literal
from ..functions.keys import tracked_struct, version_id
from ..spec import TABLE_STATS, Spec

_T = "__t"
_H = "__kh"


def project_history(current: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """Narrow staged rows to the payload columns that history stores, in staged order."""
    return current.select(*spec.payload_columns)


def open_versions(history: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    return history.where(F.col(spec.valid_to).isNull())


def closed_versions(history: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    return history.where(F.col(spec.valid_to).isNotNull())


def detect_changes(source: DataFrame, history: DataFrame | None, spec: Spec = TABLE_STATS) -> DataFrame:
    """Label each source row ``new``, ``changed`` or ``unchanged`` against its open versions.

    ``unchanged`` if some open version of the key has all tracked columns equal
    (NULL equals NULL); ``new`` if the key has no open version. A NULL key part
    never matches. The comparison is a per-key aggregate over open versions,
    joined back to the source on the key.
    """
    key = list(spec.key)
    if history is None:
        return source.withColumn("change", F.lit("new"))
    opened = open_versions(history, spec)
    keys = opened.select(*key).distinct().withColumn("__has_open", F.lit(True))
    values = (
        opened.select(*[F.col(k).alias("__o_" + k) for k in key], *[F.col(c).alias("__o_" + c) for c in spec.tracked])
        .distinct()
        .withColumn("__equal", F.lit(True))
    )
    cond = None
    for c in key:
        part = F.col(c) == F.col("__o_" + c)
        cond = part if cond is None else cond & part
    for c in spec.tracked:
        cond = cond & F.col(c).eqNullSafe(F.col("__o_" + c))
    labelled = source.join(keys, on=key, how="left").join(values, on=cond, how="left")
    change = (
        F.when(F.col("__equal").isNotNull(), F.lit("unchanged"))
        .when(F.col("__has_open").isNotNull(), F.lit("changed"))
        .otherwise(F.lit("new"))
    )
    return labelled.withColumn("change", change).select(*source.columns, "change")


@dataclass
class HistoryUpdate:
    """The parts of a history update: untouched closed versions, previously open
    versions (now possibly closed), and the versions opened by this update."""

    kept_closed: DataFrame | None
    previous_open: DataFrame | None
    opened: DataFrame
    spec: Spec

    def history(self) -> DataFrame:
        parts = [p for p in (self.kept_closed, self.previous_open, self.opened) if p is not None]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def touched(self) -> DataFrame:
        """Previously open versions (possibly closed now) and the versions opened by the update."""
        if self.previous_open is None:
            return self.opened
        return self.previous_open.unionByName(self.opened)

    def newly_closed(self) -> DataFrame:
        """Versions that are closed after the update but were open (or absent) before."""
        vt = F.col(self.spec.valid_to)
        out = self.opened.where(vt.isNotNull())
        if self.previous_open is not None:
            out = self.previous_open.where(vt.isNotNull()).unionByName(out)
        return out

    def still_open(self) -> DataFrame:
        vt = F.col(self.spec.valid_to)
        out = self.opened.where(vt.isNull())
        if self.previous_open is not None:
            out = self.previous_open.where(vt.isNull()).unionByName(out)
        return out


def key_hash(spec: Spec = TABLE_STATS) -> Column:
    """A 64-bit hash of the key, carried next to it so that sorts and joins by key
    compare a number first instead of long names with common prefixes."""
    return F.xxhash64(*[F.col(k) for k in spec.key])


def _by_key(spec: Spec) -> list[str]:
    return [_H, *spec.key]


def sequence_readings(accepted: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """Order each key's accepted readings by time and mark the first, last and changed ones.

    One exchange by key and one sort; every later step reuses both.
    """
    w = Window.partitionBy(*_by_key(spec)).orderBy(F.col(spec.time).asc())
    t = tracked_struct(spec.tracked)
    return (
        accepted.withColumn(_H, key_hash(spec))
        .withColumn(_T, t)
        .withColumn("__prev", F.lag(F.col(_T)).over(w))
        .withColumn("__is_last", F.lead(F.col(spec.time)).over(w).isNull())
        .withColumn("__rn", F.row_number().over(w))
    )


def current_rows(sequenced: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """The last accepted reading of every key, as staged rows."""
    return sequenced.where(F.col("__is_last")).select(*spec.staged_columns)


def _validity(df: DataFrame, spec: Spec, start: Column, end: Column, keep: list[str] = ()) -> DataFrame:
    cols = [F.col(c) for c in spec.payload_columns] + [F.col(c) for c in keep]
    return df.select(
        *cols,
        version_id(spec.key, start).alias(spec.scd_id),
        start.alias(spec.updated_at),
        start.alias(spec.valid_from),
        end.alias(spec.valid_to),
    )


def evolve(
    history: DataFrame | None,
    sequenced: DataFrame,
    spec: Spec = TABLE_STATS,
    as_of: dt.datetime | None = None,
) -> HistoryUpdate:
    """Apply accepted readings (from :func:`sequence_readings`) to a type-2 history.

    A reading opens a version when its key has no open version or a tracked
    value differs from the open one (NULL equals NULL, not a value). So A, B, A
    gives three versions and absent keys stay open. A key with several stored
    open versions (a table listed twice) compares its first reading with each
    of them: every differing one closes at that reading, and a version opens
    unless one of them is equal. At most one version opens per reading.

    With ``as_of`` (a single cycle), new versions start and changed versions
    close at ``as_of`` instead of at the reading's observation time.
    """
    key = _by_key(spec)
    changed = F.col("__prev").isNull() | ~F.col(_T).eqNullSafe(F.col("__prev"))
    vt = ntz_literal(as_of) if as_of is not None else F.col(spec.time)

    if history is None:
        kept = sequenced.where(changed)
        prev_open = None
        kept_closed = None
    else:
        kept_closed = closed_versions(history, spec)
        stored_open = open_versions(history, spec).withColumn(_H, key_hash(spec))
        first = sequenced.where(F.col("__rn") == 1).select(
            *key, F.col(_T).alias("__ft"), vt.alias("__ftime")
        )
        probe = stored_open.join(first, on=key, how="left").withColumn(
            "__eq", tracked_struct(spec.tracked).eqNullSafe(F.col("__ft"))
        )
        equal_keys = probe.where(F.col("__eq")).select(*key).distinct().withColumn("__has_equal", F.lit(True))
        flagged = sequenced.join(equal_keys, on=key, how="left")
        opens = F.when(F.col("__rn") == 1, F.col("__has_equal").isNull()).otherwise(changed)
        kept = flagged.where(opens)
        prev_open = probe

    w = Window.partitionBy(*key).orderBy(F.col(spec.time).asc())
    if as_of is not None:
        end = F.when(F.lead(F.col(spec.time)).over(w).isNotNull(), vt)
    else:
        end = F.lead(F.col(spec.time)).over(w)
    opened = _validity(kept.withColumn("__end", end), spec, vt, F.col("__end"), keep=[_H])

    if prev_open is not None:
        first_new = opened.groupBy(*key).agg(F.min(F.col(spec.valid_from)).alias("__first_new"))
        closes = (
            F.when(F.col("__ft").isNull(), F.lit(None).cast("timestamp_ntz"))
            .when(~F.col("__eq"), F.col("__ftime"))
            .otherwise(F.col("__first_new"))
        )
        prev_open = (
            prev_open.join(first_new, on=key, how="left")
            .withColumn(spec.valid_to, closes)
            .select(*spec.history_columns)
        )
    return HistoryUpdate(kept_closed, prev_open, opened.select(*spec.history_columns), spec)


def apply_scd2(
    history: DataFrame | None,
    source: DataFrame,
    spec: Spec = TABLE_STATS,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Apply source rows (one reading per key) to a type-2 history and return it whole.

    Closes changed versions and opens their successors, opens new keys, and on
    an empty or absent history opens a version for every source row.
    """
    return evolve(history, sequence_readings(source, spec), spec, as_of).history()


def dropped_keys(tracked: DataFrame, live: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """Keys of ``tracked`` that ``live`` no longer lists although it covers their database.

    ``live`` has the key columns as staged. A key with a NULL part is never dropped.
    """
    listed = live.select(*spec.key).distinct()
    covered = listed.select(spec.key[0]).distinct()
    keys = tracked.select(*spec.key).distinct().where(" and ".join(f"{k} is not null" for k in spec.key))
    return keys.join(covered, spec.key[0], "left_semi").join(listed, list(spec.key), "left_anti")


def retire(
    current: DataFrame, history: DataFrame, live: DataFrame, retired_at: dt.datetime, spec: Spec = TABLE_STATS
) -> tuple[DataFrame, DataFrame]:
    """End the tracking of dropped tables: the current table without them, and the history with their versions closed.

    Open versions that start before ``retired_at`` close then; everything else
    stays, repeated rows included. Retiring twice changes nothing.
    """
    at = ntz_literal(retired_at)
    gone = dropped_keys(history.select(*spec.key).unionByName(current.select(*spec.key)), live, spec)
    marked = history.join(gone.withColumn("__gone", F.lit(True)), list(spec.key), "left")
    closes = F.col("__gone") & F.col(spec.valid_to).isNull() & (F.col(spec.valid_from) < at)
    closed = marked.withColumn(spec.valid_to, F.when(closes, at).otherwise(F.col(spec.valid_to)))
    return current.join(gone, list(spec.key), "left_anti"), closed.select(*spec.history_columns)
