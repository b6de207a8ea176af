"""Staging: turn raw feed or live rows into typed, renamed, time-stamped rows.

Filters run on raw source columns before any cast so that Parquet pushes them
down to the scan (a filter on a ``substring`` result is not pushed).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.casts import cast_to
from ..functions.clock import ntz_literal, utc_now
from ..spec import TABLE_STATS, Spec, flatten_allow_list


def normalize(df: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """Cast and rename the kept source columns to their staged names and types."""
    return df.select(*[cast_to(F.col(c.source), c.dtype, c.max_chars).alias(c.target) for c in spec.columns])


def observed_at(spec: Spec = TABLE_STATS, now: dt.datetime | None = None) -> Column:
    """The observation time: the batch's collection time, or one fixed clock value.

    With ``now`` (live mode) every row gets the same naive UTC literal, taken once
    by the caller, so repeated actions on the lazy plan all see the same time.
    """
    if now is not None:
        return ntz_literal(now)
    return F.col(spec.source_time).cast("timestamp_ntz")


def stamp_observed_at(df: DataFrame, spec: Spec = TABLE_STATS, now: dt.datetime | None = None) -> DataFrame:
    """Add the staged time column from the collection time (or ``now``)."""
    return df.withColumn(spec.time, observed_at(spec, now))


def filter_monitored(
    df: DataFrame,
    allow_list: Mapping[str, Iterable[str]] | Iterable[str] | DataFrame,
    column: str = "schema",
) -> DataFrame:
    """Keep rows whose raw ``column`` equals a monitored name exactly; NULL is dropped.

    A small allow-list becomes an ``IN`` filter that reaches the Parquet scan. An
    allow-list given as a DataFrame is joined as a left semi join instead, so its
    size never has to pass through the driver.
    """
    if isinstance(allow_list, DataFrame):
        names = allow_list.select(F.col("schema_name").alias("__allowed")).where(F.col("__allowed").isNotNull())
        return df.join(names, F.col(column) == F.col("__allowed"), "left_semi")
    names = flatten_allow_list(allow_list)
    return df.where(F.col(column).isin(names))


def parse_batch_id(batch_id: int | str) -> int:
    """Accept a batch id as a number or a digit string; an empty id is an error."""
    if batch_id is None:
        raise ValueError("batch id is required")
    if isinstance(batch_id, bool):
        raise ValueError(f"invalid batch id: {batch_id!r}")
    if isinstance(batch_id, int):
        return batch_id
    text = str(batch_id).strip()
    if not text:
        raise ValueError("batch id is empty")
    try:
        return int(text)
    except ValueError as exc:
        raise ValueError(f"invalid batch id: {batch_id!r}") from exc


def select_batch(feed: DataFrame, batch_id: int | str, column: str = "mock_id") -> DataFrame:
    """Keep the rows of one batch; the filter is pushed down (and prunes partitions)."""
    return feed.where(F.col(column) == F.lit(parse_batch_id(batch_id)).cast("bigint"))


def order_by_key(df: DataFrame, key: Iterable[str] = TABLE_STATS.key) -> DataFrame:
    """Order rows by the key columns ascending (bytewise), NULLs after every value."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in key])


def with_position(df: DataFrame, key: Iterable[str] = TABLE_STATS.key, name: str = "position") -> DataFrame:
    """Add a 1-based position that increases with the key order (NULLs last).

    A global sort is range-partitioned by Spark, and ``row_number`` over an
    unpartitioned window would pull every row into one task. Instead the sorted
    rows are checkpointed once (range bounds come from sampling, so the order
    must not be recomputed), counted per partition, and each row's position is
    its partition's offset plus its index inside the partition.
    """
    order = [F.col(k).asc_nulls_last() for k in key]
    sorted_df = (
        df.orderBy(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted_df.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    joined = sorted_df.join(F.broadcast(offsets.select("__pid", "__offset", "__first")), "__pid")
    pos = (F.col("__offset") + (F.col("__mid") - F.col("__first")) + 1).cast("int")
    return joined.withColumn(name, pos).drop("__pid", "__mid", "__offset", "__first")


def stage(
    source: DataFrame,
    allow_list: Mapping[str, Iterable[str]] | Iterable[str] | DataFrame,
    spec: Spec = TABLE_STATS,
    batch_id: int | str | None = None,
    now: dt.datetime | None = None,
    keep_batch: bool = False,
    carry: Iterable[str] = (),
    ordered: bool = False,
) -> DataFrame:
    """The whole staging step: filter monitored rows (and one batch), cast, rename, stamp.

    Feed mode reads the observation time from the batch's collection time; live
    mode (``now`` given) stamps every row with the same UTC run time. With
    ``keep_batch`` the batch id is carried as an extra trailing column, followed by
    the source columns named in ``carry``.
    """
    df = filter_monitored(source, allow_list, spec.filter_column)
    if batch_id is not None:
        df = select_batch(df, batch_id, spec.batch)
    cols = [cast_to(F.col(c.source), c.dtype, c.max_chars).alias(c.target) for c in spec.columns]
    cols.append(observed_at(spec, now).alias(spec.time))
    if keep_batch:
        cols.append(F.col(spec.batch).cast("bigint").alias(spec.batch))
    out = df.select(*cols, *carry)
    if ordered:
        out = order_by_key(out, spec.key)
    return out


def complete_keys(df: DataFrame, key: Iterable[str]) -> Column:
    """Predicate: every key part is non-NULL."""
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond
