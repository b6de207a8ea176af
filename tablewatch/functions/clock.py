"""Time helpers: one UTC clock reading per run and epoch arithmetic on naive timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)


def utc_now() -> dt.datetime:
    """The current UTC wall-clock time as a naive timestamp (microseconds)."""
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def ntz_literal(value: dt.datetime | None) -> Column:
    """A naive timestamp literal, independent of the session time zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_seconds(c: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a naive timestamp read as UTC, floored."""
    col = F.col(c) if isinstance(c, str) else c
    return F.floor(
        F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col) / F.lit(1_000_000)
    ).cast("bigint")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end`` (naive timestamps) as a double, microsecond exact."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / F.lit(1_000_000.0)


def epoch_seconds_of(value: dt.datetime) -> int:
    """Whole epoch seconds of a naive UTC datetime, floored."""
    return int((value.replace(tzinfo=None) - EPOCH) // dt.timedelta(seconds=1))
