"""Version lookup by time, late readings, overdue loads and storage use, on small made-up feeds."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from feeds import ALLOW, at, feed_row, make_feed
from helpers import as_multiset
from tablewatch.operators.lookup import versions_at
from tablewatch.plans import reports
from tablewatch.plans.tracking import backfill, replay
from tablewatch.spec import HISTORY_COLUMNS, HISTORY_SCHEMA


def _version(table, size, start, stop):
    row = {"database_name": "db", "schema_name": "s", "table_name": table, "table_size_mb": size, "valid_from": at(start)}
    row["valid_to"] = None if stop is None else at(stop)
    return tuple(row.get(c) for c in HISTORY_COLUMNS)


@pytest.mark.parametrize("hours", [1, 24, 10_000])
def test_versions_at_equals_a_look_at_every_version(spark, hours):
    rng = random.Random(hours)
    versions = []
    for table in ("a", "b", None):
        edges = sorted(rng.sample(range(100), 12))
        # Every third stretch is a gap without a version.
        versions += [(table, i, x, y) for i, (x, y) in enumerate(zip(edges, edges[1:])) if i % 3]
        versions.append((table, 99, edges[-1], None))
    events = [(rng.choice(["a", "a", "b", "c", None]), rng.choice([None, *range(-5, 130)])) for _ in range(300)]
    expected = []
    for table, hour in events:
        known = [] if None in (table, hour) else [v for v in versions if v[0] == table and v[2] <= hour]
        known = [size for _, size, _, stop in known if stop is None or hour < stop]
        assert len(known) <= 1
        expected.append((table, None if hour is None else at(hour), known[0] if known else None))
    history = spark.createDataFrame([_version(*v) for v in versions], HISTORY_SCHEMA)
    rows = [("db", "s", table, None if hour is None else at(hour)) for table, hour in events]
    happened = spark.createDataFrame(rows, "database_name string, schema_name string, table_name string, seen timestamp_ntz")
    found = versions_at(happened, history, "seen", ["table_size_mb"], hours=hours)
    got = found.select("table_name", "seen", "version.table_size_mb").collect()
    assert as_multiset(got) == as_multiset(expected)


def test_backfill_ignores_the_order_of_arrival(spark):
    sizes = [10, 10, 20, 10, 30]
    in_order = [feed_row("t", i + 1, at(i), size=s) for i, s in enumerate(sizes)]
    # The third reading arrives in the last batch, which replay rejects.
    late = [r | {"mock_id": 9} if r["mock_created_at"] == at(2) else r for r in in_order]
    versions = lambda result: as_multiset(result.history.select("table_size_mb", "valid_from", "valid_to").collect())
    whole = versions(replay(None, make_feed(spark, in_order), ALLOW))
    assert versions(backfill(make_feed(spark, in_order), ALLOW)) == whole
    assert versions(backfill(make_feed(spark, late), ALLOW)) == whole
    assert sum(whole.values()) == 4
    assert backfill(make_feed(spark, late), ALLOW).current.first().table_size_mb == 30


def _loads(table, hours, last):
    rows = [feed_row(table, h + 1, at(h), estimated_visible_rows=h) for h in hours]
    return rows + [feed_row(table, last + 1, at(last), estimated_visible_rows=hours[-1])]


def test_overdue_loads_compare_the_silence_with_the_longest_pause(spark):
    hours = [0, 1, 2, 3, 6, 7, 8]
    feed = _loads("stopped", hours, 12) + _loads("on time", hours, 11) + _loads("too few", hours[:4], 12)
    state = replay(None, make_feed(spark, feed), ALLOW)
    got = reports.overdue_loads(state.history, state.current).collect()
    assert [tuple(r)[2:] for r in got] == [("stopped", 6, at(8), 4 * 3600, 3 * 3600)]


def test_storage_use_is_shared_out_to_days(spark):
    feed = [feed_row("t", 1, at(12), size=10), feed_row("t", 2, at(36), size=40), feed_row("t", 3, at(48), size=40)]
    feed += [feed_row("u", 1, at(12), size=None), feed_row("u", 2, at(13), size=None), feed_row("once", 3, at(48))]
    state = replay(None, make_feed(spark, feed), ALLOW)
    got = {r.day: (r.tables, r.mb_hours) for r in reports.storage_usage_by_day(state.history, state.current).collect()}
    assert got == {dt.date(2026, 9, 1): (2, 120.0), dt.date(2026, 9, 2): (1, 10 * 12 + 40 * 12)}
