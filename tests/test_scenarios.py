"""The tracking semantics on small hand-built feeds: a golden three-batch scenario and edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feeds import ALLOW, at, feed_row, make_feed
from tablewatch.functions.keys import entity_key
from tablewatch.operators.history import apply_scd2, detect_changes
from tablewatch.operators.incremental import dedupe_readings, filter_after_mark, upsert
from tablewatch.operators.staging import order_by_key, parse_batch_id, select_batch, stage, with_position
from tablewatch.plans.tracking import TrackedState, refresh, refresh_live, replay
from tablewatch.sources.tables import drop_incomplete
from tablewatch.spec import CATALOG_SCHEMA, TABLE_STATS

T1, T2, T3 = at(0), at(8), at(16)


def golden_feed(spark):
    rows = [
        feed_row("a", 1, T1, 1, 10, None),
        feed_row("b", 1, T1, 2, 20, "id"),
        feed_row("c", 1, T1, 3, 30, None),
        feed_row("a", 2, T2, 1, 10, None, stats_off="9.00"),
        feed_row("b", 2, T2, 2, 25, "id"),
        feed_row("c", 2, T2, 3, 30, "ts"),
        feed_row("a", 3, T3, 9, 10, None),
        feed_row("b", 3, T3, 2, 20, "id"),
        feed_row("c", 3, T2, 3, 99, "ts"),
        feed_row("d", 3, T3, 4, 40, None),
    ]
    return make_feed(spark, rows)


def _key(t):
    return tuple((v is None, v if v is not None else 0) for v in t)


def versions(history):
    rows = [(r.table_name, r.table_id, r.table_size_mb, r.sortkey1, r.valid_from, r.valid_to) for r in history.collect()]
    return sorted(rows, key=_key)


def test_golden_replay(spark):
    result = replay(None, golden_feed(spark), ALLOW)
    current = {r.table_name: (r.table_id, r.table_size_mb, r.last_analyzed_at) for r in result.current.collect()}
    assert current == {"a": (9, 10, T3), "b": (2, 20, T3), "c": (3, 30, T2), "d": (4, 40, T3)}
    assert versions(result.history) == sorted([
        ("a", 1, 10, None, T1, T3),
        ("a", 9, 10, None, T3, None),
        ("b", 2, 20, "id", T1, T2),
        ("b", 2, 20, "id", T3, None),
        ("b", 2, 25, "id", T2, T3),
        ("c", 3, 30, None, T1, T2),
        ("c", 3, 30, "ts", T2, None),
        ("d", 4, 40, None, T3, None),
    ], key=_key)


def test_replay_equals_refresh_one_batch_at_a_time(spark):
    feed = golden_feed(spark)
    state = None
    for _ in range(3):
        cycle = refresh(state, feed, ALLOW)
        state = TrackedState(cycle.current.cache(), cycle.history.cache())
    full = replay(None, feed, ALLOW)
    assert versions(state.history) == versions(full.history)
    assert sorted(map(tuple, state.current.collect()), key=_key) == sorted(map(tuple, full.current.collect()), key=_key)


def test_second_replay_is_a_no_op(spark):
    feed = golden_feed(spark)
    first = replay(None, feed, ALLOW)
    state = TrackedState(first.current.cache(), first.history.cache())
    second = replay(state, feed, ALLOW)
    assert second.sequenced.isEmpty()
    assert versions(second.history) == versions(first.history)


def test_mark_is_global_and_strict(spark):
    # S1: a new key stamped exactly at the mark and a row without a time are dropped.
    feed = make_feed(
        spark,
        [
            feed_row("a", 1, T1),
            feed_row("a", 2, T2),
            feed_row("new", 3, T2),
            feed_row("x", 3, None),
            feed_row("a", 3, T3, size=11),
        ],
    )
    names = {r.table_name for r in replay(None, feed, ALLOW).current.collect()}
    assert names == {"a"}


def test_empty_current_is_first_load(spark):
    # S2: an existing but empty current table loads the next batch in full.
    feed = make_feed(spark, [feed_row("a", 1, T1), feed_row("b", 1, T1)])
    empty = spark.createDataFrame([], TABLE_STATS.staged_schema)
    empty_h = spark.createDataFrame([], TABLE_STATS.history_schema)
    result = replay(TrackedState(empty, empty_h), feed, ALLOW)
    assert result.current.count() == 2


def test_keys_compare_on_separate_columns(spark):
    # S3: ('ab','c','t') and ('a','bc','t') are two keys; the no-separator key merges them.
    feed = make_feed(
        spark,
        [feed_row("t", 1, T1, database="ab", schema="orders"), feed_row("t", 1, T1, database="abo", schema="rders")],
    )
    staged = stage(feed, ["orders", "rders"])
    assert staged.select("database_name", "schema_name", "table_name").distinct().count() == 2
    assert staged.select(entity_key("database_name", "schema_name", "table_name")).distinct().count() == 1


def test_missing_key_stays_current_and_open(spark):
    # S4
    feed = make_feed(spark, [feed_row("a", 1, T1), feed_row("b", 1, T1), feed_row("a", 2, T2, size=20)])
    result = replay(None, feed, ALLOW)
    assert {r.table_name for r in result.current.collect()} == {"a", "b"}
    open_b = result.history.where("table_name = 'b' AND valid_to IS NULL").count()
    assert open_b == 1


def test_repeated_keys_upsert_keeps_all_refresh_keeps_one(spark):
    # S5: two readings of one table in a batch: upsert keeps both, the tracking jobs keep one.
    feed = make_feed(spark, [feed_row("a", 1, T1, size=10), feed_row("a", 1, T1, size=12)])
    staged = stage(feed, ALLOW)
    assert upsert(None, staged).count() == 2
    kept = replay(None, feed, ALLOW).current.collect()
    assert [r.table_size_mb for r in kept] == [12]


def test_tie_rule_takes_latest_time_then_greatest_columns_nulls_lowest(spark):
    feed = make_feed(
        spark,
        [
            feed_row("a", 1, T1, table_id=5, size=100),
            feed_row("a", 1, T2, table_id=1, size=1),
            feed_row("a", 1, T2, table_id=None, size=500),
        ],
    )
    staged = stage(feed, ALLOW)
    best = dedupe_readings(staged).collect()
    assert [(r.table_id, r.table_size_mb) for r in best] == [(1, 1)]


def test_all_null_tracked_values_are_one_version(spark):
    # S6: NULL to NULL is not a change; NULL to a value is.
    nulls = dict(table_id=None, size=None, create_time=None, pct_used=None, estimated_visible_rows=None,
                 max_varchar=None, diststyle=None, sortkey_num=None)
    feed = make_feed(
        spark,
        [feed_row("a", 1, T1, **nulls), feed_row("a", 2, T2, **nulls), feed_row("a", 3, T3, table_id=7)],
    )
    hist = replay(None, feed, ALLOW).history.orderBy("valid_from").collect()
    assert [(r.table_id, r.valid_from, r.valid_to) for r in hist] == [(None, T1, T3), (7, T3, None)]


def test_as_of_stamps_validity(spark):
    # S7: a change applied with as_of closes and opens at as_of.
    as_of = dt.datetime(2030, 1, 1)
    feed = make_feed(spark, [feed_row("a", 1, T1, size=10)])
    hist = replay(None, feed, ALLOW).history.cache()
    source = stage(make_feed(spark, [feed_row("a", 2, T2, size=20)]), ALLOW)
    out = apply_scd2(hist, source, as_of=as_of).orderBy("valid_from").collect()
    assert [(r.table_size_mb, r.valid_from, r.valid_to) for r in out] == [(10, T1, as_of), (20, as_of, None)]


def test_batch_ids(spark):
    # S8: an empty id is an error; a digit string works; nothing pending is a no-op.
    with pytest.raises(ValueError):
        parse_batch_id("")
    feed = make_feed(spark, [feed_row("a", 7, T1)])
    assert select_batch(feed, "7").count() == 1
    assert select_batch(feed, 8).count() == 0
    first = replay(None, feed, ALLOW)
    state = TrackedState(first.current.cache(), first.history.cache())
    again = refresh(state, feed, ALLOW)
    assert again.sequenced.isEmpty()


def test_varchar_cut_and_exact_decimals(spark):
    # S9: names are cut to 255 characters; decimals keep their exact values.
    long_name = "t" * 300
    feed = make_feed(spark, [feed_row(long_name, 1, T1, pct_used=Decimal("1.0050"))])
    row = stage(feed, ALLOW).first()
    assert len(row.table_name) == 255
    assert row.table_size_percent == Decimal("1.0050")


def test_live_mode_stamps_one_utc_time(spark):
    # S10: every row of a live run carries the same run time, whatever the session time zone.
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        run = dt.datetime(2030, 5, 1, 12, 0, 0)
        live = make_feed(spark, [feed_row("a", 1, T1), feed_row("b", 1, T1)]).drop("mock_id", "mock_created_at")
        out = refresh_live(None, live, ALLOW, run)
        times = {r.last_analyzed_at for r in out.current.collect()} | {r.valid_from for r in out.history.collect()}
        assert times == {run}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_null_names_sort_last(spark):
    # S11
    feed = make_feed(spark, [feed_row(None, 1, T1), feed_row("b", 1, T1), feed_row("a", 1, T1)])
    ordered = [r.table_name for r in order_by_key(stage(feed, ALLOW)).collect()]
    assert ordered == ["a", "b", None]
    positions = {r.table_name: r.position for r in with_position(stage(feed, ALLOW)).collect()}
    assert positions == {"a": 1, "b": 2, None: 3}


def test_incomplete_catalogue_entries(spark):
    # S12: missing, null and empty parts are dropped; whitespace-only names stay.
    cat = spark.createDataFrame(
        [("db", "s", None), ("db", "s", ""), ("db", "s", " "), ("db", "s", "t"), (None, "s", "t")], CATALOG_SCHEMA
    )
    assert sorted(r.table for r in drop_incomplete(cat).collect()) == [" ", "t"]


def test_filter_after_mark_drops_null_times(spark):
    feed = make_feed(spark, [feed_row("a", 1, T1), feed_row("b", 1, None), feed_row("c", 2, T2)])
    staged = stage(feed, ALLOW)
    assert {r.table_name for r in filter_after_mark(staged, T1).collect()} == {"c"}
    assert {r.table_name for r in filter_after_mark(staged, None).collect()} == {"a", "c"}


def test_detect_changes_labels(spark):
    first = replay(None, make_feed(spark, [feed_row("a", 1, T1), feed_row("b", 1, T1)]), ALLOW)
    hist = first.history.cache()
    incoming = stage(
        make_feed(spark, [feed_row("a", 2, T2), feed_row("b", 2, T2, size=99), feed_row("c", 2, T2)]), ALLOW
    )
    labels = {r.table_name: r.change for r in detect_changes(incoming, hist).collect()}
    assert labels == {"a": "unchanged", "b": "changed", "c": "new"}


def test_two_open_versions_compare_each(spark):
    # A table listed twice has two open versions; a reading equal to one closes only the other.
    hist_rows = replay(None, make_feed(spark, [feed_row("a", 1, T1, size=10)]), ALLOW).history.collect()
    other = hist_rows[0].asDict()
    other.update(table_size_mb=11, scd_id="x")
    history = spark.createDataFrame(hist_rows + [tuple(other[c] for c in TABLE_STATS.history_columns)],
                                    TABLE_STATS.history_schema)
    current = stage(make_feed(spark, [feed_row("a", 1, T1, size=10), feed_row("a", 1, T1, size=11)]), ALLOW)
    state = TrackedState(current, history)
    out = replay(state, make_feed(spark, [feed_row("a", 2, T2, size=10)]), ALLOW).history
    rows = sorted(((r.table_size_mb, r.valid_to) for r in out.collect()), key=_key)
    assert rows == [(10, None), (11, T2)]
    assert out.where(F.col("valid_to").isNull()).count() == 1
