"""Replay against a plain batch-by-batch loop on random small feeds (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feeds import ALLOW, T0, feed_row, make_feed
from tablewatch.plans.tracking import TrackedState, refresh, replay

TRACKED = ("table_id", "size")


def loop_model(rows):
    """Apply batches one at a time, oldest first, as the tracking semantics describe."""
    first_time = {}
    for r in rows:
        t = r["mock_created_at"]
        b = r["mock_id"]
        seen = first_time.get(b)
        if t is not None and (seen is None or t < seen):
            first_time[b] = t
        else:
            first_time.setdefault(b, None)
    order = sorted(first_time, key=lambda b: (first_time[b] is None, first_time[b] or T0, b))
    mark = None
    current = {}
    history = {}
    for b in order:
        acc = {}
        for r in rows:
            if r["mock_id"] != b or r["schema"] not in ALLOW or r["table"] is None or r["mock_created_at"] is None:
                continue
            if mark is not None and r["mock_created_at"] <= mark:
                continue
            k = r["table"]
            cand = (r["mock_created_at"], r["table_id"] is not None, r["table_id"] or 0, r["size"] is not None, r["size"] or 0)
            if k not in acc or cand > acc[k][0]:
                acc[k] = (cand, r)
        for k, (_, r) in acc.items():
            t = r["mock_created_at"]
            vals = tuple(r[c] for c in TRACKED)
            current[k] = (vals, t)
            versions = history.setdefault(k, [])
            if not versions or versions[-1][0] != vals:
                if versions:
                    versions[-1][2] = t
                versions.append([vals, t, None])
        if acc:
            top = max(r["mock_created_at"] for _, r in acc.values())
            mark = top if mark is None else max(mark, top)
    hist = sorted(((k, v[0], v[1], v[2]) for k, vs in history.items() for v in vs), key=repr)
    cur = sorted(((k, v[0], v[1]) for k, v in current.items()), key=repr)
    return cur, hist


row_strategy = st.fixed_dictionaries(
    {
        "table": st.sampled_from(["a", "b", "c", None]),
        "batch": st.integers(1, 4),
        "hour": st.one_of(st.none(), st.integers(0, 5)),
        "table_id": st.one_of(st.none(), st.integers(1, 2)),
        "size": st.integers(1, 3),
        "schema": st.sampled_from(["orders", "orders", "orders ", "other"]),
    }
)


def _rows(spec_rows, trackable_only: bool = False):
    rows = []
    for s in spec_rows:
        hour = s["hour"] if not trackable_only or s["hour"] is None else 0
        t = None if hour is None else T0 + dt.timedelta(hours=hour + 2 * s["batch"])
        table = s["table"] if not trackable_only else (s["table"] or "a")
        schema = s["schema"] if not trackable_only else "orders"
        rows.append(feed_row(table, s["batch"], t, s["table_id"], s["size"], schema=schema))
    return rows


def _spark_state(current, history):
    cur = sorted(
        ((r.table_name, (r.table_id, r.table_size_mb), r.last_analyzed_at) for r in current.collect()),
        key=repr,
    )
    hist = sorted(
        ((r.table_name, (r.table_id, r.table_size_mb), r.valid_from, r.valid_to) for r in history.collect()),
        key=repr,
    )
    return cur, hist


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row_strategy, min_size=1, max_size=14))
def test_replay_matches_loop(spark, spec_rows):
    rows = _rows(spec_rows)
    cur, hist = loop_model(rows)
    result = replay(None, make_feed(spark, rows), ALLOW)
    got_cur, got_hist = _spark_state(result.current, result.history)
    assert got_cur == sorted(cur, key=repr)
    assert got_hist == sorted(hist, key=repr)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row_strategy, min_size=1, max_size=10))
def test_refresh_cycles_equal_replay(spark, spec_rows):
    # Repeated single refreshes equal one replay; here each batch has one collection time.
    rows = _rows(spec_rows, trackable_only=True)
    feed = make_feed(spark, rows).cache()
    state = None
    for _ in range(5):
        cycle = refresh(state, feed, ALLOW)
        state = TrackedState(cycle.current.cache(), cycle.history.cache())
    full = replay(None, feed, ALLOW)
    assert _spark_state(state.current, state.history) == _spark_state(full.current, full.history)
    opened = state.history.where("valid_to IS NULL").groupBy("table_name").count().collect()
    assert all(r["count"] == 1 for r in opened)
