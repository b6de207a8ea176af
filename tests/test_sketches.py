"""Approximate summaries and global positions against exact brute-force answers."""

from __future__ import annotations

import math

from helpers import data_folder, duck
from tablewatch.plans import jobs, queries as q
from tablewatch.plans.expected_sql import REPLAY_CTES


def test_approx_distinct_tables_within_five_percent(spark):
    folder = data_folder("sf0.01")
    got = {r.mock_id: r.tables for r in q.approx_distinct_tables(spark, folder).collect()}
    exact = dict(
        duck(folder)
        .execute('SELECT mock_id, count(*) FROM (SELECT DISTINCT mock_id, "database", "schema", "table" FROM stat_feed) GROUP BY 1')
        .fetchall()
    )
    assert got.keys() == exact.keys()
    assert all(abs(got[b] - exact[b]) <= 0.05 * exact[b] for b in exact)


def test_approx_size_quantiles_rank_bounds(spark):
    folder = data_folder("sf0.01")
    got = {r.schema_name: r for r in q.approx_size_quantiles(spark, folder).collect()}
    rows = duck(folder).execute(
        f"WITH {REPLAY_CTES} SELECT schema_name, table_size_mb FROM current_rows WHERE table_size_mb IS NOT NULL"
    ).fetchall()
    by_schema: dict[str, list[int]] = {}
    for s, v in rows:
        by_schema.setdefault(s, []).append(v)
    assert got.keys() == by_schema.keys()
    for s, values in by_schema.items():
        values.sort()
        n = len(values)
        assert got[s].tables == n
        for qv, est in ((0.5, got[s].p50), (0.9, got[s].p90), (0.99, got[s].p99)):
            tol = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and any(abs(r - qv * n) <= tol for r in ranks), (s, qv, est)


def test_heavy_keys_bounds(spark):
    folder = data_folder("sf0.01")
    got = {(r.database, r.schema, r.table): r.rows for r in q.approx_heavy_keys(spark, folder).collect()}
    con = duck(folder)
    n = con.execute("SELECT count(*) FROM stat_feed").fetchone()[0]
    exact = dict(
        ((d, s, t), c)
        for d, s, t, c in con.execute('SELECT "database", "schema", "table", count(*) FROM stat_feed GROUP BY ALL').fetchall()
    )
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got and abs(got[k] - c) <= 0.001 * n
    assert all(exact[k] >= 0.009 * n for k in got)


def test_positions_follow_key_order(spark):
    folder = data_folder("odd")
    rows = jobs.order_first_batch_by_key(spark, folder).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))

    def key(r):
        return tuple((v is None, (v or "").encode()) for v in (r.database_name, r.schema_name, r.table_name))

    ordered = sorted(rows, key=lambda r: r.position)
    assert all(key(a) <= key(b) for a, b in zip(ordered, ordered[1:], strict=False))
