"""Statistics collection, batch stamping and the models, against brute-force computations."""

from __future__ import annotations

import datetime as dt
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from feeds import ALLOW, T0, feed_row, make_feed
from tablewatch.operators.stamp import stamp_batch
from tablewatch.plans import models
from tablewatch.plans.tracking import accepted_readings
from tablewatch.sources.collect import TableLayout, collect_table_stats
from tablewatch.sources.store import fresh_dir


def test_collect_table_stats_brute_force(spark):
    # Two files, keys skewed 3:1, the second file out of sort order in one place.
    root = fresh_dir(spark, "collect")
    rows1 = [(1, "aa", 1), (1, "bbb", 2), (1, "c", 3)]
    rows2 = [(2, "é", 5), (3, None, 4)]
    spark.createDataFrame(rows1, "k int, s string, o int").coalesce(1).write.parquet(f"{root}/t/part=1")
    spark.createDataFrame(rows2, "k int, s string, o int").coalesce(1).write.parquet(f"{root}/t/part=2")
    stats = collect_table_stats(spark, {"t": (f"{root}/t", TableLayout("k", "o"))}).first()
    assert stats.tbl_rows == stats.estimated_visible_rows == 5
    assert stats.max_varchar == 3
    assert float(stats.skew_rows) == 3.0
    assert float(stats.unsorted) == 20.0
    assert stats.diststyle == "KEY(k)" and stats.sortkey1 == "o" and stats.sortkey_num == 1
    assert stats.size == 1
    none = collect_table_stats(spark, {"t": (f"{root}/t", TableLayout())}).first()
    assert none.skew_rows is None and none.unsorted is None and none.diststyle == "EVEN" and none.sortkey_num == 0


def test_stamp_batch_ids_and_shares(spark):
    feed = make_feed(spark, [feed_row("t1", 1, T0, size=1234, create_time=dt.datetime(2026, 1, 2, 3, 4, 5))])
    observed = dt.datetime(2026, 10, 1)
    row = stamp_batch(feed, observed, 1_000_000).first()
    assert row.mock_id == 1790812800 and row.mock_created_at == observed
    assert str(row.pct_used) == "0.0012"
    epoch = int((dt.datetime(2026, 1, 2, 3, 4, 5) - dt.datetime(1970, 1, 1)).total_seconds())
    assert row.table_id == zlib.crc32(f"db.orders.t1{epoch}".encode())


def test_size_forecast_matches_least_squares(spark):
    sizes = [10, 12, 15, 15, 19, 22]
    rows = [feed_row("a", i + 1, T0 + dt.timedelta(days=i), size=s) for i, s in enumerate(sizes)]
    readings = accepted_readings(make_feed(spark, rows), ALLOW)
    got = models.size_forecast(readings, horizon_days=10).first()
    slope, intercept = np.polyfit(np.arange(len(sizes)), np.array(sizes, dtype=float), 1)
    assert got.mb_per_day == pytest.approx(slope)
    assert got.forecast_size_mb == pytest.approx(intercept + slope * (len(sizes) - 1 + 10))


def test_risk_classifier_beats_base_rate_on_held_out_tables(spark):
    # Made up: a table's next reading has a risk event exactly when its unsorted share is high.
    rng = random.Random(3)
    rows = []
    for t in range(120):
        for b in range(6):
            unsorted = rng.choice(["5.00", "90.00"])
            rows.append((t, b, unsorted))
    feed_rows = []
    by_table = {}
    for t, b, u in rows:
        by_table.setdefault(t, []).append((b, u))
    from decimal import Decimal

    for t, seq in by_table.items():
        for i, (b, u) in enumerate(seq):
            prev_high = i > 0 and seq[i - 1][1] == "90.00"
            feed_rows.append(
                feed_row(f"t{t}", b + 1, T0 + dt.timedelta(hours=b), unsorted=Decimal(u),
                         risk_event="disk_full|1|2026-09-01 00:00:00" if prev_high else None)
            )
    every = models.risk_event_classifier(make_feed(spark, feed_rows)).checkpoint()
    assert every.count() == len(feed_rows)
    assert every.where("label is null and risk_probability is not null").count() == 120
    scored = every.where("held_out and label is not null")
    acc = scored.select(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    base = scored.select(F.avg("label")).first()[0]
    assert scored.count() > 0
    assert acc > max(base, 1 - base) + 0.2


def test_growth_profiles_separate_clear_groups(spark):
    rows = []
    for t in range(12):
        rate = 1.0 if t < 6 else 1.5
        for d in range(8):
            rows.append(feed_row(f"t{t}", d + 1, T0 + dt.timedelta(days=d), size=int(100 * rate**d)))
    readings = accepted_readings(make_feed(spark, rows), ALLOW)
    prof = {r.table_name: r.profile for r in models.growth_profile_clusters(readings, k=2).collect()}
    flat = {prof[f"t{t}"] for t in range(6)}
    fast = {prof[f"t{t}"] for t in range(6, 12)}
    assert len(flat) == 1 and len(fast) == 1 and flat != fast
    assert fast == {1}
