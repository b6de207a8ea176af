"""Odd feeds, half-written results and other time zones. All feeds are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feeds import ALLOW, at, feed_row, make_feed
from tablewatch.functions.keys import version_id
from tablewatch.plans import quality, reports
from tablewatch.plans.tracking import accepted_readings, replay
from tablewatch.sources.collect import TableLayout, measure_table
from tablewatch.sources.store import FeedStore, StateStore, fresh_dir, replace_table
from tablewatch.sources.tables import scan_feed
from tablewatch.spec import FEED_COLUMNS, flatten_allow_list
from tablewatch.streaming.tracking import feed_stream, replay_stream


def test_a_new_checkpoint_on_an_old_store_loses_no_batch(spark):
    root = fresh_dir(spark, "t")
    feeds, store = FeedStore(spark, f"{root}/feed"), StateStore(spark, f"{root}/state")
    for batch in (1, 2):
        feeds.append_batch(make_feed(spark, [feed_row("a", batch, at(8 * batch), size=batch)]))
        stream = feed_stream(spark, feeds.generation_path())
        replay_stream(stream, store, ALLOW, f"{root}/first").awaitTermination()
    feeds.append_batch(make_feed(spark, [feed_row("a", 3, at(24), size=3)]))
    replay_stream(feed_stream(spark, feeds.generation_path()), store, ALLOW, f"{root}/second").awaitTermination()
    assert [r.table_size_mb for r in store.read().current.collect()] == [3]


def test_replay_without_accepted_rows_publishes_empty_tables(spark):
    store = StateStore(spark, fresh_dir(spark, "t"))
    store.commit(replay(None, make_feed(spark, [feed_row("a", 1, at(0), schema="unknown")]), ALLOW))
    assert store.read().current.count() == 0 and store.read().history.count() == 0


def test_a_half_written_commit_record_is_passed_over(spark):
    store = StateStore(spark, fresh_dir(spark, "t"))
    leftover = f"{store.root.removeprefix('file:')}/commits/v=1-stopped/_temporary/0"
    os.makedirs(leftover)
    store.commit(replay(None, make_feed(spark, [feed_row("a", 1, at(0))]), ALLOW))
    assert StateStore(spark, store.root).read().current.count() == 1


def test_a_failed_new_generation_leaves_the_feed_readable(spark):
    store = FeedStore(spark, fresh_dir(spark, "t"))
    store.append_batch(make_feed(spark, [feed_row("a", 1, at(0))]))
    broken = make_feed(spark, [feed_row("b", 2, at(8))]).withColumn("table", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        store.append_batch(broken, recreate=True)
    assert [r.table for r in FeedStore(spark, store.root).read().collect()] == ["a"]


def test_only_batches_after_the_mark_are_read(spark):
    store = FeedStore(spark, fresh_dir(spark, "t"))
    for batch in (1, 2, 3):
        store.append_batch(make_feed(spark, [feed_row("a", batch, at(8 * batch))]))
    rows = accepted_readings(store.read(), ALLOW, mark=at(16))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(mock_id" in plan and "(mock_id" in plan.split("PartitionFilters")[1]
    assert [r.mock_id for r in rows.collect()] == [3]


def test_dropped_tables_with_a_batch_in_a_far_year(spark):
    rows = [feed_row("a", 1, at(0)), *(feed_row("b", i, at(8 * i)) for i in (2, 3, 4))]
    feed = make_feed(spark, [*rows, feed_row("b", 5, dt.datetime(9999, 12, 31))])
    current = replay(None, make_feed(spark, rows), ALLOW).current
    found = reports.dropped_tables(current, feed).collect()
    assert [(r.table_name, r.missed_batches) for r in found] == [("a", 4)]


def test_dropped_tables_order_times_within_a_day_only(spark):
    rows = [feed_row(f"t{i}", i, at(5 * i)) for i in range(12)]
    feed = make_feed(spark, rows)
    found = reports.dropped_tables(replay(None, feed, ALLOW).current, feed)
    assert {r.table_name: r.missed_batches for r in found.collect()} == {f"t{i}": 11 - i for i in range(9)}
    assert "windowspecdefinition(last_analyzed_at" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_validation_keeps_every_row_and_takes_a_table_of_schemas(spark):
    rows = [feed_row("a", 1, at(0))] * 3 + [feed_row("b", 1, at(-8)), feed_row(None, 1, None, schema=" Orders")]
    feed = make_feed(spark, [*rows, feed_row("c", 1, at(0), schema="elsewhere")])
    table = spark.createDataFrame([(n,) for n in flatten_allow_list(ALLOW)] * 2, "schema_name string")
    checked = quality.feed_validation(feed, ALLOW)
    assert sorted(map(repr, checked.collect())) == sorted(map(repr, quality.feed_validation(feed, table).collect()))
    assert Counter(checked.select(*FEED_COLUMNS).collect()) == Counter(feed.collect())
    reasons = Counter(tuple(r.reasons) for r in quality.quarantine(checked).collect())
    assert reasons == {("repeat",): 2, ("late",): 1, ("null_name", "null_time", "schema_spelling"): 1}
    assert quality.passed(checked).count() == 2
    names = [quality.unmonitored_schemas(feed, a).orderBy("schema").collect() for a in (ALLOW, table)]
    assert names[0] == names[1] and [tuple(r) for r in names[0]] == [(" Orders", 1, 1, "orders"), ("elsewhere", 1, 1, None)]


def test_last_day_of_the_calendar_is_that_of_the_last_change(spark):
    feed = make_feed(spark, [feed_row("a", i, at(24 * i)) for i in range(3)])
    assert reports.history_daily_calendar(replay(None, feed, ALLOW).history).count() == 1


def test_replaced_table_shows_its_new_columns(spark):
    place = fresh_dir(spark, "warehouse")
    replace_table(spark, spark.range(2).toDF("a"), "reshaped", warehouse=place)
    name = replace_table(spark, spark.range(3).selectExpr("id as b", "'x' as c"), "reshaped", warehouse=place)
    assert spark.table(name).columns == ["b", "c"] and spark.table(name).where("b is not null").count() == 3


def test_one_file_of_another_type_is_an_error(spark):
    path = fresh_dir(spark, "feed")
    feed = make_feed(spark, [feed_row("a", 1, at(0))])
    feed.write.parquet(path)
    feed.withColumn("size", F.col("size").cast("int")).write.mode("append").parquet(path)
    with pytest.raises(TypeError):
        scan_feed(spark, path).collect()


def test_measures_leave_out_null_keys_and_don_t_depend_on_the_zone(spark, monkeypatch):
    monkeypatch.setattr("tablewatch.sources.collect.BLOCK_ROWS", 3)
    path = fresh_dir(spark, "t")
    rows = [(None, i) for i in range(8)] + [(1, 5), (1, 6), (2, 7), (2, 1)]
    spark.createDataFrame(rows, "k int, s int").coalesce(1).write.parquet(path)
    start = spark.createDataFrame([(dt.datetime(2026, 3, 8, h, 30),) for h in (2, 3)], "t timestamp_ntz").selectExpr("t", "'k' k")
    found = []
    for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        one = measure_table(spark.read.parquet(path), "t", TableLayout("k", "s"), created_from_files=True).first()
        assert (float(one.skew_rows), float(one.unsorted), one.tbl_rows) == (1.0, 16.67, 12)
        found.append((one.create_time, *(r[0] for r in start.select(version_id(["k"], "t")).collect())))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(set(found)) == 1 and found[0][1] != found[0][2]
