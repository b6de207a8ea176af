"""Deliveries that break off or repeat, and reports that stand while the feed streams in."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from feeds import at, feed_row, make_feed
from tablewatch.sources.store import fresh_dir
from tablewatch.streaming import aggregates
from tablewatch.streaming.late_rows import read_late_rows_report, start_late_rows_report
from tablewatch.streaming.tracking import feed_stream


@pytest.fixture(scope="module")
def feed(spark):
    late = [feed_row("b", 2, at(0)), feed_row("b", 2, None), feed_row("a", 2, at(8))]
    rows = [feed_row("a", 1, at(0)), feed_row("a", 1, at(0)), feed_row("a", 2, at(8)), *late, feed_row("c", 3, at(300))]
    return make_feed(spark, rows)


def _batches(feed, *ids):
    return feed.where(F.col("mock_id").isin(*ids))


def test_late_rows_stand_before_the_next_batch_lands(spark, feed):
    root = fresh_dir(spark, "report")
    assert read_late_rows_report(spark, f"{root}/report").collect() == []
    wanted = {1: (at(0), 2, 0, 0), 2: (at(8), 4, 1, 1), 3: (at(300), 1, 0, 0)}
    for batch in (1, 2, 3):
        _batches(feed, batch).write.mode("append").partitionBy("mock_id").parquet(f"{root}/landing")
        stream = feed_stream(spark, f"{root}/landing")
        start_late_rows_report(stream, f"{root}/report", f"{root}/checkpoint").awaitTermination()
        found = {r[0]: tuple(r[1:]) for r in read_late_rows_report(spark, f"{root}/report").collect()}
        assert found == {b: wanted[b] for b in wanted if b <= batch}
    _batches(feed, 3).write.mode("append").partitionBy("mock_id").parquet(f"{root}/landing")
    start_late_rows_report(stream, f"{root}/report", f"{root}/checkpoint").awaitTermination()
    report = read_late_rows_report(spark, f"{root}/report").where("mock_id = 3").collect()
    assert [tuple(r) for r in report] == [(3, at(300), 2, 0, 0)]


def test_days_that_are_over_leave_the_state_and_keep_their_counts(spark, feed):
    root = fresh_dir(spark, "days")
    for batch in (1, 2, 3, 4):
        rows = _batches(feed, batch) if batch < 4 else make_feed(spark, [feed_row("d", 4, at(301))])
        rows.write.mode("append").partitionBy("mock_id").parquet(f"{root}/landing")
        counts = aggregates.daily_schema_counts(feed_stream(spark, f"{root}/landing"))
        query = aggregates.start_update_sink(counts, f"{root}/sink", f"{root}/checkpoint")
        query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2
    names = "day date, schema string, database string, table string, rows bigint"
    latest = aggregates.latest_values(spark, f"{root}/sink", ["day", "schema", "database", "table"], names)
    found = aggregates.summarize_daily_schema_counts(latest)
    days = {(r.day - at(0).date()).days: (r.rows, r.tables) for r in found.collect()}
    assert days == {0: (5, 2), 12: (2, 2)}
