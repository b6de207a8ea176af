"""Tasks that read files keep no more than a few rows in memory, however well the files are compressed."""

from __future__ import annotations

from feeds import ALLOW, at, feed_row, make_feed
from tablewatch.operators.incremental import dedupe_readings
from tablewatch.plans.quality import batch_completeness
from tablewatch.plans.tracking import stage_feed


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_readings_are_dealt_out_before_they_are_sorted(spark):
    feed = make_feed(spark, [feed_row("a", 1, at(0)), feed_row("a", 1, at(1)), feed_row("b", 1, at(0))])
    found = dedupe_readings(stage_feed(feed, ALLOW), batch="mock_id")
    steps = plan(found)
    assert steps.count("Exchange") == 1
    assert "Sort" not in steps[steps.index("Exchange") :]
    assert sorted((r.table_name, r.last_analyzed_at) for r in found.collect()) == [("a", at(1)), ("b", at(0))]


def test_catalogue_tables_are_dealt_out_before_repeats_are_dropped(spark):
    feed = make_feed(spark, [feed_row("a", 1, at(0)), feed_row("a", 1, at(1)), feed_row("b", 2, at(5)), feed_row("c", 3, at(9), schema="x")])
    catalog = spark.createDataFrame([("db", "orders", "a"), ("db", "orders", "b")], "database string, schema string, table string")
    found = batch_completeness(catalog, feed, ALLOW)
    assert "REPARTITION_BY_NUM" in plan(found)
    assert sorted(found.collect()) == [(1, 2, 1, 1, 0.5), (2, 2, 1, 1, 0.5), (3, 2, 0, 2, 0.0)]
