"""Publishing state with one commit, restarts, the feed store, and the streaming replay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feeds import ALLOW, at, feed_row, make_feed
from tablewatch.plans.tracking import replay
from tablewatch.sources.store import FeedStore, StateStore, fresh_dir, read_state, replace_table
from tablewatch.streaming.tracking import feed_stream, replay_stream


def _feed(spark):
    return make_feed(
        spark,
        [
            feed_row("a", 1, at(0)),
            feed_row("b", 1, at(0)),
            feed_row("a", 2, at(8), size=20),
            feed_row("c", 3, at(16)),
            feed_row("b", 3, at(16), size=30),
        ],
    )


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_absent_store_reads_as_none(spark):
    root = fresh_dir(spark, "t")
    assert StateStore(spark, root).read() is None
    assert read_state(spark, root, "current") is None


def test_failure_before_commit_keeps_old_state_and_rerun_equals_clean_run(spark):
    feed = _feed(spark)
    first = feed.where("mock_id = 1")
    store = StateStore(spark, fresh_dir(spark, "t"))
    store.commit(replay(store.state(), first, ALLOW))
    before = _rows(store.read().current)
    with pytest.raises(RuntimeError):
        store.commit(replay(store.state(), feed, ALLOW), fail_before_commit=True)
    assert _rows(store.read().current) == before
    store.commit(replay(store.state(), feed, ALLOW))

    clean = StateStore(spark, fresh_dir(spark, "t"))
    clean.commit(replay(None, feed, ALLOW))
    assert _rows(store.read().current) == _rows(clean.read().current)
    assert _rows(store.read().history) == _rows(clean.read().history)


def test_nothing_pending_is_a_no_op(spark):
    store = StateStore(spark, fresh_dir(spark, "t"))
    v1 = store.commit(replay(None, _feed(spark), ALLOW))
    v2 = store.commit(replay(store.state(), _feed(spark), ALLOW))
    assert v1 == v2 == 1


def test_closed_versions_are_kept_not_rewritten(spark):
    store = StateStore(spark, fresh_dir(spark, "t"))
    feed = _feed(spark)
    for b in (1, 2, 3):
        store.commit(replay(store.state(), feed.where(F.col("mock_id") <= b), ALLOW))
    closed = spark.read.parquet(f"{store.root}/history_closed").groupBy("attempt").count().collect()
    assert sum(r["count"] for r in closed) == store.read().history.where("valid_to IS NOT NULL").count()


def test_feed_store_append_and_recreate(spark):
    feed = _feed(spark)
    store = FeedStore(spark, fresh_dir(spark, "feed"))
    store.append_batch(feed.where("mock_id = 1"))
    store.append_batch(feed.where("mock_id = 2"))
    assert store.read().count() == 3
    store.append_batch(feed.where("mock_id = 3"), recreate=True)
    assert store.read().count() == 2
    assert {r.mock_id for r in store.read().collect()} == {3}


def test_replace_table_keeps_one_copy(spark):
    df = _feed(spark)
    warehouse = fresh_dir(spark, "wh")
    replace_table(spark, df, "t_once", " scratch_tests ", warehouse=warehouse)
    name = replace_table(spark, df, "t_once", " scratch_tests ", warehouse=warehouse)
    assert name == "scratch_tests.t_once"
    assert spark.table(name).count() == df.count()


def test_stream_with_restart_equals_replay(spark):
    feed = _feed(spark)
    root = fresh_dir(spark, "stream")
    land = f"{root}/landing"
    store = StateStore(spark, f"{root}/state")
    for part in ("mock_id <= 1", "mock_id = 2", "mock_id = 3"):
        feed.where(part).write.mode("append").partitionBy("mock_id").parquet(land)
        replay_stream(feed_stream(spark, land), store, ALLOW, f"{root}/checkpoint").awaitTermination()
    batch = replay(None, feed, ALLOW)
    assert _rows(store.read().current.select(*batch.current.columns)) == _rows(batch.current)
    assert _rows(store.read().history) == _rows(batch.history)


def test_stream_replays_as_a_batch_job_would(spark):
    feed = FeedStore(spark, fresh_dir(spark, "t"))
    feed.append_batch(_feed(spark).where("mock_id = 1"))
    seen = []

    class Watched(StateStore):
        def commit(self, result, **options):
            seen.append(result.sequenced.sparkSession.conf.get("spark.sql.adaptive.enabled"))
            return super().commit(result, **options)

    store = Watched(spark, fresh_dir(spark, "t"))
    replay_stream(feed_stream(spark, feed.generation_path()), store, ALLOW, fresh_dir(spark, "t")).awaitTermination()
    assert seen == [spark.conf.get("spark.sql.adaptive.enabled")] == ["true"]
    assert store.read().current.count() == 2
