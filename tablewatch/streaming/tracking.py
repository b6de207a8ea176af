"""Track the statistics feed as a stream: batches are applied as their files land.

The feed is read with Structured Streaming's file source, whose checkpoint
records which files were processed. Every trigger hands its new rows to
:func:`~tablewatch.plans.tracking.replay` through ``foreachBatch`` and the
result is published to a :class:`~tablewatch.sources.store.StateStore` with
one commit per trigger. The commit record carries the ids of the stream and the
trigger, so a trigger retried after a failure is skipped once its commit exists.
A new checkpoint starts a new stream, whose triggers count anew; and since
the high-water mark moved past the replayed rows, reapplying them would be a
no-op anyway.

Batches must land whole (one write per batch) and in batch order: the mark is
global, so half a batch in one trigger would make the other half late. Do not
set ``maxFilesPerTrigger`` where a batch spans several files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans.tracking import replay
from ..sources.store import StateStore
from ..spec import FEED_SCHEMA, TABLE_STATS, Spec

_ADAPTIVE = "spark.sql.adaptive.enabled"


def feed_stream(spark: SparkSession, location: str) -> DataFrame:
    """The feed store (Parquet, partitioned by batch id) read as a stream with its declared schema."""
    return spark.readStream.schema(FEED_SCHEMA).parquet(location)


def replay_stream(
    feed: DataFrame,
    store: StateStore,
    allow_list: Mapping[str, Iterable[str]] | Iterable[str],
    checkpoint: str,
    spec: Spec = TABLE_STATS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that keeps ``store`` up to date with the feed stream.

    ``available_now`` processes what has landed and stops; otherwise the query
    runs on ``processing_time`` triggers until stopped. Restarting with the same
    checkpoint resumes after the last processed files.

    Spark turns adaptive execution off in a stream's session, for the sake of
    state that streams keep in fixed partitions. A replay keeps none, so it runs
    with the setting of the store's session.
    """
    needed = dict.fromkeys([*(c.source for c in spec.columns), spec.filter_column, spec.source_time, spec.batch])

    def apply(rows: DataFrame, trigger_id: int) -> None:
        stream = rows.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        last = store.last_trigger(stream)
        if last is not None and trigger_id <= last:
            return
        conf = rows.sparkSession.conf
        before = conf.get(_ADAPTIVE)
        conf.set(_ADAPTIVE, store.spark.conf.get(_ADAPTIVE))
        cached = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            result = replay(store.state(), cached, allow_list, spec)
            store.commit(result, trigger=trigger_id, stream=stream)
        finally:
            cached.unpersist()
            conf.set(_ADAPTIVE, before)

    writer = feed.select(*needed).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
