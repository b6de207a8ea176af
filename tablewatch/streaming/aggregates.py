"""Streaming aggregations over the feed with Spark's own state store.

Counts are kept by Structured Streaming's stateful aggregation (checkpointed,
exactly once). Each trigger's updated groups are appended to a sink folder
with the trigger id; a reader takes, per group, the value of the latest
trigger. Appends never rewrite earlier output, and a retried trigger only
repeats values that are already there.

A watermark on the collection time, read as UTC, ends the state of days that are
over: once rows more than ``LATENESS`` newer than a day's end have come in, its groups
leave the state store and their last values stay in the sink. Rows that are even later
than that are no longer counted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

#: How far behind the newest row a late one may be. Collectors report at most a few batches late.
LATENESS = "7 days"


def start_update_sink(
    aggregated: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, appending each trigger's updates to ``sink``."""

    def append(updates: DataFrame, trigger_id: int) -> None:
        path = f"{sink}/trigger={trigger_id}/attempt={uuid.uuid4().hex}"
        updates.write.mode("errorifexists").parquet(path)

    writer = aggregated.writeStream.outputMode("update").foreachBatch(append).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_values(spark: SparkSession, sink: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Per group, the row written by the latest trigger (NULL keys are one group)."""
    rows = spark.read.schema(f"{schema}, trigger bigint, attempt string").parquet(sink)
    values = [c.split()[0] for c in schema.split(",") if c.split()[0] not in keys]
    best = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("trigger"))
    latest = rows.groupBy(*keys).agg(best.alias("__v"))
    return latest.select(*keys, *[F.col("__v." + v).alias(v) for v in values])


def utc_instant(naive: Column) -> Column:
    """The instant that a naive time means in UTC, whatever the session's time zone."""
    return F.concat(naive.cast("string"), F.lit("+00:00")).cast("timestamp")


def daily_schema_counts(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming rows per (UTC day, raw schema, database, table); rows without a time ignored.

    Late rows count in the day of their own time as long as they are at most
    ``lateness`` behind the newest row of earlier triggers.
    """
    time = F.col("mock_created_at")
    timed = stream.where(time.isNotNull()).withColumn("instant", utc_instant(time)).withWatermark("instant", lateness)
    counts = timed.groupBy(F.window("instant", "1 day"), F.to_date(time).alias("day"), "schema", "database", "table")
    return counts.agg(F.count(F.lit(1)).alias("rows")).drop("window")


def summarize_daily_schema_counts(latest: DataFrame) -> DataFrame:
    """Rows and distinct (database, table) pairs per day and raw schema."""
    return latest.groupBy("day", "schema").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("tables")
    )
