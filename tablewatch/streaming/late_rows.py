"""Report late and timeless rows of each batch while the feed streams in.

Every trigger counts its new rows by batch and collection time, adds what earlier
triggers counted for the same batches, and writes the rows of the report for exactly
these batches. So a batch's row stands once the batch has landed, before the next one
does, and is replaced should more of the batch land later. Counts and report of a
trigger are published by one record; a trigger that is repeated after a stop is
skipped if its record exists and its unpublished files are ignored otherwise.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.quality import late_rows_from_counts
from ..sources.store import CommitLog
from ..spec import TABLE_STATS, Spec

_COUNTS = "mock_id bigint, mock_created_at timestamp_ntz, __n bigint"
_REPORT = "mock_id bigint, batch_time timestamp_ntz, rows bigint, late_rows bigint, null_time_rows bigint"


def _published(spark: SparkSession, root: str, part: str, schema: str) -> DataFrame | None:
    """Published rows of one part of the report, with the version that wrote them; ``None`` before the first."""
    log = CommitLog(spark, root).entries()
    if log is None or log.isEmpty():
        return None
    rows = spark.read.schema(f"{schema}, attempt string").parquet(f"{root}/{part}")
    return rows.join(log.select("attempt", "version"), "attempt").drop("attempt")


def start_late_rows_report(
    feed: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    spec: Spec = TABLE_STATS,
) -> StreamingQuery:
    """Keep the report at ``root`` up to date with the feed stream.

    ``available_now`` works off what has landed and stops; otherwise the query runs on
    ``processing_time`` triggers. A restart with the same checkpoint resumes.
    """

    def report(rows: DataFrame, trigger_id: int) -> None:
        spark = rows.sparkSession
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        log = CommitLog(spark, root)
        last = log.last_trigger(stream)
        if last is not None and trigger_id <= last:
            return
        attempt = uuid.uuid4().hex
        landed = rows.groupBy(spec.batch, spec.source_time).agg(F.count(F.lit(1)).alias("__n"))
        landed = landed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            landed.write.parquet(f"{root}/counts/attempt={attempt}")
            earlier = _published(spark, root, "counts", _COUNTS)
            counts = landed
            if earlier is not None:
                same = earlier.join(landed.select(spec.batch).distinct(), spec.batch, "left_semi")
                counts = landed.unionByName(same.select(*landed.columns))
            late_rows_from_counts(counts, spec).write.parquet(f"{root}/report/attempt={attempt}")
            log.commit((log.latest() or (0, ""))[0] + 1, attempt, trigger_id, stream)
        finally:
            landed.unpersist()

    writer = feed.writeStream.foreachBatch(report).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_late_rows_report(spark: SparkSession, root: str, spec: Spec = TABLE_STATS) -> DataFrame:
    """The report as it stands: one row for each batch that has landed."""
    rows = _published(spark, root, "report", _REPORT)
    if rows is None:
        return spark.createDataFrame([], _REPORT)
    values = [c for c in rows.columns if c not in (spec.batch, "version")]
    newest = rows.groupBy(spec.batch).agg(F.max_by(F.struct(*values), "version").alias("row"))
    return newest.select(spec.batch, "row.*")
