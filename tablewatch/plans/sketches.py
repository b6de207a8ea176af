"""Approximate summaries: quantiles, distinct counts and heavy hitters, in one pass each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Accuracy of the quantile sketch: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def approx_size_quantiles(current: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of table size per schema.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a schema with most of the tables costs the same as a small one.
    """
    q = F.percentile_approx("table_size_mb", [0.5, 0.9, 0.99], accuracy)
    agg = current.groupBy("schema_name").agg(F.count("table_size_mb").alias("tables"), q.alias("__q"))
    return agg.where(F.col("tables") > 0).select(
        "schema_name",
        "tables",
        F.col("__q")[0].cast("bigint").alias("p50"),
        F.col("__q")[1].cast("bigint").alias("p90"),
        F.col("__q")[2].cast("bigint").alias("p99"),
    )


def approx_distinct_tables(feed: DataFrame, rsd: float = DISTINCT_RSD, batch: str = "mock_id") -> DataFrame:
    """Approximate distinct (database, schema, table) per batch; NULL parts count as a value."""
    triple = F.struct("database", "schema", "table")
    return feed.groupBy(batch).agg(F.approx_count_distinct(triple, rsd).alias("tables"))


def heavy_keys(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Tables with at least ``share`` of all feed rows, with their row counts.

    Counts per table come from one partial aggregation (a hot table is
    pre-counted in every task); the threshold needs the total row count.
    """
    total = feed.count()
    counts = feed.groupBy("database", "schema", "table").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= F.lit(share * total))
