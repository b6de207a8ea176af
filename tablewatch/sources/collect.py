"""Measure Spark tables and emit statistics-feed rows, ready to stamp and append as a batch.

Each measure is an aggregation over the table's own scan: row count, stored
bytes (summed once per file through the hidden ``_metadata`` column), widest
string value, distribution-key skew, and the share of rows that break the
declared sort order within their file. The per-table one-row results are
joined on the table name and unioned, so all tables are measured in one plan.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..spec import FEED_SCHEMA

MIB = 1024 * 1024

# Rows of one file that a task puts in order; the next rows of the file are another block.
BLOCK_ROWS = 1_000_000


@dataclass(frozen=True)
class TableLayout:
    """Declared physical layout of a measured table: distribution and sort key."""

    dist_key: str | None = None
    sort_key: str | None = None


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.VarcharType, T.CharType))]


def _in_utc(instant: Column) -> Column:
    """The wall-clock time of an instant in UTC, whatever the session's time zone."""
    seconds = F.unix_micros(instant).cast(T.DecimalType(18, 0)) / F.lit(1_000_000).cast(T.DecimalType(7, 0))
    since = F.make_dt_interval(secs=seconds.cast(T.DecimalType(18, 6)))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since


def measure_table(
    df: DataFrame,
    name: str,
    layout: TableLayout = TableLayout(),
    database: str = "testdb",
    schema: str = "shared",
    created_from_files: bool = False,
) -> DataFrame:
    """One statistics row for one file-based table (read with ``spark.read``)."""
    meta = df.select(
        "*",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_size").alias("__file_size"),
        F.col("_metadata.row_index").alias("__row_index"),
        F.col("_metadata.file_modification_time").alias("__file_time"),
    )
    tag = F.lit(name).alias("__t")
    strings = _string_columns(df)
    widest = F.greatest(*[F.octet_length(F.col(c)) for c in strings]) if len(strings) > 1 else (
        F.octet_length(F.col(strings[0])) if strings else F.lit(0)
    )
    base = meta.agg(
        F.count(F.lit(1)).alias("__rows"),
        F.coalesce(F.max(widest), F.lit(0)).cast("int").alias("max_varchar"),
        F.min("__file_time").alias("__created"),
    ).select(tag, "*")

    files = meta.select("__file", "__file_size").distinct()
    size = files.agg(F.ceil(F.coalesce(F.sum("__file_size"), F.lit(0)) / F.lit(MIB)).cast("bigint").alias("size"))
    out = base.join(size.select(tag, "*"), "__t")

    if layout.dist_key:
        buckets = meta.where(F.col(layout.dist_key).isNotNull()).groupBy(layout.dist_key).agg(F.count(F.lit(1)).alias("__n"))
        ratio = (F.max("__n").cast(T.DecimalType(38, 0)) / F.min("__n").cast(T.DecimalType(38, 0)))
        skew = buckets.agg(F.round(ratio, 2).cast(T.DecimalType(19, 2)).alias("skew_rows"))
    else:
        skew = df.sparkSession.createDataFrame([(None,)], "skew_rows decimal(19,2)")
    out = out.join(skew.select(tag, "*"), "__t")

    if layout.sort_key:
        key, at = F.col(layout.sort_key), F.col("__row_index")
        rows = meta.select(key, "__file", at, F.floor(at / BLOCK_ROWS).alias("__block"))
        inside = F.lag(key).over(Window.partitionBy("__file", "__block").orderBy(at))
        ends = rows.groupBy("__file", "__block").agg(F.min_by(key, at).alias("__first"), F.max_by(key, at).alias("__last"))
        before = F.lag("__last").over(Window.partitionBy("__file").orderBy("__block"))
        ordered = rows.select(key, inside.alias("__prev"), F.lit(1).alias("__n")).unionByName(
            ends.select(F.col("__first").alias(layout.sort_key), before.alias("__prev"), F.lit(0).alias("__n"))
        )
        broken = F.count(F.when(key < F.col("__prev"), F.lit(1)))
        pct = F.when(
            F.sum("__n") > 0,
            F.round(broken.cast(T.DecimalType(38, 6)) * 100 / F.sum("__n"), 2),
        ).cast(T.DecimalType(5, 2))
        unsorted = ordered.agg(pct.alias("unsorted"))
    else:
        unsorted = df.sparkSession.createDataFrame([(None,)], "unsorted decimal(5,2)")
    out = out.join(unsorted.select(tag, "*"), "__t")

    created = _in_utc(F.col("__created")) if created_from_files else F.lit(None)
    cols = {
        "database": F.lit(database),
        "schema": F.lit(schema),
        "table_id": F.lit(None),
        "table": F.lit(name),
        "encoded": F.lit(None),
        "diststyle": F.lit(f"KEY({layout.dist_key})" if layout.dist_key else "EVEN"),
        "sortkey1": F.lit(layout.sort_key),
        "max_varchar": F.col("max_varchar"),
        "sortkey1_enc": F.lit(None),
        "sortkey_num": F.lit(1 if layout.sort_key else 0),
        "size": F.col("size"),
        "pct_used": F.lit(None),
        "empty": F.lit(0),
        "unsorted": F.col("unsorted"),
        "stats_off": F.lit(None),
        "tbl_rows": F.col("__rows"),
        "skew_sortkey1": F.lit(None),
        "skew_rows": F.col("skew_rows"),
        "estimated_visible_rows": F.col("__rows"),
        "risk_event": F.lit(None),
        "vacuum_sort_benefit": F.lit(None),
        "create_time": created,
        "mock_id": F.lit(None),
        "mock_created_at": F.lit(None),
    }
    return out.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields])


def collect_table_stats(
    spark: SparkSession,
    tables: Mapping[str, tuple[str, TableLayout]],
    database: str = "testdb",
    schema: str = "shared",
    created_from_files: bool = False,
) -> DataFrame:
    """One statistics-feed row per table; ``tables`` maps a name to (Parquet path, layout).

    Batch columns, ``table_id``, ``pct_used`` and (unless ``created_from_files``)
    ``create_time`` stay NULL; :func:`~tablewatch.operators.stamp.stamp_batch`
    fills them when the rows become a batch.
    """
    out = None
    for name in sorted(tables):
        path, layout = tables[name]
        row = measure_table(spark.read.parquet(path), name, layout, database, schema, created_from_files)
        out = row if out is None else out.unionByName(row)
    if out is None:
        return spark.createDataFrame([], FEED_SCHEMA)
    return out
