"""Checks of the raw feed, the catalogue and the stored state.

Row-level rules run as projections; everything that compares rows with each
other is an aggregation with a map-side partial step, so a table reported
thousands of times, or a row repeated thousands of times, is reduced before
it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import entity_key
from ..operators.staging import filter_monitored
from ..sources.tables import drop_incomplete
from ..spec import FEED_COLUMNS, TABLE_STATS, Spec, flatten_allow_list

NAMES = ("database", "schema", "table")


def _null_safe_on(left_cols, right_cols):
    cond = None
    for a, b in zip(left_cols, right_cols, strict=True):
        part = F.col(a).eqNullSafe(F.col(b))
        cond = part if cond is None else cond & part
    return cond


def late_rows_report(feed: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """Per batch: its time, all rows, rows stamped before the batch time, rows without a time.

    Two aggregations: rows per (batch, time), then per batch. The first is
    small (a batch has few distinct times), so no row is compared twice.
    """
    per_time = feed.groupBy(spec.batch, spec.source_time).agg(F.count(F.lit(1)).alias("__n"))
    return late_rows_from_counts(per_time, spec)


def late_rows_from_counts(per_time: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """The late-row report from row counts ``__n`` per (batch, collection time)."""
    t = F.col(spec.source_time)
    batch_time = per_time.groupBy(spec.batch).agg(F.max(t).alias("batch_time"))
    joined = per_time.join(batch_time, on=spec.batch, how="inner")
    return joined.groupBy(spec.batch).agg(
        F.max("batch_time").alias("batch_time"),
        F.sum("__n").cast("bigint").alias("rows"),
        F.sum(F.when(t < F.col("batch_time"), F.col("__n")).otherwise(F.lit(0))).cast("bigint").alias("late_rows"),
        F.sum(F.when(t.isNull(), F.col("__n")).otherwise(F.lit(0))).cast("bigint").alias("null_time_rows"),
    )


def duplicate_observations(feed: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """Tables reported more than once in one batch, with the number of differing readings."""
    readings = feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))
    per_table = readings.groupBy(*NAMES, spec.batch).agg(
        F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_readings")
    )
    return per_table.where(F.col("rows") > 1)


def exact_repeat_rows(feed: DataFrame) -> DataFrame:
    """Distinct feed rows delivered at least twice, with their number of copies."""
    counted = feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2).select(*FEED_COLUMNS, "copies")


def _with_match(rows: DataFrame, name: Column, allow_list, flag: str) -> DataFrame:
    """Add whether ``name`` is a monitored schema; the allow-list may be names or a table with ``schema_name``."""
    if not isinstance(allow_list, DataFrame):
        return rows.withColumn(flag, F.coalesce(name.isin(flatten_allow_list(allow_list)), F.lit(False)))
    names = allow_list.select(F.col("schema_name").alias("__name"), F.lit(True).alias(flag)).distinct()
    joined = rows.withColumn("__wanted", name).join(names, F.col("__wanted") == F.col("__name"), "left")
    return joined.drop("__wanted", "__name").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def unmonitored_schemas(feed: DataFrame, allow_list) -> DataFrame:
    """Raw schemas outside the allow-list, with rows, tables and a case/space-insensitive match."""
    pairs = feed.groupBy("schema", "database", "table").agg(F.count(F.lit(1)).alias("__n"))
    agg = pairs.groupBy("schema").agg(F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("tables"))
    outside = _with_match(agg, F.col("schema"), allow_list, "__exact").where(~F.col("__exact"))
    cleaned = F.lower(F.trim(F.col("schema")))
    matched = _with_match(outside, cleaned, allow_list, "__cleaned")
    return matched.select("schema", "rows", "tables", F.when(F.col("__cleaned"), cleaned).alias("cleaned_match"))


def feed_validation(feed: DataFrame, allow_list, spec: Spec = TABLE_STATS) -> DataFrame:
    """Every feed row with the rules it fails; see :func:`quarantine` and :func:`passed` for the two parts.

    Rules: ``null_name``, ``null_time``, ``long_name`` (a part over 255
    characters), ``schema_spelling`` (not monitored exactly, but after
    trimming and lower-casing), ``late`` (before its batch's time) and
    ``repeat`` (of n identical rows, n-1 carry it). Identical rows are grouped
    first, with their number, and written out again at the end, so the other
    rules are checked once for each distinct row.
    """
    batch_time = feed.groupBy(F.col(spec.batch).alias("__batch")).agg(F.max(spec.source_time).alias("__batch_time"))
    rows = feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    rows = rows.join(batch_time, F.col(spec.batch).eqNullSafe(F.col("__batch")), "left")
    rows = _with_match(rows, F.col("schema"), allow_list, "__exact")
    rows = _with_match(rows, F.lower(F.trim(F.col("schema"))), allow_list, "__cleaned")
    t = F.col(spec.source_time)
    null_name = F.col("database").isNull() | F.col("schema").isNull() | F.col("table").isNull()
    long_name = (
        (F.char_length("database") > 255) | (F.char_length("schema") > 255) | (F.char_length("table") > 255)
    )
    late = F.coalesce(t < F.col("__batch_time"), F.lit(False))
    rows = rows.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("__copies"))))
    # Rule names in ascending order, so the array is already sorted.
    reasons = F.array_compact(
        F.array(
            F.when(late, F.lit("late")),
            F.when(F.coalesce(long_name, F.lit(False)), F.lit("long_name")),
            F.when(null_name, F.lit("null_name")),
            F.when(t.isNull(), F.lit("null_time")),
            F.when(F.col("__copy") > 1, F.lit("repeat")),
            F.when(~F.col("__exact") & F.col("__cleaned"), F.lit("schema_spelling")),
        )
    )
    return rows.select(*FEED_COLUMNS, reasons.alias("reasons"))


def quarantine(validated: DataFrame) -> DataFrame:
    """Rows that failed at least one rule: names, batch, time and reasons."""
    return validated.where(F.size("reasons") > 0).select(
        "database", "schema", "table", "mock_id", "mock_created_at", "reasons"
    )


def passed(validated: DataFrame) -> DataFrame:
    """Rows that passed every rule, unchanged."""
    return validated.where(F.size("reasons") == 0).select(*FEED_COLUMNS)


def key_collisions(staged: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """Entity keys (names joined with no separator) shared by several distinct name triples."""
    triples = staged.select(*spec.key).where(F.col(spec.key[0]).isNotNull()).distinct()
    for k in spec.key:
        triples = triples.where(F.col(k).isNotNull())
    keyed = triples.withColumn("entity_key", entity_key(*spec.key))
    return keyed.groupBy("entity_key").agg(F.count(F.lit(1)).alias("triples")).where(F.col("triples") >= 2)


def catalog_coverage(catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """Each table in the complete catalogue or the feed: where it appears and how often."""
    cat = drop_incomplete(catalog).groupBy(*NAMES).agg(F.count(F.lit(1)).alias("catalog_entries"))
    fed = feed.where(
        F.col("database").isNotNull() & F.col("schema").isNotNull() & F.col("table").isNotNull()
    ).groupBy(*NAMES).agg(F.count(F.lit(1)).alias("feed_rows"))
    both = cat.join(fed, on=list(NAMES), how="full_outer")
    status = (
        F.when(F.col("catalog_entries").isNotNull() & F.col("feed_rows").isNotNull(), F.lit("both"))
        .when(F.col("catalog_entries").isNotNull(), F.lit("catalog_only"))
        .otherwise(F.lit("feed_only"))
    )
    return both.select(
        *NAMES,
        status.alias("status"),
        F.coalesce("catalog_entries", F.lit(0)).cast("bigint").alias("catalog_entries"),
        F.coalesce("feed_rows", F.lit(0)).cast("bigint").alias("feed_rows"),
    )


def batch_completeness(catalog: DataFrame, feed: DataFrame, allow_list, spec: Spec = TABLE_STATS) -> DataFrame:
    """Per batch: monitored catalogue tables expected, observed and missing, and the coverage.

    Rows meet by table before repeats are dropped, so that no task keeps the names
    of all the rows that it read.
    """
    expected = filter_monitored(drop_incomplete(catalog), allow_list, "schema").select(*NAMES).distinct()
    n_expected = expected.count()
    tasks = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = filter_monitored(feed, allow_list, "schema").select(*NAMES, spec.batch).repartition(tasks, *NAMES)
    seen = rows.distinct().join(expected, on=list(NAMES), how="left_semi")
    observed = seen.groupBy(spec.batch).agg(F.count(F.lit(1)).alias("observed"))
    batches = feed.select(spec.batch).distinct()
    out = batches.join(observed, on=spec.batch, how="left").withColumn(
        "observed", F.coalesce("observed", F.lit(0)).cast("bigint")
    )
    exp = F.lit(n_expected).cast("bigint")
    coverage = F.when(exp > 0, F.col("observed").cast("double") / exp.cast("double"))
    return out.select(
        spec.batch,
        exp.alias("expected"),
        "observed",
        (exp - F.col("observed")).alias("missing"),
        coverage.alias("coverage"),
    )


def history_integrity_check(history: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """Keys with no or several open versions, empty intervals, overlaps or gaps.

    Versions of a key are ordered by start, then end (open last), then id.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*spec.key).orderBy(
        F.col(spec.valid_from).asc(), F.col(spec.valid_to).asc_nulls_last(), F.col(spec.scd_id).asc()
    )
    vf, vt = F.col(spec.valid_from), F.col(spec.valid_to)
    prev_end = F.lag(vt).over(w)
    prev_exists = F.row_number().over(w) > 1
    prev_open = prev_exists & prev_end.isNull()
    nxt_start = F.lead(vf).over(w)
    seq = history.select(*spec.key, vf, vt, spec.scd_id).select(
        *spec.key,
        vf.alias("__vf"),
        vt.alias("__vt"),
        prev_exists.alias("__has_prev"),
        prev_end.alias("__prev_end"),
        prev_open.alias("__prev_open"),
        nxt_start.alias("__next_start"),
    )
    overlap = F.col("__has_prev") & (F.col("__prev_open") | (F.col("__vf") < F.col("__prev_end")))
    gap = F.col("__vt").isNotNull() & F.col("__next_start").isNotNull() & (F.col("__vt") != F.col("__next_start"))
    agg = seq.groupBy(*spec.key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("__vt").isNull(), F.lit(1))).alias("__open"),
        F.max(F.coalesce(F.col("__vt") <= F.col("__vf"), F.lit(False))).alias("__empty"),
        F.max(F.coalesce(overlap, F.lit(False))).alias("__overlap"),
        F.max(F.coalesce(gap, F.lit(False))).alias("__gap"),
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("__open") != 1, F.lit("open_count")),
            F.when(F.col("__empty"), F.lit("empty_interval")),
            F.when(F.col("__overlap"), F.lit("overlap")),
            F.when(F.col("__gap"), F.lit("gap")),
        )
    )
    return agg.select(*spec.key, F.explode(problems).alias("problem"), "versions")


def current_history_consistency(current: DataFrame, history: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """Keys whose current rows, open versions and matching open versions do not all agree.

    Keys compare with NULLs equal; an open version matches when its tracked
    columns equal (null-safely) those of some current row of its key.
    """
    key = list(spec.key)
    cols = key + list(spec.tracked)
    opened = history.where(F.col(spec.valid_to).isNull()).select(*cols)
    cur_values = current.select(*[F.col(c).alias("__c_" + c) for c in cols]).distinct().withColumn(
        "__match", F.lit(1)
    )
    flagged = opened.join(cur_values, on=_null_safe_on(cols, ["__c_" + c for c in cols]), how="left")
    open_side = flagged.select(
        *key, F.lit(0).alias("__cur"), F.lit(1).alias("__open"), F.coalesce("__match", F.lit(0)).alias("__m")
    )
    cur_side = current.select(*key, F.lit(1).alias("__cur"), F.lit(0).alias("__open"), F.lit(0).alias("__m"))
    agg = open_side.unionByName(cur_side).groupBy(*key).agg(
        F.sum("__cur").cast("bigint").alias("current_rows"),
        F.sum("__open").cast("bigint").alias("open_versions"),
        F.sum("__m").cast("bigint").alias("matched"),
    )
    return agg.where(
        (F.col("current_rows") != F.col("open_versions")) | (F.col("open_versions") != F.col("matched"))
    )


def capacity_by_batch(feed: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """Per database and batch: tables, their total size and their total share of capacity.

    One reading per table and batch (latest time, then the greatest other
    columns in staged order), rows with a NULL name part ignored.
    """
    order = [spec.source_time] + [c.source for c in spec.columns if c.source not in NAMES]
    complete = feed.where(F.col("database").isNotNull() & F.col("schema").isNotNull() & F.col("table").isNotNull())
    best = complete.groupBy(*NAMES, spec.batch).agg(F.max(F.struct(*[F.col(c) for c in order])).alias("__b"))
    return best.groupBy("database", spec.batch).agg(
        F.count(F.lit(1)).alias("tables"),
        F.sum("__b.size").cast("bigint").alias("total_size_mb"),
        F.sum("__b.pct_used").cast("decimal(20,4)").alias("total_pct_used"),
    )
