"""Models over the tracked readings: size forecasts, risk-event prediction, growth profiles.

All three start from per-table reading sequences (one reading per table and
batch), so the work per table is bounded by the number of batches and the
fitting runs on Spark: linear trends as SQL regression aggregates, the
classifier and the clustering with Spark MLlib.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import seconds_between
from ..spec import TABLE_STATS, Spec

DAY_SECONDS = 86400.0


def size_forecast(
    readings: DataFrame,
    horizon_days: float = 30.0,
    min_points: int = 3,
    spec: Spec = TABLE_STATS,
) -> DataFrame:
    """Forecast each table's size ``horizon_days`` after its last reading.

    Fits size against time (days since the table's first reading) by least
    squares with the regression aggregates, per table; tables with fewer than
    ``min_points`` sized readings get no slope. The forecast is never negative.
    """
    key = list(spec.key)
    first = readings.groupBy(*key).agg(F.min(spec.time).alias("__t0"))
    pts = readings.join(first, on=key).select(
        *key,
        F.col(spec.time),
        (seconds_between(F.col("__t0"), F.col(spec.time)) / F.lit(DAY_SECONDS)).alias("__x"),
        F.col("table_size_mb").cast("double").alias("__y"),
    )
    fit = pts.groupBy(*key).agg(
        F.regr_count("__y", "__x").alias("observations"),
        F.regr_slope("__y", "__x").alias("__slope"),
        F.regr_intercept("__y", "__x").alias("__intercept"),
        F.regr_r2("__y", "__x").alias("r2"),
        F.max_by(F.col("__y"), F.col("__x")).alias("__last_y"),
        F.max("__x").alias("__last_x"),
        F.max(spec.time).alias("last_observed_at"),
    )
    enough = F.col("observations") >= min_points
    slope = F.when(enough, F.col("__slope"))
    at_x = F.col("__last_x") + F.lit(horizon_days)
    predicted = F.when(enough, F.greatest(F.lit(0.0), F.col("__intercept") + F.col("__slope") * at_x))
    return fit.select(
        *key,
        F.col("observations").cast("bigint").alias("observations"),
        "last_observed_at",
        F.col("__last_y").cast("bigint").alias("last_size_mb"),
        slope.alias("mb_per_day"),
        F.timestamp_add("SECOND", F.lit(int(horizon_days * DAY_SECONDS)), F.col("last_observed_at")).alias(
            "forecast_at"
        ),
        predicted.alias("forecast_size_mb"),
        F.when(enough, F.col("r2")).alias("r2"),
    )


# Numeric statistics used as classifier features (missing values become 0 with an indicator).
RISK_FEATURES = (
    "size",
    "pct_used",
    "unsorted",
    "stats_off",
    "skew_rows",
    "skew_sortkey1",
    "vacuum_sort_benefit",
    "sortkey_num",
    "max_varchar",
    "tbl_rows",
    "estimated_visible_rows",
)


def risk_readings(feed: DataFrame) -> DataFrame:
    """One row per table and batch with its statistics and whether the next reading has a risk event.

    Rows without a complete name or a time are dropped, and one reading per
    table and batch is kept (latest time, then the greatest statistics). The
    label looks one reading ahead in the table's own sequence; the last
    reading of each table has none yet.
    """
    names = ["database", "schema", "table"]
    order = ["mock_created_at", *RISK_FEATURES, "risk_event", "diststyle"]
    complete = feed.where(
        F.col("database").isNotNull()
        & F.col("schema").isNotNull()
        & F.col("table").isNotNull()
        & F.col("mock_created_at").isNotNull()
    )
    best = complete.groupBy(*names, "mock_id").agg(F.max(F.struct(*[F.col(c) for c in order])).alias("__b"))
    rows = best.select(*names, "mock_id", *[F.col("__b." + c).alias(c) for c in order])
    w = Window.partitionBy(*names).orderBy(F.col("mock_created_at").asc(), F.col("mock_id").asc())
    nxt = F.lead(F.col("risk_event").isNotNull()).over(w)
    return rows.withColumn("label", nxt.cast("double"))


def _feature_columns(df: DataFrame) -> tuple[DataFrame, list[str]]:
    cols: list[str] = []
    out = df
    for c in RISK_FEATURES:
        v = F.col(c).cast("double")
        out = out.withColumn("__f_" + c, F.coalesce(F.log1p(F.abs(v)) * F.signum(v), F.lit(0.0)))
        out = out.withColumn("__m_" + c, F.col(c).isNull().cast("double"))
        cols += ["__f_" + c, "__m_" + c]
    out = out.withColumn("__f_has_risk", F.col("risk_event").isNotNull().cast("double"))
    out = out.withColumn("__f_key_dist", F.coalesce(F.col("diststyle").contains("KEY").cast("double"), F.lit(0.0)))
    out = out.withColumn("__f_auto", F.coalesce(F.col("diststyle").contains("AUTO").cast("double"), F.lit(0.0)))
    cols += ["__f_has_risk", "__f_key_dist", "__f_auto"]
    return out, cols


def held_out(df: DataFrame, test_share: int = 5) -> object:
    """Tables whose name hash falls in one of ``test_share`` buckets form the test set."""
    return F.pmod(F.xxhash64("database", "schema", "table"), F.lit(test_share)) == 0


def risk_event_classifier(feed: DataFrame, test_share: int = 5, max_iter: int = 50) -> DataFrame:
    """Train a logistic model on most tables and score every reading of all tables.

    Returns each reading with its label, the predicted probability that the next
    reading carries a risk event, and the 0/1 prediction. A table's latest reading
    has no label yet: its score is the forecast. Whole tables are held out of the
    training (by name hash, column ``held_out``); measure the model on those.
    """
    rows, cols = _feature_columns(risk_readings(feed))
    rows = rows.withColumn("held_out", held_out(rows, test_share)).checkpoint()
    train = rows.where(~F.col("held_out") & F.col("label").isNotNull())
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="__raw"),
            StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="__features", labelCol="label", maxIter=max_iter, regParam=0.01),
        ]
    ).fit(train)
    scored = model.transform(rows)
    return scored.select(
        "database",
        "schema",
        "table",
        "mock_id",
        "held_out",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("risk_probability"),
        F.col("prediction").cast("int").alias("predicted"),
    )


def growth_features(readings: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """Per table: log growth per day, volatility of log size steps, and the number of readings."""
    key = list(spec.key)
    w = Window.partitionBy(*key).orderBy(F.col(spec.time).asc())
    size = F.col("table_size_mb").cast("double")
    steps = readings.select(*key, spec.time, size.alias("__s")).withColumn("__prev", F.lag("__s").over(w))
    steps = steps.withColumn(
        "__step", F.when((F.col("__s") > 0) & (F.col("__prev") > 0), F.log("__s") - F.log("__prev"))
    )
    agg = steps.groupBy(*key).agg(
        F.count(F.lit(1)).alias("observations"),
        F.min_by("__s", spec.time).alias("__first"),
        F.max_by("__s", spec.time).alias("__last"),
        F.min(spec.time).alias("__t0"),
        F.max(spec.time).alias("__t1"),
        F.coalesce(F.stddev_samp("__step"), F.lit(0.0)).alias("volatility"),
    )
    days = seconds_between(F.col("__t0"), F.col("__t1")) / F.lit(DAY_SECONDS)
    growth = F.when(
        (days > 0) & (F.col("__first") > 0) & (F.col("__last") > 0),
        (F.log("__last") - F.log("__first")) / days,
    ).otherwise(F.lit(0.0))
    return agg.select(*key, "observations", growth.alias("growth_per_day"), "volatility")


def growth_profile_clusters(
    readings: DataFrame,
    k: int = 4,
    max_iter: int = 100,
    tol: float = 1e-6,
    seed: int = 7,
    spec: Spec = TABLE_STATS,
) -> DataFrame:
    """Group tables into ``k`` growth profiles with k-means on standardised growth features.

    k-means iterates until the centres move less than ``tol`` (or ``max_iter``
    rounds); profiles are numbered by ascending mean growth so that the
    numbering is stable between runs. The features are checkpointed, as every
    iteration reads them.
    """
    feats = growth_features(readings, spec).checkpoint()
    assembled = VectorAssembler(inputCols=["growth_per_day", "volatility"], outputCol="__raw").transform(feats)
    scaler = StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    n_distinct = scaled.select("growth_per_day", "volatility").distinct().limit(k).count()
    model = KMeans(
        k=max(1, min(k, n_distinct)), maxIter=max_iter, tol=tol, seed=seed, featuresCol="__features",
        predictionCol="__cluster",
    ).fit(scaled)
    clustered = model.transform(scaled)
    centre_order = clustered.groupBy("__cluster").agg(F.avg("growth_per_day").alias("__g"))
    w = Window.orderBy(F.col("__g").asc(), F.col("__cluster").asc())
    ranks = centre_order.withColumn("profile", (F.row_number().over(w) - 1).cast("int"))
    return clustered.join(F.broadcast(ranks.select("__cluster", "profile")), "__cluster").select(
        *spec.key, "profile", "growth_per_day", "volatility", "observations"
    )
