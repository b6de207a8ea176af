"""Version lookup by time: what was known of a table when something happened to it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import epoch_seconds
from ..spec import TABLE_STATS, Spec
from .history import key_hash

#: Hours of one table's events and versions that a task passes over together.
PERIOD_HOURS = 24


def versions_at(
    events: DataFrame,
    history: DataFrame,
    time: str,
    columns: Iterable[str],
    spec: Spec = TABLE_STATS,
    hours: int = PERIOD_HOURS,
) -> DataFrame:
    """Add to each event a struct ``version`` of the key's version that was valid at ``time``.

    ``events`` has the key columns and a naive time; the struct holds ``columns`` of the
    history. It is NULL where no version was valid, and for an event without a complete
    key or a time. Repeated events stay. Versions of a key must not overlap.

    Events and versions are merged in order of time, so an event is never paired with all
    versions of its table. A table's time is cut into periods, each with the version that
    the periods before it leave behind, so one with most of the events fills many tasks.
    """
    key, start = list(spec.key), F.col(spec.valid_from)
    group = ["_hash", *key, "_period"]
    version = F.struct(F.col(spec.valid_to).alias("stop"), F.struct(*columns).alias("values"))
    versions = history.where(start.isNotNull()).select(*key, start.alias("_at"), version.alias("_version"))
    happened = events.select(*key, F.col(time).alias("_at"), F.struct(*events.columns).alias("_event"))
    rows = happened.unionByName(versions, allowMissingColumns=True)
    rows = rows.withColumns({"_hash": key_hash(spec), "_period": F.floor(epoch_seconds("_at") / (3600 * hours))})

    starts = F.when(F.col("_version").isNotNull(), F.col("_at"))
    latest = rows.groupBy(*group).agg(F.max_by("_version", starts).alias("_latest"))
    earlier = Window.partitionBy("_hash", *key).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    left = latest.withColumn("_left", F.last("_latest", ignorenulls=True).over(earlier)).drop("_latest")

    # A version that starts at the time of an event comes before it.
    so_far = Window.partitionBy(*group).orderBy("_at", F.col("_event").isNotNull())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = rows.withColumn("_met", F.last("_version", ignorenulls=True).over(so_far)).where("_event is not null")
    found = met.join(left, group, "left").withColumn("_found", F.coalesce("_met", "_left"))
    complete = F.concat(*(F.col(k) for k in key)).isNotNull() & F.col("_at").isNotNull()
    valid = complete & (F.col("_found.stop").isNull() | (F.col("_at") < F.col("_found.stop")))
    return found.select("_event.*", F.when(valid, F.col("_found.values")).alias("version"))
