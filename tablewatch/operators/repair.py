"""Repair of a damaged type-2 history: one state for every key and instant.

Histories get damaged when a table was listed twice, two jobs wrote at once or
rows were loaded again: versions of a key then overlap. The repair lets the version
that started last rule, brings back an earlier one where the later one ends first,
and joins neighbouring stretches with equal values.

Each key's versions are collected in order of their start and swept once, so the work
grows with the number of versions even where all of them overlap. That sweep is the
only part outside the JVM; it sees start and end times alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import tracked_struct, version_id
from ..spec import TABLE_STATS, Spec
from .history import key_hash

#: Stands for the end of a version that has none.
_ENDLESS = np.iinfo(np.int64).max


def ruling_stretches(starts: list[int], ends: list[int]) -> list[tuple[int, int, int]]:
    """Which interval rules when: (its number, from, to), in order of time.

    Intervals come in order of their start. The one that started last rules while it
    lasts; of several with the same start, the last listed.
    """
    stretches, lasting, now = [], [], 0
    for number, start in enumerate([*starts, _ENDLESS]):
        while lasting and now < start:
            ruler = lasting[-1]
            if ends[ruler] <= now:
                lasting.pop()
                continue
            until = min(ends[ruler], start)
            stretches.append((ruler, now, until))
            now = until
        now = start
        lasting.append(number)
    return stretches


_STRETCHES = "array<struct<number:int,start:timestamp_ntz,stop:timestamp_ntz>>"


def _sweep(starts: pa.Array, ends: pa.Array) -> pa.Array:
    time = pa.timestamp("us")
    micros = [column.cast(pa.list_(time)).cast(pa.list_(pa.int64())).to_pylist() for column in (starts, ends)]
    offsets, numbers, times = [0], [], []
    for begin, end in zip(*micros):
        for number, start, stop in ruling_stretches(begin, [_ENDLESS if e is None else e for e in end]):
            numbers.append(number)
            times.append((start, None if stop == _ENDLESS else stop))
        offsets.append(len(numbers))
    starts, stops = (pa.array([t[i] for t in times], pa.int64()).cast(time) for i in (0, 1))
    rows = pa.StructArray.from_arrays([pa.array(numbers, pa.int32()), starts, stops], names=["number", "start", "stop"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)


def repair_history(history: DataFrame, spec: Spec = TABLE_STATS) -> DataFrame:
    """Rebuild a history so that each key has at most one version at any instant.

    At each instant the version with the latest start rules; ties go to the greatest
    tracked columns, then to the latest observation, NULL lowest. Unbroken stretches
    with equal tracked values (NULL equals NULL) become one version, which keeps the
    observation time of the version ruling at its start. Times that no version covers
    stay gaps, and a version that ends at or before its start never ruled. NULL key
    parts equal each other. Repeated rows don't matter, and repairing twice changes
    nothing.
    """
    key, start, end = list(spec.key), F.col(spec.valid_from), F.col(spec.valid_to)
    values = [c for c in spec.payload_columns if c not in (*key, *spec.tracked)]
    real = history.where(start.isNotNull() & (end.isNull() | (end > start))).withColumn("_hash", key_hash(spec))
    # Copies that differ in their end alone count as one that lasts as long as any.
    version = [start.alias("start"), tracked_struct(spec.tracked).alias("tracked"), F.struct(*values).alias("values")]
    longest = F.max(F.struct(end.isNull().alias("endless"), end.alias("end")))["end"].alias("end")
    versions = real.groupBy("_hash", *key, *version).agg(longest)
    listed = versions.groupBy("_hash", *key).agg(
        F.sort_array(F.collect_list(F.struct("start", "tracked", "values", "end"))).alias("all")
    )
    sweep = F.arrow_udf(_sweep, _STRETCHES)
    stretches = listed.select("_hash", *key, "all", sweep(F.col("all.start"), F.col("all.end")).alias("swept"))
    ruled = lambda s: F.struct(s["start"], s["stop"], F.get("all", s["number"]).alias("version"))
    stretches = stretches.select("_hash", *key, F.inline(F.transform("swept", ruled)))
    stretches = stretches.select("_hash", *key, "start", "stop", "version.tracked", "version.values")

    times = Window.partitionBy("_hash", *key).orderBy("start")
    whole = times.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stretches = (
        stretches.withColumn("before", F.lag("tracked").over(times))
        .withColumn("left", F.lag("stop").over(times))
        .withColumn("last", F.last("stop").over(whole))
    )
    goes_on = F.col("before").isNotNull() & F.col("tracked").eqNullSafe(F.col("before")) & (F.col("left") == F.col("start"))
    opened = stretches.where(~F.coalesce(goes_on, F.lit(False)))
    stop = F.when(F.lead("start").over(times).isNull(), F.col("last")).otherwise(F.lead("left").over(times))
    repaired = opened.withColumn("stop", stop).select(*key, "start", "stop", "tracked.*", "values.*")
    return repaired.select(
        *spec.payload_columns,
        version_id(spec.key, "start").alias(spec.scd_id),
        F.col("start").alias(spec.updated_at),
        F.col("start").alias(spec.valid_from),
        F.col("stop").alias(spec.valid_to),
    )
