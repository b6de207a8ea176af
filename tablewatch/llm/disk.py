"""Disk space of jobs that run many steps, each kept by a checkpoint."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a setting of the session another value for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def shuffles_removed_early(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each step planned inside as soon as it ends.

    Otherwise they stay until the driver collects its garbage, which may be after the
    whole job. For steps that run once, as those that end in a checkpoint do: running
    one again would shuffle again. The setting is back to what it was afterwards.
    """
    with changed_setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        yield
