"""A folder holding the monitoring tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..spec import ALLOW_LIST_SCHEMA, CATALOG_SCHEMA, FEED_SCHEMA, LIVE_SCHEMA, TABLE_STATS, Spec
from .tables import allow_list_names, read_declared


class Dataset:
    """Typed access to the tables of one monitoring folder.

    ``stat_feed`` (the batch feed), ``live_stats`` (a copy of the live view),
    ``table_catalog``, ``monitored_schemas`` (the allow-list) and the stored
    state ``state_current`` / ``state_history``.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: Spec = TABLE_STATS):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.spec = spec

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def feed(self) -> DataFrame:
        return read_declared(self.spark, self.path("stat_feed"), FEED_SCHEMA, "stat_feed")

    def live(self) -> DataFrame:
        return read_declared(self.spark, self.path("live_stats"), LIVE_SCHEMA, "live_stats")

    def catalog(self) -> DataFrame:
        return read_declared(self.spark, self.path("table_catalog"), CATALOG_SCHEMA, "table_catalog")

    def allow_list_table(self) -> DataFrame:
        return read_declared(self.spark, self.path("monitored_schemas"), ALLOW_LIST_SCHEMA, "monitored_schemas")

    @cached_property
    def allow_list(self):
        """Monitored schema names (a list when small, else the table)."""
        return allow_list_names(self.allow_list_table())

    def state_current(self) -> DataFrame:
        return read_declared(self.spark, self.path("state_current"), self.spec.staged_schema, "state_current")

    def state_history(self) -> DataFrame:
        return read_declared(self.spark, self.path("state_history"), self.spec.history_schema, "state_history")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
