"""Storage for the tracking jobs: versioned state, the feed store and full-refresh tables.

Parquet has no row-level updates, and overwriting a path that is being read
fails and can leave it empty. So nothing here overwrites or deletes: every
write goes to a fresh attempt directory, and a one-row commit record, written
last, makes it visible. A job that fails before the record leaves the previous
version in place; a rerun writes a new attempt and commits it. Readers always
follow the newest commit record. Assumes a single writer per store.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.clock import utc_now
from ..spec import FEED_SCHEMA, TABLE_STATS, Spec

# Largest number of commit records turned into a partition filter; beyond it the
# committed attempts are applied as a join.
MAX_INLINE_ATTEMPTS = 100_000

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("trigger", T.LongType()),
        T.StructField("stream", T.StringType()),
    ]
)


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, where jobs keep their state.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory); a job never falls back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/tablewatch/{name}-{uuid.uuid4().hex}"


class CommitLog:
    """Commit records of a store: one tiny Parquet directory per attempt that was committed.

    A stop while a record is written leaves a directory without a finished file;
    readers skip it, and the rerun writes a record of its own.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/commits"
        self._latest: tuple[int, str] | None = None

    def entries(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self.path)
        except AnalysisException:
            return None

    def latest(self) -> tuple[int, str] | None:
        """The newest commit. Remembered after this log's own commits (single writer)."""
        if self._latest is not None:
            return self._latest
        log = self.entries()
        if log is None:
            return None
        row = log.orderBy(F.col("version").desc()).select("version", "attempt").first()
        self._latest = None if row is None else (int(row[0]), row[1])
        return self._latest

    def attempts_up_to(self, version: int) -> list[str] | DataFrame:
        log = self.entries()
        rows = log.where(F.col("version") <= version).select("attempt")
        got = rows.limit(MAX_INLINE_ATTEMPTS + 1).collect()
        if len(got) > MAX_INLINE_ATTEMPTS:
            return rows
        return [r[0] for r in got]

    def last_trigger(self, stream: str) -> int | None:
        log = self.entries()
        if log is None:
            return None
        return log.where(F.col("stream") == stream).agg(F.max("trigger")).first()[0]

    def commit(self, version: int, attempt: str, trigger: int | None = None, stream: str | None = None) -> None:
        row = self.spark.createDataFrame([(version, attempt, utc_now(), trigger, stream)], _LOG_SCHEMA)
        row.coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/v={version}-{attempt}")
        self._latest = (version, attempt)


def write_history(history: DataFrame, location: str, spec: Spec = TABLE_STATS, mode: str = "errorifexists") -> None:
    """Store history clustered by validity end, then key.

    Range partitioning on (valid_to, key) puts each closed period and each key
    range in its own files, so readers that filter on validity or key skip most
    row groups; open versions (NULL valid_to) cluster together by key.
    """
    order = [F.col(spec.valid_to).asc_nulls_first(), *[F.col(k).asc_nulls_first() for k in spec.key]]
    clustered = history.repartitionByRange(*order).sortWithinPartitions(*order)
    clustered.select(*spec.history_columns).write.mode(mode).parquet(location)


def read_history(spark: SparkSession, location: str, spec: Spec = TABLE_STATS) -> DataFrame:
    return spark.read.schema(spec.history_schema).parquet(location)


@dataclass
class Snapshot:
    version: int
    current: DataFrame
    history: DataFrame


class StateStore:
    """Current table and type-2 history, published together by one commit record.

    Layout under ``root``::

        current/attempt=<id>/          the whole current table of that commit
        history_open/attempt=<id>/     open versions after that commit
        history_closed/attempt=<id>/   versions closed by that commit
        commits/v=<n>/                 one row: version n is attempt <id>

    Version n's history is its open versions plus the closed versions of every
    commit up to n, so each run rewrites only open versions and appends newly
    closed ones; closed history is never rewritten.
    """

    def __init__(self, spark: SparkSession, root: str, spec: Spec = TABLE_STATS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec
        self.log = CommitLog(spark, self.root)

    def version(self) -> int | None:
        latest = self.log.latest()
        return None if latest is None else latest[0]

    def read(self, version: int | None = None) -> Snapshot | None:
        """The state of ``version`` (default: the newest commit), or ``None`` if absent."""
        latest = self.log.latest()
        if latest is None:
            return None
        if version is None:
            version, attempt = latest
        else:
            rows = self.log.entries().where(F.col("version") == version).select("attempt").first()
            if rows is None:
                return None
            attempt = rows[0]
        spec = self.spec
        current = self.spark.read.schema(spec.staged_schema).parquet(f"{self.root}/current/attempt={attempt}")
        opened = read_history(self.spark, f"{self.root}/history_open/attempt={attempt}", spec)
        closed_schema = T.StructType(spec.history_schema.fields + [T.StructField("attempt", T.StringType())])
        closed = self.spark.read.schema(closed_schema).parquet(f"{self.root}/history_closed")
        attempts = self.log.attempts_up_to(version)
        if isinstance(attempts, list):
            closed = closed.where(F.col("attempt").isin(attempts))
        else:
            closed = closed.join(attempts, on="attempt", how="left_semi")
        history = closed.select(*spec.history_columns).unionByName(opened)
        return Snapshot(version, current.select(*spec.staged_columns), history)

    def state(self):
        from ..plans.tracking import TrackedState

        snap = self.read()
        if snap is None:
            return None
        return TrackedState(snap.current, snap.history)

    def last_trigger(self, stream: str) -> int | None:
        """The id of the last trigger of a stream that this store published, if any."""
        return self.log.last_trigger(stream)

    def commit(
        self, result, fail_before_commit: bool = False, trigger: int | None = None, stream: str | None = None
    ) -> int:
        """Write a cycle's current table and history, then publish them with one record.

        A cycle that accepted nothing is a no-op and returns the current version;
        in a new store it publishes the state it started from, or empty tables.
        The first commit of a store also adopts the closed versions of the state
        the cycle started from, so a store can take over state kept elsewhere.
        The sequenced readings are persisted once so that the writes do not each
        recompute the feed scan and shuffles.
        """
        seq = result.sequenced.persist(StorageLevel.MEMORY_AND_DISK)
        changed = None
        try:
            previous = self.version()
            if previous is not None and seq.isEmpty():
                return previous
            cycle = result.rebuild(seq)
            attempt = uuid.uuid4().hex
            spec = self.spec
            cycle.current.select(*spec.staged_columns).write.mode("errorifexists").parquet(
                f"{self.root}/current/attempt={attempt}"
            )
            # Versions this cycle opened or closed, computed once for both writes
            # (range clustering samples its input before writing it).
            changed = cycle.update.touched().persist(StorageLevel.MEMORY_AND_DISK)
            vt = F.col(spec.valid_to)
            closed = changed.where(vt.isNotNull())
            if previous is None and cycle.update.kept_closed is not None:
                closed = cycle.update.kept_closed.select(*spec.history_columns).unionByName(closed)
            write_history(changed.where(vt.isNull()), f"{self.root}/history_open/attempt={attempt}", spec)
            write_history(closed, f"{self.root}/history_closed/attempt={attempt}", spec)
            if fail_before_commit:
                raise RuntimeError("stopped before the commit record")
            version = (previous or 0) + 1
            self.log.commit(version, attempt, trigger, stream)
            return version
        finally:
            if changed is not None:
                changed.unpersist()
            seq.unpersist()


class FeedStore:
    """An append-only statistics feed partitioned by batch id.

    Each generation lives in its own folder; ``recreate`` starts a new, empty
    generation instead of deleting the old one, and readers follow the newest.
    """

    def __init__(self, spark: SparkSession, root: str, batch: str = "mock_id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.batch = batch
        self.log = CommitLog(spark, self.root)

    def generation_path(self) -> str | None:
        latest = self.log.latest()
        return None if latest is None else f"{self.root}/data/generation={latest[1]}"

    def append_batch(self, df: DataFrame, recreate: bool = False) -> str:
        """Append one batch; create the store if absent, or start it anew with ``recreate``.

        A new generation is published once its first batch is written, so a
        failure leaves the old one readable.
        """
        path = self.generation_path()
        generation = uuid.uuid4().hex if path is None or recreate else None
        if generation:
            path = f"{self.root}/data/generation={generation}"
        df.select(*FEED_SCHEMA.fieldNames()).write.mode("append").partitionBy(self.batch).parquet(path)
        if generation:
            self.log.commit((self.log.latest() or (0, ""))[0] + 1, generation)
        return path

    def read(self) -> DataFrame:
        path = self.generation_path()
        if path is None:
            return self.spark.createDataFrame([], FEED_SCHEMA)
        return self.spark.read.schema(FEED_SCHEMA).parquet(path).select(*FEED_SCHEMA.fieldNames())


def append_batch(spark: SparkSession, df: DataFrame, location: str, recreate: bool = False) -> str:
    """Append one statistics batch to the feed store at ``location``."""
    return FeedStore(spark, location).append_batch(df, recreate)


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    schema: str | None = None,
    warehouse: str | None = None,
) -> str:
    """Write ``df`` as a full-refresh catalog table and return its qualified name.

    A given schema is trimmed and used as is (no prefix); without one the
    session's current schema is used. Each refresh writes a new folder and
    points the table at it, so readers never see a half-written table and a
    second refresh leaves one copy of the rows, not two. A refresh with other
    columns replaces the table's definition too.
    """
    target_schema = schema.strip() if schema is not None and schema.strip() else spark.catalog.currentDatabase()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{target_schema}`")
    base = (warehouse or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    location = f"{base}/{target_schema}.db/{name}/refresh={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(location)
    qualified = f"`{target_schema}`.`{name}`"
    exists = spark.catalog.tableExists(f"{target_schema}.{name}")
    shape = lambda table: [(f.name, f.dataType) for f in table.schema.fields]
    if exists and shape(spark.table(qualified)) != shape(df):
        spark.sql(f"DROP TABLE {qualified}")
        exists = False
    if exists:
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {qualified}")
    else:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        spark.sql(f"CREATE TABLE {qualified} ({columns}) USING parquet LOCATION '{location}'")
    return f"{target_schema}.{name}"


def read_state(spark: SparkSession, root: str, name: str, spec: Spec = TABLE_STATS) -> DataFrame | None:
    """Read a pipeline table (``current`` or ``history``) of a store, or ``None`` if absent.

    Absence selects the first-load path; an existing but empty table is
    returned as is (the jobs treat it as first load too).
    """
    snap = StateStore(spark, root, spec).read()
    if snap is None:
        return None
    if name == "current":
        return snap.current
    if name == "history":
        return snap.history
    raise ValueError(f"unknown pipeline table: {name}")
