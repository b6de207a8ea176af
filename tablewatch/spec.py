"""Schemas and the column specification that drives every operator.

A :class:`Spec` says which source columns are kept, what they are called and
typed once staged, which columns form the entity key, which columns open a new
history version when they change, and where the time and batch columns are.
The operators only ever read a ``Spec``, so the same code tracks any keyed
snapshot feed; :data:`TABLE_STATS` is the shipped preset for warehouse table
statistics.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import types as T

_STR = T.StringType()
_INT = T.IntegerType()
_LONG = T.LongType()
_TS = T.TimestampNTZType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


# The statistics feed: one row per observed table per collection batch,
# in its declared column order.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("database", _STR),
        T.StructField("schema", _STR),
        T.StructField("table_id", _LONG),
        T.StructField("table", _STR),
        T.StructField("encoded", _STR),
        T.StructField("diststyle", _STR),
        T.StructField("sortkey1", _STR),
        T.StructField("max_varchar", _INT),
        T.StructField("sortkey1_enc", _STR),
        T.StructField("sortkey_num", _INT),
        T.StructField("size", _LONG),
        T.StructField("pct_used", _dec(10, 4)),
        T.StructField("empty", _LONG),
        T.StructField("unsorted", _dec(5, 2)),
        T.StructField("stats_off", _dec(5, 2)),
        T.StructField("tbl_rows", _LONG),
        T.StructField("skew_sortkey1", _dec(19, 2)),
        T.StructField("skew_rows", _dec(19, 2)),
        T.StructField("estimated_visible_rows", _LONG),
        T.StructField("risk_event", _STR),
        T.StructField("vacuum_sort_benefit", _dec(12, 2)),
        T.StructField("create_time", _TS),
        T.StructField("mock_id", _LONG),
        T.StructField("mock_created_at", _TS),
    ]
)
FEED_COLUMNS: tuple[str, ...] = tuple(FEED_SCHEMA.fieldNames())

# The live statistics view has the feed's columns without the two batch columns.
LIVE_SCHEMA = T.StructType(FEED_SCHEMA.fields[:22])
LIVE_COLUMNS: tuple[str, ...] = tuple(LIVE_SCHEMA.fieldNames())

CATALOG_SCHEMA = T.StructType(
    [T.StructField("database", _STR), T.StructField("schema", _STR), T.StructField("table", _STR)]
)

ALLOW_LIST_SCHEMA = T.StructType(
    [T.StructField("group_name", _STR), T.StructField("schema_name", _STR)]
)


@dataclass(frozen=True)
class ColumnMap:
    """One kept source column: its staged name, type and optional character limit."""

    source: str
    target: str
    dtype: T.DataType
    max_chars: int | None = None


@dataclass(frozen=True)
class Spec:
    """Everything the operators need to know about one keyed snapshot feed."""

    columns: tuple[ColumnMap, ...]
    key: tuple[str, ...]
    tracked: tuple[str, ...]
    time: str = "last_analyzed_at"
    source_time: str = "mock_created_at"
    batch: str = "mock_id"
    filter_column: str = "schema"
    history_dropped: tuple[str, ...] = ()
    validity_prefix: str = ""

    @property
    def source_key(self) -> tuple[str, ...]:
        by_target = {c.target: c.source for c in self.columns}
        return tuple(by_target[k] for k in self.key)

    @property
    def staged_columns(self) -> tuple[str, ...]:
        return tuple(c.target for c in self.columns) + (self.time,)

    @property
    def staged_schema(self) -> T.StructType:
        fields = [T.StructField(c.target, c.dtype) for c in self.columns]
        fields.append(T.StructField(self.time, _TS))
        return T.StructType(fields)

    @property
    def payload_columns(self) -> tuple[str, ...]:
        """Staged columns that a history version stores, in staged order."""
        return tuple(c for c in self.staged_columns if c not in self.history_dropped)

    @property
    def scd_id(self) -> str:
        return self.validity_prefix + "scd_id"

    @property
    def updated_at(self) -> str:
        return self.validity_prefix + "updated_at"

    @property
    def valid_from(self) -> str:
        return self.validity_prefix + "valid_from"

    @property
    def valid_to(self) -> str:
        return self.validity_prefix + "valid_to"

    @property
    def validity_columns(self) -> tuple[str, ...]:
        return (self.scd_id, self.updated_at, self.valid_from, self.valid_to)

    @property
    def history_columns(self) -> tuple[str, ...]:
        return self.payload_columns + self.validity_columns

    @property
    def history_schema(self) -> T.StructType:
        staged = {f.name: f for f in self.staged_schema.fields}
        fields = [staged[c] for c in self.payload_columns]
        fields += [
            T.StructField(self.scd_id, _STR),
            T.StructField(self.updated_at, _TS),
            T.StructField(self.valid_from, _TS),
            T.StructField(self.valid_to, _TS),
        ]
        return T.StructType(fields)

    @property
    def order_columns(self) -> tuple[str, ...]:
        """Staged columns after the key and time, used to break ties between readings."""
        return tuple(c for c in self.staged_columns if c not in self.key and c != self.time)


# Source column, staged name, staged type and character limit of the table
# statistics feed, in staged order.
TABLE_STATS_COLUMNS: tuple[ColumnMap, ...] = (
    ColumnMap("database", "database_name", _STR, 255),
    ColumnMap("schema", "schema_name", _STR, 255),
    ColumnMap("table", "table_name", _STR, 255),
    ColumnMap("table_id", "table_id", _LONG),
    ColumnMap("stats_off", "table_statistics_freshness", _dec(5, 2)),
    ColumnMap("vacuum_sort_benefit", "table_vacuum_sort_benefit_percent", _dec(12, 2)),
    ColumnMap("create_time", "table_created_at", _TS),
    ColumnMap("size", "table_size_mb", _LONG),
    ColumnMap("pct_used", "table_size_percent", _dec(10, 4)),
    ColumnMap("estimated_visible_rows", "table_rows_estimate", _LONG),
    ColumnMap("unsorted", "table_unsorted_percent", _dec(5, 2)),
    ColumnMap("skew_rows", "table_skew_rows", _dec(19, 2)),
    ColumnMap("max_varchar", "table_max_varchar", _INT),
    ColumnMap("diststyle", "table_dist_style", _STR, 50),
    ColumnMap("sortkey_num", "sortkey_num", _INT),
    ColumnMap("sortkey1", "sortkey1", _STR, 255),
    ColumnMap("sortkey1_enc", "sortkey1_enc", _STR, 32),
    ColumnMap("skew_sortkey1", "sortkey1_skew_ratio", _dec(19, 2)),
)

# The 13 columns whose change opens a new history version.
TABLE_STATS_TRACKED: tuple[str, ...] = (
    "table_id",
    "table_created_at",
    "table_size_mb",
    "table_size_percent",
    "table_rows_estimate",
    "table_unsorted_percent",
    "table_skew_rows",
    "table_max_varchar",
    "table_dist_style",
    "sortkey_num",
    "sortkey1",
    "sortkey1_enc",
    "sortkey1_skew_ratio",
)

TABLE_STATS = Spec(
    columns=TABLE_STATS_COLUMNS,
    key=("database_name", "schema_name", "table_name"),
    tracked=TABLE_STATS_TRACKED,
    history_dropped=("table_statistics_freshness", "table_vacuum_sort_benefit_percent"),
)

STAGED_SCHEMA = TABLE_STATS.staged_schema
STAGED_COLUMNS = TABLE_STATS.staged_columns
HISTORY_SCHEMA = TABLE_STATS.history_schema
HISTORY_COLUMNS = TABLE_STATS.history_columns


def flatten_allow_list(groups: Mapping[str, Iterable[str]] | Iterable[str]) -> list[str]:
    """Flatten a group → schemas mapping (or a plain list) into one list of names."""
    if isinstance(groups, Mapping):
        names = [n for members in groups.values() for n in members]
    else:
        names = list(groups)
    seen: dict[str, None] = {}
    for n in names:
        if n is not None:
            seen.setdefault(n, None)
    return list(seen)
