"""Readers for the feed, the live statistics view, the catalogue and the allow-list.

Every reader applies the declared schema: no type is inferred, and a stored
file whose column has another type fails instead of being cast silently.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..spec import CATALOG_SCHEMA, FEED_SCHEMA, LIVE_SCHEMA

# Largest allow-list that is inlined as an IN filter; a larger one stays a table
# and is applied with a semi join.
MAX_INLINE_ALLOW_LIST = 10_000


def _check_types(df: DataFrame, schema: T.StructType, what: str) -> None:
    stored = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name in stored and stored[field.name] != field.dataType:
            raise TypeError(
                f"{what}: column {field.name} is stored as {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_declared(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``, failing if any stored file has another type."""
    try:
        stored = spark.read.option("mergeSchema", True).parquet(path)
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error.java_exception):
            raise
        raise TypeError(f"{what}: files at {path} differ in a column's type") from error
    _check_types(stored, schema, what)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def scan_feed(spark: SparkSession, location: str) -> DataFrame:
    """The stored multi-batch statistics feed with its declared 24 columns."""
    return read_declared(spark, location, FEED_SCHEMA, "statistics feed")


def scan_live_stats(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    predicates: list[str] | None = None,
) -> DataFrame:
    """The warehouse's live statistics view, read through a JDBC connection.

    Only the 22 statistics columns are selected (the view has no batch columns),
    and each is cast to its declared type; a missing one is an error. Times are
    read without a zone. ``predicates`` split the view into parts that are read
    side by side, one connection each.
    """
    properties = {"preferTimestampNTZ": "true", **(properties or {})}
    if predicates:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    else:
        df = spark.read.jdbc(url, table, properties=properties)
    stored = {c.lower(): c for c in df.columns}
    missing = [f.name for f in LIVE_SCHEMA.fields if f.name.lower() not in stored]
    if missing:
        raise ValueError(f"{table} lacks the columns {', '.join(missing)}")
    return df.select(*(F.col(f"`{stored[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in LIVE_SCHEMA.fields))


def load_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue of tables to observe: every entry, duplicates and blanks kept.

    JSON files hold one array of ``{database, schema, table}`` objects (a missing
    field reads as NULL); any other path is read as Parquet.
    """
    if path.endswith(".json"):
        df = spark.read.schema(CATALOG_SCHEMA).option("multiLine", True).json(path)
    else:
        df = spark.read.schema(CATALOG_SCHEMA).parquet(path)
    return df.select(*CATALOG_SCHEMA.fieldNames())


def drop_incomplete(catalog: DataFrame) -> DataFrame:
    """Drop entries with a NULL or empty name part; whitespace-only names are kept."""
    cond = F.lit(True)
    for c in CATALOG_SCHEMA.fieldNames():
        cond = cond & F.col(c).isNotNull() & (F.length(F.col(c)) > 0)
    return catalog.where(cond)


def allow_list_names(allow_list: DataFrame, limit: int = MAX_INLINE_ALLOW_LIST) -> list[str] | DataFrame:
    """The monitored schema names as a list when the table is small, else the table.

    The allow-list is configuration (a few dozen names); a list becomes an
    ``IN`` filter that Parquet pushes down. Past ``limit`` names it stays a
    DataFrame and the operators use a semi join.
    """
    names = allow_list.select("schema_name").where(F.col("schema_name").isNotNull()).distinct()
    rows = names.limit(limit + 1).collect()
    if len(rows) > limit:
        return allow_list
    return sorted(r[0] for r in rows)
