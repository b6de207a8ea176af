"""Small feeds built row by row for the scenario tests (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tablewatch.spec import FEED_SCHEMA

T0 = dt.datetime(2026, 9, 1, 0, 0, 0)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def feed_row(
    table: str,
    batch: int,
    time: dt.datetime | None,
    table_id: int | None = 1,
    size: int | None = 10,
    sortkey1: str | None = None,
    schema: str | None = "orders",
    database: str | None = "db",
    stats_off: str = "1.00",
    risk_event: str | None = None,
    **extra,
) -> dict:
    row = {f.name: None for f in FEED_SCHEMA.fields}
    row.update(
        database=database,
        schema=schema,
        table=table,
        table_id=table_id,
        diststyle="EVEN",
        sortkey1=sortkey1,
        max_varchar=16,
        sortkey_num=1 if sortkey1 else 0,
        size=size,
        pct_used=Decimal("0.0010"),
        empty=0,
        stats_off=Decimal(stats_off),
        tbl_rows=1000,
        estimated_visible_rows=900,
        risk_event=risk_event,
        vacuum_sort_benefit=Decimal("5.00"),
        create_time=dt.datetime(2026, 1, 1),
        mock_id=batch,
        mock_created_at=time,
    )
    row.update(extra)
    return row


def make_feed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[f.name] for f in FEED_SCHEMA.fields) for r in rows], FEED_SCHEMA)


ALLOW = ["orders"]
