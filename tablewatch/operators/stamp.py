"""Turn collected statistics into one feed batch: batch id, capacity share, reproducible table id."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.clock import epoch_seconds, epoch_seconds_of, ntz_literal
from ..spec import FEED_SCHEMA


def table_id(database: str = "database", schema: str = "schema", table: str = "table", created: str = "create_time"):
    """Unsigned CRC-32 of ``database.schema.table`` followed by the creation epoch second.

    The text is UTF-8 and the creation time is read as UTC and floored, so the
    same table and creation time give the same id in every process. NULL if
    any part is NULL.
    """
    text = F.concat(
        F.col(database), F.lit("."), F.col(schema), F.lit("."), F.col(table), epoch_seconds(created).cast("string")
    )
    return F.crc32(text.cast("binary"))


def stamp_batch(stats: DataFrame, observed_at: dt.datetime, capacity_mb: int) -> DataFrame:
    """Stamp statistics rows as one batch observed at ``observed_at`` (UTC).

    ``mock_id`` is the whole epoch seconds of ``observed_at``; ``pct_used`` is
    size / capacity rounded half away from zero to 6 places, then to 4.
    """
    if capacity_mb <= 0:
        raise ValueError("capacity_mb must be positive")
    share = F.col("size").cast(T.DecimalType(38, 0)) / F.lit(capacity_mb).cast(T.DecimalType(38, 0))
    pct = F.round(F.round(share, 6), 4).cast(T.DecimalType(10, 4))
    cols = {
        "table_id": table_id(),
        "pct_used": pct,
        "mock_id": F.lit(epoch_seconds_of(observed_at)).cast("bigint"),
        "mock_created_at": ntz_literal(observed_at),
    }
    return stats.select(*[cols.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields])
