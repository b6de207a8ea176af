"""Parsing of the pipe-separated risk event text: ``type|number|yyyy-MM-dd HH:mm:ss[|message]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A risk time is exactly a date and a time of day to the second.
RISK_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_risk_event(c: str | Column) -> Column:
    """Struct of ``risk_type``, ``risk_number``, ``risk_at`` and ``message``.

    Splits on the first three ``|``; everything after the third is the message,
    unchanged. A missing or unparsable part gives NULL, never an error: the
    number is a tolerant cast and the time is checked against its pattern
    before a tolerant cast to a naive timestamp (no time-zone shift).
    """
    text = F.col(c) if isinstance(c, str) else c
    parts = F.split(text, r"\|", 4)
    at = F.try_element_at(parts, F.lit(3))
    return F.struct(
        F.try_element_at(parts, F.lit(1)).alias("risk_type"),
        F.try_element_at(parts, F.lit(2)).try_cast("bigint").alias("risk_number"),
        F.when(at.rlike(RISK_TIME_PATTERN), at.try_cast("timestamp_ntz")).alias("risk_at"),
        F.try_element_at(parts, F.lit(4)).alias("message"),
    )
