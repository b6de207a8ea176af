"""Casting helpers that keep the declared types exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cast_to(c: Column, dtype: T.DataType, max_chars: int | None = None) -> Column:
    """Cast ``c`` to ``dtype``; strings are cut to their first ``max_chars`` characters.

    A ``VARCHAR(n)`` cast in a warehouse truncates, while Spark's varchar cast
    does not, so the cut is an explicit character ``substring``. Decimal casts
    keep ANSI semantics: round half away from zero, fail on overflow.
    """
    out = c.cast(dtype)
    if max_chars is not None:
        out = F.substring(out, 1, max_chars)
    return out


def round_to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Round half away from zero to ``scale`` places, then store as decimal(p, s)."""
    return F.round(c, scale).cast(T.DecimalType(precision, scale))
