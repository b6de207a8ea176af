"""Column expressions for entity keys and version ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def entity_key(*cols: str | Column) -> Column:
    """Concatenate name parts with no separator; NULL if any part is NULL.

    ``('ab', 'c', 't')`` and ``('a', 'bc', 't')`` give the same key, which is the
    historical single-string key. Joining on the separate columns avoids it.
    """
    return F.concat(*[F.col(c) if isinstance(c, str) else c for c in cols])


def _length_prefixed(c: Column) -> Column:
    return F.concat(F.octet_length(c).cast("string"), F.lit(":"), c)


def version_id(key: tuple[str, ...] | list[str], valid_from: str | Column) -> Column:
    """MD5 of the key parts and the version start, unique per (key, valid_from).

    Each part is prefixed with its byte length so that no choice of names can
    make two different keys hash the same text; a NULL part is written ``null``.
    The start is written as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, in no time zone.
    """
    vf = F.col(valid_from) if isinstance(valid_from, str) else valid_from
    parts = [F.coalesce(_length_prefixed(F.col(k)), F.lit("null")) for k in key]
    text = vf.cast("timestamp_ntz").cast("string")
    parts.append(F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0")))
    return F.md5(F.concat_ws("|", *parts))


def tracked_struct(tracked: tuple[str, ...] | list[str], prefix: str = "") -> Column:
    """Struct of the tracked columns; compare two of them with ``eqNullSafe``."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in tracked])
