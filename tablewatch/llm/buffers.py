"""Whole Arrow text columns as flat byte arrays, for operators that work on bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tablewatch.llm.disk import changed_setting


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand Python tasks that start inside at most about 8 MB of rows at a time.

    By the usual limit of 10,000 rows, a batch of long texts takes many times that,
    in the executor and in Python.
    """
    with changed_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20)):
        yield


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a string or binary column end to end, and each value's start (one more than rows).

    A null counts as an empty value.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(offsets):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    content = column.buffers()[2]
    data = np.frombuffer(content, np.uint8) if content is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``limit`` bytes each; one longer value makes a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one range after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)
