"""Draw the documents that resemble a target text most, by importance resampling over hashed word runs.

Every run of one to three words falls into one of 10,000 buckets. A bucket's gain
says how much more often it occurs in the target than in all documents, and a
document's weight is the sum of gains over its runs. Weights are added up bit by
bit: the bucket counts of a document become bit planes, each plane is ANDed with
every plane of the signed gains, and the counts of common bits are summed with
their powers of two. Only integers take part, so weights are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

BUCKETS = 10_000
#: Buckets with those that fill up the last 64-bit word of a plane.
_WIDTH = -(-BUCKETS // 64) * 64
LONGEST_RUN = 3
#: Fewest words of a document that can be drawn.
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
#: Documents whose planes are held at once.
_ROWS = 32

#: Lower case for A to Z, a space for every other ASCII character that is no letter or digit.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def hashed_runs(text: bytes | None) -> tuple[int, list[int]]:
    """Number of words in a UTF-8 text, and the CRC-32 of every run of one to three words joined by a space."""
    words = text.translate(_FOLDED).split() if text else []
    spaced = [b" " + word for word in words]
    runs = list(map(crc32, words))
    hashes, last = list(runs), runs
    for n in range(1, LONGEST_RUN):
        last = list(map(crc32, spaced[n:], last))
        hashes += last
    return len(words), hashes


def _texts(batch: pa.RecordBatch, rows: int) -> Iterator[list[bytes | None]]:
    """The first column of a batch as bytes, some rows at a time."""
    column = batch.column(0).cast(pa.large_binary())
    for at in range(0, len(column), rows):
        yield column.slice(at, rows).to_pylist()


def bucket_totals(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many runs of all texts fall into each bucket. Tasks count; at most 10,000 sums come back."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in _texts(batch, _ROWS):
                hashes = np.array([h for text in part for h in hashed_runs(text)[1]], np.int64)
                total += np.bincount(hashes % BUCKETS, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = texts.select(F.col(f"`{text_col}`")).mapInArrow(count, "bucket long, n long")
    totals = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the source, rounded down."""
    above, below = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = [(t + 1.0) * above / ((s + 1.0) * below) for s, t in zip(source.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _plane(values: np.ndarray, bit: int) -> np.ndarray:
    """One bit of every value, 64 to a word."""
    return np.packbits((values >> bit).astype(np.uint8) & 1, axis=-1).view(np.uint64)


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Gains in two's complement as bit planes with their factors; the highest plane's factor is negative."""
    bits = int(np.abs(gains).max(initial=0)).bit_length() + 1
    padded = np.zeros(_WIDTH, np.int64)
    padded[: len(gains)] = gains
    return [(-(1 << k) if k == bits - 1 else 1 << k, _plane(padded, k)) for k in range(bits)]


def plane_sums(counts: np.ndarray, gains: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """The sum of count times gain over the buckets of each row of counts."""
    highest = int(counts.max(initial=0))
    counts = counts.astype(np.min_scalar_type(highest))
    sums = np.zeros(len(counts), np.int64)
    for bit in range(highest.bit_length()):
        plane = _plane(counts, bit)
        for factor, gain in gains:
            sums += np.bitwise_count(plane & gain).sum(1, dtype=np.int64) * (factor << bit)
    return sums


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's id, number of words, number of runs and weight."""
    planes = gain_planes(gains)
    rows = docs.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{id_col}`").alias(id_col))

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, runs, sums = [], [], []
            for part in _texts(batch, _ROWS):
                found = [hashed_runs(text) for text in part]
                sizes = [len(hashes) for _, hashes in found]
                buckets = np.array([h for _, hashes in found for h in hashes], np.int64) % BUCKETS
                buckets += np.repeat(np.arange(len(part)) * _WIDTH, sizes)
                counts = np.bincount(buckets, minlength=len(part) * _WIDTH).reshape(len(part), _WIDTH)
                words += [n for n, _ in found]
                runs += sizes
                sums.append(plane_sums(counts, planes))
            columns = [batch.column(1), *(pa.array(x, pa.int64()) for x in (words, runs, np.concatenate(sums or [[]])))]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "n_words", "n_features", "weight"])

    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(weights, f"`{id_col}` {kind}, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words, those like ``target`` being likelier.

    Both tables have a column ``text_col``. Returns one row for each document:
    the id, n_features, weight, score (weight plus noise that depends on seed and
    id alone) and rank, which counts the drawn documents from the highest score on,
    ties from the smaller id on, and is null for all others. Null and empty texts
    weigh nothing and are never drawn. Repeated rows are ranked one after the other;
    null ids share one noise and come last among equals. Other columns are ignored.

    Rows are laid out by score over all tasks and stored below the checkpoint
    folder, so a rank is the place within a part plus the size of the parts before.
    """
    gains = bucket_gains(bucket_totals(docs, text_col), bucket_totals(target, text_col))
    drawable = F.col("n_words") >= least_words
    scored = weigh(docs, gains, id_col, text_col)
    scored = scored.withColumn("score", F.col("weight") + _noise(F.col(f"`{id_col}`"), seed)).checkpoint()
    order = [drawable.desc(), F.col("score").desc(), F.col(f"`{id_col}`").asc_nulls_last()]
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order)
    row = F.monotonically_increasing_id()
    placed = placed.withColumn("_part", F.shiftright(row, 33).cast("int")).withColumn("_row", row).checkpoint()
    parts = placed.groupBy("_part").agg(F.count("*"), F.count_if(drawable)).collect()
    before, passed, count = {}, 0, 0
    for part, size, fit in sorted(parts):
        before[part] = passed
        passed += size
        count += fit
    starts = F.lit([before.get(p, 0) for p in range(max(before, default=0) + 1)])
    place = F.get(starts, F.col("_part")) + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    rank = F.when(drawable & (place <= percent * count // 100), place).cast("long")
    return placed.select(F.col(f"`{id_col}`"), "n_features", "weight", "score", rank.alias("rank"))
