"""Tell a text's language by the nearest of several centroids per language.

Texts are vectors of hashed letter n-grams, weighted by TF-IDF and scaled to
length one. ``fit`` clusters a bounded sample of labelled texts, so a language
can have several typical vectors, and notes how far its own texts lie from them.
``classify`` compares whole texts with all centroids by cosine; ``accepted`` is
false for texts without a letter and those further away than any sampled text of
about their length, with some room.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tablewatch.llm.buffers import flat_bytes, row_blocks

#: Labelled texts sampled for each language, at most.
SAMPLE = 500
CENTROIDS = 4
BUCKETS = 4096
UNKNOWN = "und"
#: A text is rejected below this share of the least similarity seen in the sample.
ROOM = 0.6

_SPACE, _UPPER_LEAD = 32, 0xC3
_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[65:91] += 32
_LETTER[[b for b in range(128) if not chr(b).isalpha()]] = _SPACE


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with their languages, n-gram weights, and the least similarity accepted by text length."""

    languages: list[str]
    centroids: np.ndarray
    owner: np.ndarray
    weights: np.ndarray
    floors: np.ndarray


def _gram_counts(data: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """How often each hashed n-gram of one to three bytes occurs in each text.

    Case is folded for Latin letters; digits, signs and white space count as one space.
    """
    text = _LETTER[data]
    accented = np.flatnonzero((data[:-1] == _UPPER_LEAD) & (data[1:] < 0x9F)) + 1
    text[accented] |= 0x20
    blank = text == _SPACE
    kept = np.ones(len(text), bool)
    kept[1:] = ~(blank[1:] & blank[:-1]) | (rows[1:] != rows[:-1])
    text, rows = text[kept].astype(np.uint32), rows[kept]
    counts = np.bincount(rows * BUCKETS + text, minlength=count * BUCKETS)
    gram = text
    for n in (2, 3):
        gram = gram[:-1] | (text[n - 1 :] << np.uint32(8 * (n - 1)))
        row = rows[: len(gram)]
        hashed = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - 12)
        inside = rows[n - 1 :] == row
        counts += np.bincount((row * BUCKETS + hashed)[inside], minlength=count * BUCKETS)
    return counts.reshape(count, BUCKETS).astype(np.float32)


def _blocks(column: pa.Array) -> Iterator[np.ndarray]:
    """Gram counts of a text column, some rows at a time."""
    data, offsets = flat_bytes(column)
    for low, high in row_blocks(offsets, 1 << 20):
        for a in range(low, high, 256):
            b = min(a + 256, high)
            rows = np.repeat(np.arange(b - a), np.diff(offsets[a : b + 1]))
            yield _gram_counts(data[offsets[a] : offsets[b]], rows, b - a)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _clusters(vectors: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means from centres that lie far apart; at most k centroids, scaled to length one."""
    centres = [int((vectors @ vectors.mean(0)).argmax())]
    while len(centres) < min(k, len(vectors)):
        centres.append(int((vectors @ vectors[centres].T).max(1).argmin()))
    centroids = vectors[centres]
    for _ in range(15):
        nearest = (vectors @ centroids.T).argmax(1)
        centroids = _scaled(np.stack([vectors[nearest == c].mean(0) for c in np.unique(nearest)]))
    return centroids


def _band(counts: np.ndarray) -> np.ndarray:
    """Texts of about the same number of n-grams: one band for each doubling."""
    return np.minimum(np.log2(np.maximum(counts.sum(1), 1)).astype(int), 15)


def _counts_of(table: pa.Table) -> np.ndarray:
    return np.stack([np.frombuffer(c, np.float32) for c in table["counts"].to_pylist()])


def _tally(table: pa.Table) -> pa.Table:
    """Number of one language's sampled texts, and how many of them hold each n-gram."""
    counts = _counts_of(table)
    return pa.table({"texts": [len(counts)], "holding": [(counts > 0).sum(0).astype(np.int64).tobytes()]})


def _learn(weights: np.ndarray):
    """One language's centroids, and the least (by band) and greatest similarity of its texts to them."""

    def learn(table: pa.Table) -> pa.Table:
        counts = _counts_of(table)
        vectors = _scaled(counts * weights)
        centroids = _clusters(vectors, CENTROIDS).astype(np.float32)
        best = (vectors @ centroids.T).max(1)
        least = np.full(16, np.inf, np.float32)
        np.minimum.at(least, _band(counts), best)
        row = {"label": [table["label"][0].as_py()], "centroids": [centroids.tobytes()], "least": [least.tobytes()]}
        return pa.table(row | {"most": pa.array([best.max()], pa.float32())})

    return learn


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Learn from at most ``sample`` texts of each language.

    Each language's texts are dealt into ``sample`` slots by a hash of the text,
    and one of each slot is taken, so copies count once and every row has a
    chance. Rows without a label or a letter are left out. With none left, the
    model knows no language. Each language is learned in a task of its own; only
    its centroids come to the driver.
    """
    rows = labelled.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{label_col}`").alias("label"))
    rows = rows.where(F.col("label").isNotNull() & has_letter("text")).withColumn("key", F.xxhash64("text"))
    chosen = rows.groupBy("label", F.pmod("key", F.lit(sample)).alias("slot")).agg(F.min("key").alias("key")).drop("slot")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in _blocks(batch.column(1)):
                columns = [batch.column(0).slice(at, len(block)), pa.array([v.tobytes() for v in block], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["label", "counts"])
                at += len(block)

    texts = rows.join(F.broadcast(chosen), ["label", "key"]).groupBy("label", "key").agg(F.first("text").alias("text"))
    found = texts.select("label", "text").mapInArrow(count, "label string, counts binary").checkpoint()
    by_label = found.groupBy("label")
    tallies = by_label.applyInArrow(_tally, "texts long, holding binary").collect()
    if not tallies:
        none = np.zeros((0, BUCKETS), np.float32)
        return LanguageModel([], none, np.zeros(0, int), np.ones(BUCKETS, np.float32), np.zeros(16, np.float32))
    holding = sum(np.frombuffer(t["holding"], np.int64) for t in tallies)
    weights = (np.log((1 + sum(t["texts"] for t in tallies)) / (1 + holding)) + 1).astype(np.float32)
    learned = by_label.applyInArrow(_learn(weights), "label string, centroids binary, least binary, most float").collect()
    learned.sort(key=lambda row: row["label"])
    centroids = [np.frombuffer(row["centroids"], np.float32).reshape(-1, BUCKETS) for row in learned]
    owner = np.repeat(np.arange(len(learned)), [len(c) for c in centroids])
    least = np.min([np.frombuffer(row["least"], np.float32) for row in learned], 0)
    floors = np.minimum(least, np.float32(max(row["most"] for row in learned)))
    longest = np.flatnonzero(np.isfinite(least))[-1]
    floors[longest + 1 :] = floors[longest]
    floors = ROOM * np.minimum.accumulate(floors[::-1])[::-1]
    return LanguageModel([row["label"] for row in learned], np.concatenate(centroids), owner, weights, floors)


def has_letter(text: str) -> Column:
    """Whether a text column holds a letter of any script."""
    return F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))


def classify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``accepted`` to documents.

    ``und`` with score 0 stands for a text that is null or has no letter. Texts
    are as near as their nearest centroid, ties to the first. A model without
    languages answers ``und`` and accepts every text with a letter. All rows and
    columns stay; columns of these three names are replaced.
    """
    columns = [c for c in docs.columns if c not in ("lang_pred", "score", "accepted")]
    if not model.languages:
        return docs.select(
            *(F.col(f"`{c}`") for c in columns),
            F.lit(UNKNOWN).alias("lang_pred"),
            F.lit(0.0).alias("score"),
            has_letter(text_col).alias("accepted"),
        )
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double,accepted:boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        model = shared.value
        best, score, accepted = [], [], []
        for counts in _blocks(texts):
            similar = _scaled(counts * model.weights) @ model.centroids.T
            top = similar.argmax(1)
            value = similar[np.arange(len(top)), top]
            best.append(model.owner[top])
            score.append(np.clip(value, 0, 1).astype(np.float64))
            accepted.append(value >= model.floors[_band(counts)])
        names = pa.array(model.languages).take(pa.array(np.concatenate(best))) if best else pa.array([], pa.string())
        parts = [names, *(pa.array(np.concatenate(x) if x else [], t) for x, t in ((score, pa.float64()), (accepted, pa.bool_())))]
        return pa.StructArray.from_arrays(parts, names=["lang_pred", "score", "accepted"])

    known = has_letter(text_col)
    # Spark copies a deterministic function into filters on its result, which would read every text twice.
    nearest = nearest.asNondeterministic()
    found = docs.select(*(F.col(f"`{c}`") for c in columns), nearest(F.col(f"`{text_col}`")).alias("_found"))
    return found.select(
        *(F.col(f"`{c}`") for c in columns),
        F.when(known, F.col("_found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(known, F.col("_found.score")).otherwise(0.0).alias("score"),
        (known & F.col("_found.accepted")).alias("accepted"),
    )
