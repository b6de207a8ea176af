"""Pack documents into sequences of a fixed number of tokens with a grouping genetic algorithm.

``token_pieces`` turns texts into token ids and cuts only those documents that
exceed one sequence. ``pack`` then places the pieces. Pieces are dealt at random
into boards of a few thousand; each board is solved by several islands whose
populations evolve apart and pass their best solution to the next island after
every epoch. A board is bounded, so no task depends on the size of the corpus.
"""

from __future__ import annotations

import json
import re
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

CAPACITY = 2048
BOARD = 4096
ISLANDS = 2
EPOCHS = 3
GENERATIONS = 8
POPULATION = 5
#: Words whose ids a task remembers.
WORD_CACHE = 200_000

#: The split of byte-level BPE: contractions, words, numbers and signs with one space before them, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: No token reaches from a visible character over the space after it.
_WORD_END = re.compile(r"(?<=[^\s\u180e]) ")


class WordEncoder(dict):
    """Token ids of words after a space, as little-endian unsigned 32-bit integers, kept per word.

    Reads the vocabulary file of a byte-level BPE tokenizer. A text's ids are
    those of its words in turn, since no token crosses the start of a space.
    """

    def __init__(self, path: str):
        super().__init__()
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {token["content"] for token in spec.get("added_tokens", [])}
        letters = _byte_letters()
        ranks = {
            bytes(letters[c] for c in token): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in special
        }
        self._encode = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def _ids(self, text: str) -> bytes:
        return array("I", self._encode(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(" " + word)
        if len(word) <= 64:
            if len(self) >= WORD_CACHE:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *words = _WORD_END.split(text)
        return self._ids(first) + b"".join(map(self.__getitem__, words))


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One encoder per worker process, as reading its vocabulary takes a while."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0, id_col: str = "doc_id"
) -> DataFrame:
    """Token ids of every whole text, closed by ``end_id`` and cut into pieces of at most ``capacity``.

    Only documents longer than ``capacity`` are cut; their first piece takes the
    remainder, all others are full. A null text is an empty one: one piece that
    holds ``end_id``. Repeated rows and null ids are packed like any others.
    Returns the id column, piece, start, length and ids (binary, little-endian
    unsigned 32-bit).
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows, piece, start, length, ids = [], [], [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    tokens = (encoder.encode(text) if text else b"") + end
                    n = len(tokens) // 4
                    edges = [0, *range(n % capacity or capacity, n, capacity), n] if n > capacity else [0, n]
                    for k, (a, b) in enumerate(zip(edges, edges[1:])):
                        rows.append(row)
                        piece.append(k)
                        start.append(a)
                        length.append(b - a)
                        ids.append(tokens[4 * a : 4 * b])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(rows, pa.int32())),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=[id_col, "piece", "start", "length", "ids"],
                )
        encoder.clear()

    return docs.select(id_col, "text").mapInArrow(
        cut, f"`{id_col}` {id_type}, piece int, start long, length long, ids binary"
    )


def _best_fit(order: list[int], sizes: list[int], bins: np.ndarray, free: dict[int, int], capacity: int) -> None:
    """Put each item of ``order`` into the fullest bin that takes it, or a new one; changes ``bins`` and ``free``."""
    by_space: dict[int, list[int]] = {}
    for b, space in free.items():
        by_space.setdefault(space, []).append(b)
    spaces = sorted(by_space)
    fresh = max(free, default=-1) + 1
    for item in order:
        size = sizes[item]
        at = bisect_left(spaces, size)
        if at < len(spaces):
            space = spaces[at]
            b = by_space[space].pop()
            if not by_space[space]:
                del by_space[space], spaces[at]
        else:
            b, space, fresh = fresh, capacity, fresh + 1
        bins[item] = b
        left = free[b] = space - size
        if left not in by_space:
            by_space[left] = []
            insort(spaces, left)
        by_space[left].append(b)


def _fitness(bins: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins are better; among equals, the one with fuller full bins and emptier empty ones."""
    fill = np.bincount(bins, sizes)
    fill = fill[fill > 0]
    return len(fill), -float(((fill / capacity) ** 2).sum())


def _cross(to: np.ndarray, source: np.ndarray, sizes: np.ndarray, capacity: int, rng) -> np.ndarray:
    """Inject well-filled bins of ``source`` into ``to``, dissolve the bins they overlap, and refit what falls out."""
    fill = np.bincount(source, sizes)
    good = np.flatnonzero(fill >= max(np.median(fill[fill > 0]), 1))
    chosen = np.zeros(len(fill), bool)
    chosen[good[rng.random(len(good)) < 0.4]] = True
    injected = chosen[source]
    broken = np.zeros(int(to.max()) + 1, bool)
    broken[to[injected]] = True
    child = to.copy()
    _, place = np.unique(source[injected], return_inverse=True)
    child[injected] = len(broken) + place
    loose = np.flatnonzero(broken[to] & ~injected)
    settled = np.ones(len(child), bool)
    settled[loose] = False
    used = np.bincount(child[settled], sizes[settled]).astype(np.int64)
    free = {int(b): capacity - int(used[b]) for b in np.flatnonzero(used)}
    order = loose[np.argsort(-sizes[loose], kind="stable")]
    _best_fit(order.tolist(), sizes.tolist(), child, free, capacity)
    return np.unique(child, return_inverse=True)[1].astype(np.int32)


def evolve(
    sizes: np.ndarray, population: list[np.ndarray], capacity: int, generations: int, seed: list[int]
) -> list[np.ndarray]:
    """The best solutions after some generations, best first. A solution holds each item's bin.

    An empty population starts from best-fit by falling size, the others with
    the order disturbed. Ends early at the fewest bins that the sizes allow.
    """
    rng = np.random.default_rng(seed)
    known = sizes.tolist()
    population = list(population)
    least = -(-int(sizes.sum()) // capacity)
    while len(population) < POPULATION:
        noise = rng.uniform(0.8, 1.0, len(sizes)) if population else 1.0
        bins = np.empty(len(sizes), np.int32)
        _best_fit(np.argsort(-sizes * noise, kind="stable").tolist(), known, bins, {}, capacity)
        population.append(bins)
        if int(bins.max()) + 1 <= least:
            return [bins]
    ranked = sorted(((_fitness(p, sizes, capacity), i, p) for i, p in enumerate(population)), key=lambda x: x[:2])
    for g in range(generations):
        if ranked[0][0][0] <= least:
            break
        a, b = sorted(rng.choice(len(ranked), 2, replace=False))
        child = _cross(ranked[a][2], ranked[b][2], sizes, capacity, rng)
        ranked.append((_fitness(child, sizes, capacity), len(population) + g, child))
        ranked = sorted(ranked, key=lambda x: x[:2])[:POPULATION]
    return [p for _, _, p in ranked]


def pack(pieces: DataFrame, capacity: int = CAPACITY, board: int = BOARD) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    Rows that fill a sequence get one each. The others are dealt into boards and
    packed by islands that exchange their best solutions. The rows are written to
    the checkpoint folder first; a lost executor repeats its boards with the same
    seeds. An empty input gives an empty result; other columns pass through.
    """
    columns = pieces.columns
    rows = pieces.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    part = rows.where(F.col("length") < capacity)
    boards = max(1, -(-part.count() // board))
    state = (
        part.groupBy(F.pmod(F.xxhash64("_row"), F.lit(boards)).alias("board"))
        .agg(F.array_sort(F.collect_list(F.struct("length", "_row"))).alias("items"))
        .select("board", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), "items")
        .withColumn("population", F.array().cast("array<binary>"))
    )
    schema = "board long, island int, items array<struct<length:long,_row:long>>, population array<binary>, bins int"

    def epoch(number: int):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                found, bins = [], []
                for one in frame.itertuples(index=False):
                    sizes = np.array([item["length"] for item in one.items], np.int64)
                    known = [np.frombuffer(p, np.int32) for p in one.population]
                    best = evolve(sizes, known, capacity, GENERATIONS, [number, one.board, one.island])
                    found.append([p.astype(np.int32).tobytes() for p in best])
                    bins.append(int(best[0].max()) + 1)
                yield frame.assign(population=found, bins=bins)

        return run

    for number in range(EPOCHS):
        state = state.mapInPandas(epoch(number), schema)
        if number < EPOCHS - 1:
            elite = F.struct(
                ((F.col("island") + 1) % ISLANDS).alias("island"), F.slice("population", 1, 1).alias("population")
            )
            state = (
                state.select("board", "items", F.explode(F.array(F.struct("island", "population"), elite)).alias("to"))
                .groupBy("board", "to.island")
                .agg(F.first("items").alias("items"), F.flatten(F.collect_list("to.population")).alias("population"))
            )

    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for one in frame.itertuples(index=False):
                sizes = np.array([item["length"] for item in one.items], np.int64)
                bins = np.frombuffer(one.population[0], np.int32)
                order = np.argsort(bins, kind="stable")
                before = np.cumsum(sizes[order]) - sizes[order]
                first = np.searchsorted(bins[order], bins[order])
                row = np.array([item["_row"] for item in one.items], np.int64)
                yield pd.DataFrame(
                    {
                        "_row": row[order],
                        "sequence_id": one.board * (board * 64) + bins[order].astype(np.int64),
                        "offset": before - before[first],
                    }
                )

    best = state.groupBy("board").agg(F.min_by(F.struct("items", "population"), F.struct("bins", "island")).alias("b"))
    placed = best.select("board", "b.*").mapInPandas(places, "_row long, sequence_id long, offset long")
    full = rows.where(F.col("length") >= capacity).select(*columns, (-F.col("_row") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return part.join(placed, "_row").select(*columns, "sequence_id", "offset").unionByName(full)
