"""Align the tokens that two tokenizers make of the same texts.

Both cut a text into pieces of bytes. ``merge`` walks over the two cuts in
lockstep: one vector holds a pointer pair for every text at hand, each step notes
the link between the two tokens pointed at and whether both end there, and moves
the pointers whose token ends first. Finished texts leave the vector; very long
texts enter it in several places at which both tokenizers cut.

Texts are worked on in blocks. A block stores its distinct pairs of linked ids once
and refers to them by number, so what is shuffled to count pairs over all texts are
a block's pairs and not the links.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tablewatch.llm.buffers import ragged_positions, row_blocks
from tablewatch.llm.packing import WordEncoder, _byte_letters

SPACE = "▁"
#: Characters of text in a block; ids of remembered words that a worker keeps at most.
BLOCK = 4_000_000
REMEMBERED = 4_000_000
#: Tokens between two places at which a long text enters the merge.
LANE = 1024

#: No token reaches from a visible character over the space after it.
_WORD_END = re.compile(r"(?<=[^\s\u180e]) ")


class ByteLevel:
    """A byte-level BPE tokenizer's ids of words after a space, and what each id writes."""

    by_word = True

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._encoder = WordEncoder(path)
        letters = _byte_letters()
        vocabulary = Tokenizer.from_file(path).get_vocab(with_added_tokens=True)
        self.written = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.written[i] = bytes(letters[c] for c in token)

    def encode(self, words: list[str]) -> list[memoryview]:
        return [memoryview(self._encoder.encode(" " + word)).cast("I") for word in words]


class Pieces:
    """A SentencePiece model's ids of words after a space, and what each id writes."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.written = [piece.replace(SPACE, " ").encode() for piece in pieces]
        for i in filter(model.is_byte, range(len(pieces))):
            self.written[i] = bytes([int(pieces[i][1:-1], 16)])
        self._space = model.piece_to_id(SPACE)

    def encode(self, words: list[str]) -> list[list[int]]:
        return [ids or [self._space] for ids in self._model.encode(words, num_threads=1)]


class Tokenizers:
    """Two tokenizers side by side. Words met before are looked up."""

    def __init__(self, byte_level: str, pieces: str):
        self._both = ByteLevel(byte_level), Pieces(pieces)
        self._by_word = all(tokenizer.by_word for tokenizer in self._both)
        self.sizes = [np.array([len(w) for w in tokenizer.written], np.int64) for tokenizer in self._both]
        names = [b"%d%c" % (i, sign) for size, signs in zip(self.sizes, (b",|", b",;")) for sign in signs for i in range(len(size))]
        width = max(map(len, names))
        #: Decimal ids with the sign after them: first tokenizer inside and at the end of a group, then the second.
        self.names = np.frombuffer(b"".join(name.ljust(width, b"\0") for name in names), np.uint8).reshape(-1, width)
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._ids = array("I"), array("I")
        self._stops = array("q", [0]), array("q", [0])
        self._restored = array("B")

    def _learn(self, words: list[str]) -> None:
        restored = [True] * len(words)
        for tokenizer, ids, stops in zip(self._both, self._ids, self._stops):
            written = tokenizer.written.__getitem__
            for i, found in enumerate(tokenizer.encode(words)):
                ids.extend(found)
                stops.append(len(ids))
                if b"".join(map(written, found)) != b" " + words[i].encode():
                    restored[i] = False
        self._restored.extend(restored)
        self._numbers.update(zip(words, range(len(self._numbers), len(self._numbers) + len(words))))

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of all texts by both tokenizers, and how many belong to each text.

        A text has none if it is null or empty, or if a tokenizer doesn't give it back with a space before it.
        """
        if sum(map(len, self._ids)) > REMEMBERED:
            self._forget()
        split = _WORD_END.split if self._by_word else lambda text: [text]
        words = [split(text) if text and SPACE not in text else [] for text in texts]
        flat = [word for text in words for word in text]
        self._learn([word for word in dict.fromkeys(flat) if word not in self._numbers])
        numbers = np.fromiter(map(self._numbers.__getitem__, flat), np.int64, len(flat))
        owner = np.repeat(np.arange(len(texts)), list(map(len, words)))
        lost = np.frombuffer(self._restored, np.uint8)[numbers] == 0
        kept = ~np.isin(owner, owner[lost])
        numbers, owner = numbers[kept], owner[kept]
        ids, counts = [], []
        for known, stops in zip(self._ids, self._stops):
            stop = np.frombuffer(stops, np.int64)
            size = stop[numbers + 1] - stop[numbers]
            ids.append(np.frombuffer(known, np.uint32)[ragged_positions(stop[numbers], size)].astype(np.int64))
            counts.append(np.bincount(owner, size, len(texts)).astype(np.int64))
        return ids, counts


_TOKENIZERS: dict[tuple[str, str], Tokenizers] = {}


def _tokenizers(byte_level: str, pieces: str) -> Tokenizers:
    """One pair per worker process, so that words stay known from task to task."""
    key = byte_level, pieces
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = Tokenizers(*key)
    return _TOKENIZERS[key]


def entries(first: np.ndarray, second: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the merge starts in both lists of token ends: at every text, and about every 1024 tokens where both cut.

    ``texts`` has the first list's position of each text that has tokens.
    """
    at = np.arange(LANE, len(first), LANE)
    found = []
    for _ in range(32):
        same = second[np.searchsorted(second, first[at])] == first[at]
        found.append(at[same] + 1)
        at = at[~same] + 1
        at = at[at < len(first)]
    starts = np.unique(np.concatenate([texts, *found]))
    starts = starts[starts < len(first)]
    return starts, np.where(starts > 0, np.searchsorted(second, first[starts - 1]) + 1, 0)


def merge(first: np.ndarray, second: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All links between two lists of token ends: positions in both, and whether both tokens end there.

    Ends grow over all texts, and both lists end every text at the same byte.
    """
    a, b = entries(first, second, texts)
    stop = np.append(a[1:], len(first))
    linked = np.full(len(first) + len(second), -1, np.int64)
    cuts = np.zeros(len(linked), bool)
    while len(a):
        end_a, end_b = first[a], second[b]
        place, over_a, over_b = a + b, end_a <= end_b, end_b <= end_a
        linked[place] = a
        cuts[place] = over_a & over_b
        a = a + over_a
        b = b + over_b
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    places = np.flatnonzero(linked >= 0)
    left = linked[places]
    return left, places - left, cuts[places]


def _group_digests(
    known: Tokenizers, ids: list[np.ndarray], starts: list[np.ndarray], links: tuple[np.ndarray, np.ndarray, np.ndarray]
) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    left, right, cuts = links
    stops = [left[cuts] + 1, right[cuts] + 1]
    codes = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    offset = 0
    for side in (0, 1):
        last = np.zeros(len(ids[side]), bool)
        last[stops[side] - 1] = True
        group = np.cumsum(last) - last
        others = np.append(0, stops[1])[group] if side == 0 else stops[0][group]
        size = len(known.sizes[side])
        codes[np.arange(len(last)) + others] = ids[side] + size * last + offset
        offset = 2 * size
    edges = starts[0] + starts[1]
    digests = []
    for low, high in zip(edges, edges[1:]):
        names = known.names[codes[low:high]]
        digests.append(hashlib.sha256(names[names > 0].tobytes()[:-1]).hexdigest() if high > low else "")
    return digests


#: What a block knows of each of its texts, and of all of them.
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_BLOCK = ", ".join(f"{name} array<long>" for name in (*_COUNTS, "n_pairs", "pairs", "pair_links"))
_BLOCK += ", groups_sha256 array<string>, used binary, times binary"


def align(known: Tokenizers, texts: list[str | None]) -> dict[str, np.ndarray | list | bytes]:
    """Counts and digests of every text of a block, its distinct pairs of ids, and each text's pairs by number.

    A pair has the second tokenizer's id in its upper half and the first one's in its lower half.
    """
    ids, counts = known.encode(texts)
    starts = [np.append(0, np.cumsum(n)) for n in counts]
    ends = [np.cumsum(size[i]) for size, i in zip(known.sizes, ids)]
    links = left, right, cuts = merge(*ends, starts[0][:-1][counts[0] > 0])
    text = np.repeat(np.arange(len(texts)), counts[0])[left]
    pairs, number = np.unique((ids[1][right] << 32) + ids[0][left], return_inverse=True)
    size = max(len(pairs), 1)
    uses, times = np.unique(text * size + number, return_counts=True)
    return {
        "n_a": counts[0],
        "n_b": counts[1],
        "n_groups": np.bincount(text[cuts], minlength=len(texts)),
        "n_links": np.bincount(text, minlength=len(texts)),
        "groups_sha256": _group_digests(known, ids, starts, links),
        "n_pairs": np.bincount(uses // size, minlength=len(texts)),
        "pairs": pairs,
        "pair_links": np.bincount(number, minlength=len(pairs)),
        "used": (uses % size).astype(np.uint32).tobytes(),
        "times": times.astype(np.uint32).tobytes(),
    }


def _one_row(values: pa.Array) -> pa.Array:
    """A list column with one row that holds all the values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _aligned_blocks(byte_level: str, pieces: str, names: list[str]):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _tokenizers(byte_level, pieces)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            for low, high in row_blocks(np.append(0, np.cumsum(sizes, dtype=np.int64)), BLOCK):
                part = batch.slice(low, high - low)
                found = align(known, part.column(1).to_pylist())
                columns = {n: pa.array([v]) if isinstance(v, bytes) else _one_row(pa.array(v)) for n, v in found.items()}
                columns["ids"] = _one_row(part.column(0))
                yield pa.RecordBatch.from_arrays([columns[n] for n in names], names=names)

    return blocks


def _text_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a block's texts, with sums over their links from the totals of the block's pairs."""
    kept = ["id", *_COUNTS, "groups_sha256"]
    for batch in batches:
        for row in range(batch.num_rows):
            texts = {name: batch.column(name)[row].values for name in (*kept, "n_pairs")}
            used, times = (np.frombuffer(batch.column(name)[row].as_py(), np.uint32) for name in ("used", "times"))
            stops = np.append(0, np.cumsum(texts["n_pairs"].to_numpy(), dtype=np.int64))
            totals = batch.column("totals")[row].values
            sums = {}
            if totals is not None:
                number, *values = (column.to_numpy(zero_copy_only=False) for column in totals.flatten())
                for name, value in zip(("n_best", "count_sum"), values):
                    by_number = np.zeros(len(number), np.int64)
                    by_number[number] = value
                    sums[name] = np.diff(np.append(0, np.cumsum(times * by_number[used]))[stops])
            none = np.zeros(len(stops) - 1, np.int64)
            columns = [texts[name] for name in kept] + [pa.array(sums.get(name, none)) for name in ("n_best", "count_sum")]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "n_best", "count_sum"])


def link_tokens(
    docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Link the tokens of two tokenizers, given by their files, wherever both cover the same bytes.

    Tokens are those of a space and the whole text. Returns for each row the id and
    n_a, n_b (tokens by either), n_groups (runs between places where both cut), n_links,
    n_best (links whose two ids are linked as often in all texts as the second id is
    with any), count_sum (how often the ids of each link are linked in all texts, summed
    over links) and groups_sha256 (digest of the ids of all groups, ``a1,a2|b1;a3|b2,b3``).
    Null and empty texts, and those that a tokenizer doesn't give back byte for byte,
    have zeros and an empty digest. Repeated rows and null ids are rows like any
    others; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    names = [*_COUNTS, "n_pairs", "pairs", "pair_links", "groups_sha256", "used", "times", "ids"]
    blocks = rows.mapInArrow(_aligned_blocks(byte_level, pieces, names), f"{_BLOCK}, ids array<{kind}>")
    blocks = blocks.withColumn("block", F.monotonically_increasing_id()).checkpoint()

    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "pair_links")).alias("number", "_pair"))
    pairs = pairs.select("block", "number", F.col("_pair.pairs").alias("pair"), F.col("_pair.pair_links").alias("n"))
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("second", F.shiftright("pair", 32))
    most = totals.groupBy("second").agg(F.max("total").alias("most"))
    best = F.when(F.col("total") == F.col("most"), 1).otherwise(0)
    totals = totals.join(most, "second").select("pair", best.alias("best"), "total")
    found = pairs.join(totals, "pair").select("block", F.struct("number", "best", "total").alias("_total"))
    answers = found.groupBy("block").agg(F.collect_list("_total").alias("totals"))

    answered = blocks.withColumnRenamed("ids", "id").join(answers, "block", "left")
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    schema = f"id {kind}, {counts}, groups_sha256 string, n_best long, count_sum long"
    linked = answered.select("id", *_COUNTS, "groups_sha256", "n_pairs", "used", "times", "totals").mapInArrow(_text_sums, schema)
    return linked.select(F.col("id").alias(id_col), *_COUNTS, "n_best", "count_sum", "groups_sha256")
