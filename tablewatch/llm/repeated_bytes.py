"""Find and cut every passage of a corpus that also occurs elsewhere, byte for byte.

A byte is repeated if it lies in a string of ``length`` bytes that starts
anywhere else too. The search has three parts.

1. Every window of ``length`` bytes is named by its least 16-byte gram. Windows
   in a row that share this gram form a region; equal windows always meet under
   the same name. Names that occur once, which are most of them, end here.
   Regions that are equal as a whole count as repeated at once, and one of them
   stands for all from then on.
2. Regions that share a name but differ go to a shard, where a suffix array
   (Larsson-Sadakane refinement) and common prefixes (Kasai) tell which windows
   repeat. A name with very many different regions is spread over all shards.
3. The shards' windows of such spread names are merged: each range of window
   prints is put in order and every shard looks its own up by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tablewatch.llm.buffers import flat_bytes, ragged_positions, row_blocks, small_batches
from tablewatch.llm.disk import shuffles_removed_early

LENGTH = 400
GRAM = 16
BLOCK = 1 << 18
SHARD_BYTES = 1 << 20
#: Bytes of a shard whose suffixes are put in order at once; regions of one name stay together.
SEARCHED = 1 << 18
#: Names with more different regions than this are spread over the shards.
SPREAD = 400
#: Bytes that no UTF-8 text holds: the end of each region in a shard.
END = b"\xff"

_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
_POSITION = np.uint64((1 << 24) - 1)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, in the machine's byte order."""
    return np.ndarray((max(len(data) - 7, 0),), np.uint64, np.ascontiguousarray(data), 0, (1,)).copy()


def _grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 16 bytes from each position on."""
    words = _words(data)
    h = words[:-8] * _M1
    h ^= h >> np.uint64(29)
    h += words[8:] * _M2
    h ^= h >> np.uint64(32)
    h *= _M3
    h ^= h >> np.uint64(29)
    return h


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def regions_of(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Regions of texts stored end to end: row, start within the text, number of windows, name, print.

    The name is the hash of the windows' leftmost least gram, so a window and its
    equal have the same name, and two windows of one region always differ.
    """
    view = memoryview(np.ascontiguousarray(data))
    for low in range(0, len(data) - length + 1, BLOCK):
        part = data[low : low + BLOCK + length - 1]
        grams = _grams(part)
        tagged = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
        least = (_sliding_least(tagged, length - GRAM + 1) & _POSITION).astype(np.int64)
        first = np.clip(offsets[:-1] - low, 0, len(least))
        last = np.clip(offsets[1:] - length + 1 - low, 0, len(least))
        room = np.maximum(last - first, 0)
        at = ragged_positions(first, room)
        if not len(at):
            continue
        row = np.repeat(np.arange(len(room)), room)
        gram = least[at]
        new = np.flatnonzero(np.concatenate([[True], (gram[1:] != gram[:-1]) | (row[1:] != row[:-1])]))
        windows = np.diff(np.append(new, len(at)))
        begin = at[new] + low
        prints = np.fromiter(
            (xxhash.xxh3_64_intdigest(view[b : b + n + length - 1]) for b, n in zip(begin.tolist(), windows.tolist())),
            np.uint64,
            len(new),
        )
        yield row[new], begin - offsets[row[new]], windows, grams[gram[new]].view(np.int64), prints.view(np.int64)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes.

    Sorts by five bytes first, then doubles the compared length, and each time
    orders only groups of suffixes that are still equal.
    """
    n = len(data)
    bits = max(n.bit_length(), 1)
    wide = np.concatenate([data, np.zeros(5, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(5):
        key = (key << np.uint64(8)) | wide[i : n + i]
    if bits <= 24:
        packed = np.sort((key << np.uint64(bits)) | np.arange(n, dtype=np.uint64))
        order, key = (packed & np.uint64((1 << bits) - 1)).astype(np.int64), packed >> np.uint64(bits)
    else:
        order = np.argsort(key, kind="stable")
        key = key[order]
    rank = np.zeros(n + 1, np.int64)
    slots, members, h = np.arange(n), order, 5
    new = np.concatenate([[True], key[1:] != key[:-1]])
    while True:
        head = slots[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        order[slots] = members
        rank[members] = head + 1
        alone = new & np.append(new[1:], True)
        slots, members = slots[~alone], members[~alone]
        if not len(members):
            return order
        group, after = rank[members], rank[np.minimum(members + h, n)]
        if 3 * bits <= 63:
            packed = np.sort((((group << bits) | after) << bits) | members)
            members, key = packed & ((1 << bits) - 1), packed >> bits
        else:
            by = np.lexsort((after, group))
            members, key = members[by], group[by] * (n + 2) + after[by]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        h *= 2


def common_prefixes(
    data: np.ndarray, order: np.ndarray, first: np.ndarray, count: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kasai's common prefix with the suffix before it, for ``count`` positions from each ``first`` on, up to ``limit``.

    Runs of positions advance side by side: a step keeps all but one byte of the
    prefix found in the step before. Returns position, the suffix before it, length.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    words = _words(np.concatenate([data, np.zeros(limit + 16, np.uint8)]))
    by = np.argsort(-count, kind="stable")
    first, count = first[by], count[by]
    known = np.zeros(len(first), np.int64)
    found = []
    for step in range(int(count[0]) if len(count) else 0):
        lanes = int(np.searchsorted(-count, -step, "left"))
        here = first[:lanes] + step
        other = before[here]
        known = np.maximum(known[:lanes] - 1, 0)
        known[other < 0] = 0
        going = np.flatnonzero(other >= 0)
        while len(going):
            differs = words[here[going] + known[going]] ^ words[other[going] + known[going]]
            same = differs == 0
            low = differs[~same]
            low &= ~low + np.uint64(1)
            known[going[~same]] += (np.log2(low.astype(np.float64)).astype(np.int64)) >> 3
            going = going[same]
            known[going] += 8
            going = going[known[going] < limit]
        found.append((here, other, np.minimum(known, limit)))
    if not found:
        return (np.empty(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found))


def _runs(flags: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of flagged positions inside each range: number of the range, first and last position within it."""
    at = ragged_positions(first, count)
    row = np.repeat(np.arange(len(first)), count)
    hit = flags[at]
    at, row = at[hit] - first[row[hit]], row[hit]
    if not len(at):
        return row, at, at
    new = np.concatenate([[True], (np.diff(at) != 1) | (np.diff(row) != 0)])
    return row[new], at[new], at[np.append(new[1:], True)]


def _window_prints(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position on."""
    grams = _grams(data)
    steps = [*range(0, length - GRAM, GRAM), length - GRAM]
    out = np.zeros(len(data) - length + 1, np.uint64)
    for step in steps:
        out = (out ^ (out >> np.uint64(31))) * _M1 + grams[step : step + len(out)]
    return out


def _shard_schema() -> str:
    return "name long, print long, low int, high int, range int, prints binary, places binary"


def _by_name(names: np.ndarray, sizes: np.ndarray, limit: int) -> Iterator[np.ndarray]:
    """Rows in blocks of about ``limit`` bytes, all rows of a name in the same one."""
    order = np.argsort(names, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(names[order]) != 0))
    ends = np.append(0, np.cumsum(sizes[order]))[np.append(first, len(order))]
    for low, high in row_blocks(ends, limit):
        yield order[first[low] : first[high] if high < len(first) else None]


def _solve_shard(length: int, ranges: int):
    """Repeated windows of one shard, and for spread names the prints of all its windows by range."""

    def solve(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        names, prints, spread = (table[c].to_numpy(zero_copy_only=False) for c in ("name", "print", "spread"))
        pieces = table["content"].to_pylist()
        every = np.array([len(x) for x in pieces], np.int64)
        found, values, places = [], [np.empty(0, np.uint64)], [np.empty((0, 3), np.int64)]
        for rows in _by_name(names, every, SEARCHED):
            sizes = every[rows]
            data = np.frombuffer(END.join([pieces[i] for i in rows]) + END, np.uint8)
            first, count = np.cumsum(sizes + 1) - sizes - 1, sizes - length + 1
            here, other, common = common_prefixes(data, suffix_array(data), first, count, length)
            repeated = np.zeros(len(data), bool)
            repeated[here[common >= length]] = True
            repeated[other[common >= length]] = True
            row, low, high = _runs(repeated, first, count)
            found.append((names[rows[row]], prints[rows[row]], low.astype(np.int32), high.astype(np.int32)))
            wide = np.flatnonzero(spread[rows])
            if len(wide):
                at = ragged_positions(first[wide], count[wide])
                value, one = np.unique(_window_prints(data, length)[at], return_index=True)
                region = np.repeat(wide, count[wide])[one]
                values.append(value)
                places.append(np.stack([names[rows[region]], prints[rows[region]], at[one] - first[region]], 1))
        found = pa.table(dict(zip(("name", "print", "low", "high"), map(np.concatenate, zip(*found)))))
        value, one = np.unique(np.concatenate(values), return_index=True)
        place = np.concatenate(places)[one]
        edges = np.searchsorted((value >> np.uint64(32)).astype(np.int64) * ranges >> 32, np.arange(ranges + 1)).tolist()
        parts = [(r, a, b) for r, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        windows = pa.table(
            {
                "range": pa.array([r for r, _, _ in parts], pa.int32()),
                "prints": pa.array([value[a:b].tobytes() for _, a, b in parts], pa.binary()),
                "places": pa.array([place[a:b].tobytes() for _, a, b in parts], pa.binary()),
            }
        )
        return pa.concat_tables([found, windows], promote_options="default")

    return solve


def _merge_range(frame: pd.DataFrame) -> pd.DataFrame:
    """Windows of one range of prints that more than one shard holds."""
    shards = [np.frombuffer(p, np.uint64) for p in frame["prints"]]
    merged = np.sort(np.concatenate(shards))
    shared = np.unique(merged[1:][merged[1:] == merged[:-1]])
    found = []
    for own, places in zip(shards, frame["places"]):
        at = np.searchsorted(own, shared)
        at = at[(at < len(own)) & (own[np.minimum(at, len(own) - 1)] == shared)]
        found.append(np.frombuffer(places, np.int64).reshape(-1, 3)[at])
    name, mark, low = np.concatenate(found).T
    return pd.DataFrame({"name": name, "print": mark, "low": low, "high": low})


def _find_regions(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_bytes(batch.column(2))
            for row, start, windows, name, mark in regions_of(data, offsets, length):
                rows = pa.array(row)
                columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(start)]
                columns += [pa.array(windows.astype(np.int32)), pa.array(name), pa.array(mark)]
                yield pa.RecordBatch.from_arrays(columns, names=["text_a", "text_b", "start", "windows", "name", "print"])

    return find


def _join_spans(length: int):
    """Put each text's repeated windows together: removed runs, and the segments between them."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2)
            row, (low, high) = spans.value_parent_indices().to_numpy(), (x.to_numpy() for x in spans.flatten().flatten())
            order = np.lexsort((low, row))
            row, low, high = row[order].astype(np.int64), low[order], high[order] + length
            reached = np.maximum.accumulate((row << 32) + high)
            new = np.append(True, (row << 32)[1:] + low[1:] > reached[:-1])[: len(row)]
            ends = reached[np.append(new[1:], True)[: len(row)]] & 0xFFFFFFFF
            runs = pa.StructArray.from_arrays([pa.array(low[new]), pa.array(ends)], names=["start", "end"])
            offsets = np.searchsorted(row[new], np.arange(len(batch) + 1)).astype(np.int32)
            removed = pa.ListArray.from_arrays(pa.array(offsets), runs)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), removed], names=["text_a", "text_b", "removed"])

    return join


def _repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Runs of repeated bytes by text, for texts with a row of hashes (``text_a``, ``text_b``) and ``bytes``."""
    found = (
        texts.select("text_a", "text_b", "bytes")
        .mapInArrow(_find_regions(length), "text_a long, text_b long, start long, windows int, name long, print long")
        .checkpoint()
    )
    shared = found.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    regions = found.join(shared, "name").select("text_a", "text_b", "start", "windows", "name", "print").checkpoint()
    alike = regions.groupBy("name", "print", "windows").agg(
        F.count("*").alias("copies"), F.min("text_a").alias("text_a"), F.min_by("start", "text_a").alias("start")
    )
    kinds = alike.groupBy("name").agg(F.count("*").alias("kinds")).where("kinds > 1")
    asked = alike.join(kinds, "name").select("name", "print", "windows", "text_a", "start", "kinds").checkpoint()
    size = asked.agg(
        F.sum(F.col("windows") + length), F.sum(F.when(F.col("kinds") > SPREAD, F.col("windows")))
    ).first()
    shards = max(1, -(-(size[0] or 0) // SHARD_BYTES))
    ranges = max(1, -(-(size[1] or 0) // SHARD_BYTES))
    spread = F.col("kinds") > SPREAD
    content = (
        texts.groupBy("text_a")
        .agg(F.first("bytes").alias("bytes"))
        .join(asked, "text_a")
        .select(
            "name",
            "print",
            F.expr(f"substring(bytes, int(start) + 1, windows + {length - 1})").alias("content"),
            spread.alias("spread"),
            F.pmod(F.when(spread, F.xxhash64("name", "print")).otherwise(F.xxhash64("name")), F.lit(shards)).alias("shard"),
        )
    )
    solved = content.groupBy("shard").applyInArrow(_solve_shard(length, ranges), _shard_schema()).checkpoint()
    merged = solved.where("range is not null").select("range", "prints", "places").groupBy("range")
    windows = "name long, print long, low int, high int"
    repeated = (
        solved.where("range is null")
        .select("name", "print", "low", "high")
        .unionByName(merged.applyInPandas(_merge_range, windows))
        .unionByName(
            alike.where("copies > 1").select("name", "print", F.lit(0).alias("low"), (F.col("windows") - 1).alias("high"))
        )
    )
    return (
        regions.join(repeated, ["name", "print"])
        .select("text_a", "text_b", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
        .distinct()
        .groupBy("text_a", "text_b")
        .agg(F.collect_list(F.struct("low", "high")).alias("spans"))
        .mapInArrow(_join_spans(length), "text_a long, text_b long, removed array<struct<start:long,end:long>>")
    )


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``removed`` (runs of repeated bytes: start, end) and ``kept`` (the other bytes) to documents.

    A null text counts as empty, and texts shorter than ``length`` never repeat.
    Matches never cross documents; a document can repeat itself, and all copies
    are cut alike. Rows stay as they are otherwise, repeated ones and those with
    null ids included. ``kept`` is binary, since a cut can split a character.
    Columns of these two names are replaced.
    """
    columns = [c for c in docs.columns if c.lower() not in ("removed", "kept")]
    keys = {
        "text_a": F.xxhash64(F.coalesce("text", F.lit(""))),
        "text_b": F.xxhash64(F.lit(1), F.coalesce("text", F.lit(""))),
    }
    texts = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("bytes"), *(v.alias(k) for k, v in keys.items()))
    texts = texts.where(F.length("bytes") >= length)
    with shuffles_removed_early(docs.sparkSession), small_batches(docs.sparkSession):
        spans = _repeated_spans(texts, length).checkpoint()
    none = F.array().cast("array<struct<start:long,end:long>>")
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), *(v.alias(k) for k, v in keys.items()))
    joined = keyed.join(spans, ["text_a", "text_b"], "left").select(
        "row.*",
        F.coalesce("removed", none).alias("removed"),
    )
    return joined.withColumn("kept", kept_bytes(F.coalesce("text", F.lit("")).cast("binary"), F.col("removed")))


def kept_bytes(content, removed):
    """The bytes of ``content`` outside the runs in ``removed``, which are in order and don't touch."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(b"").alias("bytes"))
    state = F.aggregate(
        removed,
        start,
        lambda s, run: F.struct(
            run["end"].alias("at"),
            F.concat(s["bytes"], F.substring(content, (s["at"] + 1).cast("int"), (run["start"] - s["at"]).cast("int"))).alias("bytes"),
        ),
        lambda s: F.concat(s["bytes"], F.substring(content, (s["at"] + 1).cast("int"), F.lit(2**31 - 1))),
    )
    return F.when(F.size(removed) == 0, content).otherwise(state)
