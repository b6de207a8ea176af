"""Delete blocks of lines that a document has in common with an earlier one.

Lines in a row that are long enough together to be rare name the earliest document
that holds them. A later document is aligned with each such document by patience
diff: lines that are unique on both sides and in the same order are anchors, and
the matches spread from them. Aligned lines in a row form a block, and a block of
``min_words`` words or more is deleted from the later document. In scripts without
spaces between words every character counts as a word.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

MIN_WORDS = 20
#: Lines in a row with fewer words together don't make two documents a pair.
RARE_WORDS = 8

#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese characters.
_UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u312f\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+"
_WORD = re.compile(WORD, re.ASCII)
#: Bytes that begin such a character in UTF-8; text without them has spaces between its words.
_MAYBE_UNSPACED = re.compile(rb"[\xe0\xe1\xe3-\xe9\xef\xf0]")

#: Odd, so that its powers have inverses among 64-bit numbers.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _in_parts(column: pa.Array, work: Callable[[list[bytes]], pa.Array]) -> pa.Array:
    """Results for a few hundred texts at a time, since the lines of a whole batch take much memory."""
    return pa.concat_arrays([work(column.slice(at, 512).to_pylist()) for at in range(0, max(len(column), 1), 512)])


def outlines(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and number of words of every line of all texts, and the place where each text starts and the last one ends."""
    split = [text.split(b"\n") for text in texts]
    lines = [line for text in split for line in text]
    hashes = np.array([xxhash.xxh3_64_intdigest(x.strip()) for x in lines], np.uint64)
    words = [
        len(_WORD.findall(x.decode("utf-8", "replace"))) if not x.isascii() and _MAYBE_UNSPACED.search(x) else len(x.split())
        for x in lines
    ]
    return hashes.view(np.int64), np.array(words, np.int32), np.cumsum([0, *map(len, split)])


def rare_runs(hashes: np.ndarray, words: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the shortest runs of lines with ``RARE_WORDS`` words that start or end at each line, text by text.

    Both kinds are needed for every line of a common block to lie in a run that
    does not leave the block. Also returns where each text's names start and the last ones end.
    """
    before = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    at = np.flatnonzero(words)
    ends = np.searchsorted(before, before[at] + RARE_WORDS)
    starts = np.searchsorted(before, before[at + 1] - RARE_WORDS, "right") - 1
    first, last = np.concatenate([at, starts]), np.concatenate([ends, at + 1])
    text = np.searchsorted(edges, np.concatenate([at, at]), "right") - 1
    inside = (first >= edges[text]) & (last <= edges[text + 1])
    first, last, text = first[inside], last[inside], text[inside]
    powers = np.full((2, len(words) + 1), [[_BASE], [_INVERSE]], np.uint64)
    powers[:, 0] = 1
    up, down = np.cumprod(powers, axis=1, dtype=np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes.view(np.uint64) * up[:-1], dtype=np.uint64)])
    names = (total[last] - total[first]) * down[first]
    order = np.lexsort((names, text))
    names, text = names[order], text[order]
    new = np.ones(len(names), bool)
    new[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
    return names[new].view(np.int64), np.searchsorted(text[new], np.arange(len(edges)))


def _anchors(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places of values that occur once in both lists, in the longest series that is in order in both.

    Without such a value, the first, second and later occurrences of each count as values of their own.
    """
    once = {v for v, n in Counter(a).items() if n == 1} & {v for v, n in Counter(b).items() if n == 1}
    if not once and not set(a).isdisjoint(b):
        a, b = _numbered(a), _numbered(b)
        once = {*a} & {*b}
    place = {v: j for j, v in enumerate(b) if v in once}
    tails: list[int] = []
    links: list[tuple[int, int, tuple | None]] = []
    ends: list[tuple] = []
    for i, v in enumerate(a):
        if v in once:
            j = place[v]
            at = bisect_left(tails, j)
            link = (i, j, ends[at - 1] if at else None)
            tails[at : at + 1], ends[at : at + 1] = [j], [link]
            links.append(link)
    series, link = [], ends[-1] if ends else None
    while link:
        series.append(link[:2])
        link = link[2]
    return series[::-1]


def _numbered(values: list[int]) -> list[tuple[int, int]]:
    """Each value with the number of times it occurred before."""
    seen: Counter = Counter()
    out = []
    for v in values:
        out.append((v, seen[v]))
        seen[v] += 1
    return out


def patience_matches(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of places that patience diff aligns, in order."""
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            found.append((i_end, j_end))
        if i < i_end and j < j_end and (series := _anchors(a[i:i_end], b[j:j_end])):
            edges = [(i + p, j + q) for p, q in series]
            found += edges
            for (p, q), (r, s) in zip([(i - 1, j - 1), *edges], [*edges, (i_end, j_end)]):
                todo.append((p + 1, r, q + 1, s))
    return sorted(found)


def common_places(lines: np.ndarray, words: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Places of aligned lines, where both documents hold ``RARE_WORDS`` words of them without a gap."""
    pairs = np.array(patience_matches(lines.tolist(), earlier.tolist()), np.int64).reshape(-1, 2)
    stretch = np.concatenate([[0], np.cumsum((np.diff(pairs, axis=0) != 1).any(axis=1))])[: len(pairs)]
    held = np.bincount(stretch, words[pairs[:, 0]])
    return pairs[held[stretch] >= RARE_WORDS, 0]


def _align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lines of each later document that one earlier document has too."""
    for frame in frames:
        lines = [common_places(*row) for row in zip(frame["lines"], frame["words"], frame["earlier"])]
        yield pd.DataFrame({"text_key": frame["text_key"], "matched": lines})


def _blocks(min_words: int):
    """Runs of matched lines that hold enough words."""

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for matched, words in zip(frame["matched"], frame["words"]):
                at = np.unique(np.concatenate([np.asarray(m, np.int64) for m in matched]))
                runs = np.split(at, np.flatnonzero(np.diff(at) > 1) + 1) if len(at) else []
                words = np.asarray(words)
                out.append([{"first": int(r[0]), "last": int(r[-1])} for r in runs if words[r].sum() >= min_words])
            yield pd.DataFrame({"text_key": frame["text_key"], "blocks": out})

    return blocks


def drop_common_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id") -> DataFrame:
    """Replace ``text`` by its lines outside the blocks that an earlier document holds; add ``lines_removed``.

    Earlier means a smaller id, or for one id the smaller hash of the text. Of
    equal texts the one with the least id stays whole and the others lose all
    lines, if these hold ``min_words`` words; rows that repeat an id with its text
    are one document and stay alike. Lines are compared without white space
    around them. Blocks of short lines go too, if ``min_words`` is at least twice
    ``RARE_WORDS``; below that, some may stay. A null text stays null, and rows with a null id come last.
    """
    columns = docs.columns
    key = F.xxhash64("text")

    def runs_of(texts: list[bytes]) -> pa.Array:
        names, edges = rare_runs(*outlines(texts))
        return pa.ListArray.from_arrays(edges.astype(np.int32), names)

    def outline_of(texts: list[bytes]) -> pa.Array:
        hashes, words, edges = outlines(texts)
        edges = edges.astype(np.int32)
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(edges, x) for x in (hashes, words)], ["lines", "words"])

    @F.arrow_udf("array<bigint>")
    def runs(column: pa.Array) -> pa.Array:
        return _in_parts(column, runs_of)

    @F.arrow_udf("struct<lines:array<bigint>,words:array<int>>")
    def outline(column: pa.Array) -> pa.Array:
        return _in_parts(column, outline_of)

    texts = docs.where(F.col("text").isNotNull()).select(F.col(f"`{id_col}`").alias("id"), key.alias("text_key"), "text")
    utf8 = F.col("text").cast("binary")
    named = (
        texts.select("id", "text_key", runs(utf8).alias("runs"))
        .select("id", "text_key", F.explode("runs").alias("run"))
        .checkpoint()
    )
    shared = (
        named.groupBy("run")
        .agg(
            F.min_by("text_key", F.struct(F.col("id").isNull(), "id", "text_key")).alias("owner"),
            F.min("text_key").alias("low"),
            F.max("text_key").alias("high"),
        )
        .where("low <> high")
        .select("run", "owner")
    )
    pairs = named.join(shared, "run").where("text_key <> owner").select("text_key", "owner").distinct().checkpoint()
    involved = pairs.select(F.explode(F.array("text_key", "owner")).alias("text_key")).distinct()
    content = (
        texts.join(involved, "text_key")
        .select("text_key", outline(utf8).alias("outline"))
        .groupBy("text_key")
        .agg(F.first("outline").alias("outline"))
        .select("text_key", "outline.*")
        .checkpoint()
    )
    earlier = content.select(F.col("text_key").alias("owner"), F.col("lines").alias("earlier"))
    matched = (
        pairs.join(content, "text_key")
        .join(earlier, "owner")
        .select("text_key", "lines", "words", "earlier")
        .mapInPandas(_align, "text_key long, matched array<int>")
        .groupBy("text_key")
        .agg(F.collect_list("matched").alias("matched"))
    )
    kind = "array<struct<first:int,last:int>>"
    blocks = matched.join(content.select("text_key", "words"), "text_key").mapInPandas(
        _blocks(min_words), f"text_key long, blocks {kind}"
    )
    copies = (
        texts.groupBy("text_key")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .select("text_key", "first_id")
    )
    changes = blocks.where(F.size("blocks") > 0).join(copies, "text_key", "full")
    row = F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row")
    joined = docs.select(row, key.alias("text_key")).join(changes, "text_key", "left").select("row", "blocks", "first_id")
    own = F.split("row.text", "\n")
    later = F.col("first_id").isNotNull() & ~F.col(f"row.`{id_col}`").eqNullSafe(F.col("first_id"))
    whole = F.when(later, F.regexp_count("row.text", F.lit(WORD)) >= min_words).otherwise(False)
    inside = lambda i: F.exists("blocks", lambda b: (i >= b["first"]) & (i <= b["last"]))
    kept = (
        F.when(whole, F.array().cast("array<string>"))
        .when(F.col("blocks").isNull(), own)
        .otherwise(F.filter(own, lambda x, i: ~inside(i)))
    )
    changed = whole | F.col("blocks").isNotNull()
    text = F.when(changed, F.array_join(kept, "\n")).otherwise(F.col("row.text"))
    return joined.select(
        *(text.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in columns if c != "lines_removed"),
        F.when(changed, F.size(own) - F.size(kept)).otherwise(0).alias("lines_removed"),
    )
