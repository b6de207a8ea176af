"""Importance resampling against sums over plain word runs. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np

from tablewatch.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def _buckets(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10000 for run in runs]


def _expected(docs: list[tuple], target: list[str | None]) -> dict[int, tuple]:
    source, aim = (Counter(b for text in texts for b in _buckets(text)[1]) for texts in ([t for _, t in docs], target))
    all_source, all_aim = sum(source.values()), sum(aim.values())
    gain = lambda b: math.floor(
        1000 * math.log((aim[b] + 1) * (all_source + 10000) / ((source[b] + 1) * (all_aim + 10000)))
    )
    rows, drawable = {}, []
    for doc_id, text in docs:
        n_words, buckets = _buckets(text)
        weight = sum(map(gain, buckets))
        share = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        score = weight + math.floor(-1000 * math.log(-math.log(share / 2**32)))
        rows[doc_id] = (len(buckets), weight, score)
        if n_words >= 20:
            drawable.append((-score, doc_id))
    ranks = {doc_id: k + 1 for k, (_, doc_id) in enumerate(sorted(drawable)[: 5 * len(drawable) // 100])}
    return {doc_id: (*row, ranks.get(doc_id)) for doc_id, row in rows.items()}


def test_weights_scores_and_ranks_equal_plain_sums(spark):
    rng = random.Random(5)
    words = ["the", "Of", "ünder", "x1", "ÄB", "中文", "don't", "a-b", "tail", "cup"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " \n ", "one", "again " * 70_000, texts[0], texts[0]]
    docs = list(enumerate(texts))
    target = [" ".join(rng.choices(words[:4], k=30)) for _ in range(5)] + [None]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, score string")
    found = resampling.resample(frame.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {row[0]: tuple(row[1:]) for row in found.collect()} == _expected(docs, target)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "twenty words and more " * 10
    rows = [(None, text), (None, text), (1, text), (1, text)] * 10
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    none = docs.limit(0)
    ranks = sorted(row.rank for row in resampling.resample(docs, none, percent=50).collect() if row.rank)
    assert ranks == list(range(1, 21))
    assert resampling.resample(none, docs).collect() == []


def test_bit_planes_add_up_to_products():
    rng = np.random.default_rng(1)
    gains = rng.integers(-9000, 9000, resampling.BUCKETS)
    counts = np.zeros((4, resampling._WIDTH), np.int64)
    counts[:3, : len(gains)] = rng.integers(0, [[2], [9], [70_000]], (3, len(gains)))
    sums = resampling.plane_sums(counts, resampling.gain_planes(gains))
    assert sums.tolist() == (counts[:, : len(gains)] @ gains).tolist()
