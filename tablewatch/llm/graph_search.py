"""Approximate search for the largest inner products with one small-world graph per shard.

Each shard's distinct vectors form a hierarchical navigable small world: every
vector lies on layer 0, and each higher layer holds a random part of the one
below. A layer is one array of neighbours, -1 where free. Vectors are inserted and
queries answered in batches that walk the graph side by side, so that numpy works
on many of them at once. All shards answer every query and the results are merged.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from tablewatch.llm.vectors import first_best, search_shards, usable

ROWS_PER_SHARD = 250_000
SHARDS = 8
LINKS = 16
BUILD_WIDTH = 64
SEARCH_WIDTH = 128
BATCH = 256


class SmallWorld:
    """A navigable graph over vectors of equal length, closest by inner product."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        n = len(vectors)
        rng = np.random.default_rng(seed)
        height = np.floor(-np.log(rng.random(n) + 1e-12) / np.log(LINKS)).astype(int)
        order = np.argsort(-height, kind="stable")
        self.start = int(order[0])
        self.layers = [np.full((n, LINKS * (2 if level == 0 else 1)), -1, np.int32) for level in range(int(height.max()) + 1)]
        done = 1
        while done < n:
            batch = order[done : done + max(1, min(BATCH, done // 2))]
            entry = np.full((len(batch), 1), self.start)
            for level in range(len(self.layers) - 1, -1, -1):
                here = height[batch] >= level
                found, _ = self._walk(self.vectors[batch], entry, BUILD_WIDTH if here.any() else 1, level)
                if here.any():
                    self._insert(batch[here], found[here], level)
                entry = found[:, :1]
            done += len(batch)

    def _walk(self, queries: np.ndarray, entry: np.ndarray, width: int, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``width`` vectors met on a layer by always following the best one not followed yet."""
        links, n = self.layers[level], len(queries)
        each = np.arange(n)
        seen = np.zeros((n, len(self.vectors)), bool)
        ids = np.full((n, width), -1, np.int64)
        score = np.full((n, width), -np.inf, np.float32)
        followed = np.ones((n, width), bool)
        ids[:, 0], score[:, 0], followed[:, 0] = entry[:, 0], (queries * self.vectors[entry[:, 0]]).sum(1), False
        seen[each, entry[:, 0]] = True
        active = each
        while len(active):
            open_score = np.where(followed[active], -np.inf, score[active])
            pick = open_score.argmax(1)
            going = np.isfinite(open_score[np.arange(len(active)), pick])
            active, pick = active[going], pick[going]
            if not len(active):
                break
            followed[active, pick] = True
            near = links[ids[active, pick]].astype(np.int64)
            fresh = (near >= 0) & ~seen[active[:, None], near]
            seen[active[:, None], np.where(fresh, near, near[:, :1] * 0 + ids[active, pick][:, None])] = True
            value = np.einsum("qd,qnd->qn", queries[active], self.vectors[np.maximum(near, 0)])
            value[~fresh] = -np.inf
            all_score = np.concatenate([score[active], value], 1)
            top = np.argsort(-all_score, 1, kind="stable")[:, :width]
            score[active] = np.take_along_axis(all_score, top, 1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], near], 1), top, 1)
            followed[active] = np.take_along_axis(np.concatenate([followed[active], ~fresh], 1), top, 1)
        return np.where(np.isfinite(score), ids, -1), score

    def _choose(self, own: np.ndarray, near: np.ndarray, count: int) -> np.ndarray:
        """Of each row's candidates, those closer to it than to any chosen before, then the closest others."""
        near = np.where(near == own[:, None], -1, near)
        near = np.sort(near, 1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        points = self.vectors[np.maximum(near, 0)]
        score = np.einsum("qd,qnd->qn", self.vectors[own], points)
        score[near < 0] = -np.inf
        order = np.argsort(-score, 1, kind="stable")
        near, score = np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)
        points = np.take_along_axis(points, order[:, :, None], 1)
        between = np.einsum("qad,qbd->qab", points, points)
        closest = np.full(near.shape, -np.inf, np.float32)
        chosen = np.zeros(near.shape, bool)
        for i in range(near.shape[1]):
            take = np.isfinite(score[:, i]) & (score[:, i] > closest[:, i])
            chosen[:, i] = take
            closest = np.where(take[:, None], np.maximum(closest, between[:, i]), closest)
        order = np.argsort(~chosen, 1, kind="stable")[:, :count]
        return np.take_along_axis(near, order, 1)

    def _insert(self, batch: np.ndarray, found: np.ndarray, level: int) -> None:
        links = self.layers[level]
        among = self.vectors[batch] @ self.vectors[batch].T
        peers = np.argsort(-among, 1)[:, : LINKS + 1]
        chosen = self._choose(batch, np.concatenate([found, batch[peers]], 1), LINKS)
        links[batch, : chosen.shape[1]] = chosen
        to, source = chosen.ravel(), np.repeat(batch, chosen.shape[1])
        to, source = to[to >= 0], source[to >= 0]
        order = np.argsort(to, kind="stable")
        to, source = to[order], source[order]
        turn = np.arange(len(to)) - np.searchsorted(to, to)
        wide = np.full((len(np.unique(to)), int(turn.max(initial=-1)) + 1), -1, np.int64)
        place = np.searchsorted(np.unique(to), to)
        wide[place, turn] = source
        nodes = np.unique(to)
        for low in range(0, len(nodes), BATCH):
            part = nodes[low : low + BATCH]
            kept = self._choose(part, np.concatenate([links[part].astype(np.int64), wide[low : low + BATCH]], 1), links.shape[1])
            links[part, : kept.shape[1]] = kept

    def search(self, queries: np.ndarray, width: int = SEARCH_WIDTH) -> np.ndarray:
        """Up to ``width`` near vectors of each query, the best first, then -1."""
        queries = np.ascontiguousarray(queries, np.float32)
        found = []
        for low in range(0, len(queries), BATCH):
            part = queries[low : low + BATCH]
            entry = np.full((len(part), 1), self.start)
            for level in range(len(self.layers) - 1, 0, -1):
                entry = self._walk(part, entry, 1, level)[0]
            found.append(self._walk(part, entry, width, 0)[0])
        return np.concatenate(found)


def _search_shard(k: int):
    def solve(rows, ids, stored, query_rows, queries):
        distinct, group = np.unique(stored, axis=0, return_inverse=True)
        group = group.ravel()
        order = np.lexsort((ids, group))
        first = np.searchsorted(group[order], np.arange(len(distinct) + 1))
        length = (distinct**2).sum(1)
        lifted = np.concatenate([distinct, np.sqrt(np.maximum(length.max() - length, 0))[:, None]], 1)
        near = SmallWorld(lifted).search(np.concatenate([queries, np.zeros((len(queries), 1))], 1))
        found = []
        for q, close in enumerate(near):
            close = close[close >= 0]
            score = distinct[close] @ queries[q]
            close = close[np.argsort(-score, kind="stable")[: k + 1]]
            members = np.concatenate([order[first[c] : min(first[c + 1], first[c] + k + 1)] for c in close])
            members = members[rows[members] != query_rows[q]]
            score = np.array([float(np.dot(stored[m], queries[q])) for m in members])
            best = first_best(score, ids[members], k)
            found.append((np.full(len(best), q), members[best], score[best]))
        return tuple(np.concatenate(x) for x in zip(*found))

    return solve


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """Nearly always the ``k`` rows with the largest inner product for each query row, with exact scores.

    ``vectors`` has the columns vec_id and embedding. Equal vectors are one node
    of a graph and all count as results. Rows whose vector is null, empty, zero, or
    holds null or non-finite components take no part; see ``search_shards`` for
    ties, repeated rows and vectors of other lengths.
    """
    whole = F.col("embedding").cast("array<double>")
    rows = vectors.where(usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)).select("vec_id", whole.alias("vector"))
    return search_shards(rows, is_query, ROWS_PER_SHARD, SHARDS, _search_shard(k), k, "double")
