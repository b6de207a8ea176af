"""Exact search for the largest inner products, with bounds from segment means and deviations.

A vector is cut into segments. The distance of two vectors is at least that of
their segments' means and standard deviations, each weighted by the segment's
length. As these also give both lengths exactly, the bound turns into an upper
bound for the inner product. A query first meets all vectors at the coarsest
level; each finer level sees only those that can still be among the best, and the
survivors get exact products.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from tablewatch.llm.vectors import first_best, search_shards, usable

LEVELS = (4, 16)
ROWS_PER_SHARD = 16384


def segment_features(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that a product of two rows bounds the vectors' product."""
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    parts = [vectors[:, a:b] for a, b in zip(edges, edges[1:])]
    scale = np.sqrt(np.diff(edges))
    means = np.stack([p.mean(1) for p in parts], 1) * scale
    return np.concatenate([means, np.stack([p.std(1) for p in parts], 1) * scale], 1)


def largest_products(k: int):
    """Solver for one shard, for whole-numbered vectors."""

    def solve(rows, ids, stored, query_rows, queries):
        stored, queries = stored.astype(np.float64), queries.astype(np.float64)
        levels = [(segment_features(stored, n), segment_features(queries, n)) for n in LEVELS]
        room = 1e-9 * (np.linalg.norm(stored, axis=1).max() * np.linalg.norm(queries, axis=1) + 1)
        found = []
        for low in range(0, len(queries), 256):
            coarse = levels[0][1][low : low + 256] @ levels[0][0].T
            for q, bound in enumerate(coarse, low):
                own = np.searchsorted(rows, query_rows[q])
                if own < len(rows) and rows[own] == query_rows[q]:
                    bound[own] = -np.inf
                if len(bound) > 4 * k:
                    first = np.argpartition(-bound, 4 * k)[: 4 * k]
                    least = np.partition(stored[first] @ queries[q], -k)[-k] if np.isfinite(bound[first]).all() else -np.inf
                else:
                    least = -np.inf
                left = np.flatnonzero((bound >= least - room[q]) & np.isfinite(bound))
                for held, asked in levels[1:]:
                    left = left[held[left] @ asked[q] >= least - room[q]]
                score = np.rint(stored[left] @ queries[q]).astype(np.int64)
                best = first_best(score, ids[left], k)
                found.append((np.full(len(best), q), left[best], score[best]))
        return tuple(np.concatenate(x) for x in zip(*found))

    return solve


def exact_top(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, over components floor(scale * x).

    ``vectors`` has the columns vec_id and embedding. Rows whose vector is null,
    empty, or holds null or non-finite components take no part; see
    ``search_shards`` for ties, repeated rows and vectors of other lengths.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", whole.alias("vector"))
    return search_shards(rows, is_query, ROWS_PER_SHARD, 1, largest_products(k), k, "long")
