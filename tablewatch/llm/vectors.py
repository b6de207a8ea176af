"""What searches over a table of vectors share: which rows take part, how they meet queries, how results merge."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Queries that meet one shard of vectors in a task, at most.
QUERIES = 8192


def usable(vector: Column) -> Column:
    """Whether a vector is there, not empty, and has neither null nor non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def search_shards(
    vectors: DataFrame, is_query: Column, rows_per_shard: int, least_shards: int, solve: Callable, k: int, score: str
) -> DataFrame:
    """The ``k`` best rows for every query row: query_id, rank, vec_id, score.

    ``vectors`` has the columns vec_id and vector. Rows are dealt into shards, and
    every group of queries meets every shard in a task of its own. ``solve`` gets
    the shard's row numbers, ids and vectors, and the queries' row numbers and
    vectors; it returns query number, row number and score. A query's own row is
    no result of it, but a repeated row is. Only vectors as long as the query are
    compared. Ties go to the smaller id, null last.
    """
    rows = (
        vectors.withColumn("row", F.monotonically_increasing_id())
        .select("row", "vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("asks"), F.size("vector").alias("width"))
        .checkpoint()
    )
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards = max(least_shards, -(-total // rows_per_shard))
    groups = max(1, -(-asking // QUERIES))
    spread = lambda n, seed: F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(n)).cast("int")
    each = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    stored = rows.select(
        "width", spread(shards, 1).alias("shard"), F.explode(each(groups)).alias("group"), "row", "vec_id", "vector", F.lit(False).alias("asks")
    )
    asked = rows.where("asks").select(
        "width", F.explode(each(shards)).alias("shard"), spread(groups, 2).alias("group"), "row", "vec_id", "vector", "asks"
    )

    def meet(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = table["asks"].to_numpy(zero_copy_only=False)
        width = table["width"][0].as_py()
        every = table["vector"].chunk(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        row, vec_id = table["row"].to_numpy(), table["vec_id"]
        order = np.flatnonzero(~asks)
        order = order[np.argsort(row[order])]
        ids = vec_id.take(pa.array(order)).to_pandas().astype("Int64").fillna(2**63 - 1).to_numpy(np.int64)
        asking = np.flatnonzero(asks)
        if not len(order) or not len(asking):
            q, r, s = (np.empty(0, np.int64),) * 3
        else:
            q, r, s = solve(row[order], ids, every[order], row[asking], every[asking])
        return pa.table(
            {
                "query_row": row[asking][q],
                "query_id": vec_id.take(pa.array(asking[q])),
                "vec_id": vec_id.take(pa.array(order[r])),
                "score": pa.array(s, pa.int64() if score == "long" else pa.float64()),
            }
        )

    found = (
        stored.unionByName(asked)
        .groupBy("width", "shard", "group")
        .applyInArrow(meet, f"query_row long, query_id long, vec_id long, score {score}")
    )
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def first_best(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -score))[:k]
