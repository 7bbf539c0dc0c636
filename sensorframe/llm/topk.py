"""Exact top-k inner products by MaxScore over shards of integer vectors.

A vector's non-zero components are its terms. For each query and shard, terms
are ordered by the most they can add to a score. The first terms are essential:
what the others can add together can't lift a vector over the k-th best score
so far. Essential columns are read for all vectors, further ones only for those
that can still compete, and the shards' best are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sensorframe.llm.tables import corpus_table, written

SHARD_ROWS = 8_000
QUERY_ROWS = 8_000
STEP_ROWS = 2_000


def best_of_shard(query: np.ndarray, own: int, ids: np.ndarray, matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows but ``own``; equal scores go to smaller ids.

    ``matrix`` is held by columns, one per component.
    """
    bounds = np.maximum(query * matrix.max(axis=1), query * matrix.min(axis=1))
    order = np.argsort(-bounds)
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)     # what the terms from here on can add
    best_ids, best = np.zeros(0, ids.dtype), np.zeros(0, query.dtype)
    for first in range(0, len(ids), STEP_ROWS):
        part = matrix[:, first:first + STEP_ROWS]
        floor = best[-1] if len(best) == k else None
        essential = len(order) if floor is None else max(1, int(np.count_nonzero(rest[:-1] >= floor)))
        alive = np.flatnonzero(ids[first:first + STEP_ROWS] != own)
        score = (query[order[:essential]] @ part[order[:essential]])[alive]
        for at in range(essential, len(order), 16):
            able = score + rest[at] >= floor
            alive, score = alive[able], score[able]
            terms = order[at:at + 16]
            score = score + query[terms] @ part[np.ix_(terms, alive)]
        best_ids, best = np.append(best_ids, ids[first:first + STEP_ROWS][alive]), np.append(best, score)
        top = np.lexsort([best_ids, -best])[:k]
        best_ids, best = best_ids[top], best[top]
    return best_ids, best


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64,
                id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) of each query row's ``k`` highest integer inner products.

    Components become ``floor(scale * x)``. Rows whose vector is null or empty or
    holds a null or non-finite component take no part, nor do rows without an
    id; vectors meet only those of their own length. A query never matches rows
    of its own id. Equal scores go to the smaller id; scores must fit a long.
    Queries and candidates meet in blocks of bounded size.
    """
    x = F.col("vector")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), is_query.alias("asks"),
                          F.col(vector_column).cast("array<double>").alias("vector")) \
        .where(F.col("id").isNotNull() & (F.size(x) > 0) & whole) \
        .withColumn("vector", F.transform(x, lambda v: F.floor(v * scale)))
    rows = written(rows.withColumn("length", F.size("vector")), "vectors")
    counts = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, groups = (max(1, -(-n // size)) for n, size in zip(counts, (SHARD_ROWS, QUERY_ROWS), strict=True))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    stored = rows.select("id", "vector", "length", dealt(shards).alias("shard"), every(groups).alias("group"))
    asking = rows.where("asks").select("id", "vector", "length", dealt(groups).alias("group"), every(shards).alias("shard"))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[pa.Table] = []
        if len(queries) and len(candidates):
            table, asked = (t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1) for t in (candidates, queries))
            exact = float(np.abs(table).max()) * float(np.abs(asked).max()) * table.shape[1] < 2 ** 53
            if exact:                        # doubles hold all sums exactly, and are multiplied faster
                table, asked = table.astype(float), asked.astype(float)
            columns, ids = np.ascontiguousarray(table.T), candidates["id"].to_numpy()
            for own, query in zip(queries["id"].to_numpy(), asked, strict=True):
                near, score = best_of_shard(query, own, ids, columns, k)
                found.append(pa.table({"query_id": np.full(len(near), own), "vec_id": near, "score": score.astype(np.int64)}))
        return pa.concat_tables(found) if found else pa.table(
            {c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})

    keys = ["length", "group", "shard"]
    matches = asking.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_match_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every embedding whose id is divisible by 20, among all others."""
    return top_matches(corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
