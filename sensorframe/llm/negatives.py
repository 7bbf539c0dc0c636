"""Hard negatives for contrastive training, searched in R-trees of integer vectors.

Vectors are packed by sort-tile-recursive: sorted and cut along one axis after
the other, until each tile fills a leaf. A leaf's box bounds every component, and
so, component by component, the inner product of any of its vectors with an
anchor. For each anchor a queue opens the most promising boxes first and leaves
out those whose bounds miss every score window, or lie strictly below the last
of the best rows found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from sensorframe.llm.tables import written

SHARD_ROWS = 5_000
ANCHOR_ROWS = 20_000
LEAF_ROWS = 250
FAN = 8
TREE_LEAVES = 256
AXES = 3

LEAVES = pa.schema({"ids": pa.list_(pa.int64()), "labels": pa.list_(pa.int64()), "components": pa.list_(pa.int64())})


def packed_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """An order of the rows of ``points`` in which every ``leaf`` neighbours form a compact tile."""
    order = np.argsort(points[:, 0], kind="stable")
    if points.shape[1] == 1 or len(points) <= leaf:
        return order
    tiles = -(-len(points) // leaf)
    slabs = int(np.ceil(tiles ** (1 / points.shape[1])))
    size = leaf * -(-tiles // slabs)
    parts = (order[at:at + size] for at in range(0, len(order), size))
    return np.concatenate([part[packed_order(points[part, 1:], leaf)] for part in parts])


class Tree:
    """Two levels of boxes over packed leaves; all numbers are whole, held as doubles."""

    def __init__(self, leaves: pa.RecordBatch):
        self.ids, self.labels = ([np.asarray(x.values) for x in leaves[c]] for c in ("ids", "labels"))
        self.rows = [np.asarray(x.values, dtype=float).reshape(len(own), -1) for x, own in zip(leaves["components"], self.ids)]
        low, high = (np.array([edge(rows, axis=0) for rows in self.rows]) for edge in (np.min, np.max))
        above = np.arange(0, len(low), FAN)
        self.leaves = len(low)
        self.low = np.concatenate([low, np.minimum.reduceat(low, above)])
        self.high = np.concatenate([high, np.maximum.reduceat(high, above)])

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest inner product that each box allows with each query."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def search(self, query: np.ndarray, low: np.ndarray, high: np.ndarray, windows: list[tuple[float, float]],
               best: list[list[tuple[float, int]]], k: int, fits) -> None:
        """Add to ``best`` the ``k`` rows of highest score within each window, as (-score, id) in order.

        ``low`` and ``high`` are the query's row of :meth:`bounds`; ``fits`` tells
        which of a leaf's ids and labels may be taken.
        """
        def open_to(node: int) -> list[int]:
            return [i for i, (least, most) in enumerate(windows) if high[node] >= least and low[node] <= most
                    and (len(best[i]) < k or high[node] >= -best[i][-1][0])]

        queue = [(-high[node], node) for node in range(self.leaves, len(self.low))]
        heapify(queue)
        while queue:
            _, node = heappop(queue)
            asked = open_to(node)
            if not asked:
                continue
            if node >= self.leaves:
                first = (node - self.leaves) * FAN
                for child in range(first, min(first + FAN, self.leaves)):
                    heappush(queue, (-high[child], child))
                continue
            score = self.rows[node] @ query
            usable = fits(self.ids[node], self.labels[node])
            for i in asked:
                least, most = windows[i]
                least = max(least, -best[i][-1][0]) if len(best[i]) == k else least
                at = np.flatnonzero(usable & (score >= least) & (score <= most))
                if len(at) > k:
                    at = at[np.lexsort([self.ids[node][at], -score[at]])[:k]]
                if len(at):
                    best[i] = sorted([*best[i], *zip((-score[at]).tolist(), self.ids[node][at].tolist())])[:k]


def packed(rows: DataFrame, dimensions: int) -> DataFrame:
    """The leaves of R-trees over ``rows`` (id, label, vector), dealt to shards by ranges of the widest axis."""
    spread = rows.agg(F.count("*").alias("n"), F.array(*[F.stddev(F.get("vector", F.lit(i))) for i in range(dimensions)])).first()
    axes = np.argsort([-(s or 0.0) for s in spread[1]], kind="stable")[:AXES].tolist()
    shards = max(1, -(-spread.n // SHARD_ROWS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches, SHARD)
        if len(held):
            vectors = held["vector"].combine_chunks().flatten().to_numpy().reshape(len(held), -1)
            order = packed_order(vectors[:, axes], LEAF_ROWS)
            parts = [order[at:at + LEAF_ROWS] for at in range(0, len(order), LEAF_ROWS)]
            ids, labels = held["id"].to_numpy(), held["label"].to_numpy()
            yield pa.record_batch([[ids[p] for p in parts], [labels[p] for p in parts], [vectors[p].ravel() for p in parts]],
                                  schema=LEAVES)

    dealt = rows.select("id", "label", "vector").repartitionByRange(shards, F.get("vector", F.lit(axes[0])), "id")
    return written(dealt.mapInArrow(pack, "ids array<long>, labels array<long>, components array<long>"), "leaves")


SHARD = pa.schema({"id": pa.int64(), "label": pa.int64(), "vector": pa.list_(pa.int64())})


def best_in_windows(leaves: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """(anchor_id, slot, id, score, rank) of the ``k`` best other rows in every window of every anchor.

    ``anchors`` has id, label, vector and the arrays least and most, one entry per
    slot. Only rows of the anchor's label are taken, or only rows of others. All
    leaves are read once per block of anchors, whose size is bounded; every task
    carries its best rows from tree to tree.
    """
    spark = leaves.sparkSession
    anchors = written(anchors, "anchors")
    blocks = max(1, -(-anchors.count() // ANCHOR_ROWS))
    found = None
    for block in range(blocks):
        own = spark.sparkContext.broadcast(
            anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().to_pydict())

        def search(batches: Iterator[pa.RecordBatch], own=own) -> Iterator[pa.RecordBatch]:
            asked = own.value
            queries = np.array(asked["vector"], dtype=float)
            windows = [list(zip(*pair)) for pair in zip(asked["least"], asked["most"])]
            best = [[[] for _ in slots] for slots in windows]
            for batch in batches:
                for at in range(0, len(batch) if len(queries) else 0, TREE_LEAVES):
                    tree = Tree(batch.slice(at, TREE_LEAVES))
                    low, high = tree.bounds(queries)
                    for i, (key, label) in enumerate(zip(asked["id"], asked["label"])):
                        fits = lambda ids, labels: (ids != key) & ((labels == label) == same_label)
                        tree.search(queries[i], low[i], high[i], windows[i], best[i], k, fits)
            rows = [(key, slot, near, int(-score)) for key, slots in zip(asked["id"], best)
                    for slot, near_by in enumerate(slots) for score, near in near_by]
            names = ["anchor_id", "slot", "id", "score"]
            yield pa.record_batch([pa.array([row[c] for row in rows], pa.int64()) for c in range(4)], names)

        part = leaves.mapInArrow(search, "anchor_id long, slot long, id long, score long")
        part = part if blocks == 1 else written(part, "candidates")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50,
                   most: int = 95, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    Components become ``floor(scale * x)``; scores are inner products, which must
    stay below 2**53. An anchor's positives are its ``positives`` best other rows
    of the same label. For each, the ``negatives`` best rows of other labels are
    returned whose score is ``least`` to ``most`` percent of the positive's. Equal
    scores go to the smaller id. Rows without id, label or vector, or with a null
    or non-finite component, take no part; exact copies count once; a row never
    meets rows of its own id. All vectors must have the same length. An empty
    table gives an empty result.
    """
    x = F.col("vector")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"), is_anchor.alias("asks")) \
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size(x) > 0)
               & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))) \
        .withColumn("vector", F.transform(x, lambda v: F.floor(v * scale))).distinct()
    rows = written(rows, "vectors")
    lengths = rows.agg(F.min(F.size("vector")).alias("least"), F.max(F.size("vector")).alias("most")).first()
    if lengths.least != lengths.most:
        raise ValueError(f"vectors have {lengths.least} to {lengths.most} components")
    leaves = packed(rows, lengths.most or 1)
    anchors = rows.where("asks").drop("asks")
    anywhere = lambda edge: F.array(F.lit(edge).cast("double"))
    near = written(best_in_windows(leaves, anchors.withColumns({"least": anywhere("-Infinity"), "most": anywhere("Infinity")}),
                                   positives, same_label=True), "positives")
    score = F.col("p")["score"]
    windows = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("p")).select(
        F.col("anchor_id").alias("id"), F.transform(score, lambda s: F.ceil(s * least / 100).cast("double")).alias("least"),
        F.transform(score, lambda s: F.floor(s * most / 100).cast("double")).alias("most"))
    far = best_in_windows(leaves, anchors.join(windows, "id"), negatives, same_label=False)
    return near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                       (F.col("rank") - 1).cast("long").alias("slot")) \
        .join(far.select("anchor_id", "slot", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")),
              ["anchor_id", "slot"]) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
