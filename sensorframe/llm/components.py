"""Connected components of link tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from sensorframe.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long); component is its smallest node.

    Alternates two rewirings until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours too. Paths halve
    each time, so the number of rounds grows with the logarithm of the longest path.
    Only aggregates and joins touch the links, so a node with very many
    neighbours is combined before the shuffle and split in the join.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
                                            .alias("a"), F.col("low").alias("b"))
        edges = written(small.where("a <> b").distinct(), "links")
        # Stars only: no smallest neighbour has a smaller neighbour itself, and the links stay the same.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def local_components(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
    """Smallest member of each of ``n`` items' component under the links a-b, on top of earlier labels."""
    label = np.arange(n) if label is None else label.copy()
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while not np.array_equal(label, up := label[label]):
            label = up
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label
