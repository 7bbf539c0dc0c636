"""Status probabilities from a forest whose trees learn from resampled rows.

Only 24 x 7 x 12 combinations of hour, day of week and month exist, so the rows
fold into a grid of counts per combination and status. Drawing as many counts
from a multinomial distribution is the same as drawing single rows with
replacement, however many there are. A tree cuts the grid into boxes. Spark grows
the trees side by side and averages what they say.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.operators.classify import FEATURES, SEED

# First value and number of values of each feature.
AXES = {"hour": (0, 24), "day_of_week": (0, 7), "month": (1, 12)}


def best_cut(weights: np.ndarray, axis: int) -> int | None:
    """Where to cut a box of class weights along ``axis`` for the purest halves; None if one half would be empty."""
    others = tuple(i for i in range(3) if i != axis)
    left = weights.sum(axis=others).cumsum(axis=0)
    right = left[-1] - left
    sizes = left.sum(axis=1), right.sum(axis=1)
    occupied = weights.any(axis=(*others, 3))
    first, last = np.flatnonzero(occupied)[[0, -1]]
    if first == last:
        return None
    inner = slice(first, last)
    purity = (left[inner] ** 2).sum(axis=1) / sizes[0][inner] + (right[inner] ** 2).sum(axis=1) / sizes[1][inner]
    return int(first + purity.argmax()) + 1


def grow(weights: np.ndarray, shares: np.ndarray, rng: np.random.Generator) -> None:
    """Fill ``shares`` with the class shares of the leaf that each cell of the box ends in.

    Each cut is made along one axis drawn at random, of those that can part the
    rows. Boxes are cut until they hold a single class or a single cell with rows.
    """
    boxes = [(weights, shares)]
    while boxes:
        own, out = boxes.pop()
        classes = own.sum(axis=(0, 1, 2))
        cut = None
        if np.count_nonzero(classes) > 1:
            for axis in rng.permutation(3):
                cut = best_cut(own, axis)
                if cut:
                    break
        if cut:
            for half in (slice(None, cut), slice(cut, None)):
                at = (slice(None),) * int(axis) + (half,)
                boxes.append((own[at], out[at]))
        else:
            out[...] = classes / classes.sum()


def status_probabilities(train: DataFrame, trees: int = 100, seed: int = SEED, label: str = "status") -> DataFrame:
    """(hour, day_of_week, month, status, probability) for every calendar cell and every status in ``train``.

    Each of the ``trees`` learns from as many rows as there are, drawn with
    replacement and weighted so that all classes count the same. The probability is
    the mean of the leaves' class shares. The same rows give the same result in any
    order and partitioning. Without rows the result is empty.
    """
    spark = train.sparkSession
    cells = train.groupBy(*FEATURES, label).agg(F.count(F.lit(1)).alias("rows")).toPandas()
    statuses = sorted(cells[label].unique().tolist())
    grid = np.zeros([size for _, size in AXES.values()] + [len(statuses)], np.int64)
    grid[(*(cells[f] - AXES[f][0] for f in FEATURES), np.searchsorted(statuses, cells[label]))] = cells["rows"]
    total, per_class = int(grid.sum()), grid.sum(axis=(0, 1, 2))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree in (t for batch in batches for t in batch["id"].to_pylist()):
            rng = np.random.default_rng([seed, tree])
            drawn = rng.multinomial(total, grid.ravel() / total).reshape(grid.shape)
            shares = np.zeros(grid.shape)
            grow(drawn * (total / (len(statuses) * per_class)), shares, rng)
            at = np.indices(grid.shape).reshape(4, -1)
            yield pa.record_batch({
                **{f: pa.array(at[i] + first, pa.int32()) for i, (f, (first, _)) in enumerate(AXES.items())},
                label: pa.array(np.array(statuses)[at[3]], pa.int32()), "tree": np.full(grid.size, tree), "share": shares.ravel()})

    schema = f"{', '.join(f'{f} int' for f in FEATURES)}, {label} int, tree long, share double"
    grown = spark.range(trees if total else 0, numPartitions=trees).mapInArrow(fit, schema)
    # Summed in the order of the trees, so that equal runs agree in every digit.
    ordered = F.array_sort(F.collect_list(F.struct("tree", "share")))
    mean = F.aggregate(ordered, F.lit(0.0), lambda sum_, t: sum_ + t["share"]) / trees
    return grown.groupBy(*FEATURES, label).agg(F.least(mean, F.lit(1.0)).alias("probability"))
