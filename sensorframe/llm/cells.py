"""Two-class counts of hashed features, and the calibration of scores made from them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sensorframe.llm.words import pieces, release_memory, text_bytes

SLICES = 64
STEP_BYTES = 4_000_000


def in_steps(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Batches cut into some megabytes of text each, which bounds what the features of one take in memory."""
    for batch in batches:
        _, offsets = text_bytes(batch[text])
        for first, last in pieces(offsets, STEP_BYTES):
            yield batch.slice(first, last - first)
    release_memory()


def class_counts(rows: DataFrame, text: str, label: str, cells_of: Callable, cells: int) -> np.ndarray:
    """Features per class (0, 1) and cell over all rows, as an array of shape (2, cells).

    ``cells_of(texts)`` yields, in one or more steps, the features' cells and the
    number of each one's text. Every task adds up its own rows; the sums meet slice by slice, and the
    fixed number of cells bounds what reaches the driver. Sums are 32-bit floats:
    exact to 16 million, to seven digits beyond.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * cells, np.int64)
        for batch in in_steps(batches, "text"):
            labels = batch["label"].to_numpy(zero_copy_only=False).astype(np.int64)
            for found, text in cells_of(batch["text"]):
                counts += np.bincount(labels[text] * cells + found, minlength=2 * cells)
        if counts.any():
            yield pa.record_batch({"slice": pa.array(range(SLICES), pa.int32()), "counts": pa.array(
                [part.tobytes() for part in np.split(counts, SLICES)], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(2 * cells // SLICES, np.int64)
        for part in table["counts"]:
            total += np.frombuffer(part.as_buffer(), np.int64)
        return pa.table({"slice": table["slice"][:1], "counts": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    sums = rows.select(rows[text].alias("text"), rows[label].alias("label")).mapInArrow(count, "slice int, counts binary") \
        .groupBy("slice").applyInArrow(add, "slice int, counts binary").collect()
    counts = np.zeros((SLICES, 2 * cells // SLICES), np.float32)
    for row in sums:
        counts[row["slice"]] = np.frombuffer(row["counts"], np.float32)
    return counts.reshape(2, cells)


def sized_counts(rows: DataFrame, text: str, label: str, cells_of: Callable, least: int, most: int) -> np.ndarray:
    """:func:`class_counts` in a table with room for the features, so that few of them share a cell.

    ``cells_of(texts, cells)`` also gets the number of cells. That of used cells
    tells how many different features there are; if more than a third is used,
    they are counted again in a table of four cells or more for each, ``most`` at most.
    """
    cells = least
    while True:
        counts = class_counts(rows, text, label, partial(cells_of, cells=cells), cells)
        used = np.count_nonzero(counts.any(axis=0)) / cells
        if used <= 1 / 3 or cells >= most:
            return counts
        features = -cells * np.log(max(1 - used, 1 / cells))
        cells = min(most, 1 << int(np.ceil(np.log2(4 * features))))


def training_list(rows: DataFrame, key: str, sent: int = 1_000_000) -> DataFrame:
    """All distinct rows with a key, to be joined to texts.

    Up to ``sent`` of them go to every task, and texts stay where they are; a longer list is joined by a shuffle.
    """
    rows = rows.where(F.col(key).isNotNull()).distinct()
    return F.broadcast(rows) if rows.count() <= sent else rows


def logistic_curve(histogram: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Slope and offset of the logistic curve through (level, class, count) rows.

    Rows of one class only give a constant near that class, no rows one near 0.
    """
    if len({label for _, label, _ in histogram}) < 2:
        return 0.0, 10.0 if histogram and histogram[0][1] else -10.0
    x, y, n = np.array(histogram, float).T
    design, beta = np.stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(beta @ design, -30, 30)))
        pull = design @ (n * (y - chance)) - 1e-2 * beta
        bend = (design * (n * chance * (1 - chance))) @ design.T + 1e-2 * np.eye(2)
        beta += np.clip(np.linalg.solve(bend, pull), -2, 2)
    return float(beta[0]), float(beta[1])
