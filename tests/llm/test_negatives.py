"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorframe.llm import negatives
from sensorframe.llm.negatives import mine_negatives

COLUMNS = "vec_id long, embedding array<double>, label int, score string"


def by_all_pairs(rows: list[tuple]) -> set[tuple]:
    kept = {(i, tuple(math.floor(256 * x) for x in v), label) for i, v, label, _ in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor, query, own in kept:
        if anchor % 3:
            continue
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i, label) for i, v, label in kept if i != anchor)
        for below, positive, _ in [s for s in scored if s[2] == own][:5]:
            fit = [s for s in scored if s[2] != own and 50 * -below <= 100 * -s[0] <= 95 * -below][:3]
            out |= {(anchor, positive, rank, i, -below, -s) for rank, (s, i, _) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("blocks", [1, 3])
def test_equals_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(negatives, "SHARD_ROWS", 150)
    monkeypatch.setattr(negatives, "LEAF_ROWS", 7)
    monkeypatch.setattr(negatives, "TREE_LEAVES", 12)
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", 400 // blocks)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + rng.normal(size=6) * 0.4).tolist(), int(rng.integers(3)), "x") for i in range(400)]
    rows += [(400 + i, [0.5, 0.25, 0.0, 0.0, -0.5, 1.0], i % 3, None) for i in range(60)]        # many equal vectors
    rows += [(500, None, 1, None), (501, [1.0] * 5 + [None], 1, None), (502, [math.inf] * 6, 1, None), (503, [1.0] * 6, None, None)]
    rows += [rows[3], (504, [0.0] * 6, 1, None), (504, [0.0] * 6, 1, None)]
    found = mine_negatives(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 3 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == by_all_pairs(rows)


def test_empty_and_single_rows(spark):
    for rows in ([], [(0, [1.0, 2.0], 1, None)]):
        assert mine_negatives(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 3 == 0).count() == 0


def test_packing_keeps_every_row():
    points = np.random.default_rng(1).normal(size=(1003, 3))
    assert sorted(negatives.packed_order(points, 10).tolist()) == list(range(1003))
