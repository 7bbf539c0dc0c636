"""Top matches against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorframe.llm import topk


@pytest.mark.parametrize("spread", [1, 1e7])
def test_equals_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(topk, "SHARD_ROWS", 60)
    monkeypatch.setattr(topk, "QUERY_ROWS", 20)
    rng = random.Random(9)
    rows = [(i, [rng.choice([0.0, rng.gauss(0, 0.2) * spread]) for _ in range(20)]) for i in range(200)]
    rows += [(200 + i, rows[5][1]) for i in range(40)]
    odd = [(300, None), (305, [1.0, None] * 10), (310, [float("nan")] * 20), (315, [float("inf")] * 20), (320, []), (325, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    expected = {}
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    for i, v in whole:
        if i % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in whole if j != i)[:7]
            expected |= {(i, n): (j, -s) for n, (s, j) in enumerate(scores, 1)}
    got = topk.top_matches(frame, F.col("vec_id") % 5 == 0, 7).collect()
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got} == expected
    assert len(got) == len(expected)


def test_pruning_loses_nothing(monkeypatch):
    monkeypatch.setattr(topk, "STEP_ROWS", 50)
    rng = np.random.default_rng(4)
    matrix = np.floor(rng.normal(0, 8, (64, 1000)) * rng.choice([0.1, 3], (64, 1)))
    matrix[:, 400:450] = matrix[:, 7:8]
    ids = rng.permutation(1000)
    for own in range(0, 1000, 40):
        query = matrix[:, own]
        near, score = topk.best_of_shard(query, ids[own], ids, matrix, 20)
        expected = sorted((-s, i) for s, i in zip(query @ matrix, ids) if i != ids[own])[:20]
        assert list(zip(-score, near)) == expected


def test_few_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert topk.top_matches(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    assert topk.top_matches(spark.createDataFrame([(1, [1.0]), (2, [2.0])], schema), F.lit(True)).count() == 2
