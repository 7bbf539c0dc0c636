"""Segments against brute force, and toxicity scores on held-out texts."""

from __future__ import annotations

import random

import numpy as np

from sensorframe.llm.cells import sized_counts
from sensorframe.llm.toxicity import _counted, fit_toxicity, maximal_segments, score_toxicity


def plain_segments(scores, at=0):
    """The best segment, then the same on what lies left and right of it."""
    best = max(((sum(scores[i:j]), -(j - i), -i) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)),
               default=(0, 0, 0))
    if best[0] <= 0:
        return []
    start, size = -best[2], -best[1]
    return plain_segments(scores[:start], at) + [(at + start, at + start + size, best[0])] \
        + plain_segments(scores[start + size:], at + start + size)


def test_segments_equal_repeated_search():
    rng = random.Random(2)
    for _ in range(300):
        scores = [rng.choice([-5, -3, -2.5, -1, 1, 2.25, 4]) + rng.random() / 64 for _ in range(rng.randrange(14))]
        got = maximal_segments(np.array(scores))
        expected = plain_segments(scores)
        assert [x[:2] for x in got] == [x[:2] for x in expected]
        assert np.allclose([x[2] for x in got], [x[2] for x in expected])


def test_long_alternating_texts_take_linear_time():
    scores = np.tile([1.0, -1.001], 200_000)
    found = maximal_segments(scores)
    assert len(found) == 200_000 and found[-1] == (399_998, 399_999, found[-1][2])
    rising = maximal_segments(-scores[::-1][:100_001])
    assert sum(score for _, _, score in rising) > 0


def test_own_columns_stay(spark):
    model = fit_toxicity(spark.createDataFrame([("fine words", 0), ("grubble snarf", 1)], "text string, toxic int"))
    rows = spark.createDataFrame([(1, "a b", 7, "x", None)], "id long, text string, evidence int, `a.b` string, row string")
    got = score_toxicity(rows, model)
    assert got.columns == ["id", "text", "evidence", "a.b", "row", "score", "predicted", "segments"]
    assert tuple(got.first())[:5] == (1, "a b", 7, "x", None)


def test_tables_grow_with_the_words(spark):
    rows = spark.createDataFrame([(f"w{i} w{i} common", i % 2) for i in range(500)], "text string, toxic int")
    counts = sized_counts(rows, "text", "toxic", _counted, 256, 1 << 14)
    assert 1500 < counts.shape[1] < 1 << 14 and counts.sum() == 1500 and counts.max() >= 250
    assert sized_counts(rows, "text", "toxic", _counted, 256, 512).shape == (2, 512)


def test_held_out_texts(spark):
    rng = random.Random(4)
    plain, bad = [f"word{i}" for i in range(400)], ["grubble", "snarf"]   # invented insults
    def text(toxic):
        words = rng.choices(plain, k=rng.randrange(20, 300))
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(bad).title() + "!")
        return " ".join(words)
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    model = fit_toxicity(spark.createDataFrame(rows[:400], "doc_id long, text string, toxic int"))
    odd = [(900, None, 0), (901, "", 0), (902, "?! .", 0), (None, "word1", 0)]
    test = spark.createDataFrame(rows[400:] + odd, "doc_id long, text string, score int")
    got = score_toxicity(test, model).collect()
    assert len(got) == len(rows) - 400 + len(odd)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in got)
    right = [r["predicted"] == (r["doc_id"] % 4 == 0) for r in got if r["doc_id"] is not None and r["doc_id"] < 900]
    assert sum(right) > 0.97 * len(right)
    assert not any(r["predicted"] for r in got if r["doc_id"] is None or r["doc_id"] >= 900)


def test_tables_without_labels(spark):
    model = fit_toxicity(spark.createDataFrame([], "text string, toxic int"))
    got = score_toxicity(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert got["predicted"] == 0 and got["segments"] == []
