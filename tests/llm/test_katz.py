"""Katz scores against a plain dictionary model, and its probabilities' sums."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorframe.llm import blocks
from sensorframe.llm.katz import score_texts


def factors(counts):
    n = Counter(counts.values())
    common = 6 * n[6] / n[1] if n[1] else 0
    out = {}
    for r in range(1, 6):
        d = ((r + 1) * n[r + 1] / n[r] / r - common) / (1 - common) if n[r] and common != 1 else 0
        out[r] = d if 0 < d < 1 else 1 - 0.5 / r
    return out


def plain_model(texts):
    tokens = [t.lower().split() + ["</s>"] for t in texts]
    word = Counter(w for t in tokens for w in t)
    pair = Counter(p for t in tokens for p in zip(["</s>"] + t, t))
    total, own, two = sum(word.values()), factors(word), factors(pair)
    lost = sum(c * (1 - own.get(c, 1)) for c in word.values()) / total
    followers = {}
    for (v, w), c in pair.items():
        followers.setdefault(v, {})[w] = c

    def one(w):
        return own.get(word[w], 1) * word[w] / total if word[w] else lost

    def chance(v, w):
        seen = followers.get(v)
        if not seen:
            return one(w)
        gone = sum(c * (1 - two.get(c, 1)) for c in seen.values()) / word[v]
        left = max(gone, 0.5 / (word[v] + 1))
        if w in seen:
            return two.get(seen[w], 1) * seen[w] / word[v] * (1 - left) / (1 - gone)
        return left * one(w) / (1 - sum(map(one, seen)))

    return word, total, chance


@pytest.mark.parametrize("piece", [1 << 22, 40])
def test_equals_plain_model(spark, monkeypatch, piece):
    monkeypatch.setattr(blocks, "SHARD_BYTES", 3000)
    rng = random.Random(7)
    words = [f"W{int(rng.paretovariate(0.7))}" for _ in range(2500)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(30)))) for i in range(300)] + [(300, None), (301, " ")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    word, total, chance = plain_model([t or "" for i, t in rows if i % 5])
    for v in ["</s>", "w1", "w2", "w3", "never"]:
        assert math.isclose(sum(chance(v, w) for w in [*word, "never"]), 1)
    got = {r["id"]: r for r in score_texts(frame, F.col("doc_id") % 5 == 0, piece_tokens=piece).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        tokens = (text or "").lower().split() + ["</s>"]
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(tokens), sum(w in word for w in tokens))
        assert got[i]["train_tokens"] == total
        assert math.isclose(got[i]["base_score"], sum(math.log10((word[w] + 1) / (total + len(word) + 1)) for w in tokens))
        expected = sum(math.log10(chance(v, w)) for v, w in zip(["</s>", *tokens], tokens))
        assert math.isclose(got[i]["score"], expected, rel_tol=1e-9), i


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0
