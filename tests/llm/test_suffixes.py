"""Repeated spans against a plain count of all windows."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from sensorframe.llm import blocks
from sensorframe.llm.suffixes import RUN, minimisers, repeated_spans
from sensorframe.llm.words import split_words, windows


@pytest.mark.parametrize("window", [10, 50])
def test_equals_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr(blocks, "SHARD_BYTES", 4000)
    rng = random.Random(window)
    shared = [[f"s{rng.randrange(999)}" for _ in range(window + n)] for n in (-1, 0, 1, 30)]
    texts = [None, "", "a b", " ".join(["x"] * 3 * window)]
    for _ in range(80):
        words = []
        for _ in range(rng.randrange(4)):
            words += [f"r{rng.randrange(10**6)}" for _ in range(rng.randrange(25))] + rng.choice(shared)[rng.randrange(2):]
        texts.append(" ".join(words))
    lists = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in lists for i in range(len(w) - window + 1))
    expected = set()
    for n, w in enumerate(lists):
        inside = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        starts = [i for i in sorted(inside) if i - 1 not in inside]
        expected |= {(n, i, next(j for j in range(i, len(w) + 1) if j not in inside), len(w)) for i in starts}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r) for r in repeated_spans(rows, window).collect()} == expected
    assert repeated_spans(rows.limit(0)).count() == 0


@pytest.mark.parametrize("stretch", [1, 2, 5, 17])
def test_minimisers_are_the_least_of_some_stretch(stretch):
    rng = random.Random(stretch)
    words = split_words(pa.array([" ".join(rng.choices("abcdefgh", k=k)) for k in (0, 4, stretch + 1, 90, stretch + 2, 300)]))
    at, keys = (x.tolist() for x in windows(words, RUN))
    text = words.text_of_word().tolist()
    expected = set()
    for i in range(len(at) - stretch + 1):
        if text[at[i]] == text[at[i + stretch - 1]]:
            part = keys[i:i + stretch]
            expected |= {at[i + j] for j in range(stretch) if part[j] == min(part)}
    assert set(minimisers(words, stretch).tolist()) == expected
