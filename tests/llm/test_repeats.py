"""Repeated passages against a plain count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sensorframe.llm import blocks
from sensorframe.llm.repeats import remove_repeats


def plain_kept(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out.append(([x for i, x in enumerate(w) if i not in gone], len(w), len(gone)))
    return out


@pytest.mark.parametrize("window,small", [(7, True), (6, False), (35, True)])
def test_removes_what_brute_force_removes(spark, monkeypatch, window, small):
    if small:
        monkeypatch.setattr(blocks, "BLOCK_BYTES", 3000)
        monkeypatch.setattr(blocks, "SHARD_BYTES", 2000)
    rng = random.Random(window)
    shared = [[rng.choice("abcdefg") + str(rng.randrange(90)) for _ in range(window + n)] for n in (-1, 0, 1, 9, 40)]
    texts = [None, "", " \n", "x", " ".join(["same"] * (3 * window))]
    for _ in range(60):
        parts = [[str(rng.random())[:5] for _ in range(rng.randrange(30))]]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(shared)
            parts += [passage[rng.randrange(3):], [str(rng.random())[:6] for _ in range(rng.randrange(4))]]
        texts.append(rng.choice([" ", "\n", "\t  "]).join(w for p in parts for w in p))
    texts += [texts[-1], texts[-1]]
    rows = spark.createDataFrame([(i, t, "kept", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, block string, n_words long").repartition(3)
    got = {r["doc_id"]: r for r in remove_repeats(rows, window).collect()}
    assert len(got) == len(texts)
    for i, (kept, n_words, n_removed) in enumerate(plain_kept(texts, window)):
        assert ((got[i]["text"] or "").split(), got[i]["n_words"], got[i]["n_removed"]) == (kept, n_words, n_removed)
        assert got[i]["block"] == "kept"
        if not n_removed:
            assert got[i]["text"] == texts[i]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
