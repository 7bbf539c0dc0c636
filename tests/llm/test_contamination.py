"""Benchmark passages against a brute-force search of every window."""

from __future__ import annotations

import random
import re

import pytest

from sensorframe.llm.contamination import find_contamination


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(text, items, size):
    own, hit, found = words(text), set(), set()
    for item, content in items:
        w = words(content)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            run = w[i:i + size]
            for at in range(len(own) - len(run) + 1):
                if own[at:at + len(run)] == run:
                    hit.update(range(at, at + len(run)))
                    if item is not None:
                        found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("size", [3, 10])
def test_equals_brute_force(spark, size):
    rng = random.Random(size)
    vocabulary = ["The", "of", "É", "é", "x1", "naïve", "zz"] + [f"w{i}" for i in range(12)]
    def passage(n):
        return " ".join(rng.choices(vocabulary, k=n))
    items = [(i, passage(rng.randrange(1, 25))) for i in range(12)] + [(50, None), (51, ""), (None, passage(12)), (3, "the of")]
    items.append((60, items[0][1]))
    texts = [None, "", "...", "x1", "the, OF the-of"]
    for _ in range(40):
        texts.append(", ".join([passage(rng.randrange(20)), rng.choice(items)[1] or "", passage(rng.randrange(9))]))
    rows = [(i % 30, t, "own") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, term string")
    got = find_contamination(documents, spark.createDataFrame(items, "item_id long, text string"), size).collect()
    assert len(got) == len(rows) + 1
    for row in got:
        assert (row["n_words"], row["n_hit"], row["items"]) == plain(row["text"], items, size), row["text"]
        assert row["term"] == "own"


def test_shifted_words_are_near(spark):
    documents = spark.createDataFrame([(1, "one two then three four five"), (2, "one five two four three")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    got = {r["doc_id"]: (r["n_hit"], r["n_near"]) for r in find_contamination(documents, benchmark, 5).collect()}
    assert got == {1: (0, 1), 2: (0, 0)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(none, items).count() == 0
    row = find_contamination(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), items).first()
    assert (row["n_words"], row["n_hit"], row["items"]) == (2, 0, [])
