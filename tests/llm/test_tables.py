"""Columns of the corpus tables, held against plain Python on a small folder."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import pytest
import xxhash

from sensorframe.llm.repeats import repeated_passage_table
from sensorframe.llm.simhash import near_duplicate_table
from sensorframe.llm.toxicity import toxicity_table


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(12)
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [" ".join(f"W{rng.randrange(500)}" for _ in range(rng.randrange(1, 60))) for _ in range(40)]
    texts += [f"{texts[0]}\t{passage}", f"{passage}\n a  b", None, "", "one two"]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {i: t or "" for i, t in rows}


def test_repeated_passages(spark, corpus):
    folder, texts = corpus
    lists = {i: t.split() for i, t in texts.items()}
    seen = Counter(tuple(w[i:i + 35]) for w in lists.values() for i in range(len(w) - 34))
    expected = {}
    for doc, words in lists.items():
        gone = {j for i in range(len(words) - 34) if seen[tuple(words[i:i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected[doc] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in repeated_passage_table(spark, folder).collect()} == expected


def test_fingerprints(spark, corpus):
    folder, texts = corpus
    for row in near_duplicate_table(spark, folder).collect():
        words = texts[row["doc_id"]].lower().split()
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert row["fingerprint"] == f"{bits:016x}"


def test_held_out_documents(spark, corpus):
    folder, texts = corpus
    got = {r["doc_id"]: r["held_out"] for r in toxicity_table(spark, folder).collect()}
    assert got == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts}
