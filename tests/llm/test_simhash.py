"""SimHash components against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from sensorframe.llm.components import connected_components
from sensorframe.llm.simhash import near_duplicates, trie_components, without_near_duplicates


def plain_print(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, bits):
    label = list(range(len(ids)))
    changed = True
    while changed:
        changed = False
        for i in range(len(ids)):
            for j in range(i):
                if bin(prints[i] ^ prints[j]).count("1") <= bits and label[i] != label[j]:
                    low, high = sorted((label[i], label[j]))
                    label = [low if x == high else x for x in label]
                    changed = True
    return [min(ids[j] for j in range(len(ids)) if label[j] == label[i]) for i in range(len(ids))]


def test_documents_match_brute_force(spark):
    rng = random.Random(5)
    words = ["w%d" % i for i in range(300)]
    texts = [None, "", "  ", "one", "One two", "É é Ab c\td"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([40, 200]))
        for edits in range(5):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += texts[-3:]
    ids = list(range(100, 100 + len(texts)))
    rng.shuffle(ids)
    rows = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)], "doc_id long, text string, component int")
    got = {r["id"]: (r["fingerprint"] % 2**64, r["component"]) for r in near_duplicates(rows).collect()}
    prints = [plain_print(t) for t in texts]
    expected = dict(zip(ids, zip(prints, plain_components(ids, prints, 3))))
    assert got == expected
    assert len(set(c for _, c in got.values())) < len(ids)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "x y z")], schema)).collect()
    assert sorted((r["id"] or 0, r["component"] or 0) for r in rows) == [(0, 0), (7, 7), (7, 7)]


def test_one_row_of_every_group_stays(spark):
    texts = [" ".join("%s%d" % (c, i) for i in range(40)) for c in "abcde"]
    rows = [(3, texts[0]), (1, texts[0]), (1, texts[0]), (1, texts[1]), (5, texts[1]), (7, texts[2]), (7, texts[2]),
            (8, texts[3]), (None, texts[0]), (None, None), (9, None), (4, "")]
    documents = spark.createDataFrame([(*r, "x", i) for i, r in enumerate(rows)],
                                      "doc_id long, text string, id string, version int")
    kept = without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(((r["doc_id"] or 0, r["text"] or "") for r in kept.collect())) == sorted(
        [(0, texts[0]), (0, ""), (1, texts[0]), (1, texts[1]), (4, ""), (7, texts[2]), (8, texts[3])])
    assert without_near_duplicates(documents.where("doc_id = 8")).count() == 1
    assert without_near_duplicates(documents.limit(0)).count() == 0


def test_trie_finds_every_link():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 20, dtype=np.uint64)
    prints = np.repeat(centres, 30)
    for _ in range(4):
        prints = prints ^ (np.uint64(1) << rng.integers(0, 64, len(prints), dtype=np.uint64))
    prints = np.unique(prints)
    label = trie_components(np.zeros(len(prints), np.int64), prints, 3)
    assert label.tolist() == plain_components(list(range(len(prints))), prints.tolist(), 3)


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100)}
    assert len(found) == 81
