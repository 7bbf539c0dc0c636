"""BPE encoding against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from sensorframe.llm.bpe import SPLIT, BytePairCodec, PerfectHash, encode_and_decode, read_ranks

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TEXTS = ["", " ", "Hello world's  end\n\n  x", "naïve ÉCOLE 12345 ½ ٣٤", "a" * 700, "<|endoftext|>", "😀👩‍👩‍👧   x",
         "tionthing erheit ununun", "\t\t\r\n", "it's IT'S we'll", "\x00\x01 \x7f", "ab" * 400 + " c"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(RANK_FILE)


def test_equals_tiktoken(ranks):
    own = BytePairCodec(ranks)
    other = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    random_texts = ["".join(rng.choices("aehinorst  ET'!é漢\n0", k=rng.randrange(60))) for _ in range(3000)]
    for text in TEXTS + random_texts:
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text), text
        assert own.decode(ids) == text.encode()


def test_long_texts_are_coded_in_pieces(ranks, monkeypatch):
    own = BytePairCodec(ranks)
    text = " ".join(TEXTS) * 5
    whole = own.encode(text)
    monkeypatch.setattr("sensorframe.llm.bpe.PIECE_CHARS", 50)
    monkeypatch.setattr("sensorframe.llm.bpe.MEMORY_ENTRIES", 5)
    assert own.encode(text) == whole
    assert own.decode(whole) == text.encode()


def test_perfect_hash_fills_every_slot(ranks):
    keys = list(ranks)[:5000]
    table = PerfectHash(keys)
    assert sorted(map(table.find, keys)) == list(range(5000))
    assert table.find(b"not a key") == -1


def test_table_with_odd_rows(spark):
    rows = [(i, t, b"old") for i, t in enumerate([None, *TEXTS, TEXTS[2]])]
    coded = encode_and_decode(spark.createDataFrame(rows, "doc_id long, text string, ids binary"), RANK_FILE)
    assert coded.columns == ["doc_id", "text", "n_tokens", "ids", "decoded"]
    for row in coded.collect():
        assert bytes(row["decoded"]) == (row["text"] or "").encode()
        assert len(row["ids"]) == 4 * row["n_tokens"]
    assert encode_and_decode(spark.createDataFrame([], "doc_id long, text string"), RANK_FILE).count() == 0
