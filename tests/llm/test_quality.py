"""The Kneser-Ney model's laws, and its verdicts on plain and broken text."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa

from sensorframe.llm.quality import Known, character_model, characters, judge_quality


def test_characters_of_every_length():
    texts = ["aé", None, "水😀", "", "\U0010ffff"]
    codes, offsets = characters(pa.array(texts))
    assert codes.tolist() == [ord(c) + 1 for text in texts for c in text or ""]
    assert offsets.tolist() == [0, 2, 2, 4, 4, 5]


def test_probabilities_add_up(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aбв水 ", [9, 5, 3, 1, 4], k=rng.randrange(60))) for _ in range(40)]
    model, floor = character_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    known = Known(*(np.array(c) for c in zip(*model.collect(), strict=True)), floor)
    signs = "aбв水 ?"                          # the last one is never seen
    codes = np.array([[ord(c) + 1 for c in run] for run in itertools.product(signs, repeat=4)])
    chance = known.chances(codes[:, 0] << 21 | codes[:, 1], codes[:, 2] << 21 | codes[:, 3])
    assert np.allclose(chance.reshape(-1, len(signs)).sum(axis=1), 1, atol=1e-5) and (chance > 0).all()


def test_drops_garbled_text_in_every_script(spark):
    """The texts are made up: words in order, and the same characters shuffled between the spaces."""
    rng, rows = random.Random(5), []
    for lang, words in (("ru", "река была тихой лодки рано ушли домой вечером".split()),
                        ("zh", "河水 平静 小船 早早 回家 晚上 天气 很好".split())):
        for i in range(230):
            text = (" " if lang == "ru" else "").join(rng.choices(words, k=80))
            if i >= 200:
                letters = [c for c in text if c != " "]
                rng.shuffle(letters)
                text = "".join(c if c == " " else letters.pop() for c in text)
            rows.append((len(rows), lang, text, i < 200))
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string, plain boolean")
    keep = {r["doc_id"]: r["keep"] for r in judge_quality(documents, documents.where("plain")).collect()}
    assert not any(keep[i] for i, _, _, plain in rows if not plain)
    assert sum(keep[i] for i, _, _, plain in rows if plain) > 390


def test_keeps_plain_text(spark):
    rng = random.Random(3)
    words = ["the", "river", "was", "calm", "and", "boats", "went", "home", "early"]
    def text(n=80):
        return " ".join(rng.choices(words, k=n)).capitalize() + "."
    rows = [(i, "en", text()) for i in range(300)]
    rows += [(300 + i, "en", text().upper().replace(" ", "!! ")) for i in range(30)]
    odd = [(400, None, None), (401, "en", ""), (402, "xx", text()), (None, "en", text())]
    got = judge_quality(spark.createDataFrame(rows + odd, "doc_id long, lang string, text string"),
                        spark.createDataFrame([(i,) for i in range(200)], "doc_id long")).collect()
    assert len(got) == len(rows) + len(odd)
    keep = {r["doc_id"]: r["keep"] for r in got}
    assert sum(keep[i] for i in range(300)) > 290 and not any(keep[i] for i in range(300, 330))
    assert not keep[400] and not keep[401] and keep[402] and keep[None]
    empty = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert judge_quality(empty, empty.select("doc_id")).count() == 0


def test_thresholds_use_all_trusted_documents(spark):
    """However long the list of trusted documents is, the model learns from every one that exists."""
    rng = random.Random(7)
    rows = [(i, "en", " ".join(rng.choices(["calm", "river", "boats", "home"], k=40))) for i in range(50)]
    rows += [(50 + i, "fi", " ".join(rng.choices(["joki", "oli", "tyyni", "veneet"], k=40))) for i in range(5)]
    alone = [(100 + i, "xx", chr(0x4E00 + i) * 40) for i in range(40)]     # each knows a character of its own
    documents = spark.createDataFrame(rows + alone, "doc_id long, lang string, text string")
    got = judge_quality(documents, spark.range(4_000_000).toDF("doc_id")).collect()
    own = {r["lang"]: r["threshold"] for r in got}
    assert len(set(own.values())) == 3 and own["fi"] < 2 * own["en"]
    assert all(r["keep"] for r in got if r["lang"] == "fi")
    assert max(r["perplexity"] for r in got if r["lang"] == "xx") < 10
