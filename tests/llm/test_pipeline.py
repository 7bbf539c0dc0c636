"""The whole preparation on a small corpus with one case for every stage."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

OWN = ["evidence", "score", "segments", "n_words", "n_hit", "items", "decoded", "version", "body", "a.b", "row"]


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)

    def text(n):
        return " ".join("w%d" % rng.randrange(100_000) for _ in range(n))

    clean = [text(120) for _ in range(40)]
    passage, leak = text(50), text(12)
    insults = " grubble snarf grubble snarf"         # invented insults
    rows = [(i, t) for i, t in enumerate(clean)]
    rows += [(100 + i, text(60) + insults + text(20)) for i in range(30)]
    rows += [(200, clean[3]), (201, clean[4] + " "), (202, f"{text(60)} {passage} a"), (203, f"b {passage} {text(70)}")]
    rows += [(204, f"{text(30)} {leak.upper()} {text(30)}"), (205, None), (206, "")]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows], schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(100 <= i < 200)) for i, _ in rows[:70]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {*range(40), 202, 203, 205}
    assert got[7]["text"] == clean[7] and got[7]["n_tokens"] == len(got[7]["ids"]) // 4
    assert len(got[202]["text"].split()) == 61 and len(got[203]["text"].split()) == 71


def test_own_columns_and_odd_rows(spark, tmp_path):
    rows = [(1, "some words of a text", "en"), (2, None, None), (None, "", "de"), (None, None, None), (3, "x " * 400, "en")]
    docs = spark.createDataFrame([(*r, None, 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.select("*", *[F.concat(F.lit(f"{c} "), F.coalesce("lang", F.lit("-"))).alias(c) for c in OWN])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "n_tokens", "ids"]
    got = result.collect()
    assert sorted(r["doc_id"] or 0 for r in got) == [0, 0, 1, 2, 3]
    assert all(r[c] == f"{c} {r['lang'] or '-'}" for r in got for c in OWN)


def test_empty_tables(spark, tmp_path):
    for name, schema in {"documents": "doc_id long, text string, lang string, source string, n_chars long",
                         "labels": "doc_id long, toxic int", "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
