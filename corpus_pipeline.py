"""Prepares the documents of a data folder for language-model training.

Five steps, each on what the one before has kept: toxic documents go, one
document of every group of near-duplicates stays, passages that repeat across
documents are cut out, documents that hold benchmark passages go, and the rest
is encoded into tokens.

Null and empty texts pass every step: they are not toxic and hold no passage. But
as near-duplicates of one another only the first of them stays. Texts that lose
all words to repeats stay as empty ones. Columns beside ``doc_id``, ``text`` and ``n_chars``
pass unchanged, whatever their names; only ``n_tokens`` and ``ids`` are replaced
by the last step.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, functions as F

from sensorframe.llm.bpe import encode_and_decode
from sensorframe.llm.contamination import find_contamination
from sensorframe.llm.repeats import remove_repeats
from sensorframe.llm.simhash import without_near_duplicates
from sensorframe.llm.tables import corpus_table, written
from sensorframe.llm.toxicity import fit_toxicity, score_toxicity, training_texts


USED = ("doc_id", "text", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """``stage`` with all columns it doesn't use under names that can't clash with its own ones."""
    @wraps(stage)
    def renamed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = {c if c in USED else f"own_column_{i}": c for i, c in enumerate(docs.columns)}
        result = stage(spark, docs.toDF(*names), sf_dir)
        new = [c for c in result.columns if c not in names]
        return result.select(*[F.col(c).alias(own) for c, own in names.items() if own.lower() not in new], *new)

    return renamed


@keeping_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, doesn't call toxic."""
    model = fit_toxicity(training_texts(docs, corpus_table(spark, sf_dir, "labels")))
    return score_toxicity(docs, model).where("predicted = 0").select(*docs.columns)


@keeping_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates, and rows without an id."""
    return without_near_duplicates(docs, shingle=3, max_bits=3)


@keeping_columns
def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 35 words or more that stand anywhere else too."""
    return remove_repeats(docs, window=35).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@keeping_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten consecutive words with a benchmark item."""
    found = find_contamination(docs, corpus_table(spark, sf_dir, "benchmark"), window=10)
    return found.where("n_hit = 0").select(*docs.columns)


@keeping_columns
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids, and the text as decoded from those."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_and_decode(docs, ranks).withColumn("text", F.col("decoded").cast("string")).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("benchmark_passages", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each result is written before the next starts."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
