"""Repeated passages found through hashed suffixes at chosen positions.

Only suffixes at minimiser positions are looked at: words that start the smallest
hashed run of some stretch of text. The choice depends on nothing but the words
there, so two copies of a passage choose the same positions. No suffix array is
built: of each suffix a fixed number of leading words is hashed, and suffixes
with equal hashes mark where to look. Around them every window of full length is
hashed and matched in turn; a repeat is the union of its matching windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sensorframe.llm.blocks import shard_count, with_answers, write_blocks
from sensorframe.llm.repeats import IN_BLOCK, covered, repeated_windows
from sensorframe.llm.tables import corpus_table
from sensorframe.llm.words import Words, split_words, windows

RUN = 3


def slid(keys: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``size`` neighbours, by doubling the runs."""
    have = 1
    while have < size:
        step = min(have, size - have)
        keys = pick(keys[:-step], keys[step:])
        have += step
    return keys


def minimisers(words: Words, stretch: int) -> np.ndarray:
    """Positions whose run of words has the smallest hash of some ``stretch`` runs in a row of one text.

    Of equal smallest hashes all count. The smallest key of a stretch is the
    largest of such minima for some position in it, so two passes suffice.
    """
    at, keys = windows(words, RUN)
    if len(at) < stretch:
        return at[:0]
    least = slid(keys, stretch, np.minimum)
    # Stretches across two texts don't count.
    text = words.text_of_word()[at]
    least[text[stretch - 1:] != text[:len(text) - stretch + 1]] = 0
    edge = np.zeros(stretch - 1, np.uint64)
    return at[(slid(np.concatenate([edge, least, edge]), stretch, np.maximum) == keys) & (keys > 0)]


def repeated_spans(documents: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, start, end, n_words) of every passage of ``window`` words or more that repeats.

    Positions count words from zero, ``end`` excluded; ``n_words`` is the text's
    length. A word belongs to a passage if some run of ``window`` words around it
    also starts anywhere else in the corpus. Null, empty and shorter texts have
    no passage; rows without an id are returned with a null id; rows that come
    twice repeat each other.
    """
    length = window - window // 3
    shards = shard_count(documents, text_column)
    rows = documents.select(documents[id_column].cast("long").alias("id"), documents[text_column].alias("text"))
    blocks = write_blocks(rows, ["id", "text"])

    def suffixes(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at, keys = windows(words, length)
        kept = np.zeros(len(words.hashes) + 1, dtype=bool)
        kept[minimisers(words, window // 3 + 1)] = True
        at, keys = at[kept[at]], keys[kept[at]]
        return at, keys, np.full(len(at), IN_BLOCK)

    def spans(table: pa.Table, got: dict[int, list[np.ndarray]]) -> pa.Table:
        words = split_words(table["text"])
        inside = np.append(covered(words, window, got), False)
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[words.offsets] = True
        starts = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])))
        ends = np.flatnonzero(inside[:-1] & (edge[1:-1] | ~inside[1:])) + 1
        text = words.text_of_word()[starts]
        return pa.table({"id": table["id"].take(pa.array(text)), "start": starts - words.offsets[text],
                         "end": ends - words.offsets[text], "n_words": np.diff(words.offsets)[text]})

    return with_answers(blocks, repeated_windows(blocks, "text", shards, window, length, suffixes), spans,
                        "id long, start long, end long, n_words long")


def repeated_span_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that repeats across the documents."""
    return repeated_spans(corpus_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
