"""Removal of passages that repeat across a corpus, found through fixed-block anchors.

Every text is cut into non-overlapping reference blocks of ``(window + 1) // 2``
words. A repeated window holds at least one whole block of its copy, so every
window worth a look contains words that equal some reference block. Blocks are
indexed by hash, every rolling run of the same length probes the index, and
around each hit the windows are compared in full length: their union is the
maximal exact repeat.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from sensorframe.llm.blocks import SHARD_BITS, answers, requests, shard_count, with_answers, write_blocks
from sensorframe.llm.tables import corpus_table
from sensorframe.llm.words import Words, split_words, windows

IN_BLOCK, TWICE = np.uint8(1), np.uint8(2)
LOW_BITS = np.uint64(24)


def flagged(keys: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their joined flags; ``TWICE`` marks those that came more than once."""
    order = np.argsort(keys)
    keys, flags = keys[order], flags[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    if not len(first):
        return keys, flags
    joined = np.bitwise_or.reduceat(flags, first)
    joined[np.diff(np.append(first, len(keys))) > 1] |= TWICE
    return keys[first], joined


def member(keys: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which keys are in the sorted array ``found``; a small bitmap settles most of the others."""
    out = np.zeros(len(keys), dtype=bool)
    if not len(found):
        return out
    seen, low = np.zeros(1 << 22, dtype=bool), np.uint64((1 << 22) - 1)
    seen[(found >> LOW_BITS) & low] = True
    at = np.flatnonzero(seen[(keys >> LOW_BITS) & low])
    place = np.minimum(np.searchsorted(found, keys[at]), len(found) - 1)
    out[at[found[place] == keys[at]]] = True
    return out


def _reached(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` positions lie in any of the ranges."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def _short(keys: np.ndarray, shards: int) -> np.ndarray:
    """Keys whose low bits hold only their shard: less to send, and a rare false hit is compared later."""
    return (keys >> LOW_BITS << LOW_BITS) | (keys & SHARD_BITS) % np.uint64(shards)


def _probes(words: Words, block: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every rolling run of block length in texts that can hold a window: position, hash, block flag."""
    at, keys = windows(words, block)
    text = words.text_of_word()[at]
    keep = np.diff(words.offsets)[text] >= window
    at, keys, text = at[keep], keys[keep], text[keep]
    return at, keys, np.where((at - words.offsets[text]) % block == 0, IN_BLOCK, np.uint8(0))


def repeated_windows(blocks: DataFrame, text: str, shards: int, window: int, length: int, seeds: Callable) -> DataFrame:
    """Answers to every block: the hashes of its windows that start more than once in the corpus.

    ``seeds(words)`` returns positions, hashes of the ``length`` words from there,
    and flags; only windows around a seed that occurs twice, and at least once
    with ``IN_BLOCK``, are compared in full.
    """
    def probe(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
        _, keys, flags = seeds(split_words(table[text]))
        keys, flags = flagged(keys, flags)
        return keys, [_short(keys, shards), flags]

    def repeated(asked: list[list[np.ndarray]], needs: np.uint8) -> list[tuple[np.ndarray]]:
        keys, flags = flagged(np.concatenate([a[0] for a in asked]), np.concatenate([a[1] for a in asked]))
        found = keys[flags & needs == needs]
        return [(a[0][member(a[0], found)],) for a in asked]

    def compare(table: pa.Table, got: dict[int, list[np.ndarray]]) -> tuple[np.ndarray, list[np.ndarray]]:
        words = split_words(table[text])
        at, keys, _ = seeds(words)
        hit = at[member(_short(keys, shards), _joined(got))]
        near = _reached(len(words.hashes), np.maximum(hit - (window - length), 0), hit + 1)
        at, keys = windows(words, window)
        keys, flags = flagged(keys[near[at]], np.zeros(int(near[at].sum()), np.uint8))
        return keys, [keys, flags]

    hits = answers(requests(blocks, shards, probe), lambda asked: repeated(asked, IN_BLOCK | TWICE))
    return answers(requests(blocks, shards, compare, hits), lambda asked: repeated(asked, TWICE))


def _joined(got: dict[int, list[np.ndarray]]) -> np.ndarray:
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(x[0] for x in got.values())]))


def covered(words: Words, window: int, got: dict[int, list[np.ndarray]]) -> np.ndarray:
    """Which words lie in a repeated window."""
    at, keys = windows(words, window)
    at = at[member(keys, _joined(got))]
    return _reached(len(words.hashes), at, at + window)


def _cut(words: Words, texts: pa.ChunkedArray, removed: np.ndarray) -> pa.Array:
    """The texts without the removed words; what stays keeps its spacing."""
    out = texts.to_pylist()
    for i in np.flatnonzero(np.add.reduceat(np.append(removed, False), words.offsets[:-1]) *
                            (np.diff(words.offsets) > 0)) if len(out) else []:
        low, high = words.offsets[i], words.offsets[i + 1]
        gone = removed[low:high]
        keep = np.flatnonzero(~gone)
        first = keep[np.append(True, np.diff(keep) > 1)] if len(keep) else keep
        last = keep[np.append(np.diff(keep) > 1, True)] if len(keep) else keep
        ends = np.where(last + 1 < high - low, words.starts[np.minimum(low + last + 1, high - 1)], words.ends[low + last])
        out[i] = b"".join(words.data[a:b].tobytes() for a, b in zip(words.starts[low + first], ends, strict=True)).decode()
    return pa.array(out, pa.string())


def remove_repeats(documents: DataFrame, window: int = 35, text: str = "text") -> DataFrame:
    """``documents`` without the passages that repeat, with ``n_words`` and ``n_removed``.

    A word goes if a run of ``window`` words that covers it also starts anywhere
    else, in the same document or another; runs are judged on the input. Words
    are parted by ASCII white space and compared as they are. Null texts stay
    null and have no words; texts shorter than a window stay as they are; rows
    that come twice are repeats of each other. Columns named like the two new
    ones are replaced, all others kept.
    """
    block = (window + 1) // 2
    shards = shard_count(documents, text)
    blocks = write_blocks(documents, documents.columns, text)

    again = repeated_windows(blocks, text, shards, window, block, lambda words: _probes(words, block, window))
    fields = [f for f in documents.schema if f.name not in ("n_words", "n_removed")]
    schema = T.StructType([*fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def cut(table: pa.Table, got: dict[int, list[np.ndarray]]) -> pa.Table:
        words = split_words(table[text])
        removed = covered(words, window, got)
        total = np.concatenate([[0], np.cumsum(removed)])
        columns = {f.name: table[f.name] for f in fields}
        columns[text] = _cut(words, table[text], removed)
        return pa.table(columns | {"n_words": np.diff(words.offsets),
                                   "n_removed": total[words.offsets[1:]] - total[words.offsets[:-1]]})

    return with_answers(blocks, again, cut, schema)


def repeated_passage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the words removed by 35-word repeats, and the SHA-256 of the words kept."""
    kept = remove_repeats(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
