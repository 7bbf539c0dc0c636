"""Katz backoff scoring of texts with a word bigram model learned from the same corpus.

Counts up to five are discounted by Good-Turing; what a context loses goes to
the words never seen after it, in proportion to their own probability, so that
each context's probabilities add up to one. Counts live in shards by key. Blocks
of documents fetch the counts of their distinct words and pairs, then each
token's probability is found from the pair or, if unseen, from the word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sensorframe.llm.blocks import answers, in_order, requests, shard_count, unpack, with_answers, write_blocks
from sensorframe.llm.tables import corpus_table, written
from sensorframe.llm.words import distinct, mix, split_words

END = np.uint64(0x51ED270B9F3A7C11)
DISCOUNTED = 5
PIECE_TOKENS = 1 << 22


@dataclass
class CountStatistics:
    """Good-Turing discounts from how many keys were seen once, twice and so on."""

    total: int
    kinds: int
    repeats: np.ndarray                      # repeats[r]: keys seen r times, r up to DISCOUNTED + 1

    def discounts(self) -> np.ndarray:
        """Factors for counts 0 to ``DISCOUNTED``; where the counts allow no estimate, half a sighting is taken off."""
        n, r = self.repeats.astype(float), np.arange(1, DISCOUNTED + 1)
        common = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 0.0
        with np.errstate(divide="ignore", invalid="ignore"):
            factor = ((r + 1) * n[r + 1] / n[r] / r - common) / (1 - common)
        return np.append(0, np.where((factor > 0) & (factor < 1), factor, 1 - 0.5 / r))

    def word_chances(self, counts: np.ndarray) -> np.ndarray:
        """Discounted probability of words by count; all unknown words together share the rest."""
        factor = np.append(self.discounts(), 1.0)[np.minimum(counts, DISCOUNTED + 1)]
        lost = float(((1 - self.discounts()[1:]) * np.arange(1, DISCOUNTED + 1) * self.repeats[1:DISCOUNTED + 1]).sum())
        share = max(lost, 0.5) / max(self.total, 1)
        return np.where(counts > 0, factor * counts / max(self.total, 1) * (1 - share) / max(1 - lost / max(self.total, 1), 1e-9),
                        share if self.total else 1.0)


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens with an end after each text, the token before each, the texts' offsets, and whether they train."""
    words = split_words(table["text"], lower=True)
    offsets = words.offsets + np.arange(len(words.offsets))
    tokens = np.full(offsets[-1], END)
    tokens[np.arange(len(words.hashes)) + words.text_of_word()] = words.hashes
    before = np.append(END, tokens[:-1])
    train = np.repeat(~table["held_out"].to_numpy().astype(bool), np.diff(offsets))
    return tokens, before, offsets, train


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(weights, first) if len(first) else weights


def _words(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    tokens, _, _, train = _tokens(table)
    keys, counts = _summed(tokens, train.astype(np.int64))
    return keys, [keys, counts]


def _totals(asked: list[list[np.ndarray]]) -> list[tuple[np.ndarray, ...]]:
    """Corpus counts of the words asked for; the first answer also holds the shard's count statistics."""
    keys, counts = _summed(np.concatenate([a[0] for a in asked]), np.concatenate([a[1] for a in asked]))
    own = np.append(np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3), counts.sum())
    return [(counts[np.searchsorted(keys, a[0])], own * (i == 0)) for i, a in enumerate(asked)]


def _statistics(replies: DataFrame) -> CountStatistics:
    """Adds up the statistics that the shards' answers hold."""
    def read(batches):
        for batch in batches:
            parts = [unpack(x.as_buffer())[-1] for x in batch["body"]]
            for part in parts:
                if part.any():
                    yield pa.record_batch({"r": pa.array(range(len(part)), pa.int32()), "n": pa.array(part, pa.int64())})

    rows = {r["r"]: r["n"] for r in replies.mapInArrow(read, "r int, n long").groupBy("r").agg(F.sum("n").alias("n")).collect()}
    known = np.array([rows.get(r, 0) for r in range(DISCOUNTED + 3)])
    return CountStatistics(rows.get(DISCOUNTED + 3, 0), int(known[1:].sum()), known)


@dataclass
class _Pairs:
    """A block's distinct (context, word) pairs, in order of context.

    A context with very many tokens is cut into pieces by the word that follows,
    each a key of its own; every block asks for all pieces of its contexts.
    """

    context: np.ndarray
    piece: np.ndarray
    word: np.ndarray
    word_count: np.ndarray
    count: np.ndarray
    of_token: np.ndarray


def _pairs(tokens: np.ndarray, before: np.ndarray, train: np.ndarray, counts: np.ndarray, size: int) -> _Pairs:
    vocabulary = distinct(tokens)
    by_word = np.zeros(len(vocabulary), np.int64)
    place = np.searchsorted(vocabulary, tokens)
    by_word[place] = counts
    context_place = np.searchsorted(vocabulary, np.append(before, END))[:-1] if len(tokens) else place
    cuts = 1 + by_word // size
    for_all = np.unique(context_place)
    for_all = for_all[cuts[for_all] > 1]
    extra = np.repeat(for_all, cuts[for_all])
    number = np.concatenate([np.arange(cuts[i]) for i in for_all]) if len(for_all) else np.zeros(0, np.int64)
    context = np.concatenate([vocabulary[context_place], vocabulary[extra]])
    cut = np.concatenate([cuts[context_place], cuts[extra]])
    word = np.concatenate([tokens, np.zeros(len(extra), np.uint64)])
    number = np.concatenate([(tokens >> np.uint64(8)) % cuts[context_place].astype(np.uint64), number.astype(np.uint64)])
    piece = np.where(cut > 1, mix(context + number), context)
    known = np.concatenate([counts, np.zeros(len(extra), np.int64)])
    order = np.lexsort([word, piece])
    new = np.append(True, (piece[order][1:] != piece[order][:-1]) | (word[order][1:] != word[order][:-1]))
    of_token = np.empty(len(order), np.int64)
    of_token[order] = np.cumsum(new) - 1
    first = order[new]
    seen = np.bincount(of_token, np.append(train, np.zeros(len(extra))), len(first)).astype(np.int32)
    return _Pairs(context[first], piece[first], word[first], known[first], seen, of_token[:len(tokens)])


def _followers(asked: list[list[np.ndarray]], words: CountStatistics) -> list[tuple[np.ndarray, ...]]:
    """Corpus counts of the pairs; beside each piece's first pair, what its seen followers add up to.

    That is how many followers were seen once to five times, and the sum of all
    followers' own probabilities.
    """
    piece, word, word_count, count = (np.concatenate([a[i] for a in asked]) for i in range(4))
    order = np.lexsort([word, piece])
    piece, word, word_count, count = piece[order], word[order], word_count[order], count[order]
    new = np.append(True, (piece[1:] != piece[:-1]) | (word[1:] != word[:-1]))
    first = np.flatnonzero(new)
    total = np.add.reduceat(count.astype(np.int64), first)
    back = np.empty(len(order), np.int64)
    back[order] = np.cumsum(new) - 1
    opens = np.flatnonzero(np.append(True, piece[first][1:] != piece[first][:-1]))
    sums = [np.add.reduceat((total == r).astype(np.int32), opens) for r in range(1, DISCOUNTED + 1)]
    sums.append(np.add.reduceat(np.where(total > 0, words.word_chances(word_count[first]), 0.0), opens))
    of_piece = np.repeat(np.arange(len(opens)), np.diff(np.append(opens, len(first))))
    statistics = np.append(np.bincount(np.minimum(total, DISCOUNTED + 2), minlength=DISCOUNTED + 3), total.sum())
    out, at = [], 0
    for i, a in enumerate(asked):
        own = back[at:at + len(a[0])]
        at += len(own)
        heads = np.append(True, a[0][1:] != a[0][:-1])
        out.append((total[own].astype(np.int32), *(np.where(heads, s[of_piece[own]], 0).astype(s.dtype) for s in sums),
                    statistics * (i == 0)))
    return out


def score_texts(documents: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text",
                piece_tokens: int = PIECE_TOKENS) -> DataFrame:
    """The log10 probability of every text, learned from the rows where ``held_out`` is false.

    Returns (id, held_out, n_tokens, n_known, train_tokens, base_score, score).
    Tokens are words parted by ASCII white space, A-Z lower-cased, and one end
    per text; ``n_known`` of them occur in training. ``base_score`` is the
    add-one unigram score with one place for all unknown words, which are one
    word to the model too. Null and empty texts are just an end; a null
    ``held_out`` counts as true. Rows that repeat are scored, and learned, each.
    What follows a word seen over ``piece_tokens`` times is counted in pieces.
    """
    shards = shard_count(documents, text_column)
    rows = documents.select(documents[id_column].cast("long").alias("id"), documents[text_column].alias("text"),
                            F.coalesce(held_out, F.lit(True)).alias("held_out"))
    blocks = write_blocks(rows, ["id", "text", "held_out"], size=12_000_000)
    word_counts = written(answers(requests(blocks, shards, _words), _totals), "word-counts")
    words = _statistics(word_counts)

    def pairs_of(table: pa.Table, got: dict[int, list[np.ndarray]]) -> tuple[_Pairs, np.ndarray]:
        tokens, before, _, train = _tokens(table)
        vocabulary = distinct(tokens)
        known = in_order(vocabulary, shards, {i: a[:1] for i, a in got.items()})[0]
        counts = known[np.searchsorted(vocabulary, tokens)]
        return _pairs(tokens, before, train, counts, max(piece_tokens, words.total >> 16)), counts

    def ask(table: pa.Table, got: dict[int, list[np.ndarray]]) -> tuple[np.ndarray, list[np.ndarray]]:
        pairs, _ = pairs_of(table, got)
        short = pairs.word >> np.uint64(24)      # 40 bits part the followers of one context
        return pairs.piece, [pairs.piece, short, pairs.word_count, pairs.count]

    pair_counts = written(answers(requests(blocks, shards, ask, word_counts), lambda asked: _followers(asked, words)),
                          "pair-counts")
    discounts = _statistics(pair_counts).discounts()
    both = word_counts.unionByName(pair_counts.withColumn("shard", F.col("shard") + shards))

    def score(table: pa.Table, got: dict[int, list[np.ndarray]]) -> pa.Table:
        pairs, counts = pairs_of(table, {i: a for i, a in got.items() if i < shards})
        tokens, before, offsets, _ = _tokens(table)
        total, *followers = in_order(pairs.piece, shards, {i - shards: a[:-1] for i, a in got.items() if i >= shards})
        contexts = distinct(pairs.context)
        own = np.searchsorted(contexts, pairs.context)
        singles = [np.bincount(own, f, len(contexts)) for f in followers]
        vocabulary = distinct(tokens)
        count_of = np.zeros(len(vocabulary), np.int64)
        count_of[np.searchsorted(vocabulary, tokens)] = counts
        size = np.maximum(count_of[np.searchsorted(vocabulary, contexts)], 0)
        lost = sum(s * r * (1 - discounts[r]) for r, s in enumerate(singles[:DISCOUNTED], 1)) / np.maximum(size, 1)
        left = np.where(size > 0, np.maximum(lost, 0.5 / (size + 1)), 1.0)
        scale = (1 - left) / np.maximum(1 - lost, 1e-12)
        backoff = left / np.maximum(1 - singles[DISCOUNTED], 1e-12)
        factor = np.append(discounts, 1.0)[np.minimum(total, DISCOUNTED + 1)]
        seen = factor * total / np.maximum(size[own], 1) * scale[own]
        chance = np.where(total > 0, seen, backoff[own] * words.word_chances(pairs.word_count))[pairs.of_token]
        base = np.log10((counts + 1) / (words.total + words.kinds + 1))
        sums = [np.add.reduceat(x, offsets[:-1]) for x in (np.log10(chance), base, (counts > 0).astype(np.int64))]
        return pa.table({"id": table["id"], "held_out": table["held_out"], "n_tokens": np.diff(offsets), "n_known": sums[2],
                         "train_tokens": np.full(len(table), words.total), "base_score": sums[1], "score": sums[0]})

    return with_answers(blocks, both, score, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                             "base_score double, score double")


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learned from six sevenths of them."""
    aside = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(corpus_table(spark, data_dir, "documents"), aside).withColumnRenamed("id", "doc_id")
