"""Document quality as perplexity under a modified Kneser-Ney model of trusted text.

The model works on runs of up to four characters of any script. A run is held in
two whole numbers, ``first`` and ``last``, of two characters each; shorter runs
are filled with zeros from the front. Documents are dealt into chunks, each chunk
asks for its distinct runs once, and what the model knows of them comes back to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from sensorframe.llm.cells import STEP_BYTES, in_steps, training_list
from sensorframe.llm.tables import corpus_table, written
from sensorframe.llm.words import distinct, pieces, release_memory, text_bytes

ORDER = 4
BITS = 21
ONE, TWO = (1 << BITS) - 1, (1 << 2 * BITS) - 1
# What is left of ``first`` and ``last`` in a run's last three, two and one characters.
ENDINGS = [(ONE, TWO), (0, TWO), (0, ONE)]
CHUNK_BYTES = 32_000_000


def characters(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' code points, plus one, and the texts' offsets among them."""
    data, offsets = text_bytes(texts)
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    padded, lead = np.append(data, np.zeros(3, np.uint8)), data[starts]
    codes = lead.astype(np.int64)
    for more, least, most in ((1, 0xC0, 0xDF), (2, 0xE0, 0xEF), (3, 0xF0, 0xFF)):
        at = np.flatnonzero((lead >= least) & (lead <= most))
        codes[at] &= 0x3F >> more
        for i in range(1, more + 1):
            codes[at] = codes[at] << 6 | padded[starts[at] + i] & 0x3F
    return np.minimum(codes, 0x10FFFF) + 1, np.searchsorted(starts, offsets)


def _runs(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of characters, all runs as places of their two pairs, and the texts' offsets among the runs."""
    codes, offsets = characters(texts)
    both = codes[:-1] << BITS | codes[1:]
    pairs = distinct(both)
    place = np.searchsorted(pairs, both)
    runs = place[:-2] << 32 | place[2:]
    inside = np.ones(len(runs), bool)
    for i in range(1, ORDER):
        across = offsets[1:] - i
        inside[across[(across >= 0) & (across < len(runs))]] = False
    return pairs, runs[inside], np.append(0, np.cumsum(np.maximum(np.diff(offsets) - ORDER + 1, 0)))


def _counted(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``first`` and ``last`` of the texts' distinct runs, and how often each occurs."""
    pairs, runs, _ = _runs(texts)
    runs, n = np.unique(runs, return_counts=True)
    return pairs[runs >> 32], pairs[runs & 0xFFFFFFFF], n


def _before(first, last):
    """The run without its last character."""
    return first >> BITS, (first & ONE) << BITS | last >> BITS


def _distinct_runs(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort([last, first])
    first, last = first[order], last[order]
    new = np.append(True, (first[1:] != first[:-1]) | (last[1:] != last[:-1]))[:len(first)]
    return first[new], last[new]


def character_model(trusted: DataFrame) -> tuple[DataFrame, float]:
    """What is known of each run of the ``trusted`` texts (text), and the chance of a character before any is known.

    Returns (first, last, share, rest): ``share`` is the run's discounted part
    among those that differ in the last character only, ``rest`` what the
    characters seen after the run leave to shorter runs. Runs of four use counts,
    shorter ones the number of different characters seen before them. Each length
    takes off one of three discounts, by count.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, "text"):
            yield pa.record_batch(dict(zip(("first", "last", "n"), _counted(batch["text"]), strict=True)))

    levels = [written(trusted.select("text").mapInArrow(count, "first long, last long, n long")
                      .groupBy("first", "last").agg(F.sum("n").alias("n")), "runs")]
    for first, last in ENDINGS:
        levels.append(levels[-1].groupBy(F.col("first").bitwiseAND(first).alias("first"),
                                         F.col("last").bitwiseAND(last).alias("last")).agg(F.count("*").alias("n")))
    runs = written(reduce(DataFrame.unionByName, (x.withColumn("level", F.lit(i)) for i, x in enumerate(levels))), "levels")
    seen = {r["level"]: r for r in runs.groupBy("level").agg(
        F.count("*").alias("all"), *(F.count_if(F.col("n") == r).alias(f"n{r}") for r in range(1, 5))).collect()}
    off = F.array(*(F.array(*map(F.lit, _discounts([seen[i][f"n{r}"] if i in seen else 0 for r in range(1, 5)])))
                    for i in range(ORDER)))
    runs = runs.select("first", "last", "n", off[F.col("level")][F.least("n", F.lit(3)).cast("int") - 1].alias("off"),
                       F.expr(f"first >> {BITS}").alias("first_before"),
                       F.expr(f"((first & {ONE}) << {BITS}) | (last >> {BITS})").alias("last_before"))
    before = runs.groupBy("first_before", "last_before").agg(F.sum("n").alias("total"), F.sum("off").alias("taken"))
    shares = runs.join(before, ["first_before", "last_before"]).select(
        "first", "last", ((F.col("n") - F.col("off")) / F.col("total")).alias("share"), F.lit(None).cast("double").alias("rest"))
    rests = before.select(F.col("first_before").alias("first"), F.col("last_before").alias("last"),
                          F.lit(None).cast("double").alias("share"), (F.col("taken") / F.col("total")).alias("rest"))
    model = shares.unionByName(rests).groupBy("first", "last").agg(
        F.coalesce(F.max("share"), F.lit(0.0)).cast("float").alias("share"),
        F.coalesce(F.max("rest"), F.lit(1.0)).cast("float").alias("rest"))
    return written(model, "model"), 1 / (1 + (seen[ORDER - 1]["all"] if seen else 0))


def _discounts(kinds: list[int]) -> list[float]:
    """What runs seen once, twice and more often lose, from how many were seen one to four times."""
    n = [max(1.0, float(k)) for k in kinds]
    base = n[0] / (n[0] + 2 * n[1])
    return np.clip([r - (r + 1) * base * n[r] / n[r - 1] for r in range(1, 4)], 0.05, [0.95, 1.95, 2.95]).tolist()


class Known:
    """What a model says of some runs."""

    def __init__(self, first: np.ndarray, last: np.ndarray, share: np.ndarray, rest: np.ndarray, floor: float):
        self.pairs = distinct(np.concatenate([first, last]))
        keys = np.searchsorted(self.pairs, first) << 32 | np.searchsorted(self.pairs, last)
        order = np.argsort(keys)
        self.keys, self.floor = keys[order], floor
        self.share, self.rest = np.append(share[order], 0.0), np.append(rest[order], 1.0)    # the last is for unknown runs

    def _at(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(first), np.int64)
        one, two = (np.minimum(np.searchsorted(self.pairs, x), len(self.pairs) - 1) for x in (first, last))
        key = one << 32 | two
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = (self.pairs[one] == first) & (self.pairs[two] == last) & (self.keys[at] == key)
        return np.where(found, at, len(self.keys))

    def chances(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Chance of each run's last character after the three before it."""
        chance = np.full(len(first), self.floor)
        for one, two in [*ENDINGS[::-1], (TWO, TWO)]:
            run = first & one, last & two
            chance = self.share[self._at(*run)] + self.rest[self._at(*_before(*run))] * chance
        return chance


def perplexities(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """(id, lang, perplexity) of documents (id, lang, text) under a model of the ``trusted`` texts (text)."""
    model, floor = character_model(trusted)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunk = F.pmod(F.xxhash64("id", "text"), F.lit(1 + size // CHUNK_BYTES))
    dealt = documents.select(chunk.alias("chunk"), "id", "lang", "text")

    def ask(table: pa.Table) -> pa.Table:
        parts = [_counted(table["text"].slice(a, b - a))[:2] for a, b in _steps(table)]
        first, last = _distinct_runs(*map(np.concatenate, zip(*parts, strict=True)))
        runs = [(first & one, last & two) for one, two in [(TWO, TWO), *ENDINGS]]
        runs += [_before(*run) for run in runs]
        first, last = _distinct_runs(*map(np.concatenate, zip(*runs, strict=True)))
        release_memory()
        return pa.table({"chunk": np.full(len(first), table["chunk"][0].as_py()), "first": first, "last": last})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        known = Known(*(answers[c].to_numpy() for c in ("first", "last", "share", "rest")), floor)
        means = [np.zeros(0)]
        for a, b in _steps(table):
            pairs, runs, offsets = _runs(table["text"].slice(a, b - a))
            kinds = distinct(runs)
            surprise = -np.log(known.chances(pairs[kinds >> 32], pairs[kinds & 0xFFFFFFFF]))
            total = np.append(0.0, np.cumsum(surprise[np.searchsorted(kinds, runs)]))
            n = np.diff(offsets)
            means.append(np.where(n > 0, (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(n, 1), np.nan))
        mean = np.concatenate(means)
        release_memory()
        return pa.table({"id": table["id"], "lang": table["lang"], "perplexity": pa.array(np.exp(mean), mask=np.isnan(mean))})

    answers = dealt.groupBy("chunk").applyInArrow(ask, "chunk long, first long, last long").join(model, ["first", "last"])
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, "id long, lang string, perplexity double")


def _steps(table: pa.Table) -> Iterator[tuple[int, int]]:
    """Ranges of a table's rows with some megabytes of text each."""
    sizes = pc.fill_null(pc.binary_length(table["text"]), 0).to_numpy()
    return pieces(np.append(0, np.cumsum(sizes, dtype=np.int64)), STEP_BYTES)


def judge_quality(documents: DataFrame, trusted_ids: DataFrame, quantile: float = 0.98) -> DataFrame:
    """(doc_id, lang, perplexity, threshold, keep) of documents (doc_id, lang, text).

    The model learns from all documents whose id is in ``trusted_ids`` (doc_id).
    A language's threshold is the given quantile of all its trusted documents'
    perplexities, to which a tenth is added; languages without any use that of all. Texts of fewer than four characters have no perplexity and
    aren't kept. Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("id"), "lang", "text")
    known = trusted_ids.select(F.col("doc_id").alias("id"))
    scored = written(perplexities(rows, rows.join(training_list(known, "id"), "id", "left_semi")), "perplexity")
    level = F.percentile_approx("perplexity", quantile, 10_000) * 1.1
    trusted = scored.join(known, "id", "left_semi")
    by_language = trusted.groupBy("lang").agg(level.alias("own"))
    judged = scored.join(by_language, scored["lang"].eqNullSafe(by_language["lang"]), "left").drop(by_language["lang"])
    threshold = F.coalesce("own", F.lit(trusted.agg(level).first()[0]).cast("double"))
    return judged.select(F.col("id").alias("doc_id"), "lang", "perplexity", threshold.alias("threshold"),
                         F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("keep"))


def quality_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's perplexity, and whether it reads like the documents labelled good."""
    good = corpus_table(spark, data_dir, "labels").where("quality = 1")
    return judge_quality(corpus_table(spark, data_dir, "documents"), good)
