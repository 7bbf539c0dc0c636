"""Toxic passages as maximum-scoring segments of token log-odds.

Training counts tokens in toxic and clean texts and smooths both with a
Dirichlet prior, so that a few sightings of a rare word prove little. A text is
then a sequence of log-odds; one linear scan finds all its maximal segments,
each is given the chance that a text of that length holds such a segment by
accident (an extreme-value law), and the most surprising segments decide the
document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from sensorframe.llm.cells import in_steps, logistic_curve, sized_counts, training_list
from sensorframe.llm.tables import corpus_table, free_names
from sensorframe.llm.words import PUNCTUATION, split_words

# Tokens are hashed into at least and at most so many cells, by how many different ones the training texts hold.
# The counts of all cells meet on the driver, 32 MB at most.
CELLS = (1 << 20, 1 << 22)
# The prior spreads over a vocabulary of this size.
VOCABULARY = 1 << 20
PRIOR = 20.0
COST = 0.7
SIGNIFICANT = 0.01
TOXIC = ("score", "predicted", "segments")


@dataclass
class ToxicityModel:
    """Token scores with their extreme-value law, and the calibration of a document's evidence."""

    scores: np.ndarray
    decay: float
    scale: float
    slope: float = 1.0
    offset: float = 0.0


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a sequence, in one pass.

    No segment can be widened, narrowed or joined with another for a higher
    score. Neighbours of the same sign act as one item. Every segment knows the
    last one before it that starts from a lower total; searches follow these
    steps, each taken once, so the time is linear in the length.
    """
    if not len(scores):
        return []
    turns = np.flatnonzero(np.append(True, (scores[1:] > 0) != (scores[:-1] > 0)))
    sums = np.add.reduceat(scores, turns)
    ends = np.append(turns[1:], len(scores))
    found: list[tuple[int, int, float, float, int]] = []      # start, end, total before, total through, last lower one
    total = 0.0
    for start, end, value in zip(turns.tolist(), ends.tolist(), sums.tolist(), strict=True):
        before, total = total, total + value
        if value <= 0:
            continue
        left, through, at = before, total, len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= left:
                at = found[at][4]
            if at < 0 or found[at][3] >= through:
                break
            start, _, left, _, lower = found[at]
            del found[at:]
            at = lower
        found.append((start, end, left, through, at))
    return [(start, end, through - left) for start, end, left, through, _ in found]


def _cells(texts: pa.Array | pa.ChunkedArray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, PUNCTUATION, lower=True)
    return (words.hashes & np.uint64(cells - 1)).astype(np.int64), words.offsets


def _counted(texts: pa.Array, cells: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    found, offsets = _cells(texts, cells)
    yield found, np.repeat(np.arange(len(texts)), np.diff(offsets))


def token_scores(clean: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Scores of all cells with the decay and scale of their extreme-value law.

    A score is the log-odds under a Dirichlet prior worth ``PRIOR`` sightings of
    every token, split between the classes like all tokens, less a constant that
    makes ordinary text sink. The decay is the positive root of
    ``E[exp(decay * score)] = 1`` over clean tokens.
    """
    # Cells without a token all score alike, so one stands for them; it comes last.
    seen = np.flatnonzero(clean + toxic)
    clean_seen, toxic_seen = (np.append(counts[seen], 0).astype(np.float64) for counts in (clean, toxic))
    toxic_share = (toxic_seen.sum() + 1) / (clean_seen.sum() + toxic_seen.sum() + 2)
    prior = np.array([1 - toxic_share, toxic_share]) * PRIOR
    chances = [np.log((counts + own) / (counts.sum() + own * VOCABULARY))
               for counts, own in zip((clean_seen, toxic_seen), prior, strict=True)]
    scores = np.round(chances[1] - chances[0] - COST, 4)
    weight = (clean_seen + 1 / len(clean)) / (clean_seen.sum() + 1)
    weight[-1] *= len(clean) - len(seen)
    low, high = 1e-3, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        if np.sum(weight * np.exp(np.minimum(middle * scores, 500))) > 1:
            high = middle
        else:
            low = middle
    table = np.full(len(clean), scores[-1], np.float32)
    table[seen] = scores[:-1]
    return table, low, float(max(1e-6, np.sum(weight * (scores > 0))))


def segments_of(model: ToxicityModel, cells: np.ndarray) -> list[tuple[int, int, float]]:
    """Segments (start, end, surprise) of a text; surprise is minus the log of the expected number by accident."""
    base = np.log(max(len(cells), 1) * model.scale)
    return [(start, end, model.decay * score - base)
            for start, end, score in maximal_segments(model.scores[cells].astype(np.float64))]


def evidence(segments: list[tuple[int, int, float]]) -> float:
    """One number per text: the strongest segment plus the further significant ones."""
    surprise = sorted((s for _, _, s in segments), reverse=True)
    return (surprise[0] + sum(max(0.0, s) for s in surprise[1:])) if surprise else -10.0


def _with_evidence(documents: DataFrame, model: ToxicityModel, text: str, keep: list[str]) -> DataFrame:
    """``keep`` columns with ``evidence`` and the significant ``segments`` of word positions."""
    sent = documents.sparkSession.sparkContext.broadcast(model)
    fields = [documents.schema[c] for c in keep]
    spans = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                                      T.StructField("surprise", T.DoubleType())]))
    schema = T.StructType([*fields, T.StructField("evidence", T.DoubleType()), T.StructField("segments", spans)])
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("surprise", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, text):
            cells, offsets = _cells(batch[text], len(sent.value.scores))
            found = [segments_of(sent.value, cells[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            certain = [[dict(zip(("start", "end", "surprise"), s, strict=True)) for s in x
                        if s[2] > -np.log(SIGNIFICANT)] for x in found]
            yield pa.record_batch({c: batch[c] for c in keep} | {
                "evidence": pa.array([evidence(x) for x in found], pa.float64()), "segments": pa.array(certain, kind)})

    columns = list(dict.fromkeys([*keep, text]))
    return documents.select(*[documents[c] for c in columns]).mapInArrow(score, schema)


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit on texts with a 0/1 ``toxic`` label: token scores, then the calibration of their evidence.

    A fifth of the texts, chosen by their hash, is kept from the token counts for
    the calibration: a logistic curve on a histogram of evidence, of which at
    most 2 x 400 counts reach the driver. Rows with a null label are left out.
    """
    labelled = labelled.where("toxic IS NOT NULL").select("text", F.col("toxic").cast("int").alias("toxic"))
    aside = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    clean, toxic = sized_counts(labelled.where(~aside), "text", "toxic", _counted, *CELLS)
    model = ToxicityModel(*token_scores(clean, toxic))
    level = F.round(F.least(F.greatest("evidence", F.lit(-20.0)), F.lit(60.0)) * 5) / 5
    rows = _with_evidence(labelled.where(aside), model, "text", ["toxic"]).groupBy(level.alias("level"), "toxic").count().collect()
    model.slope, model.offset = logistic_curve([(r["level"], r["toxic"], r["count"]) for r in rows])
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``documents`` with ``score`` (0 to 1), ``predicted`` (1 from 0.5) and the toxic ``segments``.

    Segments are ranges of words with minus the log of how many such passages a
    clean text of that length would hold by accident. Null and empty texts have
    no segment and get the score of no evidence. Only the text is looked at;
    columns named like the new ones are replaced, all others kept.
    """
    documents, own = free_names(documents)
    keep = [own[c] for c in own if c.lower() not in TOXIC]
    found = _with_evidence(documents, model, own[text], keep)
    score = 1 / (1 + F.exp(-(F.lit(model.slope) * F.col("evidence") + F.lit(model.offset))))
    return found.withColumn("score", score).withColumn("predicted", (F.col("score") >= 0.5).cast("int")) \
        .select(*[F.col(own[c]).alias(c) for c in own if own[c] in keep], "score", "predicted", "segments")


def held_out(id_column: str | Column, folds: int = 5) -> Column:
    """One document in ``folds``, chosen by its id, that training must not see."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % folds == 0


def training_texts(documents: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """(text, toxic) of the labelled documents outside the held-out part."""
    known = labels.where(~held_out("doc_id", folds) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    return documents.join(training_list(known, "doc_id"), "doc_id").select("text", "toxic")


def toxicity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of four fifths of the documents."""
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(training_texts(documents, corpus_table(spark, data_dir, "labels")))
    return score_toxicity(documents, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted",
                                                   "segments")
