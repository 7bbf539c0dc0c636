"""URL filtering by host rules and, where none fits, by character language models.

Two variable-order Markov models, of accepted and of rejected URLs, learn from
the URLs that a rule decides. Any other URL goes by the difference of its
length-normalised log-likelihoods under the two, on a calibrated scale.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sensorframe.llm.cells import logistic_curve, sized_counts
from sensorframe.llm.tables import corpus_table
from sensorframe.llm.words import mix, text_bytes

# (verdict, host, start of the path)
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
ORDER = 5
# Contexts are hashed into at least and at most so many cells, by how many different ones the ruled URLs hold.
CELLS = (1 << 21, 1 << 22)
STRENGTH = 4.0
# Characters looked at in one step; each takes about 150 bytes there, however long its URL.
STEP_CHARS = 500_000
OPEN, CLOSE = "\x02" * ORDER, "\x03"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL column; both empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule for a host or any of its parent domains, and its verdict; null without one."""
    rule = verdict = F.lit(None).cast("string")
    for decision, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        rule = F.when(fits, F.lit(domain + start)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def _features(texts: pa.Array, cells: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cells of every character's contexts and of the contexts with the character, in steps.

    Yields arrays of shape (order, 2, characters) with the characters' text numbers.
    """
    data, offsets = text_bytes(texts)
    eight = np.ndarray(len(data), dtype="<u8", buffer=np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    for start in range(0, len(data), STEP_CHARS):
        at = np.arange(start, min(start + STEP_CHARS, len(data)))
        text = np.searchsorted(offsets, at, side="right") - 1
        judged = at - offsets[text] >= ORDER
        at, text = at[judged], text[judged]
        out = np.empty((ORDER + 1, 2, len(at)), np.int64)
        for order in range(ORDER + 1):
            for more in range(2):
                keep = np.uint64((1 << 8 * (order + more)) - 1)
                key = (eight[at - order] & keep) << np.uint64(8) | np.uint64(2 * order + more)
                out[order, more] = mix(key) & np.uint64(cells - 1)
        yield out, text


def _counted(texts: pa.Array, cells: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for found, text in _features(texts, cells):
        yield found.ravel(), np.tile(text, 2 * (ORDER + 1))


def log_ratio(counts: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Mean log-likelihood ratio per character of texts, class 1 over class 0.

    Each order smooths its estimate with the one below, down to equal chances for all bytes.
    """
    total, size = np.zeros(len(texts)), np.zeros(len(texts))
    for cells, text in _features(texts, counts.shape[1]):
        logs = []
        for own in counts:
            chance = np.full(cells.shape[2], 1 / 256)
            for order in range(ORDER + 1):
                chance = (own[cells[order, 1]] + STRENGTH * chance) / (own[cells[order, 0]] + STRENGTH)
            logs.append(np.log(chance))
        total += np.bincount(text, logs[1] - logs[0], minlength=len(texts))
        size += np.bincount(text, minlength=len(texts))
    return total / size


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``acceptance`` (0 to 1).

    A rule decides the URLs it fits; ``acceptance``, from the language models,
    decides the others at one half. A fifth of the ruled URLs, chosen by hash, is
    kept for the calibration. Null and malformed URLs have an empty host and
    path and are judged by the models as they stand. If the rules decide nothing
    at all, or all one way, the models follow them (nothing: block). Columns
    named like the new ones are replaced.
    """
    new = ("host", "path", "rule", "verdict", "acceptance")
    kept = [c for c in pages.columns if c not in new]
    host, path = host_and_path(url)
    rule, verdict = fitting_rule(host, path, rules or RULES)
    framed = F.concat(F.lit(OPEN), F.coalesce(url, F.lit("")), F.lit(CLOSE))
    ruled = pages.select(framed.alias("text"), (verdict == "allow").cast("int").alias("allowed")).where("allowed IS NOT NULL")
    aside = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    counts = sized_counts(ruled.where(~aside), "text", "allowed", _counted, *CELLS)
    model = pages.sparkSession.sparkContext.broadcast(counts)

    def ratio(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ratios = log_ratio(model.value, batch["text"]) if len(batch) else np.zeros(0)
            yield batch.drop_columns("text").append_column("ratio", pa.array(ratios, pa.float64()))

    level = F.round(F.least(F.greatest("ratio", F.lit(-5.0)), F.lit(5.0)) * 20) / 20
    histogram = ruled.where(aside).mapInArrow(ratio, "allowed int, ratio double") \
        .groupBy(level.alias("level"), "allowed").count().collect()
    slope, offset = logistic_curve([(r["level"], r["allowed"], r["count"]) for r in histogram])
    judged = pages.select(F.struct(*kept).alias("row"), F.struct(host.alias("host"), path.alias("path"), rule.alias("rule"),
                                                                 verdict.alias("verdict")).alias("found"), framed.alias("text"))
    schema = judged.drop("text").withColumn("ratio", F.lit(0.0)).schema
    acceptance = 1 / (1 + F.exp(-(F.col("ratio") * slope + offset)))
    return judged.mapInArrow(ratio, schema).select(
        "row.*", "found.host", "found.path", "found.rule", F.coalesce(
            "found.verdict", F.when(acceptance >= 0.5, "allow").otherwise("block")).alias("verdict"),
        acceptance.alias("acceptance"))


def url_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    return judge_urls(corpus_table(spark, data_dir, "pages").select("page_id", "url")).drop("url")
