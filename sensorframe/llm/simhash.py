"""Near-duplicate detection by SimHash fingerprints, joined through a binary trie."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sensorframe.llm.components import connected_components, local_components
from sensorframe.llm.tables import corpus_table, written
from sensorframe.llm.words import release_memory

SEGMENT_BYTES = 1 << 20
HASH_SEED = 42
BITS = 64
FRONTIER = 200_000


def _word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lists of about a megabyte."""
    at = 0
    while at < len(text):
        end = at + SEGMENT_BYTES
        while end < len(text) and text[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        yield text[at:end].split()
        at = end


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """XXH64 of every run of ``size`` words, repeats included; fewer words make one shingle."""
    hashed, held, parts = xxhash.xxh64_intdigest, [], []
    for words in _word_lists((text or "").encode().lower()):
        words = held + words
        runs = zip(*(words[i:] for i in range(size)), strict=False)
        parts.append(np.array([hashed(b" ".join(run), HASH_SEED) for run in runs], dtype=np.uint64))
        held = words[max(0, len(words) - size + 1):]
    if held and not any(map(len, parts)):
        parts.append(np.array([hashed(b" ".join(held), HASH_SEED)], dtype=np.uint64))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """64 bits, each set if it is set in over half the hashes; zero for none."""
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), SEGMENT_BYTES):
        part = hashes[at:at + SEGMENT_BYTES]
        for bit in range(BITS):
            ones[bit] += int(np.count_nonzero(part & np.uint64(1 << bit)))
    return int(sum(1 << bit for bit in range(BITS) if 2 * ones[bit] > len(hashes)))


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle: int = 3) -> DataFrame:
    """(id, version, fingerprint) of every document.

    The fingerprint's bits are held in a signed long; ``version`` is a hash of
    the text, which tells rows of one id apart.
    """
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(shingle_hashes(text.as_py(), shingle)) for text in batch["text"]], np.uint64)
            yield pa.record_batch({"id": batch["id"], "version": batch["version"],
                                   "fingerprint": pa.array(prints.view(np.int64))})
        release_memory()

    text = documents[text_column]
    return documents.select(documents[id_column].cast("long").alias("id"), F.xxhash64(text).alias("version"),
                            text.alias("text")).mapInArrow(make, "id long, version long, fingerprint long")


def trie_components(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Component labels of fingerprints that are linked within groups of equal ``keys``.

    Both arrays are sorted by (key, fingerprint), so every node of a group's
    binary trie is a range of positions. Pairs of nodes go down the trie
    together and add up the bits in which they differ; a pair over the limit is
    dropped with everything below it, and so is a pair whose fingerprints all
    are in one component already.
    """
    n = len(prints)
    ones: dict[int, np.ndarray] = {}

    def middle(level: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        if level not in ones:
            bit = (prints >> np.uint64(BITS - 1 - level)) & np.uint64(1)
            ones[level] = np.concatenate([[0], np.cumsum(bit.astype(np.int64))])
        return high - (ones[level][high] - ones[level][low])

    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(prints[a] ^ prints[b]) <= max_bits

    at = np.flatnonzero(keys[1:] == keys[:-1])
    at = at[near(at, at + 1)]
    label = local_components(n, at, at + 1)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    ends = np.append(starts[1:], n)
    big = ends - starts > 1
    waiting = [(0, np.stack([starts[big], ends[big], starts[big], ends[big], np.zeros(big.sum(), np.int64)]))]
    while waiting:
        level, pairs = waiting.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            waiting += [(level, pairs[:, :half]), (level, pairs[:, half:])]
            continue
        changes = np.concatenate([[0], np.cumsum(label[1:] != label[:-1])])
        a0, a1, b0, b1, _ = pairs
        joined = (label[a0] == label[b0]) & (changes[a1 - 1] == changes[a0]) & (changes[b1 - 1] == changes[b0])
        pairs = pairs[:, ~joined]
        a0, a1, b0, b1, differ = pairs
        few = ((a1 - a0) * (b1 - b0) <= 16) | (level == BITS)
        if few.any():
            x0, y0, across, down = a0[few], b0[few], (a1 - a0)[few], (b1 - b0)[few]
            cells = across * down
            cell = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
            x = np.repeat(x0, cells) + cell // np.repeat(down, cells)
            y = np.repeat(y0, cells) + cell % np.repeat(down, cells)
            linked = (x != y) & near(x, y)
            label = local_components(n, x[linked], y[linked], label)
        a0, a1, b0, b1, differ = pairs[:, ~few]
        if not len(a0):
            continue
        am, bm = middle(level, a0, a1), middle(level, b0, b1)
        same = (a0 == b0) & (a1 == b1)
        children = np.concatenate([np.stack([a0, am, b0, bm, differ]), np.stack([am, a1, bm, b1, differ]),
                                   np.stack([a0, am, bm, b1, differ + 1]),
                                   np.stack([am, a1, b0, bm, differ + 1])[:, ~same]], axis=1)
        keep = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= max_bits)
        waiting.append((level + 1, children[:, keep]))
    return label


def _band_keys(max_bits: int) -> list[list[tuple[int, int]]]:
    """Bit ranges of which two fingerprints within the limit share at least one set.

    The bits are cut into ``max_bits + 2`` bands: two of them hold no difference.
    """
    cuts = np.linspace(0, BITS, max_bits + 3).astype(int)
    bands = list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
    return [list(pair) for pair in combinations(bands, 2)]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` bits.

    Each fingerprint meets those that equal it in two of the bands. A group
    returns one link per member to one member of its component, not all pairs.
    """
    buckets = max(1, prints.count() // 20_000)
    keys = []
    for number, ranges in enumerate(_band_keys(max_bits)):
        mask = sum(((1 << (high - low)) - 1) << low for low, high in ranges)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(signed))))

    def join(table: pa.Table) -> pa.Table:
        key = table["key"].to_numpy()
        value = table["fingerprint"].to_numpy().view(np.uint64)
        order = np.lexsort([value, key])
        label = trie_components(key[order], value[order], max_bits)
        ends = np.stack([value[order], value[order][label]]).view(np.int64)
        return pa.table(dict(zip("ab", ends[:, ends[0] != ends[1]], strict=True)))

    return (prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
            .groupBy(F.pmod("key", F.lit(buckets)).alias("bucket"))
            .applyInArrow(join, "a long, b long"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(id, version, fingerprint, component, group) of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component`` is the smallest id that links reach, the document's own
    included, and ``group`` tells groups apart even where ids repeat. Null and
    empty texts have fingerprint zero and are linked like any other. A row
    without an id keeps its fingerprint, has a null component and links nothing;
    rows that repeat an id are returned as often as they come.
    Other columns are ignored.
    """
    prints = written(fingerprints(documents, id_column, text_column, shingle), "fingerprints")
    first = written(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct")
    roots = connected_components(near_links(first, max_bits))
    rooted = first.join(roots, first["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "id", F.coalesce("component", "fingerprint").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("id").alias("component")), "root")
    return prints.join(named.select("fingerprint", "component", F.col("root").alias("group")), "fingerprint").select(
        "id", "version", "fingerprint", F.when(F.col("id").isNotNull(), F.col("component")).alias("component"), "group")


def without_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``documents`` with one row of every group of near-duplicates: that of the smallest id.

    If several texts bear that id, the one with the smallest hash stays, and of
    equal rows one. Rows without an id all stay.
    """
    found = written(near_duplicates(documents, id_column, text_column, shingle, max_bits).where("id IS NOT NULL")
                    .groupBy("group", "component", "id", "version").count(), "groups")
    first = found.where("id = component").groupBy("group").agg(F.min("version").alias("first"))
    gone = found.join(first, "group").where("id <> component OR version <> first")

    def same(rows: DataFrame) -> Column:
        return (rows["id"] == documents[id_column].cast("long")) & (rows["version"] == F.xxhash64(documents[text_column]))

    kept = documents.join(gone, same(gone), "left_anti")
    again = found.where("count > 1")
    if again.isEmpty():
        return kept
    return kept.join(again, same(again), "left_anti").unionByName(
        kept.join(again, same(again), "left_semi").dropDuplicates([id_column, text_column]))


def near_duplicate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and component, at three words and three bits."""
    found = near_duplicates(corpus_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
