"""Finding benchmark passages in a corpus through a positional inverted index.

The index holds one posting (document, position, term) for every corpus word
that any benchmark item uses. Each benchmark window starts from the postings of
its rarest term; the other terms' lists, the second rarest first, are shifted by
their distance to it and intersected, which leaves the places where the whole
window stands.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sensorframe.llm.tables import corpus_table, written

# Everything in ASCII but digits and lower-case letters parts words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
FOUND = ("n_words", "n_hit", "n_near", "items")


def words_of(text: str | Column) -> Column:
    """A text's words with A-Z lower-cased; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def benchmark_windows(items: DataFrame, size: int) -> DataFrame:
    """(item, phrase) for every run of ``size`` words of an item; a shorter item is one run."""
    runs = F.expr(f"transform(sequence(0, greatest(size(words) - {size}, 0)), i -> slice(words, i + 1, {size}))")
    return items.select("item", words_of("text").alias("words")).where("size(words) > 0") \
        .select("item", F.explode(runs).alias("phrase")).distinct()


def _postings(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """(document, position, term) for every corpus word among ``terms``."""
    places = documents.select("document", F.posexplode(words_of("text")).alias("position", "word"))
    return places.join(terms, "word").select("document", "position", "term")


def phrase_places(documents: DataFrame, phrases: DataFrame, slop: int) -> DataFrame:
    """(document, start, phrase_id, size, exact) of every exact and near occurrence.

    ``documents`` has (document, text), ``phrases`` (phrase_id, phrase). A near
    occurrence has every word at most ``slop`` places from where the phrase has
    it, counted from the phrase's rarest word.
    """
    parts = written(phrases.select("phrase_id", F.size("phrase").alias("size"),
                                   F.posexplode("phrase").alias("offset", "word"))
                    .withColumn("term", F.xxhash64("word")), "phrase-terms")
    index = written(_postings(documents, written(parts.select("word", "term").distinct(), "terms")), "postings")
    counted = parts.drop("word").join(index.groupBy("term").count(), "term")
    anchors = written(counted.groupBy("phrase_id", "size").agg(
        F.sort_array(F.collect_list(F.struct("count", "offset", "term"))).alias("parts")).where("size(parts) = size"),
        "anchors")
    places = index.select(F.xxhash64("document", "position", "term").alias("place"))
    found = index.join(anchors.select("phrase_id", F.col("parts")[0]["term"].alias("term"),
                                      F.col("parts")[0]["offset"].alias("offset")), "term") \
        .select("document", (F.col("position") - F.col("offset")).alias("start"), "phrase_id")
    started = _intersected(found, anchors, places, 2, slop).select("document", "start", "phrase_id")
    return _intersected(started, anchors, places, 63, slop)


def _intersected(found: DataFrame, anchors: DataFrame, places: DataFrame, lists: int, slop: int) -> DataFrame:
    """The starts at which the phrase's ``lists`` rarest words all have a posting, up to ``slop`` places off."""
    parts = anchors.select("phrase_id", F.least("size", F.lit(lists)).alias("size"), F.col("parts")[0].alias("rarest"),
                           F.explode(F.slice("parts", 1, lists)).alias("part"))
    shifts = F.when(F.col("part") == F.col("rarest"), F.array(F.lit(0))).otherwise(
        F.array(*[F.lit(i) for i in range(-slop, slop + 1)]))
    wanted = parts.select("phrase_id", "size", F.col("part.offset").alias("offset"), F.col("part.term").alias("term"),
                          F.explode(shifts).alias("shift"))
    place = F.xxhash64("document", (F.col("start") + F.col("offset") + F.col("shift")).alias("position"), "term")
    bit = F.expr("shiftleft(1L, offset)")
    return found.join(wanted, "phrase_id").select("document", "start", "phrase_id", "size", "offset", "shift",
                                                  place.alias("place")) \
        .join(places, "place").groupBy("document", "start", "phrase_id", "size").agg(
            F.bit_count(F.bit_or(F.when(F.col("shift") == 0, bit).otherwise(F.lit(0)))).alias("in_place"),
            F.bit_count(F.bit_or(bit)).alias("near")) \
        .where("near = size").select("document", "start", "phrase_id", "size",
                                     (F.col("in_place") == F.col("size")).alias("exact"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 1,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with what they share with ``benchmark`` (item_id, text).

    Adds ``n_words``; ``n_hit``, the words inside exact occurrences of any
    window of ``window`` consecutive item words (at most 63); ``n_near``, the
    windows that occur only with words shifted by up to ``slop`` places; and
    ``items``, the ids of the items whose windows occur exactly, sorted as text.
    An item of fewer words is one window. Null and empty texts have no words and
    match nothing; items without an id count as hits but aren't listed. Rows
    that repeat an id are judged by their own texts. Columns named like the new
    ones are replaced.
    """
    if not 0 < window < 64:
        raise ValueError("a window has 1 to 63 words")
    key = F.xxhash64(id_column, text_column)
    kept = [c for c in documents.columns if c not in FOUND]
    windows = written(benchmark_windows(benchmark.select(F.col("item_id").cast("string").alias("item"), "text"), window)
                      .withColumn("phrase_id", F.xxhash64("phrase")), "windows")
    places = written(phrase_places(documents.select(key.alias("document"), F.col(text_column).alias("text")),
                                   windows.select("phrase_id", "phrase").distinct(), slop), "places")
    exact = places.where("exact")
    hit = exact.select("document", F.explode(F.expr("sequence(start, start + size - 1)")).alias("position")) \
        .distinct().groupBy("document").agg(F.count("*").alias("n_hit"))
    items = exact.select("document", "phrase_id").distinct().join(windows.select("phrase_id", "item"), "phrase_id") \
        .select("document", "item").distinct().groupBy("document").agg(F.sort_array(F.collect_set("item")).alias("items"))
    near = places.where("not exact").groupBy("document").agg(F.count("*").alias("n_near"))
    found = written(hit.join(items, "document", "left").join(near, "document", "full"), "found")
    rows = documents.select(F.struct(*kept).alias("row"), key.alias("document"),
                            F.size(words_of(text_column)).cast("long").alias("n_words"))
    return rows.join(found, "document", "left").select(
        "row.*", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contamination_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the words and items that it shares with the benchmark in runs of ten words."""
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(documents, corpus_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_near")
