"""Find benchmark text inside training documents and remove it.

Benchmark items become windows of consecutive normalised words, held in a
broadcast hash table under one of their words, the longest.  Documents are
scanned word by word against that table; where a word hits, the whole window
around it is compared.  Almost every word of a document is settled by one
lookup, and no window of a document is ever built unless its anchor word hits.

All work is done with DataFrame functions.  The windows are broadcast only up
to ``MAX_BROADCAST_WINDOWS``.  For a larger benchmark, the hashes of all runs of
words are joined with those of the windows by a shuffle, and the texts of
documents with a hit are compared afterwards; results are the same.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_WORDS = 10
# About 200 bytes each: 200 MB at most.
MAX_BROADCAST_WINDOWS = 1_000_000
# What separates words: every ASCII character that is neither a letter nor a digit.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _folded(c: Column | str) -> Column:
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def _words(text: str) -> Column:
    """Words in order; a separator at either end leaves an empty string there."""
    return F.split(F.coalesce(text, F.lit("")), SEPARATORS)


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the items: anchor word, its offset in the window, length, text and the items that hold it.

    An item with fewer than ``window`` words, but not none, is one window.
    """
    items = benchmark.select(F.col(id_col).cast("string").alias("item"),
                             F.array_remove(_words(text_col), "").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    grams = (items.withColumn("start", F.explode(starts))
             .select("item", F.split(_folded(F.array_join(F.slice("words", F.col("start"), F.lit(window)), " ")), " ").alias("gram")))
    longest = F.array_max(F.transform("gram", lambda w, i: F.struct(F.length(w).alias("n"), w.alias("anchor"), i.alias("offset"))))
    return (grams.groupBy("gram").agg(F.collect_set("item").alias("items")).withColumn("a", longest)
            .select("a.anchor", "a.offset", F.size("gram").alias("length"), F.array_join("gram", " ").alias("window"), "items"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", window: int = WINDOW_WORDS) -> DataFrame:
    """Which words of each document lie inside a window that a benchmark item also has.

    Returns one row per distinct pair of id and text: the id, ``text_key``
    (hash of the text), ``n_words``, ``hits`` (struct of the
    first word, counted from 1 with empty leading words left out, and the
    length of each window), ``n_hit`` (words inside any hit) and ``items``
    (sorted ids of the items, as strings).  A null text has no words.  A
    benchmark without words gives no hits.
    """
    windows = benchmark_windows(benchmark, item_col, "text", window)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), _words(text_col).alias("words"))
    hits = hits_by_anchor(texts, windows) if windows.count() <= MAX_BROADCAST_WINDOWS else hits_by_hash(texts, windows)
    inside = F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1)))
    return hits.select(F.col("id").alias(id_col), "text_key", F.col("n_words").cast("long").alias("n_words"), "hits",
                       F.size(F.array_distinct(inside)).cast("long").alias("n_hit"), "items")


def hits_by_anchor(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Words, hits and items of each text, found by looking every word up among the broadcast windows' anchors."""
    # An outer explode keeps the split from being computed a second time as a filter.
    scanned = (texts.select("id", "text_key", "words", F.posexplode_outer("words").alias("at", "word"))
               .join(F.broadcast(windows), F.lower(_folded("word")) == F.lower("anchor"), "left"))
    first = F.col("at") - F.col("offset")
    same = (first >= 0) & (_folded(F.array_join(F.slice("words", F.greatest(first, F.lit(0)) + 1, F.col("length")), " ")) == F.col("window"))
    # The first word of each document passes too: it carries the number of words, also of documents without a hit.
    kept = scanned.where((F.col("at") == 0) | same)
    empty_first = F.when(F.element_at("words", 1) == "", 1).otherwise(0)
    empty_last = F.when((F.size("words") > 1) & (F.element_at("words", -1) == ""), 1).otherwise(0)
    return (kept.select("id", "text_key", (F.size("words") - empty_first - empty_last).alias("n_words"),
                        F.when(same, F.struct((first + 1 - empty_first).alias("start"), "length")).alias("hit"),
                        F.when(same, F.col("items")).alias("items"))
            .groupBy("id", "text_key")
            .agg(F.max("n_words").alias("n_words"), F.collect_set("hit").alias("hits"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))


def hits_by_hash(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """The same as :func:`hits_by_anchor` for windows of any number; a run of words travels as one hash and its place."""
    texts = texts.withColumn("words", F.array_remove("words", ""))
    lengths = [r["length"] for r in windows.select("length").distinct().collect()]  # at most one for each word of a window

    def run(start: Column, length: Column) -> Column:
        return _folded(F.array_join(F.slice("words", start, length), " "))
    starts = F.when(F.size("words") >= F.col("length"), F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
    hashes = F.transform(starts, lambda i: F.struct(i.cast("int").alias("start"), F.xxhash64(run(i, F.col("length"))).alias("hash")))
    placed = (texts.select("id", "text_key", "words", F.explode(F.array(*map(F.lit, lengths))).alias("length"))
              .select("id", "text_key", "length", F.inline(hashes)))
    found = (placed.join(windows.select(F.xxhash64("window").alias("hash"), "length", "window", "items"), ["hash", "length"])
             .groupBy("id", "text_key").agg(F.collect_set(F.struct("start", "length", "window", "items")).alias("found")))
    sizes = texts.groupBy("id", "text_key").agg(F.max(F.size("words")).alias("n_words"))

    def joined(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        right = right.withColumnsRenamed({"id": "_id", "text_key": "_key"})
        return left.join(right, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), how).drop("_id", "_key")
    # Equal hashes are settled by the words themselves.
    same = (joined(texts, found, "inner")
            .select("id", "text_key", F.filter("found", lambda h: run(h["start"], h["length"]) == h["window"]).alias("found"))
            .groupBy("id", "text_key").agg(F.first("found").alias("found")))
    none = F.array().cast("array<struct<start: int, length: int, window: string, items: array<string>>>")
    return (joined(sizes, same, "left").withColumn("found", F.coalesce("found", none))
            .select("id", "text_key", "n_words", F.transform("found", lambda h: F.struct(h["start"].alias("start"), h["length"].alias("length"))).alias("hits"),
                    F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda h: h["items"])))).alias("items")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        window: int = WINDOW_WORDS) -> DataFrame:
    """Drop every document that shares a window of words with a benchmark item; all columns stay as they are."""
    overlap = benchmark_overlap(docs, benchmark, id_col, text_col, window=window).where("n_hit > 0")
    found = overlap.select(F.col(id_col).alias("_hit_id"), F.col("text_key").alias("_hit_key"))
    match = F.col(id_col).eqNullSafe(F.col("_hit_id")) & (F.xxhash64(text_col) == F.col("_hit_key"))
    return docs.join(found, match, "left_anti")


def document_benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark text in every document: words hit, items found and a digest of their ids."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_overlap(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
