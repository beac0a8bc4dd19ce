"""Benchmark decontamination: find documents that quote evaluation items.

An item is contained in a document where a window of its consecutive words
occurs there.  The join is prefix-filtered: a document can hold a window only
if it holds the window's rarest word, so that one word is the join key; the
word's place in the window then fixes where the window would start, which
bounds the position and length, and the words themselves are compared last.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.llm.common import bounded_broadcast, written

#: What lies between words, after A-Z have become a-z.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_list(text: Column) -> Column:
    """Words of a text: digits, letters and everything beyond ASCII; only A-Z are lower-cased."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def item_windows(items: DataFrame, window: int = 10, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows of the items: ``window`` (words), ``length`` and ``items`` (their ids as text).

    An item shorter than the window is one window; an item without words has none.
    """
    words = items.select(F.col(item_id).cast("string").alias("item"), word_list(F.col(text)).alias("words"))
    words = words.where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (words.select("item", "words", F.explode(starts).alias("start"))
            .select("item", F.slice("words", F.col("start"), F.lit(window)).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items"))
            .withColumn("length", F.size("window")))


def _prefixes(words: DataFrame, windows: DataFrame) -> DataFrame:
    """Add to each window its rarest word in the documents (``prefix``) and that word's ``place``.

    Windows with a word that no document holds drop out: they occur nowhere.
    """
    vocabulary = windows.select(F.explode("window").alias("token")).distinct()
    vocabulary, _ = bounded_broadcast(vocabulary, F.octet_length("token") + 32)
    counts = (words.select(F.explode("words").alias("token")).join(vocabulary, "token")
              .groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    tokens = windows.select("window", F.posexplode("window").alias("place", "token"))
    rarest = (tokens.join(counts, "token", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token", "place")).alias("rarest")))
    return (windows.join(rarest.where("rarest.n > 0"), "window")
            .select("window", "length", "items", F.col("rarest.token").alias("prefix"), F.col("rarest.place").alias("place")))


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 10, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Per document, how many of its words lie inside windows of benchmark items, and of which items.

    Columns: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items`` (sorted
    ids as text), ``contaminated`` and ``text_key`` (64-bit hash of the text).

    A null or empty text has no words.  Rows equal in id and text count once;
    equal ids with different texts give a row each.  Null ids are kept.  Items
    without an id mark words as hit but are not listed.  Other columns are ignored.
    """
    words = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"),
                        word_list(F.col(text)).alias("words"))
    windows = written(item_windows(items, window), "benchmark-windows")
    keyed = written(_prefixes(words, windows), "benchmark-prefixes")
    keyed, small = bounded_broadcast(keyed, F.octet_length(F.array_join("window", " ")) + 16 * F.size("items") + 128)

    placed = words.select("doc_id", "text_key", F.size("words").alias("n_words"), "words",
                          F.posexplode_outer("words").alias("pos", "token"))
    if small:
        placed = placed.withColumn("first", F.lit(0))
    else:
        # A shuffled row carries only the words that a window around it can reach.
        placed = (placed.withColumn("first", F.greatest(F.col("pos") - (window - 1), F.lit(0)))
                  .withColumn("words", F.slice("words", F.col("first") + 1, F.lit(2 * window - 1))))
    start = F.col("pos") - F.col("place")
    found = ((F.col("token") == F.col("prefix")) & (start >= 0) & (start + F.col("length") <= F.col("n_words"))
             & (F.slice("words", F.greatest(start - F.col("first") + 1, F.lit(1)), F.col("length")) == F.col("window")))
    hits = (placed.join(keyed, found, "left")
            .where(F.col("length").isNotNull() | F.coalesce(F.col("pos") == 0, F.lit(True)))
            .select("doc_id", "text_key", "n_words", "items",
                    F.when(F.col("length").isNotNull(), F.struct(start.alias("start"), (start + F.col("length")).alias("end"))).alias("span")))
    # Spans of one document, in order: each adds the words beyond the furthest end so far.
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")),
        lambda done, span: F.struct(
            (done["hit"] + F.greatest(span["end"] - F.greatest(span["start"], done["end"]), F.lit(0))).alias("hit"),
            F.greatest(span["end"], done["end"]).alias("end")),
        lambda done: done["hit"])
    return (hits.groupBy("doc_id", "text_key")
            .agg(F.max("n_words").alias("n_words"), F.collect_set("span").alias("spans"), F.collect_set("items").alias("items"))
            .select("doc_id", F.greatest("n_words", F.lit(0)).cast("long").alias("n_words"), covered.cast("long").alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"), "text_key")
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items",
                    (F.col("n_hit") > 0).alias("contaminated"), "text_key"))


def without_benchmarks(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Keep the documents that share no window of words with a benchmark item; columns stay as they are."""
    found = benchmark_overlap(docs, items, window).where("contaminated")
    found = written(found.select("text_key", F.col("doc_id").alias("found_id")), "contaminated")
    same = (F.xxhash64(docs["text"]) == found["text_key"]) & docs["doc_id"].eqNullSafe(found["found_id"])
    return docs.join(found, same, "left_anti")
