"""Finds benchmark passages in documents by a prefix-filtered containment join.

A document holds an item's passage only if it holds every word of it.  So the
passage's rarest word, the shortest prefix in order of rarity, is all that has
to be joined.  A match fixes where the passage would lie; those that would
stick out of the document are dropped, and the rest are compared word for word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.staging import Staging

# ASCII characters that are no digit or letter separate words.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 13
# Rows of two numbers each that may be broadcast.
SMALL_TABLE = 1_000_000


def cased_words(text: Column) -> Column:
    """Words of a text as they are written; a null text has none.

    Splitting takes a small part of the time that extracting every word does.
    """
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN), "")


def lowered(text: Column) -> Column:
    """A-Z as a-z and all else as it is; the general function is the faster one where it does the same."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words_of(text: Column) -> Column:
    """Words of a text with A-Z read as a-z."""
    return cased_words(lowered(text))


def _rarest_words(docs: DataFrame, items: DataFrame, text: str, staging: Staging) -> DataFrame:
    """The rarest word of each window of each item, with the word after it: ``item``, ``word``, ``next``, ``at`` (place in the item).

    The last word of a window is left aside, so that ``next`` is in the window too; a single word has none.
    """
    spread = items.select("item", F.posexplode("item_words").alias("at", "word"))
    vocabulary = staging.keep(spread.select("word").distinct(), "vocabulary")
    counts = (docs.select(F.explode(cased_words(F.col(text))).alias("own")).select(lowered(F.col("own")).alias("word")).join(vocabulary, "word").groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    ranked = (spread.join(counts, "word", "left").groupBy("item")
              .agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("words")))
    by_rarity = F.transform("words", lambda w: F.struct(w["n"].alias("n"), w["word"].alias("word"), w["at"].alias("at")))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW, F.lit(0)) + 1)
    length = F.greatest(F.least(F.size("words"), F.lit(WINDOW)) - 1, F.lit(1))
    return (ranked.withColumn("words", by_rarity)
            .select("item", F.explode(F.transform(starts, lambda s: F.array_min(F.slice("words", s, length)))).alias("rarest"), "words")
            .select("item", "rarest.word", F.get("words", F.col("rarest.at") + 1)["word"].alias("next"), "rarest.at").distinct())


def find_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """Adds ``n_words``, ``n_hit`` and ``item_ids`` to each document.

    A window is ``WINDOW`` consecutive words of an item, or a shorter item as a
    whole.  A word of a document is hit if it lies in an occurrence of a window;
    ``item_ids`` are the items with occurrences, sorted as strings.  Items
    without an id or without words are left out.  Rows that repeat a document
    get the same result.  ``docs`` may have any columns besides; ones with the
    names of results are replaced.

    The items' words are written before they are joined, so that Spark knows
    their size: it broadcasts them while they are small and shuffles otherwise.
    """
    staging = Staging(docs.sparkSession, "passages")
    items = (items.where(F.col(item_key).isNotNull())
             .select(F.col(item_key).cast("string").alias("item"), words_of(F.col(item_text)).alias("item_words"))
             .where(F.size("item_words") > 0).distinct())
    # Items that share an id stay apart while they are matched.
    items = staging.keep(items.withColumn("item", F.struct("item", F.xxhash64("item_words").alias("part"))), "items")
    rarest = staging.keep(_rarest_words(docs, items, text, staging), "rarest")
    places = (docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_hash"), cased_words(F.col(text)).alias("w"))
              .select("_key", "_hash", F.size("w").alias("n"), F.posexplode(F.arrays_zip(F.col("w").alias("word"), F.slice("w", 2, F.size("w")).alias("after"))).alias("place", "own"))
              .select("_key", "_hash", "n", "place", lowered(F.col("own.word")).alias("word"), F.col("own.after").alias("after")))
    found = (places.join(rarest, "word").where(F.col("next").isNull() | (F.col("next") == lowered(F.col("after")))).select("_key", "_hash", "n", "item", (F.col("place") - F.col("at")).alias("shift"))
             .groupBy("_key", "_hash", "n", "item").agg(F.collect_set("shift").alias("shifts"))
             .join(items, "item"))
    span = F.least(F.size("item_words"), F.lit(WINDOW))
    fits = F.filter("shifts", lambda s: (s + F.size("item_words") - span >= 0) & (s + span <= F.col("n")))
    maybe = staging.keep(found.withColumn("shifts", fits).where(F.size("shifts") > 0).groupBy("_key", "_hash")
                         .agg(F.collect_list(F.struct("item", "item_words", "shifts", span.alias("span"))).alias("_found")), "candidates")

    def occurrences(c: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(c["item_words"]) - c["span"])
        at = lambda shift: F.transform(
            F.filter(starts, lambda s: (shift + s >= 0) & (shift + s + c["span"] <= F.size("_words"))
                     & (F.slice("_words", F.greatest(shift + s, F.lit(0)) + 1, c["span"]) == F.slice(c["item_words"], s + 1, c["span"]))),
            lambda s: F.struct(c["item"]["item"].alias("item"), (shift + s).alias("start"), c["span"].alias("span")))
        return F.flatten(F.transform(c["shifts"], at))

    def same(own: DataFrame, found: DataFrame) -> Column:
        return own["_own"].eqNullSafe(found["_key"]) & (own["_own_hash"] == found["_hash"])

    texts = docs.select(F.col(key).alias("_own"), F.xxhash64(text).alias("_own_hash"), F.col(text).alias("_text"))
    keys = maybe.select("_key", "_hash")
    if keys.count() <= SMALL_TABLE:  # then only the texts that may hold a passage are shuffled, if any
        texts = texts.join(F.broadcast(keys), same(texts, keys), "left_semi")
    hits = texts.join(maybe, same(texts, maybe)).withColumn("_words", words_of(F.col("_text")))
    hits = staging.keep(hits.select("_key", "_hash", "_words", "_found"), "compared")
    hits = hits.select("_key", "_hash", F.flatten(F.transform("_found", occurrences)).alias("hits"))
    hit = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["span"] - 1))))
    names = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item"])))
    hits = staging.keep(hits.select("_key", "_hash", F.size(hit).alias("_hit"), names.alias("_names")), "hits")
    hits = hits.where("_hit > 0").dropDuplicates(["_key", "_hash"])
    # Words are counted before the join: a caller that doesn't want the texts leaves them behind.
    counted = docs.drop("n_words", "n_hit", "item_ids").withColumns({
        "_own": F.col(key), "_own_hash": F.xxhash64(text), "n_words": F.size(cased_words(F.col(text))).cast("long")})
    return counted.join(hits, same(counted, hits), "left").withColumns({
        "n_hit": F.coalesce("_hit", F.lit(0)).cast("long"),
        "item_ids": F.coalesce("_names", F.array().cast("array<string>")),
    }).drop("_own", "_own_hash", "_key", "_hash", "_hit", "_names")
