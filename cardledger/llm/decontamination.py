"""Finding passages of benchmark items in documents.

An item's windows are its runs of ``window_words`` words; an item with fewer is one
window.  A document is hit by every window that occurs in it word for word.

Both sides are joined on as few words as possible.  The words of each window are
ordered by rarity in the documents; an exact occurrence must hold all of them, so
the rarest alone (a prefix of length one) finds every candidate.  The word's place
in the window gives the only place where the window can begin, which must leave
room for the window's length in the document, and there the words are compared.
All of this is one scan of the documents against a table of windows, which is
broadcast if it has at most ``BROADCAST_WINDOWS`` rows.  Otherwise both sides are
shuffled; each word of a document then takes along only the words around it that a
window can reach.

Null and empty texts have no words; items without words have no windows.  Without
documents the result is empty, without items no document is hit.  Items of equal
id count once.  Rows of documents with equal ids are taken as one document; ids
should be unique.  Other columns are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters between words: ASCII other than digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_WINDOWS = 200_000


def split_at_separators(text: Column) -> Column:
    """The text's words, A-Z in lower case; one empty word ends the list, and may begin it."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.split(F.concat(lower, F.lit(" ")), SEPARATORS)


def item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """window (its words) and item_ids, one row per distinct window."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), F.filter(split_at_separators(F.col("text")), lambda w: w != "").alias("words"))
    last = F.greatest(F.size("words") - window_words, F.lit(0))
    windows = F.transform(F.sequence(F.lit(1), last + 1), lambda start: F.slice("words", start, window_words))
    return words.where("size(words) > 0").select("item_id", F.explode(windows).alias("window")).groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))


def find_windows(documents: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """doc_id, n_words, n_hit (words inside occurring windows) and item_ids (sorted), for every document."""
    windows = item_windows(items, window_words).withColumn("window_id", F.xxhash64("window"))
    bounded = windows.count() <= BROADCAST_WINDOWS
    small = F.broadcast if bounded else (lambda frame: frame)
    words = documents.select("doc_id", split_at_separators(F.col("text")).alias("words"))

    places = windows.select("window", F.posexplode("window").alias("place", "word"))
    vocabulary = places.select("word").distinct()
    frequency = words.select(F.explode_outer("words").alias("word")).join(small(vocabulary), "word").groupBy("word").count()
    rarest = places.join(frequency, "word").groupBy("window").agg(F.count("*").alias("known"), F.min(F.struct("count", "word", "place")).alias("rarest"))
    # Outer generators: the lists are never empty, and no filter splits the text once more.
    # A window with a word that no document has occurs nowhere.
    keys = windows.join(rarest, "window").where("known = size(window)").select(F.col("rarest.word").alias("key"), F.col("rarest.place").alias("place"), "window", "item_ids")
    n = F.size("words") - 1
    n_words = n - (F.col("words")[0] == "").cast("int") * (n > 0).cast("int")
    each = words.select("doc_id", "words", F.posexplode_outer("words").alias("position", "word"))
    begin, length = F.col("position") - F.col("place"), F.size("window")
    span = F.struct(begin.alias("begin"), (begin + length).alias("end"))
    if bounded:
        # The empty word that ends every document gives it a row of its own.
        end = documents.sparkSession.range(1).select(F.lit("").alias("key"), F.lit(0).alias("place"), F.array().cast("array<string>").alias("window"), F.array().cast("array<string>").alias("item_ids"))
        occurs = F.when(F.col("key") == "", F.col("position") == n).otherwise((begin >= 0) & (begin + length <= n) & (F.slice("words", F.greatest(begin, F.lit(0)) + 1, length) == F.col("window")))
        found = each.join(F.broadcast(keys.unionByName(end)), (F.col("word") == F.col("key")) & occurs)
        found = found.select("doc_id", F.when(F.col("key") == "", n_words).alias("n_words"), F.when(F.col("key") != "", span).alias("span"), "item_ids")
    else:
        reach = window_words - 1
        around = F.slice("words", F.greatest(F.col("position") - reach, F.lit(0)) + 1, 2 * reach + 1)
        each = each.where("word != ''").select("doc_id", "position", "word", around.alias("around"))
        first = F.least("position", F.lit(reach)) - F.col("place")  # where the window begins in the words around
        occurs = (begin >= 0) & (F.slice("around", F.greatest(first, F.lit(0)) + 1, length) == F.col("window"))
        found = each.join(keys, (F.col("word") == F.col("key")) & occurs).select("doc_id", F.lit(None).cast("int").alias("n_words"), span.alias("span"), "item_ids")
        found = found.unionByName(words.select("doc_id", n_words.alias("n_words")), allowMissingColumns=True)
    grouped = found.groupBy("doc_id").agg(F.max("n_words").cast("long").alias("n_words"), F.array_sort(F.collect_set("span")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
    start = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("reach"))
    union = F.aggregate("spans", start, lambda s, x: F.struct((s["hit"] + F.greatest(x["end"] - F.greatest(x["begin"], s["reach"]), F.lit(0))).alias("hit"), F.greatest(s["reach"], x["end"]).alias("reach")))
    return grouped.select("doc_id", "n_words", union["hit"].cast("long").alias("n_hit"), "item_ids")
