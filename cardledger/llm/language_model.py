"""Scoring texts with language models counted from a corpus.

The main model predicts each byte from up to four bytes before it, by partial
matching: where the context has been seen with the byte, their counts decide;
where not, the context's escape probability passes the rest on to the context one
byte shorter, which leaves out the bytes that the longer one had (symbol
exclusion).  Contexts of every length are counted over all training texts, and a
text's score is the sum of its bytes' log10 probabilities.

Beside it stands a plain model of single words with add-one smoothing.  Neither
model has a size limit: what is frequent travels to the texts, and the texts'
other words and bytes travel to the written tables of the models.

Null texts count as empty (their score is 0, and one end token in the word model).
Equal texts get equal scores.  An empty training set leaves all bytes equally
likely.  Rows with equal ids are scored as one document; ids should be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.words import LOWER, NOT_SPACE, mix, slices, split_words
from cardledger.storage import new_work_path

CONTEXT = 4
#: A (context, byte) pair that makes up one in so many bytes of the texts is sent to every task,
#: so at most as many pairs are; all others are joined.
COMMON_PAIRS = 2_000_000
#: Most frequent words sent to every task; all others are joined.
COMMON_WORDS = 200_000

#: Stands for the end of a text among the word hashes.
END = 0x0123456789ABCDEF
WORD, BYTES = 0, 1


def contexts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """For each byte of the buffer, the four bytes before it as a number; before a text come line breaks."""
    padded = np.concatenate([np.full(CONTEXT, 0x0A, np.uint8), data])
    before = np.ndarray(len(data), "<u4", padded, strides=(1,)).astype(np.int64)
    for k in range(1, CONTEXT):  # byte k of a text has k own bytes before it, the highest of the number
        at = text_starts[:-1] + k
        at = at[at < text_starts[1:]]
        own = np.int64((1 << 32) - (1 << (8 * (CONTEXT - k))))
        before[at] = (before[at] & own) | np.int64(0x0A0A0A0A & ((1 << (8 * (CONTEXT - k))) - 1))
    before[text_starts[:-1]] = 0x0A0A0A0A
    return before


def in_texts(text_starts: np.ndarray) -> np.ndarray:
    """Marks the buffer's bytes but for the line break that ends each text there."""
    inside = np.ones(text_starts[-1], bool)
    inside[text_starts[1:] - 1] = False
    return inside


def with_next_byte(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """For each byte of the texts, its context and the byte itself as the number's highest."""
    return (contexts(data, text_starts) | (data.astype(np.int64) << (8 * CONTEXT)))[in_texts(text_starts)]


def tally(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at, distinct = pd.factorize(codes)
    return distinct, np.bincount(at, minlength=len(distinct))


def count_corpus(texts: DataFrame, training: Column) -> DataFrame:
    """kind, key, n, uses: how often each word (by its hash) and each five bytes in a row occur in training, and in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            learnt = batch.column("training").to_numpy(zero_copy_only=False).astype(bool)
            words = split_words(batch.column("text"), NOT_SPACE)
            fives = with_next_byte(words.data, words.text_starts)
            words.data = LOWER[words.data]
            for kind, codes, sizes in ((WORD, words.hashes(), words.counts), (BYTES, fives, np.diff(words.text_starts) - 1)):
                at, keys = pd.factorize(codes)
                uses = np.bincount(at, minlength=len(keys))
                n = np.bincount(at[np.repeat(learnt, sizes)], minlength=len(keys))
                keys = keys.astype(np.uint64).view(np.int64)
                if kind == WORD:
                    keys, n, uses = np.append(keys, END), np.append(n, learnt.sum()), np.append(uses, batch.num_rows)
                yield pa.record_batch([pa.array(np.full(len(keys), kind, np.int32)), *map(pa.array, (keys, n, uses))], names=["kind", "key", "n", "uses"])

    marked = texts.select("text", F.coalesce(training, F.lit(False)).alias("training"))
    counted = marked.mapInArrow(count, "kind int, key long, n long, uses long")
    return counted.groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def byte_chances(pairs: DataFrame) -> DataFrame:
    """key and chance: the probability of each pair's byte after its context.

    ``pairs`` has key (as ``with_next_byte`` makes it) and n, its count in training,
    which is 0 for pairs that only need a probability.  The contexts grow byte by byte;
    a context has 256 pairs at most, and so has a pair among those one byte longer.
    """
    # Before any context, all bytes are alike.
    shorter = {"n": F.lit(1), "total": F.lit(256), "escape": F.lit(0.0), "chance": F.lit(1 / 256)}
    found = None
    for length in range(CONTEXT + 1):
        own = pairs.groupBy(F.shiftright("key", 8 * (CONTEXT - length)).alias("key")).agg(F.sum("n").alias("n"))
        if found is None:
            own = own.withColumns({f"{name}_before": value for name, value in shorter.items()})
        else:
            before = found.select(F.col("key").alias("shorter"), *(F.col(name).alias(f"{name}_before") for name in shorter))
            own = own.withColumn("shorter", F.shiftright("key", 8)).join(before, "shorter")
        context = Window.partitionBy(F.col("key").bitwiseAND(F.lit((1 << (8 * length)) - 1)))
        own = own.withColumns({
            "total": F.sum("n").over(context),
            "kinds": F.sum((F.col("n") > 0).cast("int")).over(context),
            "covered": F.sum(F.when(F.col("n") > 0, F.col("n_before")).otherwise(0)).over(context),
        })
        escape = F.when(F.col("total") == 0, 1.0).when(F.col("kinds") == 256, 0.0).otherwise(F.col("kinds") / (F.col("total") + F.col("kinds")))
        # What the shorter context gives to bytes that this one has not had: symbol exclusion.
        left = F.col("escape_before") + (1 - F.col("escape_before")) * (F.col("total_before") - F.col("covered")) / F.greatest("total_before", F.lit(1))
        own = own.withColumns({"escape": escape, "left": left})
        chance = F.when(F.col("n") > 0, (1 - F.col("escape")) * F.col("n") / F.col("total")).otherwise(F.col("escape") * F.col("chance_before") / F.col("left"))
        found = own.select("key", "n", "total", "escape", chance.alias("chance"))
    return found.select("key", "chance")


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Scores all documents by models of those that ``training`` selects.

    Returns doc_id, n_tokens (words in lower case, and one end), n_known (those
    that occur in training), train_tokens, base_score (log10 probability by the
    word model with add-one smoothing) and score (by the byte model).
    """
    spark = documents.sparkSession
    place = new_work_path(spark, "corpus-counts")
    count_corpus(documents, training).write.parquet(place)
    counts = spark.read.parquet(place)
    words = counts.where((F.col("kind") == WORD) & (F.col("n") > 0)).select("key", "n")
    tokens, distinct, ends = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.max(F.when(F.col("key") == END, F.col("n"))), F.lit(0))).first()
    common = words.orderBy(F.desc("n"), "key").limit(COMMON_WORDS).toArrow().sort_by("key")

    pairs = counts.where(F.col("kind") == BYTES).select("key", "n", "uses")
    place = new_work_path(spark, "byte-chances")
    byte_chances(pairs).join(pairs.select("key", "uses"), "key").select("key", "uses", F.log10("chance").alias("weight")).write.parquet(place)
    pairs = spark.read.parquet(place)
    size = pairs.agg(F.coalesce(F.sum("uses"), F.lit(0))).first()[0]
    is_common = F.col("uses") >= size / COMMON_PAIRS
    common_pairs = pairs.where(is_common).select("key", "weight").toArrow().sort_by("key")
    columns = lambda found: [found.column(i).to_numpy() for i in range(2)]
    common_keys, common_n = columns(common)
    shared = spark.sparkContext.broadcast(((common_keys, np.log10(common_n + 1.0)), tuple(columns(common_pairs))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = batch.num_rows
            text = split_words(batch.column("text"), NOT_SPACE)
            fives = with_next_byte(text.data, text.text_starts)
            text.data = LOWER[text.data]
            # One row of its own for each text, then its rarer words and pairs.
            own, kinds = np.arange(rows), [np.full(rows, WORD, np.int32)]
            at_row, keys, n, sums = [own], [mix(own.astype(np.uint64)).view(np.int64)], [np.zeros(rows, np.int64)], []
            for kind, codes, sizes in ((WORD, text.hashes(), text.counts), (BYTES, fives, np.diff(text.text_starts) - 1)):
                known, weights = shared.value[kind]
                codes, distinct = pd.factorize(codes)
                distinct = distinct.astype(np.uint64).view(np.int64)
                at = np.minimum(np.searchsorted(known, distinct), max(0, len(known) - 1))
                common = (known[at] == distinct if len(known) else np.zeros(len(distinct), bool))[codes]
                row = np.repeat(own, sizes)
                sums += [np.bincount(row[common], minlength=rows).astype(float), np.bincount(row[common], weights[at[codes[common]]], rows)]
                rare, times = tally(row[~common] * len(distinct) + codes[~common])
                kinds.append(np.full(len(rare), kind, np.int32))
                at_row.append(rare // max(1, len(distinct)))
                keys.append(distinct[rare % max(1, len(distinct))])
                n.append(times)
            at_row, *others = map(np.concatenate, (at_row, kinds, keys, n))
            nothing = np.zeros(len(at_row) - rows)
            others += [np.concatenate([x, nothing]) for x in (text.counts + 1.0, sums[0], sums[1], sums[3])]
            yield pa.record_batch([batch.column("doc_id").take(pa.array(at_row)), *map(pa.array, others)], names=["doc_id", "kind", "key", "n", "tokens", "known", "logs", "score"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    parts = documents.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, kind int, key long, n long, tokens double, known double, logs double, score double")
    weights = words.select(F.lit(WORD).alias("kind"), "key", F.log10(F.col("n") + 1.0).alias("weight"))
    weights = weights.unionByName(pairs.where(~is_common).select(F.lit(BYTES).alias("kind"), "key", "weight"))
    found = parts.join(weights, ["kind", "key"], "left")
    joined = lambda kind, value: F.sum(F.when((F.col("kind") == kind) & F.col("weight").isNotNull(), value).otherwise(0))
    found = found.groupBy("doc_id").agg(
        F.sum("tokens").cast("long").alias("n_tokens"),
        (F.sum("known") + joined(WORD, F.col("n")) + int(ends > 0)).cast("long").alias("n_known"),
        (F.sum("logs") + joined(WORD, F.col("n") * F.col("weight"))).alias("logs"),
        (F.sum("score") + joined(BYTES, F.col("n") * F.col("weight"))).alias("score"),
    )
    total = float(np.log10(tokens + distinct + 1.0))
    return found.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + float(np.log10(ends + 1.0)) - F.col("n_tokens") * total).alias("base_score"),
        "score",
    )
