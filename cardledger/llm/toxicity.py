"""Scoring the toxicity of texts with a sparse logistic regression.

A text's features are its words, the beginnings of its longer words (which words of
one family share), its pairs of neighbouring words and its pairs with one word left
out between them.  All are hashed into buckets.  A feature counts once, however often
it occurs, and once more if it occurs three times or more.  The regression is fitted
by the FTRL-proximal rule: every weight has a learning rate of its own, and the L1
penalty leaves most weights at exactly zero, so the model that tasks receive is small
and most features of a text need no further work.

Null texts count as empty; empty texts get a score too.  Ids that occur several
times are scored row by row.  Without labelled rows of both kinds the score is the
share of toxic ones (0.5 without any labels).  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.words import ALPHANUMERIC, Words, mix, slices, split_words

#: Buckets of hashed features; features that occur often have as many of their own.
BUCKETS = 1 << 20
#: Lengths in bytes of the beginnings taken of longer words.
BEGINNINGS = range(4, 9)
#: Occurrences in a text from which a feature counts as frequent.
OFTEN = 3
#: Labelled texts the model is fitted on at most, taken in order of a hash of their ids.
SAMPLE = 8_000

_MULTIPLIER = 0x9E3779B97F4A7C15


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text and the bucket of every feature, repeats included."""
    whole, text, size = words.hashes(), np.repeat(np.arange(len(words.counts), dtype=np.int32), words.counts), words.ends - words.starts
    found = [(text, whole)]
    for length in BEGINNINGS:
        longer = np.flatnonzero(size > length)
        starts = words.starts[longer]
        beginnings = Words(words.data, words.text_starts, starts, starts + length, words.first).hashes()
        found.append((text[longer], ~beginnings))
    for gap in (1, 2):
        inside = text[gap:] == text[:-gap]
        kind = np.uint64(_MULTIPLIER * (2 * gap + 1) % (1 << 64))
        found.append((text[gap:][inside], mix(whole[:-gap] * kind + whole[gap:])[inside]))
    texts, hashes = (np.concatenate(part) for part in zip(*found))
    return texts, (hashes % np.uint64(BUCKETS)).astype(np.int32)


def counted(texts: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's features without repeats, and those that occur often once more; in order of texts."""
    keys, times = np.unique(texts.astype(np.int64) * (2 * BUCKETS) + buckets, return_counts=True)
    keys = np.sort(np.concatenate([keys, keys[times >= OFTEN] + BUCKETS]))
    return keys // (2 * BUCKETS), (keys % (2 * BUCKETS)).astype(np.int32)


@dataclass
class SparseRegression:
    bias: float
    buckets: np.ndarray  # those with a weight, in order
    weights: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        dense = np.zeros(2 * BUCKETS, np.float32)
        dense[self.buckets] = self.weights
        telling = (dense[:BUCKETS] != 0) | (dense[BUCKETS:] != 0)
        texts, found = features(words)
        kept = telling[found]
        texts, found = counted(texts[kept], found[kept])
        margin = self.bias + np.bincount(texts, dense[found], len(words.counts))
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(rows: list[np.ndarray], labels: np.ndarray, *, epochs: int = 4, rate: float = 2.0, smooth: float = 1.0,
        l1: float = 8.0, l2: float = 1.0, toxic_weight: float = 2.0) -> SparseRegression:
    """Fits a model to texts given as arrays of buckets, one text after the other.

    Toxic texts are rare, so each weighs as much as ``toxic_weight`` others.
    """
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    bias, nothing = float(np.log(share / (1 - share))), np.zeros(0)
    if len(np.unique(labels)) < 2:
        return SparseRegression(bias, nothing.astype(np.int32), nothing.astype(np.float32))
    pull, squares, squares_bias = np.zeros(2 * BUCKETS), np.zeros(2 * BUCKETS), 1.0

    def weights(at) -> np.ndarray:
        shrunk = np.sign(pull[at]) * l1 - pull[at]
        return np.where(np.abs(pull[at]) > l1, shrunk / ((smooth + np.sqrt(squares[at])) / rate + l2), 0)

    for _ in range(epochs):
        for at, label in zip(rows, labels):
            now = weights(at)
            error = 1 / (1 + np.exp(-np.clip(bias + now.sum(), -30, 30))) - label
            error *= toxic_weight if label else 1
            grown = squares[at] + error**2
            pull[at] += error - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * now
            squares[at] = grown
            squares_bias += error**2
            bias -= rate * error / np.sqrt(squares_bias)
    final = weights(slice(None))
    kept = np.flatnonzero(final)
    return SparseRegression(float(bias), kept.astype(np.int32), final[kept].astype(np.float32))


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SparseRegression:
    """A model of ``labels`` (doc_id, label 0 or 1) from at most ``sample`` of the labelled documents."""
    chosen = labels.where("label is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("place", F.xxhash64("doc_id", "text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, buckets = counted(*features(split_words(batch.column("text"), ALPHANUMERIC, lower=True)))
            ends = np.searchsorted(texts, np.arange(batch.num_rows + 1))
            found = pa.array([buckets[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
            yield pa.record_batch([batch.column("label").cast(pa.int32()), batch.column("place"), found], names=["label", "place", "buckets"])

    found = labelled.mapInArrow(extract, "label int, place long, buckets binary").toArrow().sort_by("place")  # rows come in any order
    rows = [np.frombuffer(row.as_buffer(), np.int32) for row in found.column("buckets")]
    return fit(rows, found.column("label").to_numpy().astype(np.float64))


def score_toxicity(documents: DataFrame, model: SparseRegression, column: str = "toxicity") -> DataFrame:
    """The documents with one more column, from 0 (harmless) to 1 (toxic); its name must be new."""
    if column in documents.columns:
        raise ValueError(f"the documents already have a column {column}")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.scores(split_words(batch.column("text"), ALPHANUMERIC, lower=True))
            yield pa.record_batch([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, column])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema]
    return documents.mapInArrow(score, ", ".join([*fields, f"`{column}` double"]))
