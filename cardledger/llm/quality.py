"""Scoring the quality of texts with a factorisation machine.

A text's features are its words, hashed into buckets, and figures on its structure
(length, share of capitals, punctuation, repetition and so on).  The model adds up
a weight for each feature and a product of low-rank vectors for each pair of them;
by the sum-of-squares identity the pairs cost no more time than the features.

Null texts count as empty; empty texts get a score too.  Ids that occur several
times are scored row by row.  Without labelled rows of both kinds the score is the
share of good ones (0.5 without any labels).  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.words import NOT_SPACE, Words, slices, split_words

#: Buckets of hashed words, and length of a feature's vector.
BUCKETS, RANK = 4096, 4
#: Labelled texts the model is fitted on at most, taken in order of a hash of their ids.
SAMPLE = 8_000
#: Bytes a word from which longer words make no more difference to a text's mean.
LONG_WORDS = 1000
#: Texts turned into features at once.
ROWS = 512

_BYTES = np.arange(256)
_CLASSES = (
    (_BYTES >= 0x41) & (_BYTES <= 0x5A),  # capitals
    (_BYTES >= 0x61) & (_BYTES <= 0x7A),
    (_BYTES >= 0x30) & (_BYTES <= 0x39),
    _BYTES >= 0x80,
    np.isin(_BYTES, list(b".,;:'")),
    np.isin(_BYTES, list(b"!?\"#$%&()*+-/<=>@[\\]^_`{|}~")),
    _BYTES == 0x0A,
)
STRUCTURE = len(_CLASSES) + 5


def features(words: Words, hashes: np.ndarray, a: int, b: int) -> np.ndarray:
    """Feature rows of texts a to b: word buckets of length 1, then the structure."""
    first, counts = words.first[a : b + 1], words.counts[a:b]
    inside = hashes[first[0] : first[-1]]
    rows = np.repeat(np.arange(b - a), counts)
    bags = np.bincount(rows * BUCKETS + (inside % np.uint64(BUCKETS)).astype(np.int64), minlength=(b - a) * BUCKETS).reshape(b - a, BUCKETS)
    distinct, most = (bags > 0).sum(1), bags.max(1)
    # A text's share of words that repeat the word two, or up to eight, places before.
    again = np.zeros(len(inside), bool)
    for step in (1, 2, 4, 8):
        again[step:] |= (inside[step:] == inside[:-step]) & (rows[step:] == rows[:-step])
    data, starts = words.data[words.text_starts[a] : words.text_starts[b]], words.text_starts[a:b] - words.text_starts[a]
    size = np.diff(words.text_starts[a : b + 1])
    shares = [np.add.reduceat(kind[data], starts, dtype=np.int64) / size for kind in _CLASSES]
    n = np.maximum(counts, 1)
    structure = [*shares, np.log1p(counts) / 10, np.minimum(size / n, LONG_WORDS) / 20, distinct / np.minimum(n, BUCKETS), most / n, np.bincount(rows, again, b - a) / n]
    bags = np.sqrt(bags, dtype=np.float32)
    bags /= np.maximum(np.linalg.norm(bags, axis=1, keepdims=True), 1e-6)
    return np.column_stack([bags, *structure]).astype(np.float32)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    means: np.ndarray  # of the structure figures
    scales: np.ndarray

    def standard(self, x: np.ndarray) -> np.ndarray:
        x[:, BUCKETS:] = np.clip((x[:, BUCKETS:] - self.means) / self.scales, -5, 5)
        return x

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log odds; the pairs' sum is half of (sum of vectors) squared less the squares' sum."""
        sums = x @ self.vectors
        return self.bias + x @ self.weights + 0.5 * ((sums**2).sum(1) - (x**2) @ (self.vectors**2).sum(1))

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(self.standard(x)), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, epochs: int = 12, rate: float = 0.05, penalty: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Fits by stochastic gradient steps with per-feature rates (Adagrad)."""
    random = np.random.default_rng(seed)
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    width = BUCKETS + STRUCTURE
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(width, np.float32), np.zeros((width, RANK), np.float32), np.zeros(STRUCTURE), np.ones(STRUCTURE))
    if len(np.unique(y)) < 2:
        return model
    model.vectors = random.normal(0, 0.01, (width, RANK)).astype(np.float32)
    model.means, model.scales = x[:, BUCKETS:].mean(0), x[:, BUCKETS:].std(0) + 1e-3
    x = model.standard(x)
    seen_w, seen_v = np.full(width, 1e-6, np.float32), np.full((width, RANK), 1e-6, np.float32)
    for _ in range(epochs):
        order = random.permutation(len(y))
        for at in range(0, len(y), 128):
            part = x[order[at : at + 128]]
            error = 1 / (1 + np.exp(-np.clip(model.margin(part), -30, 30))) - y[order[at : at + 128]]
            weighted = part * (error / len(part))[:, None].astype(np.float32)
            step_w = weighted.sum(0) + penalty * model.weights
            step_v = weighted.T @ (part @ model.vectors) - (weighted * part).sum(0)[:, None] * model.vectors + penalty * model.vectors
            seen_w += step_w**2
            seen_v += step_v**2
            model.weights -= rate * step_w / np.sqrt(seen_w)
            model.vectors -= rate * step_v / np.sqrt(seen_v)
            model.bias -= rate * float(error.mean())
    return model


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine:
    """A model of ``labels`` (doc_id, label 0 or 1) from at most ``sample`` of the labelled documents."""
    chosen = labels.where("label is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("place", F.xxhash64("doc_id", "text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), NOT_SPACE)
            hashes, label = words.hashes(), batch.column("label").cast(pa.int32())
            for a in range(0, batch.num_rows, ROWS):
                rows = features(words, hashes, a, b := min(a + ROWS, batch.num_rows))
                at = [np.flatnonzero(r) for r in rows]
                columns = [[i.astype("<u2").tobytes() for i in at], [r[i].astype("<f2").tobytes() for r, i in zip(rows, at)]]
                yield pa.record_batch([label.slice(a, b - a), batch.column("place").slice(a, b - a), *(pa.array(c, pa.binary()) for c in columns)], names=["label", "place", "at", "value"])

    found = labelled.mapInArrow(extract, "label int, place long, at binary, value binary").toArrow().sort_by("place")  # rows come in any order
    x = np.zeros((found.num_rows, BUCKETS + STRUCTURE), np.float32)
    for row, at, value in zip(x, found.column("at").to_pylist(), found.column("value").to_pylist()):
        row[np.frombuffer(at, "<u2")] = np.frombuffer(value, "<f2")
    return fit(x, found.column("label").to_numpy().astype(np.float32))


def score_quality(documents: DataFrame, model: FactorisationMachine, column: str = "quality_score") -> DataFrame:
    """The documents with one more column, from 0 (poor) to 1 (good); its name must be new."""
    if column in documents.columns:
        raise ValueError(f"the documents already have a column {column}")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), NOT_SPACE)
            hashes = words.hashes()
            parts = [model.scores(features(words, hashes, a, min(a + ROWS, batch.num_rows))) for a in range(0, batch.num_rows, ROWS)]
            yield pa.record_batch([*batch.columns, pa.array(np.concatenate(parts), pa.float64())], names=[*batch.schema.names, column])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema]
    return documents.mapInArrow(score, ", ".join([*fields, f"`{column}` double"]))
