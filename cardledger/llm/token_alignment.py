"""Aligning the tokens of two tokenizers, and counting which of them go together.

Two tokenizers cut the same bytes differently.  Where tokens of both end at one byte, a
group ends; each token of a group is linked to all of the group's tokens on the other
side.  A pair of token ids counts as many documents as hold it linked.

The links form an inverted index.  Documents are taken in blocks; for every pair, a block
has bitmaps of its documents, as 64-bit words of which only those with a bit set are kept.
Bit k of a document's number of links says whether the document is in the pair's plane k.
The planes of a pair joined by OR, and their bits counted, give its documents; its links
are the planes' bits times 1, 2, 4 and so on.  Only pairs and counts are shuffled to add up
blocks.  The totals then come back to each block, whose planes hand them on to documents.

Texts that are null or empty, or that a tokenizer changes, have no tokens, groups or links.
Ids that occur several times are handled, and counted, row by row.  Only ``doc_id`` and
``text`` are read.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.components import written
from cardledger.llm.words import slices

#: How the byte-level tokenizer splits texts before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Links listed at once; groups of more are first reduced to their distinct tokens.
LINKS_AT_ONCE, LARGE_GROUP = 1 << 21, 64


class Tokenizers:
    """Side A, a byte-level vocabulary given as ranks; side B, a vocabulary of pieces with byte fallback."""

    def __init__(self, ranks_file: str, pieces_file: str):
        import sentencepiece
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bytes_of = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        every = range(self.pieces.vocab_size())
        self.piece_bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("\u2581", " ").encode() for i in every for p in [self.pieces.id_to_piece(i)]]
        self.lengths = (np.zeros(max(ranks.values()) + 1, np.int32), np.array([len(p) for p in self.piece_bytes], np.int32))
        for token, rank in ranks.items():
            self.lengths[0][rank] = len(token)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides for one text, none if the text does not survive the pieces."""
        if text:
            spaced = " " + text
            pieces = self.pieces.encode(text)
            if b"".join(map(self.piece_bytes.__getitem__, pieces)) == spaced.encode():
                return self.bytes_of.encode_to_numpy(spaced).astype(np.int32), np.array(pieces, np.int32)
        return np.zeros(0, np.int32), np.zeros(0, np.int32)

    @functools.cached_property
    def numbers(self) -> list[np.ndarray]:
        """Every id as text, followed by a comma or by the sign that ends a side of a group."""
        return [np.array([f"{i}{sign}" for i in range(len(self.lengths[side]))], object) for side in (0, 1) for sign in (",", "|;"[side])]


@functools.cache
def tokenizers(ranks_file: str, pieces_file: str) -> Tokenizers:
    """Loaded once in each worker."""
    return Tokenizers(ranks_file, pieces_file)


@dataclass
class Side:
    """One tokenizer's tokens of many texts in a row."""

    ids: np.ndarray
    first: np.ndarray  # index of each text's first token, and the number of tokens
    group: np.ndarray  # of each token

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


@dataclass
class Aligned:
    a: Side
    b: Side
    groups: np.ndarray  # index of each text's first group, and the number of groups

    def texts(self, numbers: list[np.ndarray]) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        places, signs = [], []
        for side, other in ((self.a, self.b), (self.b, self.a)):
            # Tokens of side A come before those of side B in a group.
            ahead = np.searchsorted(other.group, side.group, "left" if side is self.a else "right")
            places.append(np.arange(len(side.ids)) + ahead)
            signs.append(np.append(side.group[1:] != side.group[:-1], True)[: len(side.ids)])
        row = np.empty(len(self.a.ids) + len(self.b.ids), object)
        for k, side in enumerate((self.a, self.b)):
            row[places[k]] = np.where(signs[k], numbers[2 * k + 1][side.ids], numbers[2 * k][side.ids])
        ends = self.a.first + self.b.first
        return ["".join(row[i:j].tolist())[:-1] for i, j in zip(ends.tolist(), ends[1:].tolist())]


def align(texts: list[str | None], use: Tokenizers) -> Aligned:
    encoded = [use.encode(text) for text in texts]
    ids = [np.concatenate([np.zeros(0, np.int32), *side]) for side in zip(*encoded)]
    first = [np.cumsum([0, *map(len, side)]) for side in zip(*encoded)]
    ends = [np.cumsum(lengths[i], dtype=np.int64) for lengths, i in zip(use.lengths, ids)]
    size = int(ends[0][-1]) if len(ends[0]) else 0
    shared = np.zeros((2, size + 1), bool)
    for side, at in zip(shared, ends):
        side[at] = True
    closes = shared[0] & shared[1]
    before = np.cumsum(closes, dtype=np.int32) - closes
    a, b = (Side(i, f, before[at]) for i, f, at in zip(ids, first, ends))
    last = np.append(a.group, a.group[-1] + 1 if len(a.group) else 0)
    return Aligned(a, b, last[a.first])


def distinct(side: Side, large: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and number of the tokens, those of large groups without repeats; in order of groups."""
    much = large[side.group]
    if not much.any():
        return side.group, side.ids, np.ones(len(side.ids), np.int64)
    keys, times = np.unique(side.group[much].astype(np.int64) * vocabulary + side.ids[much], return_counts=True)
    group = np.concatenate([side.group[~much], keys // vocabulary])
    order = np.argsort(group, kind="stable")
    return group[order], np.concatenate([side.ids[~much], keys % vocabulary])[order], np.concatenate([np.ones((~much).sum(), np.int64), times])[order]


def added_up(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[starts], np.add.reduceat(numbers[order], starts) if len(starts) else numbers[:0]


def count_links(aligned: Aligned, vocabularies: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair (A id times B's vocabulary plus B id), text and number of links, in order of pairs and texts."""
    groups, texts = int(aligned.groups[-1]), len(aligned.groups) - 1
    size_a, size_b = (np.bincount(side.group, minlength=groups) for side in (aligned.a, aligned.b))
    large = size_a * size_b > LARGE_GROUP
    group, a, times_a = distinct(aligned.a, large, vocabularies[0])
    group_b, b, times_b = distinct(aligned.b, large, vocabularies[1])
    first_b = np.searchsorted(group_b, np.arange(groups + 1))
    width = np.diff(first_b)[group]
    text = np.searchsorted(aligned.groups, group, "right") - 1
    ends, found, at = np.cumsum(width), [(np.zeros(0, np.int64),) * 2], 0
    while at < len(a):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + LINKS_AT_ONCE, "right")))
        rows = np.repeat(np.arange(at, to), width[at:to])
        other = first_b[group[rows]] + np.arange(len(rows)) - np.repeat(ends[at:to] - width[at:to] - (ends[at - 1] if at else 0), width[at:to])
        keys = (a[rows].astype(np.int64) * vocabularies[1] + b[other]) * texts + text[rows]
        found.append(added_up(keys, times_a[rows] * times_b[other]))
        at = to
    keys, numbers = found[1] if len(found) == 2 else added_up(*(np.concatenate(part) for part in zip(*found)))
    return keys // max(texts, 1), keys % max(texts, 1), numbers


@dataclass
class Planes:
    """Compressed bitmaps: for each pair and plane, the words of 64 documents that are not empty."""

    pair: np.ndarray  # index of the pair
    plane: np.ndarray
    word: np.ndarray
    bits: np.ndarray

    TYPES = {"pair": "<i4", "plane": "<u1", "word": "<u2", "bits": "<u8"}

    @classmethod
    def of(cls, pair: np.ndarray, text: np.ndarray, links: np.ndarray) -> Planes:
        parts = []
        for plane in range(int(links.max(initial=0)).bit_length()):
            inside = np.flatnonzero(links >> plane & 1)
            keys = pair[inside] << 10 | text[inside] >> 6
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
            bits = np.bitwise_or.reduceat(np.uint64(1) << (text[inside] & 63).astype(np.uint64), starts)
            parts.append((keys[starts] >> 10, np.full(len(starts), plane), keys[starts] & 1023, bits))
        columns = zip(*parts) if parts else [[np.zeros(0, np.int64)]] * 4
        return cls(*(np.concatenate(c).astype(t) for c, t in zip(columns, cls.TYPES.values())))

    def documents(self, pairs: int) -> np.ndarray:
        """The number of documents of each pair: its planes joined by OR, and their bits counted."""
        keys = self.pair.astype(np.int64) << 10 | self.word
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[: len(keys)])
        joined = np.bitwise_or.reduceat(self.bits[order], starts) if len(starts) else self.bits
        return np.bincount(self.pair[order][starts], np.bitwise_count(joined), pairs).astype(np.int64)

    def hand_on(self, values: np.ndarray, texts: int) -> np.ndarray:
        """For each document, the sum of its links' values, given the value of each pair."""
        sums = np.zeros(-(-texts // 64) * 64, np.int64)
        for at in range(0, len(self.bits), 1 << 16):
            part = slice(at, at + (1 << 16))
            where = np.flatnonzero(np.unpackbits(self.bits[part].view(np.uint8), bitorder="little"))
            entry = where >> 6
            worth = values[self.pair[part]] << self.plane[part].astype(np.int64)
            np.add.at(sums, (self.word[part].astype(np.int64) << 6)[entry] + (where & 63), worth[entry])
        return sums[:texts]


#: Documents in a block at most; the words of a bitmap are numbered up to 1023.
BLOCK_ROWS = 1 << 16


def align_documents(documents: DataFrame, ranks_file: str, pieces_file: str) -> DataFrame:
    """doc_id and ``groups``, the aligned token ids as ``a1,a2|b1;a3|b2,b3``."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use = tokenizers(ranks_file, pieces_file)
        for batch in slices(batches):
            texts = align(batch.column("text").to_pylist(), use).texts(use.numbers)
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "groups"])

    return documents.select("doc_id", "text").mapInArrow(groups, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, groups string")


def index_links(documents: DataFrame, ranks_file: str, pieces_file: str) -> DataFrame:
    """The inverted index, one row per block: its documents, its pairs and their planes."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use, block = tokenizers(ranks_file, pieces_file), TaskContext.get().partitionId() << 32
        sizes = tuple(map(len, use.lengths))
        for batch in (part.slice(at, BLOCK_ROWS) for part in slices(batches) for at in range(0, part.num_rows, BLOCK_ROWS)):
            aligned = align(batch.column("text").to_pylist(), use)
            pair, text, links = count_links(aligned, sizes)
            starts = np.append(True, pair[1:] != pair[:-1])[: len(pair)]
            planes, pairs = Planes.of(np.cumsum(starts) - 1, text, links), pair[starts]
            rows = {
                "doc_id": batch.column("doc_id"),
                "n_a": pa.array(aligned.a.counts), "n_b": pa.array(aligned.b.counts), "n_groups": pa.array(np.diff(aligned.groups).astype(np.int64)),
                "n_links": pa.array(np.bincount(text, links, batch.num_rows).astype(np.int64)),
                "groups_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() if t else "" for t in aligned.texts(use.numbers)]),
            }
            counted = {"pair": pa.array(pairs), "documents": pa.array(planes.documents(len(pairs)))}
            lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in (pa.StructArray.from_arrays(list(r.values()), list(r)) for r in (rows, counted))]
            blobs = [pa.array([getattr(planes, name).tobytes()], pa.binary()) for name in Planes.TYPES]
            yield pa.record_batch([pa.array([block]), *lists, *blobs], names=["block", "rows", "pairs", *Planes.TYPES])
            block += 1

    rows = f"doc_id: {documents.schema['doc_id'].dataType.simpleString()}, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string"
    blobs = ", ".join(f"{name} binary" for name in Planes.TYPES)
    return documents.select("doc_id", "text").mapInArrow(index, f"block long, rows array<struct<{rows}>>, pairs array<struct<pair: long, documents: long>>, {blobs}")


def pair_counts(index: DataFrame, pieces: int) -> DataFrame:
    """pair, documents (that hold it linked), and whether no pair of the same A id has more."""
    counts = index.select(F.explode("pairs").alias("found")).groupBy("found.pair").agg(F.sum("found.documents").alias("documents"))
    counts = written(counts, "pairs").withColumn("a", F.floor(F.col("pair") / pieces))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))  # one row for each id of side A's vocabulary
    return counts.join(F.broadcast(most), "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def score_alignments(documents: DataFrame, ranks_file: str, pieces_file: str) -> DataFrame:
    """For each document: tokens of both sides, groups, links, and how common its links are.

    ``n_best`` counts the links whose pair is the most common one of its A id, and
    ``count_sum`` adds up the documents of all links' pairs.  ``groups_sha256`` is the hash
    of what ``align_documents`` returns, empty without tokens.
    """
    index = written(index_links(documents, ranks_file, pieces_file), "links")
    counts = pair_counts(index, tokenizers(ranks_file, pieces_file).pieces.vocab_size())
    held = index.select("block", F.explode("pairs").alias("found")).select("block", "found.pair")
    back = held.join(counts, "pair").groupBy("block").agg(F.collect_list(F.struct("pair", "documents", "best")).alias("totals"))
    joined = index.join(back, "block", "left")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            rows, totals = (block.column(name).flatten() for name in ("rows", "totals"))
            pair, documents, best = (c.to_numpy(zero_copy_only=False) for c in totals.flatten())
            order = np.argsort(pair)
            planes = Planes(*(np.frombuffer(block.column(name)[0].as_buffer(), kind) for name, kind in Planes.TYPES.items()))
            scores = [pa.array(planes.hand_on(of[order].astype(np.int64), len(rows))) for of in (best, documents)]
            yield pa.record_batch([*rows.flatten(), *scores], names=[f.name for f in rows.type] + ["n_best", "count_sum"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in index.schema["rows"].dataType.elementType)
    return joined.select("rows", "totals", *Planes.TYPES).mapInArrow(score, f"{fields}, n_best long, count_sum long")
