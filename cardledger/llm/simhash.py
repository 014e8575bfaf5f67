"""Groups of near-duplicate texts by 64-bit fingerprints.

A bit of a fingerprint is 1 if it is 1 in over half of the hashes of the text's
word shingles, so texts that differ a little differ in few bits.  Texts are linked
if at most ``max_bits`` bits differ, and groups are all that links connect.

To find the links, each fingerprint is mapped to its numbers of ones in 32 segments
of two bits.  The Manhattan distance of these numbers is never more than the
distance in bits.  The segments form eight blocks, of which at most ``max_bits``
can differ between linked fingerprints; so linked ones meet in a cell of the grid
that the other blocks' numbers form.  Within cells, the Manhattan distance rules
out most pairs and the fingerprints decide on the rest.

Only distinct fingerprints enter the cells, so equal texts cost nothing.  Large
cells are searched outwards from one fingerprint after another, leaving out what
has been reached, and report a tree of links, not all pairs.

Null and empty texts have fingerprint zero and are linked like any other.  Texts
with fewer words than a shingle are one shingle.  An empty table gives an empty
result; rows of equal ids are one document each with a row each; other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.components import components, written
from cardledger.llm.words import LOWER, NOT_SPACE, mix, slices, split_words

SEED, BLOCKS = 42, 8
#: Fingerprints of a cell that are compared pair by pair; larger cells are searched.
SMALL_CELL = 32
#: Cell entries handled at once.
ENTRIES = 400_000


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """The fingerprint of each text (uint64)."""
    words = split_words(texts, NOT_SPACE)
    size = words.ends - words.starts
    keep = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(keep, words.starts, 1)
    np.add.at(keep, words.ends + 1, -1)  # each word and one separator after it
    kept = np.cumsum(keep[:-1], dtype=np.int8) > 0
    joined = LOWER[words.data[kept]]
    ends = np.cumsum(size + 1) - 1
    joined[ends] = 0x20
    counts, n_words = words.counts, len(ends)
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), shingles)
    first = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + words.first[text]
    last = np.minimum(first + shingle_words, words.first[text + 1]) - 1
    data, digest = memoryview(joined.tobytes()), xxhash.xxh64_intdigest
    spans = zip((ends[first] - size[first]).tolist(), ends[last].tolist()) if n_words else ()
    hashes = np.fromiter((digest(data[a:b], SEED) for a, b in spans), np.uint64, len(text))
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(shingles)
    if len(full):
        begins = (np.cumsum(shingles) - shingles)[full]
        for bit in range(64):
            ones = np.add.reduceat(((hashes >> np.uint64(bit)) & np.uint64(1)).astype(np.int32), begins)
            out[full] |= (2 * ones > shingles[full]).astype(np.uint64) << np.uint64(bit)
    return out


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """Ones in each segment of two bits, in two bits each."""
    return prints - ((prints >> np.uint64(1)) & np.uint64(0x5555555555555555))


def manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum of the differences between two fingerprints' segment counts."""
    total = np.zeros(len(a), np.int64)
    for shift in range(0, 64, 2):
        x, y = ((c >> np.uint64(shift)) & np.uint64(3) for c in (a, b))
        total += np.abs(x.astype(np.int64) - y.astype(np.int64))
    return total


class Grid:
    """Cells in which fingerprints at most ``max_bits`` apart meet."""

    def __init__(self, max_bits: int):
        if not 0 <= max_bits < BLOCKS:
            raise ValueError(f"max_bits must be from 0 to {BLOCKS - 1}")
        width = 64 // BLOCKS
        chosen = list(combinations(range(BLOCKS), BLOCKS - max_bits))
        self.masks = np.array([sum(((1 << width) - 1) << (width * i) for i in blocks) for blocks in chosen], np.uint64)
        #: By which blocks are equal: the first choice of blocks within them.
        self.first = np.array([next((n for n, blocks in enumerate(chosen) if all(equal >> i & 1 for i in blocks)), 0) for equal in range(1 << BLOCKS)])

    def keys(self, counts: np.ndarray, choice: int | np.ndarray) -> np.ndarray:
        """The cell of segment counts for a choice of blocks."""
        return mix((counts & self.masks[choice]) ^ mix(np.atleast_1d(np.asarray(choice, np.uint64) + np.uint64(1))))

    def first_meeting(self, a: np.ndarray, b: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Whether linked fingerprints meet in cell ``key`` for the first of the choices in which they meet.

        A link left out elsewhere is not lost: its first cell connects the two, by
        links of its own or by such that earlier choices report in turn.
        """
        a, b = segment_counts(a), segment_counts(b)
        equal = np.packbits((a ^ b).view(np.uint8).reshape(-1, BLOCKS) == 0, axis=1, bitorder="little")[:, 0]
        return self.keys(a, self.first[equal]) == key


def cell_links(keys: np.ndarray, prints: np.ndarray, max_bits: int, grid: Grid) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links between fingerprints of equal key; keys are sorted.  With those of all cells they connect all groups."""

    def report(a: np.ndarray, b: np.ndarray, key: np.ndarray) -> None:
        new = grid.first_meeting(a, b, key)
        out.append((a[new], b[new]))

    bounds = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    sizes = np.diff(bounds)
    counts, out = segment_counts(prints), []
    small = np.repeat(sizes <= SMALL_CELL, sizes)
    for step in range(1, min(SMALL_CELL, int(sizes.max(initial=1)))):
        a = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        a = a[manhattan(counts[a], counts[a + step]) <= max_bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_bits]
        report(prints[a], prints[a + step], keys[a])
    for at in np.flatnonzero(sizes > SMALL_CELL):
        rest = np.unique(prints[bounds[at] : bounds[at + 1]])
        reached: list[np.uint64] = []
        while len(rest):
            if not reached:
                reached, rest = [rest[0]], rest[1:]
            center = reached.pop()
            near = np.bitwise_count(rest ^ center) <= max_bits
            if near.any():
                report(np.full(int(near.sum()), center), rest[near], keys[bounds[at]])
                reached += list(rest[near])
                rest = rest[~near]
    return out


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` apart."""
    grid = Grid(max_bits)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            counts = segment_counts(own)
            for choice in range(len(grid.masks)):
                yield pa.record_batch([pa.array(grid.keys(counts, choice).view(np.int64)), batch.column(0)], names=["cell", "fingerprint"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def found(last: bool) -> pa.RecordBatch:
            nonlocal waiting
            group = pa.Table.from_batches(waiting)
            keys, own = (group.column(i).to_numpy() for i in (0, 1))
            done = len(keys) if last else int(np.searchsorted(keys, keys[-1]))  # the last cell may go on
            waiting = group.slice(done).to_batches()
            links = [(a, b) for a, b in cell_links(keys[:done].view(np.uint64), own[:done].view(np.uint64), max_bits, grid) if len(a)] if done else []
            pairs = np.unique(np.concatenate([np.column_stack(x) for x in links]), axis=0) if links else np.zeros((0, 2), np.uint64)
            return pa.record_batch([pa.array(np.ascontiguousarray(pairs[:, i]).view(np.int64)) for i in (0, 1)], names=["a", "b"])

        rows, limit = 0, ENTRIES
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= limit:
                yield found(last=False)
                rows = sum(b.num_rows for b in waiting)
                limit = max(ENTRIES, 2 * rows)
        if waiting:
            yield found(last=True)

    cells = prints.select("fingerprint").mapInArrow(place, "cell long, fingerprint long")
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (long) and component_id, the smallest doc_id of the document's group."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own = fingerprints(batch.column("text"), shingle_words)
            yield pa.record_batch([batch.column("doc_id"), pa.array(own.view(np.int64))], names=["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    own = written(documents.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, fingerprint long"), "fingerprints")
    distinct = own.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    roots = components(link_fingerprints(distinct, max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = rooted.select("fingerprint", "root").join(smallest, "root").select("fingerprint", "component_id")
    return own.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
