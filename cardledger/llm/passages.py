"""Removing passages that documents share, word for word.

A window of ``window_words`` words that begins in more than one place of the
corpus is repeated, and all words that repeated windows cover are removed.

Windows are dealt to shards by their content: by the smallest hash among the
``ANCHOR`` words long runs inside them.  Neighbouring windows mostly have the same
such anchor and travel as one segment, and equal windows always meet.  Anchors that
occur once in the corpus prove all their windows unique; these go no further.  Where
too many different segments share an anchor, as around a passage that very many
documents quote, each of their windows travels alone under its own hash.  Each
shard puts its distinct segments, with their numbers of copies, into a compressed
FM-index.  The segments are then streamed through it, and backward search tells
which of their windows occur at least twice.

Null texts count as empty; texts shorter than a window keep all words; an empty
table gives an empty result.  Rows with equal ids must not occur.  Other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.components import written
from cardledger.llm.fm_index import FMIndex
from cardledger.llm.words import NOT_SPACE, Words, mix, slices, split_words

ANCHOR = 10
#: Words that one index holds.
INDEX_WORDS = 1_000_000
#: Different segments that may share an anchor; beyond it their windows are dealt one by one.
CROWD = 16_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PLACE_BITS = np.uint64(28)


class Segments:
    """Neighbouring windows with one anchor, for a batch of texts."""

    def __init__(self, words: Words, window: int):
        hashes, n = words.hashes(), len(words.starts)
        self.row = self.start = self.windows = self.anchor = self.content = self.each = np.zeros(0, np.int64)
        if n < window:
            return
        power, inverse = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, f)]), dtype=np.uint64) for f in (_FACTOR, _INVERSE))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * power[:n], dtype=np.uint64)])
        run = lambda a, b: mix((sums[b] - sums[a]) * inverse[a])
        at = np.arange(n - ANCHOR + 1)
        anchors = run(at, at + ANCHOR)
        # The smallest hash in each window, and among equal ones the first: the place is in the low bits.
        least, reach, wanted = (anchors >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64), 1, window - ANCHOR + 1
        while reach < wanted:
            step = min(reach, wanted - reach)
            least, reach = np.minimum(least[:-step], least[step:]), reach + step
        place = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        text = np.repeat(np.arange(len(words.counts)), words.counts)
        whole = text[: len(place)] == text[window - 1 :]
        begins = np.flatnonzero(whole & np.concatenate([[True], (place[1:] != place[:-1]) | ~whole[:-1]]))
        ends = np.flatnonzero(whole & np.concatenate([(place[1:] != place[:-1]) | ~whole[1:], [True]])) + 1
        self.row, self.windows = text[begins], ends - begins
        self.start = begins - words.first[self.row]
        self.anchor = anchors[place[begins]].view(np.int64)
        self.content = run(begins, ends + window - 1).view(np.int64)
        own = np.flatnonzero(whole)
        self.each = run(own, own + window).view(np.int64)  # every window by itself, in the segments' order


def with_company(segments: DataFrame) -> DataFrame:
    """The segments whose anchor others have too, and how many have it (``times``).

    The numbers are written first: a join of two plain shuffles can split the rows of
    a very frequent anchor over many tasks.
    """
    several = written(segments.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1"), "shared-anchors")
    return segments.join(several, "anchor")


def find_repeats(documents: DataFrame, window_words: int = 35) -> DataFrame:
    """doc_id and repeats (first word, windows): a bit of ``windows`` marks each repeated window from there on."""
    if not ANCHOR <= window_words <= ANCHOR + 60:
        raise ValueError(f"window_words must be from {ANCHOR} to {ANCHOR + 60}")
    texts = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            s = Segments(split_words(batch.column("text"), NOT_SPACE), window_words)
            columns = (s.start.astype(np.int32), s.windows.astype(np.int32), s.anchor, s.content)
            yield pa.record_batch([batch.column("doc_id").take(pa.array(s.row)), *map(pa.array, columns)], names=["doc_id", "start", "n", "anchor", "content"])

    def cut_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            s = Segments(split_words(batch.column("text"), NOT_SPACE), window_words)
            ends = np.concatenate([[0], np.cumsum(s.windows)]).astype(np.int32)
            columns = (pa.array(s.start.astype(np.int32)), pa.array(s.anchor), pa.ListArray.from_arrays(pa.array(ends), pa.array(s.each)))
            yield pa.record_batch([batch.column("doc_id").take(pa.array(s.row)), *columns], names=["doc_id", "start", "anchor", "windows"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), NOT_SPACE)
            hashes = words.hashes()
            out: list[list] = [[], [], [], []]
            for first, segments in zip(words.first.tolist(), batch.column("segments").to_pylist()):
                for s in segments:
                    a = first + s["start"]
                    for column, value in zip(out, (s["anchor"], s["content"], s["copies"], hashes[a : a + s["n"] + window_words - 1].tobytes())):
                        column.append(value)
            yield pa.record_batch([*(pa.array(c, pa.int64()) for c in out[:3]), pa.array(out[3], pa.binary())], names=["anchor", "content", "copies", "words"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def searched(last: bool) -> pa.RecordBatch:
            nonlocal waiting
            group = pa.Table.from_batches(waiting)
            anchors = group.column("anchor").to_numpy()
            done = len(anchors) if last else int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
            waiting, group = group.slice(done).to_batches(), group.slice(0, done)
            texts = group.column("words").to_pylist()
            lengths = np.array([len(t) // 8 for t in texts], np.int64)
            found = np.zeros(0, np.int64)
            if done:
                index = FMIndex(np.frombuffer(b"".join(texts), np.uint64), lengths, group.column("copies").to_numpy())
                found = index.repeated_windows(lengths, window_words)
            some = np.flatnonzero(found)
            return pa.record_batch([pa.array(group.column(c).to_numpy()[some]) for c in ("anchor", "content")] + [pa.array(found[some])], names=["anchor", "content", "windows"])

        words, limit = 0, INDEX_WORDS
        for batch in batches:
            waiting.append(batch)
            words += batch.column("words").nbytes // 8
            if words >= limit:
                yield searched(last=False)
                words = sum(b.column("words").nbytes // 8 for b in waiting)
                limit = max(INDEX_WORDS, 2 * words)
        if waiting:
            yield searched(last=True)

    segments = texts.mapInArrow(cut, f"doc_id {kind}, start int, n int, anchor long, content long")
    shared = written(with_company(segments), "shared-segments")
    different = shared.where(F.col("times") > CROWD).select("anchor", "content").distinct()
    crowded = written(different.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor"), "crowded-anchors")
    if not crowded.isEmpty():
        alone = texts.mapInArrow(cut_windows, f"doc_id {kind}, start int, anchor long, windows array<long>").join(crowded, "anchor", "left_semi")
        alone = alone.select("doc_id", "start", F.posexplode("windows").alias("place", "anchor"))
        alone = alone.select("doc_id", (F.col("start") + F.col("place")).alias("start"), F.lit(1).alias("n"), "anchor", F.col("anchor").alias("content"))
        shared = shared.join(crowded, "anchor", "left_anti").unionByName(written(with_company(alone), "shared-windows"))

    example = F.min(F.struct("doc_id", "start", "n")).alias("example")
    distinct = shared.groupBy("anchor", "content").agg(F.count("*").alias("copies"), example)
    by_text = distinct.groupBy("example.doc_id").agg(F.collect_list(F.struct("example.start", "example.n", "anchor", "content", "copies")).alias("segments"))
    dealt = texts.join(by_text, "doc_id").select("text", "segments").mapInArrow(read, "anchor long, content long, copies long, words binary")
    found = dealt.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, "anchor long, content long, windows long")
    places = shared.join(found, ["anchor", "content"]).select("doc_id", F.struct("start", "windows").alias("place"))
    return places.groupBy("doc_id").agg(F.collect_list("place").alias("repeats"))


def remove_repeats(documents: DataFrame, window_words: int = 35) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text: the words that no repeated window covers, joined by spaces."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), NOT_SPACE)
            edges = np.zeros(len(words.starts) + 1, np.int64)  # +1 where cover begins, -1 where it ends
            for first, repeats in zip(words.first.tolist(), batch.column("repeats").to_pylist()):
                for place in repeats or ():
                    bits, at = place["windows"], first + place["start"]
                    for k in range(bits.bit_length()):
                        if bits >> k & 1:
                            edges[at + k] += 1
                            edges[at + k + window_words] -= 1
            kept = np.cumsum(edges[:-1]) == 0
            data, texts = words.data.tobytes(), []
            for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
                own = kept[a:b]
                texts.append(b" ".join([data[x:y] for x, y in zip(words.starts[a:b][own].tolist(), words.ends[a:b][own].tolist())]).decode())
            removed = np.add.reduceat(np.append(~kept, False).astype(np.int64), words.first[:-1]) * (words.counts > 0)
            yield pa.record_batch([batch.column("doc_id"), pa.array(words.counts), pa.array(removed), pa.array(texts, pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text")
    return texts.join(find_repeats(documents, window_words), "doc_id", "left").mapInArrow(remove, f"doc_id {kind}, n_words long, n_removed long, kept_text string")
