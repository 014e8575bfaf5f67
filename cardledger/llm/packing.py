"""Packing tokenized documents into training sequences of a fixed length.

A document is its token ids and one end id.  Whole stretches of ``capacity``
ids fill a sequence each; what is left of a document is packed with others by
first-fit decreasing: pieces in order of falling length, each into the first
sequence with room for it, which a tournament tree over the sequences' free
room finds in logarithmic time.  Packing runs independently in groups of
documents that a hash of the id has mixed, so groups are alike, any number of
tasks share the work, and a repeated task packs the same way.

Null texts count as empty (their document is the end id alone).  An empty table
gives no pieces.  Rows with the same id are documents of their own, packed
separately.  Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.token_ids import encode_texts
from cardledger.llm.words import slices

#: Most pieces packed together; more leave less padding and need more memory.
GROUP_PIECES = 32_768

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(documents: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 4096, keep_ids: bool = False) -> DataFrame:
    """Every document's ids in pieces of at most ``capacity``.

    Returns doc_id, start (ids of the document before the piece), length,
    ids_crc32 (of the piece's ids as little-endian unsigned 32-bit numbers),
    doc_tokens (ids of the whole document) and, with ``keep_ids``, ids.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, bounds = encode_texts(batch.column("text"), tokenizer_file)
            out: dict[str, list] = {name: [] for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids")}
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), bounds.tolist(), bounds[1:].tolist()):
                document = np.append(ids[a:b], end_id).astype("<u4")
                for start in range(0, len(document), capacity):
                    piece = document[start : start + capacity]
                    for name, value in zip(out, (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(document), piece.astype(np.int32))):
                        out[name].append(value)
            if not keep_ids:
                del out["ids"]
            types = {"ids": pa.list_(pa.int32())}
            yield pa.record_batch([pa.array(v, types.get(k, pa.int64())) for k, v in out.items()], names=list(out))

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES + ", ids array<int>" * keep_ids)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset there; no bin holds more than ``capacity``."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)  # room[i]: most free room below node i; the leaves are the bins in order
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[piece]), 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[piece], offsets[piece] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 4096, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds sequence_id and offset (place in that sequence, without gaps) to pieces of length 1 to ``capacity``."""
    columns = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows, used = [], 0, 0

        def packed() -> pa.RecordBatch:
            nonlocal waiting, rows, used
            group = pa.Table.from_batches(waiting).combine_chunks()
            bins, offsets = first_fit_decreasing(group.column("length").to_numpy(), capacity)
            first = (group.column("task")[0].as_py() << 40) + used
            used, waiting, rows = used + int(bins.max()) + 1, [], 0
            return group.select(columns).append_column("sequence_id", pa.array(first + bins)).append_column("offset", pa.array(offsets)).to_batches()[0]

        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, group_pieces - rows)
                batch = batch.slice(part.num_rows)
                waiting, rows = [*waiting, part], rows + part.num_rows
                if rows == group_pieces:
                    yield packed()
        if rows:
            yield packed()

    mixed = F.xxhash64("doc_id")
    dealt = pieces.repartition(mixed).sortWithinPartitions(mixed, "doc_id", "start", "ids_crc32", "length")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.withColumn("task", F.spark_partition_id().cast("long")).mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 4096, keep_ids: bool = False) -> DataFrame:
    """Documents as pieces with their places in sequences: the columns of ``token_pieces`` and ``pack``."""
    return pack(token_pieces(documents, tokenizer_file, end_id, capacity, keep_ids), capacity)
