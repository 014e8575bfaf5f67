"""Words of many texts at once, as numpy arrays over an Arrow text column.

A batch of texts is laid out as one byte buffer in which every text ends with a
line break; words are byte spans in it.  Both word classes below separate words
by ASCII characters only, so working on UTF-8 bytes gives the same words as
working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds the memory of the arrays built on them.
SLICE_BYTES = 4 << 20

_BYTES = np.arange(256)
#: Everything except white space: ``[^\x20\x09-\x0D]``.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = (_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
#: Maps A-Z to a-z and leaves all other bytes.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_KEEP = np.array([(1 << (8 * i)) - 1 for i in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """Words of a batch of texts: byte spans, and where each text's words begin."""

    data: np.ndarray  # uint8, every text followed by one line break
    text_starts: np.ndarray  # byte position of each text, and the end
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        size = self.ends - self.starts
        out = mix((eight[self.starts] & _KEEP[np.minimum(size, 8)]) + size.astype(np.uint64) * _MULTIPLIER)
        rest, done = np.flatnonzero(size > 8), 8
        while rest.size:
            part = eight[self.starts[rest] + done] & _KEEP[np.minimum(size[rest] - done, 8)]
            out[rest] = mix(out[rest] * _MULTIPLIER + part)
            done += 8
            rest = rest[size[rest] > done]
        return out


def byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, each text followed by a line break (null: empty), and their starts."""
    empty, line_break = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
    joined = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), empty), empty, line_break)
    _, offsets, data = joined.buffers()
    starts = np.frombuffer(offsets, np.int64, len(joined) + 1, 8 * joined.offset)
    return np.frombuffer(data, np.uint8, starts[-1])[starts[0] :], starts - starts[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Words (maximal runs of ``word_bytes``) of each text; null texts have none."""
    data, text_starts = byte_buffer(texts)
    if lower:
        data = LOWER[data]
    inside = np.concatenate([[False], word_bytes[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    return Words(data, text_starts, starts, ends, np.searchsorted(starts, text_starts))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of about ``SLICE_BYTES`` of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths.astype(np.int64)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
