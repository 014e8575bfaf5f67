"""Token ids of many texts at once, encoding each distinct word only once.

The tokenizer splits texts at white space, and between letters or digits and
punctuation, before it looks for word pieces.  So a text's ids are the ids of
its words in a row, and a word met before needs no further encoding.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pandas as pd
import pyarrow as pa

from cardledger.llm.words import LOWER, NOT_SPACE, Words, byte_buffer

#: Distinct words whose ids a worker keeps; beyond it the worker starts afresh.
KEPT_WORDS = 3_000_000
#: Words encoded in one call.
WORDS_A_CALL = 1000

_BYTES = np.arange(256)
_ALPHANUMERIC = np.isin(_BYTES, list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
#: Characters that may belong together with their neighbours: contractions, special tokens, beyond ASCII.
_JOINS = (_BYTES >= 0x80) | np.isin(_BYTES, list(b"'<|>"))
_KIND = np.where(~NOT_SPACE, 0, np.where(_JOINS, 3, np.where(_ALPHANUMERIC, 1, 2))).astype(np.uint8)


def split_pieces(texts: pa.Array) -> Words:
    """Runs of bytes that the tokenizer encodes independently of what stands around them."""
    data, text_starts = byte_buffer(texts)
    if b"<|" not in data.tobytes():  # special tokens are told apart by case
        data = LOWER[data]
    kind = np.concatenate([[np.uint8(0)], _KIND[data]])
    pair = kind[:-1] * np.uint8(4) + kind[1:]
    begins = np.isin(np.arange(16), [1, 2, 3, 6, 9])[pair]  # after a space, or letter next to punctuation
    ends = np.isin(np.arange(16), [4, 8, 12, 6, 9])[pair]
    starts = np.flatnonzero(begins)
    return Words(data, text_starts, starts, np.flatnonzero(ends), np.searchsorted(starts, text_starts))


class WordIds:
    """Ids of words by the words' hashes, filled as new words come."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # sorted
        self.first = np.zeros(0, np.int64)  # where a word's ids begin in ids
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words in a row, and how many each word has."""
        ids, sizes = [], []
        lines = [words[i : i + WORDS_A_CALL] for i in range(0, len(words), WORDS_A_CALL)]
        for line in lines:
            found = self.tokenizer.encode(" ".join(line), add_special_tokens=False)
            begins = np.cumsum([0, *(len(w) + 1 for w in line)])
            at = np.fromiter((a for a, _ in found.offsets), np.int64, len(found.ids))
            ids.append(np.array(found.ids, np.int32))
            sizes.append(np.diff(np.searchsorted(at, begins)))
        return np.concatenate(ids), np.concatenate(sizes)

    def of(self, hashes: np.ndarray, pieces: Words, examples: np.ndarray) -> np.ndarray:
        """Positions of the hashes' words in this table; unknown words are encoded from their examples."""
        if len(self.hashes) > KEPT_WORDS:
            self.clear()
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool) if not len(self.hashes) else self.hashes[np.minimum(at, len(self.hashes) - 1)] == hashes
        new = np.flatnonzero(~known)
        if len(new):
            text, spans = pieces.data.tobytes(), examples[new]
            ids, sizes = self.encode([text[a:b].decode() for a, b in zip(pieces.starts[spans].tolist(), pieces.ends[spans].tolist())])
            first = len(self.ids) + np.cumsum(sizes) - sizes
            self.ids = np.concatenate([self.ids, ids])
            order = np.argsort(hashes[new])
            to = np.searchsorted(self.hashes, hashes[new][order])
            self.hashes, self.first, self.sizes = (np.insert(old, to, more[order]) for old, more in ((self.hashes, hashes[new]), (self.first, first), (self.sizes, sizes)))
            at = np.searchsorted(self.hashes, hashes)
        return at


@functools.cache
def word_ids(tokenizer_file: str) -> WordIds:
    """The worker's table for a tokenizer; workers that Spark reuses keep it between tasks."""
    return WordIds(tokenizer_file)


def encode_texts(texts: pa.Array, tokenizer_file: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts in a row (int32), and where each text's ids begin and end."""
    pieces, table = split_pieces(texts), word_ids(tokenizer_file)
    codes, hashes = pd.factorize(pieces.hashes())
    examples = np.zeros(len(hashes), np.int64)
    examples[codes[::-1]] = np.arange(len(codes))[::-1]
    at = table.of(hashes, pieces, examples)[codes]
    sizes = table.sizes[at]
    begins = np.concatenate([[0], np.cumsum(sizes)])
    ids = table.ids[np.repeat(table.first[at] - begins[:-1], sizes) + np.arange(begins[-1])]
    return ids, begins[pieces.first]
