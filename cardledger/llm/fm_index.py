"""A compressed full-text index over word sequences (FM-index on a wavelet matrix).

The index answers how often a sequence of words occurs by reading it backwards,
one rank query per word and bit; here for many sequences at once.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits with a running count of ones for each 64 of them."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.blocks = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64)])

    def ones(self, end: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        block = end >> 6
        inside = self.blocks[block] & ((np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[block] + np.bitwise_count(inside)


class WaveletMatrix:
    """A sequence of symbols by their bits, highest first, each level sorted by the bits above."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[tuple[int, BitVector, int]] = []
        for shift in range(max(1, int(symbols.max(initial=0)).bit_length()) - 1, -1, -1):
            bits = (symbols >> shift) & 1
            self.levels.append((shift, BitVector(bits), int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where each position comes to lie for its symbol; the symbols before it keep their number."""
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where((symbols >> shift) & 1, zeros + ones, at - ones)
        return at


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by prefix doubling."""
    rank, step = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        following = np.zeros(len(text), np.int64)
        following[:-step] = rank[step:] + 1
        code = rank * (len(text) + 1) + following
        order = np.argsort(code, kind="stable")
        new = np.concatenate([[0], np.cumsum(code[order][1:] != code[order][:-1])])
        rank[order] = new
        if new[-1] == len(text) - 1 or step >= len(text):
            return order
        step *= 2


class FMIndex:
    """Weighted occurrences in a collection of word sequences."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray, weights: np.ndarray):
        """``words``: the sequences in a row; an occurrence in sequence i counts ``weights[i]``."""
        many = len(lengths)
        self.symbols = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1
        ends = np.cumsum(lengths)
        self.starts = ends - lengths
        # Each sequence is followed by an end mark of its own, smaller than all words.
        text = np.insert(self.symbols + many, ends, np.arange(many))
        order = suffix_array(text)
        last = np.concatenate([text[-1:], text])[order]  # the symbol before each suffix
        self.matrix = WaveletMatrix(np.maximum(last - many, 0))
        kinds = np.arange(int(self.symbols.max(initial=0)) + 1)
        smaller = np.concatenate([[0], many + np.concatenate([[0], np.cumsum(np.bincount(self.symbols, minlength=len(kinds))[1:])])])
        self.first = smaller  # first suffix that begins with each symbol, and the end
        self.shift = smaller[: len(kinds)] - self.matrix.follow(kinds, np.zeros(len(kinds), np.int64))
        owner = np.repeat(np.arange(many), lengths + 1)
        self.weight = np.concatenate([[0], np.cumsum(weights[owner[order]])])

    def repeated_windows(self, lengths: np.ndarray, window: int) -> np.ndarray:
        """For each own sequence, a bit for each window of ``window`` words that occurs twice or more.

        Backward search from a window's last word gives the longest stretch ending
        there that occurs twice (a matching statistic).  All windows inside it are
        settled at once, and the search goes on from the next window to the left.
        """
        out = np.zeros(len(lengths), np.int64)
        lane = np.flatnonzero(lengths >= window)
        end = lengths[lane]  # the stretch searched ends before this word
        at, low, high = end.copy(), np.zeros(len(lane), np.int64), np.full(len(lane), self.weight.size - 1)
        while len(lane):
            symbol = self.symbols[self.starts[lane] + at - 1]
            fresh = at == end
            both = self.matrix.follow(np.concatenate([symbol, symbol]), np.concatenate([low, high])) + np.concatenate([self.shift[symbol]] * 2)
            low, high = np.where(fresh, self.first[symbol], both[: len(lane)]), np.where(fresh, self.first[symbol + 1], both[len(lane) :])
            twice = self.weight[high] - self.weight[low] >= 2
            at = at - twice
            stop = ~twice | (at == 0)
            if stop.any():
                i = np.flatnonzero(stop)
                found = np.maximum(end[i] - window - at[i] + 1, 0)  # windows from word at to the end
                out[lane[i]] |= ((np.int64(1) << found) - 1) << at[i].clip(0, 62)
                # The next window to the left begins before the stretch.
                end[i] = np.where(at[i] == 0, 0, np.minimum(end[i] - 1, at[i] - 1 + window))
                at[i] = end[i]
                going = end >= window
                lane, end, at, low, high = lane[going], end[going], at[going], low[going], high[going]
        return out
