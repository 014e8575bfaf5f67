"""Finding license notices in texts, whole or altered.

The words of all known notices form one generalised suffix automaton.  Reading a
text through it gives, at every word, the longest stretch ending there that
occurs in some notice (matching statistics).  Long matches that follow each other
in the same order as in a notice are chained; a chain that covers enough of the
notice is reported as a span with its share of the notice's words.

Null and empty texts have no words and no spans; an empty table gives an empty
result; equal texts get equal spans; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.words import ALPHANUMERIC, mix, slices, split_words

#: Phrases reported wherever their words stand in a row, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Usual notices of public licenses, with their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
}

MIN_MATCH, MAX_GAP, MIN_COVERED = 2, 8, 0.8
_SPAN = "struct<label: string, phrase: boolean, first_word: long, last_word: long, covered: double>"
_SPANS = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("covered", pa.float64())]))


@dataclass
class State:
    length: int = 0
    link: int = -1
    next: dict = field(default_factory=dict)
    templates: set = field(default_factory=set)  # those that contain the state's words
    phrases: list = field(default_factory=list)  # those that the state's words may end with


class SuffixAutomaton:
    """All stretches of words of several templates."""

    def __init__(self, templates: list[tuple]):
        self.states = [State()]
        for number, words in enumerate(templates):
            last = 0
            for word in words:
                last = self._add(last, word)
                self.states[last].templates.add(number)
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            self.states[state.link].templates |= state.templates

    def _split(self, state: int, word, old: int) -> int:
        """A copy of ``old`` for the shorter stretches that ``state`` and ``word`` lead to."""
        states = self.states
        states.append(State(states[state].length + 1, states[old].link, dict(states[old].next)))
        new = states[old].link = len(states) - 1
        while state >= 0 and states[state].next.get(word) == old:
            states[state].next[word] = new
            state = states[state].link
        return new

    def _add(self, last: int, word) -> int:
        states = self.states
        if (there := states[last].next.get(word)) is not None:
            return there if states[there].length == states[last].length + 1 else self._split(last, word, there)
        states.append(State(states[last].length + 1))
        new, state = len(states) - 1, last
        while state >= 0 and word not in states[state].next:
            states[state].next[word] = new
            state = states[state].link
        if state < 0:
            states[new].link = 0
        else:
            old = states[state].next[word]
            states[new].link = old if states[old].length == states[state].length + 1 else self._split(state, word, old)
        return new

    def statistics(self, words: list) -> Iterator[tuple[int, int]]:
        """At each word: the state, and the length of the longest match that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.states[state].next:
                state = self.states[state].link
                length = self.states[state].length
            if word in self.states[state].next:
                state, length = self.states[state].next[word], length + 1
            yield state, length


class Scanner:
    """Reports phrases and covered notices in word lists."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        self.labels = [*phrases.values(), *notices.values()]
        self.templates = [tuple(self.word_hashes(t)) for t in (*phrases, *notices)]
        if min(map(len, self.templates), default=2) < 2:
            raise ValueError("phrases and notices need two words at least")
        self.n_phrases = len(phrases)
        self.automaton = SuffixAutomaton(self.templates)
        states = self.automaton.states
        for t in range(self.n_phrases):
            *_, (state, _) = self.automaton.statistics(self.templates[t])
            states[state].phrases.append(t)
        for state in sorted(states[1:], key=lambda s: s.length):
            state.phrases += states[state.link].phrases
        self.pairs = np.unique(np.array([self.pair(np.array(t, np.uint64)) for t in self.templates for t in zip(t, t[1:])], np.uint64))

    @staticmethod
    def word_hashes(text: str) -> list[int]:
        return split_words(pa.array([text]), ALPHANUMERIC, lower=True).hashes().tolist()

    @staticmethod
    def pair(hashes: np.ndarray) -> np.ndarray:
        """Hash of each two neighbouring words."""
        out = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
        return out if len(out) != 1 else out[0]

    def scan(self, words: list[int], at: int) -> tuple[list[dict], list[tuple[int, int, int, int]]]:
        """Phrases in a stretch of words that begins at word ``at``; matches as (template, start there, first word, length)."""
        stretch, states = tuple(words), [*self.automaton.statistics(words), (0, 0)]
        phrases, matches = [], []
        for end, ((state, length), (_, following)) in enumerate(zip(states, states[1:]), 1):
            for t in self.automaton.states[state].phrases:
                if length >= (size := len(self.templates[t])):
                    phrases.append({"label": self.labels[t], "phrase": True, "first_word": at + end - size, "last_word": at + end - 1, "covered": 1.0})
            if length >= MIN_MATCH and following <= length:  # it can't be made longer to the right
                match = stretch[end - length : end]
                for t in self.automaton.states[state].templates:
                    if t >= self.n_phrases:
                        matches += [(t, i, at + end - length, length) for i in range(len(self.templates[t]) - length + 1) if self.templates[t][i : i + length] == match]
        return phrases, matches

    def chain(self, matches: list[tuple[int, int, int, int]]) -> Iterator[dict]:
        """Notices of which matches in the right order cover enough."""
        open_chains: dict[int, list[int]] = {}  # by template: next word of it, first and next word of the text, words covered

        def closed(t: int) -> Iterator[dict]:
            _, first, after, covered = open_chains.pop(t)
            if covered >= MIN_COVERED * len(self.templates[t]):
                yield {"label": self.labels[t], "phrase": False, "first_word": first, "last_word": after - 1, "covered": covered / len(self.templates[t])}

        for t, i, first, length in sorted(matches, key=lambda m: (m[2], m[1])):
            if (chain := open_chains.get(t)) and i >= chain[0] and 0 <= first - chain[2] <= MAX_GAP:
                chain[0], chain[2], chain[3] = i + length, first + length, chain[3] + length
            elif not chain or first >= chain[2]:
                yield from closed(t) if chain else ()
                open_chains[t] = [i + length, first, first + length, length]
            elif length > chain[3]:
                open_chains[t] = [i + length, first, first + length, length]
        for t in list(open_chains):
            yield from closed(t)


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """doc_id, n_words and spans: label, whether it is a phrase, first and last word, share of the notice covered."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, notices)
        for batch in slices(batches):
            words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
            hashes = words.hashes()
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            matches: dict[int, list] = {}
            if len(hashes) > 1:
                # Only stretches of words whose neighbours also stand together in some notice can match.
                pairs = np.concatenate([np.atleast_1d(scanner.pair(hashes)), [np.uint64(0)]])
                known = np.isin(pairs, scanner.pairs)
                known[words.first[1:][words.first[1:] > 0] - 1] = False  # a text's last word has no next
                edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]]).astype(np.int8)))
                for a, b in zip(edges[0::2].tolist(), edges[1::2].tolist()):
                    row = int(np.searchsorted(words.first, a, side="right")) - 1
                    found, more = scanner.scan(hashes[a : b + 1].tolist(), a - int(words.first[row]))
                    spans[row] += found
                    matches.setdefault(row, []).extend(more)
            for row, found in matches.items():
                spans[row] += scanner.chain(found)
            yield pa.record_batch([batch.column("doc_id"), pa.array(words.counts), pa.array(spans, _SPANS)], names=["doc_id", "n_words", "spans"])

    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, spans array<{_SPAN}>")


def license_summary(scanned: DataFrame) -> DataFrame:
    """One row per document of ``scan_licenses``: places of phrases, labels, and the largest share of a notice covered."""
    base = F.filter("spans", lambda s: s["phrase"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(base, lambda s: s["first_word"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["covered"])), F.lit(0.0)).alias("score"),
    )
