"""Fingerprints of texts as hash trees, to test equality and to locate edits.

A text's leaves are runs of a few words whose ends the words themselves decide,
so an edit moves no ends but those next to it.  Leaves make up paragraphs
(lines), paragraphs make up sections (runs of lines, ended by an empty line or by
the paragraph's own hash), and sections the root.  Each node hashes its children.
Equal roots mean equal texts; where roots differ, so do the branches with edits.

A fingerprint is the root (16 hexadecimal digits) and after it six digits of each
leaf in order, so two fingerprints tell how alike their texts are.

Null texts count as empty.  Two empty texts are alike, an empty and another are
not.  An empty table gives an empty result, and rows are fingerprinted
independently of each other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from cardledger.llm.words import NOT_SPACE, slices, split_words

#: One word in so many ends a leaf, and so do a text's first words, for short texts;
#: one paragraph in so many ends a section.
LEAF_WORDS, FIRST_WORDS, SECTION_PARAGRAPHS = 4, 4, 8

LINE_BREAK = 0x0A


@dataclass
class TextTree:
    """Hashes from the root down; spans are byte positions in the text."""

    root: int
    sections: list[tuple[int, int, int]]  # hash, first paragraph, end
    paragraphs: list[tuple[int, int, int]]  # hash, first byte, end
    leaves: np.ndarray

    @property
    def fingerprint(self) -> str:
        return f"{self.root:016x}" + self.leaves.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 5:].tobytes().hex()


def likeness(one: str, other: str) -> float:
    """How much of two texts is the same by their fingerprints, from 0 to 1 (1 for equal texts)."""
    if one[:16] == other[:16]:
        return 1.0
    a, b = (Counter(f[i : i + 6] for i in range(16, len(f), 6)) for f in (one, other))
    same = sum(min(n, b[leaf]) for leaf, n in a.items() if leaf in b)
    # Texts of the same leaves in another order are not equal.
    return min(2 * same / max(1, a.total() + b.total()), 0.999)


def changed_paragraphs(old: TextTree, new: TextTree) -> list[tuple[int, int]]:
    """Byte spans of the new text's paragraphs that the old text lacks; equal branches are not entered."""
    if old.root == new.root:
        return []
    sections, paragraphs = {s[0] for s in old.sections}, {p[0] for p in old.paragraphs}
    inside = [p for h, a, b in new.sections if h not in sections for p in new.paragraphs[a:b]]
    return [(a, b) for h, a, b in inside if h not in paragraphs]


def build_trees(texts: pa.Array) -> list[TextTree]:
    """The trees of a batch of texts."""
    words = split_words(texts, NOT_SPACE)
    text_ends = words.text_starts[1:] - 1  # before the line break that ends every text in the buffer
    breaks = np.flatnonzero(words.data == LINE_BREAK) + 1
    in_text = np.arange(len(words.ends)) - np.repeat(words.first[:-1], words.counts)
    word_ends = words.ends[(words.hashes() % np.uint64(LEAF_WORDS) == 0) | (in_text < FIRST_WORDS)]
    cuts = np.unique(np.concatenate([words.text_starts, text_ends, breaks, word_ends]))
    starts, ends = cuts[:-1], cuts[1:]
    inside = ~np.isin(starts, text_ends)
    starts, ends = starts[inside], ends[inside]
    data, digest = memoryview(words.data.tobytes()), xxhash.xxh3_64_intdigest
    leaves = np.fromiter((digest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts))
    closes = np.flatnonzero(np.isin(ends, breaks) | np.isin(ends, text_ends)) + 1  # leaf counts at which a paragraph ends
    first = np.searchsorted(starts, words.text_starts).tolist()
    first_closed = np.searchsorted(closes, first, side="right").tolist()
    closes, out = closes.tolist(), []
    for row, begin in enumerate(words.text_starts[:-1].tolist()):
        a, paragraphs, sections, opened = first[row], [], [], 0
        for b in closes[first_closed[row] : first_closed[row + 1]]:
            span = int(starts[a]) - begin, int(ends[b - 1]) - begin
            paragraphs.append((digest(leaves[a:b].tobytes()), *span))
            if paragraphs[-1][0] % SECTION_PARAGRAPHS == 0 or span[1] - span[0] == 1:
                sections.append((opened, len(paragraphs)))
                opened = len(paragraphs)
            a = b
        if opened < len(paragraphs):
            sections.append((opened, len(paragraphs)))
        hashed = [(digest(np.array([p[0] for p in paragraphs[x:y]], np.uint64).tobytes()), x, y) for x, y in sections]
        root = digest(np.array([s[0] for s in hashed], np.uint64).tobytes())
        out.append(TextTree(root, hashed, paragraphs, leaves[first[row] : first[row + 1]]))
    return out


def fingerprint_versions(texts: DataFrame, versions: list[str], base: str = "text") -> DataFrame:
    """Fingerprints of a text and of other versions of it in the same row.

    Returns the columns that hold no version, ``fingerprint`` of the base, and
    for each other version column v: v_fingerprint, v_likeness to the base, and
    v_changed, the byte spans of its paragraphs that the base lacks.
    """
    kept = [c for c in texts.columns if c not in (base, *versions)]
    fields = [f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in kept] + ["fingerprint string"]
    spans = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
    for v in versions:
        fields += [f"{v}_fingerprint string", f"{v}_likeness double", f"{v}_changed array<struct<first: long, end: long>>"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, base):
            trees = build_trees(batch.column(base))
            prints = [t.fingerprint for t in trees]
            columns = [*(batch.column(c) for c in kept), pa.array(prints, pa.string())]
            for v in versions:
                others = build_trees(batch.column(v))
                own = [t.fingerprint for t in others]
                changed = [[{"first": a, "end": b} for a, b in changed_paragraphs(x, y)] for x, y in zip(trees, others)]
                columns += [pa.array(own, pa.string()), pa.array(map(likeness, prints, own), pa.float64()), pa.array(changed, spans)]
            yield pa.record_batch(columns, names=[*kept, "fingerprint", *(f"{v}_{x}" for v in versions for x in ("fingerprint", "likeness", "changed"))])

    return texts.select(*[f"`{c}`" for c in (*kept, base, *versions)]).mapInArrow(compare, ", ".join(fields))
