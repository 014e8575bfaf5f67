"""Token counts of documents that are edited, without encoding them anew.

A document is a segment tree.  Its leaves are stretches of text that begin with
white space, where a tokenizer may always be started afresh; inner nodes hold the
characters and tokens below them.  An edit finds its leaves by their characters,
encodes only those and the one before them, and updates the sums above.

Null texts count as empty; a null or empty list of edits changes nothing; an
empty table gives an empty result; rows are independent of each other and columns
that are not named play no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardledger.llm.token_ids import encode_texts
from cardledger.llm.words import slices

#: Characters that a leaf has at least when a tree is built.
LEAF_CHARS = 200
_SPACE = re.compile(r"[ \t-\r]")


def cut_leaves(text: str) -> list[str]:
    """The text in stretches of ``LEAF_CHARS`` or more, each but the first beginning with white space."""
    cuts = [0]
    while found := _SPACE.search(text, cuts[-1] + LEAF_CHARS):
        cuts.append(found.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class TokenTree:
    """A document's leaves, and sums of characters and tokens over them."""

    def __init__(self, leaves: list[str], tokens: list[int]):
        self.leaves, self.changed = leaves, set()
        self.size = 1 << (len(leaves) - 1).bit_length()
        self.chars, self.tokens = self._sums([*map(len, leaves)]), self._sums(tokens)

    def _sums(self, values: list[int]) -> list[int]:
        sums = [0] * self.size + values + [0] * (self.size - len(values))
        for node in range(self.size - 1, 0, -1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
        return sums

    def _update(self, sums: list[int], leaf: int, value: int) -> None:
        node = leaf + self.size
        more = value - sums[node]
        while node and more:
            sums[node] += more
            node //= 2

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, or the last one with text, and the characters before that leaf."""
        node, before, char = 1, 0, min(char, self.chars[1] - 1)
        while node < self.size:
            node *= 2
            if char - before >= self.chars[node]:
                before += self.chars[node]
                node += 1
        return node - self.size, before

    def edit(self, start: int, end: int, text: str) -> None:
        """Replaces characters ``start`` to ``end``; the leaves touched await ``recount``.

        The leaf before the edit keeps its first character, and the leaf after
        the touched ones too, so nothing beyond them can encode differently.
        """
        end = max(start, end)
        (first, before), (last, _) = self.leaf_at(max(0, start - 1)), self.leaf_at(end)
        old = "".join(self.leaves[first : last + 1])
        for leaf in range(first, last + 1):
            self.leaves[leaf] = "" if leaf > first else old[: start - before] + text + old[end - before :]
            self._update(self.chars, leaf, len(self.leaves[leaf]))
            self.changed.add(leaf)

    def recount(self, tokens: dict[int, int]) -> int:
        """Puts in the changed leaves' tokens and returns the document's."""
        for leaf, count in tokens.items():
            self._update(self.tokens, leaf, count)
        self.changed.clear()
        return self.tokens[1]


def count_edited_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokens of each document before and after its edits.

    ``edits`` is an array of (start, end, text): characters start to end of the
    text, as the edits before it left it, give way to a new text.  Returns doc_id,
    n_chars, n_tokens, edited_chars, edited_tokens and encoded_chars (characters
    encoded again because of the edits).
    """

    def count(texts: list[str]) -> list[int]:
        return np.diff(encode_texts(pa.array(texts, pa.string()), tokenizer_file)[1]).tolist()

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            leaves = [cut_leaves(text or "") for text in batch.column("text").to_pylist()]
            tokens = iter(count([x for own in leaves for x in own]))
            trees = [TokenTree(own, [next(tokens) for _ in own]) for own in leaves]
            before = [(tree.chars[1], tree.tokens[1]) for tree in trees]
            for tree, edits in zip(trees, batch.column("edits").to_pylist()):
                for edit in edits or ():
                    tree.edit(edit["start"], edit["end"], edit["text"] or "")
            changed = [[(leaf, tree.leaves[leaf]) for leaf in sorted(tree.changed)] for tree in trees]
            tokens = iter(count([text for own in changed for _, text in own]))
            after = [tree.recount({leaf: next(tokens) for leaf, _ in own}) for tree, own in zip(trees, changed)]
            yield pa.record_batch(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (*zip(*before), [t.chars[1] for t in trees], after, [sum(len(text) for _, text in own) for own in changed]))],
                names=["doc_id", "n_chars", "n_tokens", "edited_chars", "edited_tokens", "encoded_chars"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", "edits").mapInArrow(recount, f"doc_id {kind}, n_chars long, n_tokens long, edited_chars long, edited_tokens long, encoded_chars long")
