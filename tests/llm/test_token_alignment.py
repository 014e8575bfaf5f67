"""Aligned tokens against a plain walk through both tokenizers' tokens, over texts made up here."""

import hashlib
import os
import re
from collections import Counter

import pytest

from cardledger.llm import token_alignment
from cardledger.llm.token_alignment import align_documents, score_alignments

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
TEXTS = [None, "", " ", "Hello there, hello!", "hello there", "naïve 数据 données\n\n\tend", "aaaaaaaaab" * 40, "<s> <|endoftext|> <0x41>", "hello there", "a▁b", "1234567 7654321 " * 9]


def walk(text):
    """The groups as lists of (A ids, B ids), by the vocabulary's own file and tokenizer."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(FILES[0].replace(".tiktoken", ".json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in plain)}
    left = [(i, bytes(shown[c] for c in a.id_to_token(i))) for i in (a.encode(f" {text}", add_special_tokens=False).ids if text else [])]
    piece = lambda p: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
    right = [(i, piece(b.id_to_piece(i))) for i in (b.encode(text) if text else [])]
    if b"".join(t for _, t in right) != f" {text}".encode():
        return []
    groups = []
    while left:
        ids, sizes, sides = ([], []), [0, 0], (left, right)
        while sizes[0] != sizes[1] or not sizes[0]:
            shorter = int(sizes[1] < sizes[0])
            i, token = sides[shorter].pop(0)
            ids[shorter].append(i)
            sizes[shorter] += len(token)
        groups.append(ids)
    return groups


@pytest.mark.parametrize(("large", "at_once"), [(64, 1 << 21), (1, 5)])
def test_alignment(spark, monkeypatch, large, at_once):
    monkeypatch.setattr(token_alignment, "LARGE_GROUP", large)
    monkeypatch.setattr(token_alignment, "LINKS_AT_ONCE", at_once)
    groups = {i: walk(text) for i, text in enumerate(TEXTS)}
    written = {i: ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g) for i, g in groups.items()}
    links = {i: Counter((a, b) for left, right in g for a in left for b in right) for i, g in groups.items()}
    held = Counter(pair for own in links.values() for pair in own)
    most = {a: max(n for (other, _), n in held.items() if other == a) for a, _ in held}

    rows = [(i, t, 1, "x") for i, t in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, block int, pairs string").repartition(3)
    assert {r.doc_id: r.groups for r in align_documents(documents, *FILES).collect()} == written
    found = {r.doc_id: tuple(r)[1:] for r in score_alignments(documents, *FILES).collect()}
    assert found == {
        i: (
            sum(len(a) for a, _ in groups[i]), sum(len(b) for _, b in groups[i]), len(groups[i]), sum(own.values()),
            hashlib.sha256(written[i].encode()).hexdigest() if written[i] else "",
            sum(n for (a, b), n in own.items() if held[a, b] == most[a]), sum(n * held[p] for p, n in own.items()),
        )
        for i, own in links.items()
    }
    assert len(groups[9]) == 0  # the text holds the sign that stands for a space in pieces
    assert score_alignments(documents.limit(0), *FILES).count() == 0
