"""The corpus queries over whole tables, against plain-Python versions of what they return.

The tables hold nulls, empty and odd texts, copies and repeated items.
"""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash

from cardledger.llm import queries
from tests.conftest import tables

ODD = "odd"
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def columns(name, *wanted):
    return list(zip(*(pq.read_table(f"{tables(ODD)}/{name}.parquet")[c].to_pylist() for c in wanted)))


@pytest.fixture(scope="module")
def texts():
    return {i: t or "" for i, t in columns("documents", "doc_id", "text")}


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def held_out(doc_id, parts, part):
    return zlib.crc32(str(doc_id).encode()) % parts == part


def found_in(query, spark, *names):
    return {r.doc_id: tuple(r[n] for n in names) for r in query(spark, tables(ODD)).collect()}


def test_repeated_passages(spark, texts):
    places, size = Counter(), 35
    split = {i: spaced_words(t) for i, t in texts.items()}
    windows = lambda words: [" ".join(words[a : a + size]) for a in range(len(words) - size + 1)]
    for words in split.values():
        places.update(windows(words))
    expected = {}
    for i, words in split.items():
        gone = set()
        for a, window in enumerate(windows(words)):
            if places[window] > 1:
                gone.update(range(a, a + size))
        expected[i] = len(words), len(gone), sha(" ".join(w for a, w in enumerate(words) if a not in gone))
    assert any(gone for _, gone, _ in expected.values())
    assert found_in(queries.repeated_passages, spark, "n_words", "n_removed", "kept_sha256") == expected


def test_benchmark_leaks(spark, texts):
    windows = defaultdict(set)
    for item, text in columns("benchmark", "item_id", "text"):
        words = plain_words(text)
        for a in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[a : a + 10])].add(item)
    expected = {}
    for i, text in texts.items():
        words, hit, items = plain_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for a in range(len(words) - size + 1):
                if (window := tuple(words[a : a + size])) in windows:
                    hit.update(range(a, a + size))
                    items |= windows[window]
        items = sorted(str(item) for item in items if item is not None)
        expected[i] = len(words), len(hit), len(items), sha(",".join(items)), bool(hit)
    assert any(leaks for *_, leaks in expected.values())
    names = "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    assert found_in(queries.benchmark_leaks, spark, *names) == expected


def test_licenses(spark, texts):
    expected = {}
    for i, text in texts.items():
        words = plain_words(text)
        at = [(a, label) for phrase, label in PHRASES.items() for a in range(len(words)) if words[a : a + phrase.count(" ") + 1] == phrase.split()]
        starts = [a for a, _ in at] or [None]
        expected[i] = len(words), len(at), min(starts), max(starts), ",".join(sorted({label for _, label in at}))
    assert any(n for _, n, *_ in expected.values())
    assert found_in(queries.licenses, spark, "n_words", "n_base", "first_word", "last_word", "base_labels") == expected
    for labels, base, score in found_in(queries.licenses, spark, "labels", "base_labels", "score").values():
        assert 0 <= score <= 1 and set(base.split(",")) <= set(labels.split(",")) | {""}


def test_near_duplicate_groups(spark, texts):
    prints = {}
    for i, text in texts.items():
        words = spaced_words(lower(text))
        shingles = [" ".join(words[a : a + 4]) for a in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {}
    for start in sorted(prints):  # the smallest id reaches its group first
        reached = [] if start in group else [start]
        while reached:
            at = reached.pop()
            if at not in group:
                group[at] = start
                reached += [j for j, p in prints.items() if j not in group and (p ^ prints[at]).bit_count() <= 4]
    assert len(set(group.values())) < len(group)
    found = found_in(queries.near_duplicate_groups, spark, "fingerprint", "component_id")
    assert found == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_language_model_base(spark, texts):
    tokens = {i: [*spaced_words(lower(t)), None] for i, t in texts.items()}
    counts = Counter(token for i, own in tokens.items() if not held_out(i, 7, 2) for token in own)
    total, kinds = sum(counts.values()), len(counts)
    found = found_in(queries.language_model_scores, spark, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    assert found.keys() == tokens.keys()
    for i, own in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in own)
        assert found[i][:4] == (held_out(i, 7, 2), len(own), sum(t in counts for t in own), total)
        assert found[i][4] == pytest.approx(base, rel=1e-9) and math.isfinite(found[i][5]) and found[i][5] <= 0


def luhn(digits):
    doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data(spark, texts):
    digits = lambda text: re.sub("[^0-9]", "", text)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    expected = {}
    for i, text in texts.items():
        spans = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text) if fits(m[0])] for k, (p, fits) in kinds.items()}
        expected[i] = *(len(s) for s in spans.values()), sha(",".join(s for own in spans.values() for s in own))
    assert all(any(e[n] for e in expected.values()) for n in range(2))
    assert found_in(queries.personal_data_spans, spark, "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == expected


@pytest.mark.parametrize("query, limit", [(queries.quality_scores, 0.5), (queries.toxicity_scores, 0.7)])
def test_scores(spark, texts, query, limit):
    found = found_in(query, spark, "held_out", "score", "predicted")
    assert found.keys() == texts.keys()
    for i, (held, score, predicted) in found.items():
        assert held == held_out(i, 3, 1) and 0 <= score <= 1 and predicted == int(score >= limit)
