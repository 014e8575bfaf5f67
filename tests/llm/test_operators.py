"""The corpus operators against plain-Python versions, over small texts made up here.

The rows hold null, empty and long texts, copies, ties, and columns that clash with
names the operators use.  Names, addresses and numbers in them are invented.
"""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cardledger.llm import decontamination, language_model, license_scan, packing, passages, personal_data, quality, simhash, text_trees, token_counts
from cardledger.llm.components import components
from cardledger.llm.fm_index import FMIndex

SCHEMA = "doc_id long, text string, score double, words string, n int"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def made_up_texts():
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 5)))
    line = lambda n: " ".join(word() for _ in range(n))
    shared, long = line(50), line(4000)
    return [None, "", " \n ", "One", "one", "aa " * 60, line(30), long, long, long + " end", f"{line(20)} {shared} {line(9)}", f"{line(5)}\n{shared}", line(40) + ", it's 12  x."]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, "x", 1) for i, t in texts.items()], SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_index_counts_windows():
    pick = np.random.default_rng(1)
    for _ in range(60):
        lengths = pick.integers(1, 14, pick.integers(1, 12))
        text, copies = pick.integers(0, 3, lengths.sum()), pick.integers(1, 3, len(lengths))
        starts, seen = np.cumsum(lengths) - lengths, Counter()
        windows = [[tuple(text[s + k : s + k + 4]) for k in range(n - 3)] for s, n in zip(starts, lengths)]
        for own, n in zip(windows, copies):
            for w in own:
                seen[w] += n
        expected = [sum(1 << k for k, w in enumerate(own) if seen[w] > 1) for own in windows]
        assert FMIndex(text, lengths, copies).repeated_windows(lengths, 4).tolist() == expected


@pytest.mark.parametrize("crowd", [passages.CROWD, 1])
def test_repeated_passages(documents, texts, nothing, monkeypatch, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    seen = Counter(tuple(words(t)[i : i + 35]) for t in texts.values() for i in range(len(words(t)) - 34))
    found = passages.remove_repeats(documents).collect()
    assert len(found) == len(texts)
    for row in found:
        own = words(texts[row.doc_id])
        gone = {i + k for i in range(len(own) - 34) if seen[tuple(own[i : i + 35])] > 1 for k in range(35)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept_text == " ".join(w for i, w in enumerate(own) if i not in gone)
    assert passages.remove_repeats(nothing).count() == 0


def test_benchmark_windows(spark, documents, texts, nothing):
    own = plain_words(texts[6])
    items = [(1, " ".join(own[3:20])), (1, " ".join(own[3:20])), (2, "ONE!"), (3, None), (4, "..."), (5, "not in any document at all"), (6, "aa aa")]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_windows(documents, items).collect()}
    assert {i: r.n_words for i, r in found.items()} == {i: len(plain_words(t)) for i, t in texts.items()}
    assert {i: (r.n_hit, r.item_ids) for i, r in found.items() if r.n_hit} == {3: (1, ["2"]), 4: (1, ["2"]), 5: (60, ["6"]), 6: (17, ["1"])}
    assert decontamination.find_windows(nothing, items).count() == 0
    assert {r.n_hit for r in decontamination.find_windows(documents, items.limit(0)).collect()} == {0}


def test_many_benchmark_windows(spark, documents, texts, monkeypatch):
    items = spark.createDataFrame([(i, " ".join(plain_words(t)[a : a + n])) for i, (t, a, n) in enumerate([(texts[7], 0, 30), (texts[7], 3980, 40), (texts[10], 15, 12), (texts[3], 0, 1), (texts[6], 3, 4)])], "item_id int, text string")
    few = sorted(decontamination.find_windows(documents, items).collect())
    assert sum(r.n_hit > 0 for r in few) > 5
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        many = decontamination.find_windows(documents, items)
        plan = many._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
        assert any("word#" in columns for columns in shuffled) and not any("words#" in columns for columns in shuffled)
        assert sorted(many.collect()) == few
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_license_notices(spark):
    texts = [None, "Licensed under CC BY-NC 4.0.", "x under the Apache License, Version 2.0", "All rights reserved. All rights reserved", "the license of the"]
    found = license_scan.license_summary(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    found = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found.collect()}
    assert found == {0: (0, None, None, "", ""), 1: (1, 2, 2, "cc-by", "cc-by,cc-by-nc-4.0"), 2: (0, None, None, "", "apache-2.0"), 3: (2, 0, 3, "reserved", "reserved"), 4: (0, None, None, "", "")}


def test_quality_learns_and_scores_every_text(spark, documents, nothing):
    pick = random.Random(5)
    line = lambda end: " ".join("".join(pick.choice("abcde") for _ in range(4)) + end for _ in range(30))
    made = spark.createDataFrame([(i, line("!!" if i % 3 == 0 else "")) for i in range(300)], "doc_id long, text string")
    labels = made.selectExpr("doc_id", "int(doc_id % 3 > 0) as label")
    model = quality.train(made, labels.where("doc_id < 200"))
    held_out = quality.score_quality(made.where("doc_id >= 200"), model).collect()
    assert all((r.quality_score >= 0.5) == (r.doc_id % 3 > 0) for r in held_out)
    assert all(0 <= r.quality_score <= 1 for r in quality.score_quality(documents, model).collect())
    untrained = quality.train(nothing, labels)
    assert {round(r.quality_score, 6) for r in quality.score_quality(documents, untrained).collect()} == {0.5}


def test_near_copies(documents, texts, nothing):
    found = simhash.near_duplicates(documents).collect()
    prints = {r.doc_id: r.fingerprint % 2**64 for r in found}
    groups = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            groups[i] = min(groups[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in found} == groups
    assert [prints[i] for i in (0, 1, 2)] == [0, 0, 0] and groups[9] == groups[8] == 7
    assert simhash.near_duplicates(nothing).count() == 0


def test_large_cells_lose_no_group():
    pick = np.random.default_rng(2)
    prints = np.unique(np.concatenate([np.uint64(c) ^ (np.uint64(1) << pick.integers(0, 64, 80).astype(np.uint64)) for c in (0, 2**40 - 1)]))
    grid, links = simhash.Grid(4), []
    for choice in range(len(grid.masks)):
        keys = grid.keys(simhash.segment_counts(prints), choice)
        order = np.argsort(keys)
        links += [(a, b) for x, y in simhash.cell_links(keys[order], prints[order], 4, grid) for a, b in zip(x.tolist(), y.tolist())]
    root = {p: p for p in prints.tolist()}
    for _ in range(len(root)):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert len(set(root.values())) == 2


def test_components(spark):
    links = [(i, i + 1) for i in range(20)] + [(40, 30), (30, 50), (50, 50), (7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 21)}, 40: 30, 50: 30}


def test_language_model(documents, texts, nothing):
    found = {r.doc_id: r for r in language_model.score_texts(documents, documents.doc_id != 6).collect()}
    tokens = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(t)] + [None]
    seen = Counter(w for i, t in texts.items() if i != 6 for w in tokens(t))
    for i, text in texts.items():
        base = sum(np.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in tokens(text))
        assert found[i].base_score == pytest.approx(base) and found[i].n_known == sum(seen[w] > 0 for w in tokens(text))
        assert (found[i].score < 0) == bool(text)
    assert language_model.score_texts(nothing, nothing.doc_id > 0).count() == 0


def byte_probability(counts, context, byte):
    """By the counts of bytes after each context, the longest context first."""
    chances = [1 / 256] * 256
    for length in range(len(context) + 1):
        n = counts.get(context[len(context) - length :], {})
        total, left = sum(n.values()), sum(c for s, c in enumerate(chances) if s not in n)
        escape = len(n) / (total + len(n)) if n else 1
        chances = [(1 - escape) * n[s] / total if s in n else escape * c / left for s, c in enumerate(chances)]
    return chances[byte]


@pytest.mark.parametrize("common", [1, 2_000_000])
def test_rare_bytes_count_in_every_context(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON_PAIRS", common, raising=False)
    pick = random.Random(5)
    long = "".join(pick.choices("abcdefghijklmnopqrstuvwxyz ", k=400_000))
    rows = [(1, long), (2, "żółw żuje zzz"), (3, "żółw"), (4, long[-40:]), (5, "zzz żaba Ω"), (6, None)]
    counts = {}
    for text in (long, rows[1][1]):
        data = b"\n" * 4 + text.encode()
        for i in range(4, len(data)):
            for a in range(i - 4, i + 1):
                after = counts.setdefault(data[a:i], {})
                after[data[i]] = after.get(data[i], 0) + 1
    made = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score_texts(made, made.doc_id <= 2).collect()}
    for i, text in rows[1:]:
        data = b"\n" * 4 + (text or "").encode()
        plain = sum(np.log10(byte_probability(counts, data[k - 4 : k], data[k])) for k in range(4, len(data)))
        assert found[i] == pytest.approx(plain, rel=1e-6), text


def test_byte_probabilities_add_up(spark):
    pairs = Counter((b"\n\n\n\n" + b"abracadabra")[i : i + 5] for i in range(11))
    after = {k[:4] for k in pairs} | {b"xabr", b"wxyz"}
    rows = [(int.from_bytes(c + bytes([b]), "little"), pairs[c + bytes([b])]) for c in after for b in range(256)]
    sums = Counter()
    for r in language_model.byte_chances(spark.createDataFrame(rows, "key long, n long")).collect():
        sums[r.key & 0xFFFFFFFF] += r.chance
    assert len(sums) == len(after) and np.allclose(list(sums.values()), 1)


def test_personal_data(spark):
    text = "Mail a.b@mail.example.com or x@y, host 10.0.0.1 not 300.1.1.1, card 4111 1111-1111 1111, call +1 (555) 555-0100, GB82 WEST 1234 5698 7654 32"
    made = spark.createDataFrame([(1, text, 3), (2, None, 4)], "doc_id long, text string, spans int")
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.spans] for r in personal_data.find_personal_data(made).collect()}
    assert found == {1: [("email", "a.b@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 555-0100"), ("iban", "GB82 WEST 1234 5698 7654 32")], 2: []}
    masked = {r.doc_id: (r.text, r.spans) for r in personal_data.mask_personal_data(made).collect()}
    assert masked == {1: ("Mail [EMAIL] or x@y, host [IP] not 300.1.1.1, card [CARD], call [PHONE], [IBAN]", 3), 2: (None, 4)}


def test_account_numbers_between_capitals():
    # Example numbers made up for documentation, not real accounts.
    accounts = ["BE68 5390 0754 7034", "BE68539007547034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"]
    for before in ("", "IBAN ", "AB12 ", "REF 2024 "):
        for after in ("", " BIC", " 12", " BANK CODE", " BIC KREDBEBB", ", BIC", " " + accounts[2]):
            for account in accounts:
                found = [(a, b) for kind, a, b, _ in personal_data.find_spans(before + account + after) if kind == "iban"]
                assert found[0] == (len(before), len(before + account)) and len(found) == 1 + (accounts[2] in after), before + account + after
    assert personal_data.mask_text("to BE68 5390 0754 7034 BIC", 0.5) == "to [IBAN] BIC"
    assert personal_data.mask_text("to BE68 5390 0754 7035 BIC", 0.5) == "to BE68 5390 0754 7035 BIC"


def test_text_trees(spark, texts):
    rows = [(i, t, t if i % 2 else (t or "") + "\nmore") for i, t in texts.items()]
    found = text_trees.fingerprint_versions(spark.createDataFrame(rows, "doc_id long, text string, other string"), ["other"]).collect()
    assert all((r.fingerprint == r.other_fingerprint) == (r.doc_id % 2 == 1) == (not r.other_changed) for r in found)
    prints = {r.doc_id: r.fingerprint for r in found}
    assert prints[7] == prints[8] != prints[9] and text_trees.likeness(prints[8], prints[9]) > 0.99 and prints[0] == prints[1]


def test_token_counts_and_packing(spark, documents, texts, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    pick, rows, after = random.Random(4), [], {}
    for i, text in texts.items():
        now, edits = text or "", []
        for new in ("", "it's", " x y", "é"):
            a = pick.randint(0, len(now))
            b = pick.randint(a, min(len(now), a + 300))
            edits.append((a, b, new))
            now = now[:a] + new + now[b:]
        rows.append((i, text, edits))
        after[i] = now
    edited = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: int, end: int, text: string>>")
    for r in token_counts.count_edited_tokens(edited, TOKENIZER).collect():
        assert (r.n_tokens, r.edited_tokens, r.edited_chars) == (len(ids(texts[r.doc_id])), len(ids(after[r.doc_id])), len(after[r.doc_id]))

    packed = packing.pack_documents(documents, TOKENIZER, capacity=1024, keep_ids=True).collect()
    for i, text in texts.items():
        pieces = sorted((r for r in packed if r.doc_id == i), key=lambda r: r.start)
        assert [x for r in pieces for x in r.ids] == ids(text) + [2]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in pieces)
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    ends = {}
    for sequence, offset, length in places:
        assert offset == ends.get(sequence, 0) and offset + length <= 1024
        ends[sequence] = offset + length
    assert packing.pack_documents(nothing, TOKENIZER).count() == 0
