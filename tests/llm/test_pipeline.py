"""The stages from documents to training sequences, each alone and all together.

Texts, addresses and numbers are made up here.
"""

import random
import zlib

import pytest

import corpus_pipeline
from cardledger.llm.queries import tokenizer_file

# Columns that the operators name too must come through untouched.
SCHEMA = "doc_id long, text string, n_chars int, score string, n_hit long, component_id string, spans string"


def prose(pick, words, length=40):
    return " ".join(pick.choice(words) for _ in range(length))


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(8)
    syllables = ["ba", "ko", "li", "mu", "ne", "ri", "so", "ta"]
    good = ["".join(pick.choice(syllables) for _ in range(3)) for _ in range(500)]
    made = {i: prose(pick, good) if i % 4 else prose(pick, ["$$$", "WIN", "!!", "xx1"]) for i in range(600)}
    made |= {601: made[1], 602: made[1], 603: None, 604: "", 605: " \n ", 606: prose(pick, good, 60_000)}
    made[607] = f"{prose(pick, good)} write to ann.bell@example.org {prose(pick, good)}"
    made[608] = f"{prose(pick, good)} {made[2]}"  # made[2] is a benchmark item
    return made


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    items = [(1, texts[2]), (2, None), (3, ""), (1, texts[2])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def documents(spark, texts):
    return spark.createDataFrame([(i, t, len(t or ""), "s", 7, "c", None) for i, t in texts.items()], SCHEMA)


def kept(frame):
    assert frame.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    rows = frame.collect()
    assert all((r.score, r.n_hit, r.component_id, r.spans) == ("s", 7, "c", None) for r in rows)
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r.text for r in rows}


def test_quality(spark, texts, folder):
    left = kept(corpus_pipeline.keep_good_quality(spark, documents(spark, texts), folder))
    assert {i for i in left if i < 600} == {i for i in range(600) if i % 4}
    assert {601, 602, 606, 607, 608} <= left.keys() and all(texts[i] == t for i, t in left.items())


def test_near_copies(spark, texts, folder):
    few = {i: t for i, t in texts.items() if i % 4 or i > 600}
    left = kept(corpus_pipeline.keep_one_of_near_copies(spark, documents(spark, few), folder))
    assert few.keys() - left.keys() == {601, 602, 604, 605}  # of three texts without words the first stays


def test_benchmark_leaks(spark, texts, folder):
    left = kept(corpus_pipeline.drop_benchmark_leaks(spark, documents(spark, texts), folder))
    assert texts.keys() - left.keys() == {2, 608}


def test_personal_data(spark, texts, folder):
    masked = corpus_pipeline.mask_personal_data(spark, documents(spark, texts), folder)
    assert all(r.n_chars == len(r.text or "") for r in masked.select("text", "n_chars").collect())
    left = kept(masked)
    assert "@" not in left[607] and left[607].startswith(texts[607][:50]) and left[607].endswith(texts[607][-50:])
    assert {i: t for i, t in left.items() if i != 607} == {i: t for i, t in texts.items() if i != 607}


def check_pieces(pieces, texts):
    """Every token of ``texts`` lies in one piece, and no sequence is too long."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    reached, ends = dict.fromkeys(ids, 0), {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        part = ids[p.doc_id][p.start : p.start + p.length]
        assert p.start == reached[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
        reached[p.doc_id] += p.length
    assert reached == {i: len(own) for i, own in ids.items()}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 4096


def test_packing(spark, texts, folder):
    check_pieces(corpus_pipeline.pack_sequences(spark, documents(spark, texts), folder).collect(), texts)


def test_all_stages(spark, texts, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    expected = {i for i in range(600) if i % 4} - {2} | {606, 607}
    assert {p.doc_id for p in pieces} - {603, 604, 605} == expected
    assert sum(p.length for p in pieces if p.start == 0) > len(expected)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_no_documents(spark, folder, name, stage):
    assert stage(spark, documents(spark, {}), folder).count() == 0
