"""Toxicity scores tell held-out texts apart; words and insults are made up here."""

import math
import random

import pytest

from cardledger.llm import toxicity

SCHEMA = "doc_id long, text string, toxicity int, label string"


def made_up(pick, toxic):
    words = ["".join(pick.choice("abcdefg") for _ in range(pick.randint(1, 7))) for _ in range(pick.randint(20, 120))]
    for _ in range(max(2, len(words) // 30) if toxic else 0):
        # A family of words with one beginning, each ending in its own way.
        words.insert(pick.randrange(len(words)), "vrongo" + "".join(pick.choice("abcdefg") for _ in range(3)))
    return " ".join(words)


def test_held_out_texts(spark):
    pick = random.Random(8)
    rows = [(i, made_up(pick, i % 5 == 0), i % 5 == 0) for i in range(1500)]
    odd = [(2000, None), (2001, ""), (2002, "b" * 2_000_000), (2003, " ".join(["abc"] * 300_000)), (2000, rows[0][1])]
    documents = spark.createDataFrame([(i, t, 3, "x") for i, t, *_ in [*rows, *odd]], SCHEMA)
    labels = spark.createDataFrame([(i, int(toxic)) for i, _, toxic in rows if i % 3] + [(None, 1), (2001, None)], "doc_id long, label int")
    model = toxicity.train(documents, labels)
    assert 0 < len(model.buckets) < 2000
    with pytest.raises(ValueError):
        toxicity.score_toxicity(documents, model)
    scores = toxicity.score_toxicity(documents, model, "score").collect()
    assert len(scores) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in scores)
    found = {r.doc_id: r.score >= 0.7 for r in scores}
    right = [found[i] == toxic for i, _, toxic in rows if i % 3 == 0]
    assert sum(right) / len(right) > 0.97


def test_without_both_kinds_of_labels(spark):
    documents = spark.createDataFrame([(1, "a b", 0, ""), (2, None, 0, "")], SCHEMA)
    for labels, expected in (([], 0.5), ([(1, 0)], 0.001)):
        model = toxicity.train(documents, spark.createDataFrame(labels, "doc_id long, label int"))
        scores = toxicity.score_toxicity(documents, model, "score").collect()
        assert all(math.isclose(r.score, expected, rel_tol=1e-3) for r in scores)
    assert toxicity.score_toxicity(documents.limit(0), model, "score").count() == 0
