"""One text with a very long word must not spoil the quality scores of all others."""

import math
import random

from cardledger.llm import quality


def test_scores_stay_numbers(spark):
    pick = random.Random(4)
    rows = [(i, " ".join(pick.choice(["good", "fine", "text"] if i % 2 else ["bad", "junk", "!!"]) for _ in range(30))) for i in range(1000)]
    rows += [(1000, "w" * 2_000_000), (1001, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 1001) if i % 3], "doc_id long, label int")
    scores = {r.doc_id: r.quality_score for r in quality.score_quality(documents, quality.train(documents, labels)).collect()}
    assert all(math.isfinite(s) for s in scores.values())
    right = [(scores[i] >= 0.5) == bool(i % 2) for i in range(0, 1000, 3)]  # held out
    assert sum(right) / len(right) > 0.99
