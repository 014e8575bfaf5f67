"""Segments of the customer accounts by how often they pay, how much, and for what."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.categories import is_leisure
from cardledger.storage import new_work_path

FEATURES = ("often", "much", "leisure")


def _scaled(habits: DataFrame, features: dict[str, Column]) -> DataFrame:
    """``habits`` with each feature scaled to mean 0 and standard deviation 1, or 0 if constant."""
    figures = [f(c).alias(f"{n}_{name}") for n, c in features.items()
               for name, f in (("mean", F.avg), ("spread", F.stddev_pop), ("low", F.min), ("high", F.max))]
    over = habits.agg(*figures).first()
    varies = lambda n: over[f"{n}_low"] != over[f"{n}_high"]
    return habits.withColumns({
        n: (c - over[f"{n}_mean"]) / over[f"{n}_spread"] if varies(n) else F.lit(0.0) for n, c in features.items()
    })


def _centres(points: DataFrame, segments: int, runs: int) -> list[tuple[float, ...]]:
    """The middle points of the tightest of several clusterings, each started at random."""
    distinct = points.select(*FEATURES).distinct().limit(segments + 1).collect()
    if len(distinct) <= segments:
        return [tuple(p) for p in distinct]
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(points).select("features").cache()

    def clustering(seed: int) -> tuple[int, float, list[tuple[float, ...]]]:
        model = KMeans(k=segments, initSteps=8, maxIter=50, seed=seed).fit(vectors)
        empty = segments - sum(size > 0 for size in model.summary.clusterSizes)
        return empty, model.summary.trainingCost, [tuple(map(float, c)) for c in model.clusterCenters()]

    try:
        with ThreadPool(runs) as pool:  # many short jobs, which Spark runs side by side
            return min(pool.map(clustering, range(runs)))[2]
    finally:
        vectors.unpersist()


def customer_segments(ledger: DataFrame, segments: int = 5, runs: int = 8) -> DataFrame:
    """``(account, segment, payments, average_amount, leisure_share)``, segments numbered from 1.

    Accounts are compared by the logarithms of their number of payments and of their mean
    amount, and by the share of leisure payments, each scaled to the same spread.  Payments
    without an account or an amount above 0 don't count.  If the accounts have no more
    different habits than there are segments, each habit is a segment of its own.
    """
    spark, path = ledger.sparkSession, new_work_path(ledger.sparkSession, "habits")
    paid = ledger.filter(F.col("account").isNotNull() & (F.col("amount") > 0))
    paid.groupBy("account").agg(
        F.count(F.lit(1)).alias("payments"),
        (F.sum(F.col("amount").cast("decimal(38,2)")).cast("double") / F.count(F.lit(1))).alias("average_amount"),
        F.avg(is_leisure(F.col("description")).cast("double")).alias("leisure_share"),
    ).write.parquet(path)
    habits = spark.read.parquet(path)
    points = _scaled(habits, dict(zip(FEATURES, (F.log("payments"), F.log("average_amount"), F.col("leisure_share")))))
    centres = _centres(points, segments, runs) or [(0.0,) * len(FEATURES)]
    apart = lambda centre: sum(((F.col(n) - at) * (F.col(n) - at) for n, at in zip(FEATURES, centre)), F.lit(0.0))
    nearest = F.array_min(F.array(*(F.struct(apart(c).alias("apart"), F.lit(i).alias("segment")) for i, c in enumerate(centres, 1))))
    return points.select("account", nearest["segment"].alias("segment"), "payments", "average_amount", "leisure_share")
