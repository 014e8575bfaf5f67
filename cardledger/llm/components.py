"""Connected components of a graph given by its links, as repeated joins.

Alternates two steps until nothing changes: every node links its larger
neighbours, then its smaller ones, to the smallest node it knows.  The number of
repetitions grows with the logarithm of a component's width, and every component
ends as a star around its smallest node.  Each repetition writes its links to the
session's shared folder, so a lost executor costs no more than one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.storage import new_work_path


def written(frame: DataFrame, name: str) -> DataFrame:
    """The frame read back from a new table in the shared folder."""
    path = new_work_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node of its component) for all linked nodes but the roots.

    ``links`` has two columns of one type; order, repetition and links of a node
    to itself do not matter.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low").distinct()
    links = written(links, "links")
    before = None
    while True:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        smallest = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        links = both.join(smallest, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        smallest = links.groupBy("high").agg(F.min("low").alias("least"))
        joined = links.join(smallest, "high")
        links = joined.select("high", F.col("least").alias("low")).unionByName(joined.where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))).distinct()
        links = written(links, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = now
