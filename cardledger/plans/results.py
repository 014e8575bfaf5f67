"""Reading a result topic: of every micro-batch, only the rows published last.

When messages come late, the speed layer publishes a micro-batch's rows again with a
higher revision (``sinks.topics``).  ``ResultTable`` follows such a topic as a stream and
holds the newest rows, so its readers never see two revisions of a batch side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.plans.running import KEPT_VERSIONS, TopicTables
from cardledger.sinks.tables import PartedTable
from cardledger.sinks.topics import newest_revision


class ResultTable(TopicTables):
    """The rows of a result topic under ``root``, split by ``batch_start``.

    ``schema`` gives the columns of the JSON values, ``batch_start`` among them.  Messages
    need the columns ``value`` and ``headers`` (read Kafka with ``includeHeaders``).
    Revisions may come in any order and messages more than once: a row of a revision is
    known by its value, as published rows of a batch differ.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, *, parts: int = 16):
        super().__init__(spark, root)
        self.schema = schema
        self.table = PartedTable(spark, f"{self.root}/table", ["batch_start"], parts, keep=KEPT_VERSIONS)

    def handle(self, batch: DataFrame, trigger: int) -> None:
        header = F.get(F.filter("headers", lambda h: h["key"] == "revision"), F.lit(0))
        rows = batch.select(F.col("value").cast("string").alias("value"), F.decode(header["value"], "UTF-8").cast("bigint").alias("revision"))
        rows = rows.withColumn("batch_start", F.from_json("value", self.schema)["batch_start"])
        newest = lambda rows: newest_revision(rows.dropDuplicates(["batch_start", "revision", "value"]))
        merge = lambda current, found: newest(found if current is None else current.unionByName(found))
        self.table.update(trigger, rows.filter("batch_start is not null and revision is not null"), merge)

    def result(self) -> DataFrame:
        return self.table.read().select(F.from_json("value", self.schema).alias("row")).select("row.*")
