"""Do the delivered files and the topic hold the same payments?

A record is a distinct text that the ledger accepts, whichever layer brought it.  The
texts of both layers are grouped first, copies combining before the shuffle, and decoded
once.  What was found is written as a table, partitioned by the layer that has the
record: ``files``, ``topic`` or ``both``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.ingest import is_record_line, stage_records, typed_columns
from cardledger.schema import MONEY_SUM


def compared_records(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """``(account, day, amount, text, layer)``: every accepted record and the layer that has it."""
    value = F.col("value").cast("string")
    delivered = lines.select(F.col("line").alias("text"), F.lit(True).alias("in_files"))
    sent = messages.filter(F.is_valid_utf8(value)).select(value.alias("text"), F.lit(False).alias("in_files"))
    texts = (
        delivered.unionByName(sent).filter(is_record_line(F.col("text")))
        .groupBy("text").agg(F.bool_or("in_files").alias("files"), F.bool_or(~F.col("in_files")).alias("topic"))
    )
    layer = F.when(F.col("files") & F.col("topic"), "both").when(F.col("files"), "files").otherwise("topic")
    checked = stage_records(texts.select("text", layer.alias("layer")), F.col("text")).select("text", "layer", "reason", *typed_columns())
    return checked.filter("reason is null").select("account", F.to_date("ts").alias("day"), "amount", "text", "layer")


def missing_records(spark: SparkSession, path: str) -> DataFrame:
    """From a written comparison, the records that one layer lacks, with the layer that has them."""
    return spark.read.parquet(path).filter(F.col("layer") != "both")


def reconcile_layers(lines: DataFrame, messages: DataFrame, path: str) -> DataFrame:
    """Writes the comparison to ``path``; per account and payment day, what the layers share and what one lacks.

    Accounts and days may be NULL, which is a value of its own.
    """
    records = compared_records(lines, messages)
    # Records that both layers have need no text in the table.
    records.withColumn("text", F.when(F.col("layer") != "both", F.col("text"))).write.partitionBy("layer").parquet(path)
    held = lines.sparkSession.read.schema(records.schema).parquet(path)
    count = lambda layer: F.count_if(F.col("layer") == layer)
    total = lambda layer: F.coalesce(F.sum(F.when(F.col("layer") == layer, F.col("amount"))), F.lit(0)).cast(MONEY_SUM)
    return held.groupBy("account", "day").agg(
        count("both").alias("in_both"), count("files").alias("files_only"), count("topic").alias("topic_only"),
        total("files").alias("files_only_amount"), total("topic").alias("topic_only_amount"),
    )
