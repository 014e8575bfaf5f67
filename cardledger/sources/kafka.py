"""Subscribing to the payment topic.

The speed layer reads one topic from the earliest offset.  The Kafka connector
(``org.apache.spark:spark-sql-kafka-0-10_2.13``) must be on the classpath; the
returned streaming DataFrame has Kafka's columns (key, value, topic, partition,
offset, timestamp, timestampType), exactly like the landed
``payment_messages`` table, so every downstream function accepts either.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def subscribe(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    *,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Streaming DataFrame of the messages of ``topic``."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Bounded read of everything currently in ``topic`` (batch query)."""
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()
