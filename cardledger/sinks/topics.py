"""Publishing result rows to topics.

Each row becomes one message whose value is the row as a JSON object (or one
column as text with ``value_col``).  A batch whose messages came late is published
again as a whole, with a higher revision: readers keep, for each ``batch_start``,
the messages of the largest revision (``newest_revision``).

A Kafka publisher sends the rows through Spark's Kafka sink (at least once) with the
revision as a message header.  A folder publisher writes them as text files under
``<topic>/revision=<n>``, which is idempotent under replays and lets the speed layer
run where no broker exists.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_messages(df: DataFrame, topic: str, *, value_col: str | None = None) -> DataFrame:
    """``(topic, value)`` frame: one message per row, without key."""
    value = F.col(value_col).cast("string") if value_col else F.to_json(F.struct(*df.columns))
    return df.select(F.lit(topic).alias("topic"), value.alias("value"))


def newest_revision(rows: DataFrame) -> DataFrame:
    """For each ``batch_start``, the rows of its largest ``revision``."""
    newest = rows.groupBy("batch_start").agg(F.max("revision").alias("revision"))
    return rows.join(newest, ["batch_start", "revision"], "left_semi")


class KafkaPublisher:
    """Writes messages to a Kafka cluster (needs the Kafka connector)."""

    def __init__(self, bootstrap_servers: str, options: Mapping[str, str] | None = None):
        self.bootstrap_servers = bootstrap_servers
        self.options = dict(options or {})

    def publish(self, df: DataFrame, topic: str, revision: int, *, value_col: str | None = None) -> None:
        self.messages(df, topic, revision, value_col=value_col).write.format("kafka").options(
            **{"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}
        ).save()

    @staticmethod
    def messages(df: DataFrame, topic: str, revision: int, *, value_col: str | None = None) -> DataFrame:
        """The rows as messages with a ``revision`` header (decimal text)."""
        header = F.struct(F.lit("revision").alias("key"), F.encode(F.lit(str(revision)), "UTF-8").alias("value"))
        return to_messages(df, topic, value_col=value_col).withColumn("headers", F.array(header))


class FolderPublisher:
    """Writes each revision's messages to ``root/<topic>/revision=<n>`` as text."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, topic: str, revision: int) -> str:
        return f"{self.root}/{topic}/revision={revision}"

    def publish(self, df: DataFrame, topic: str, revision: int, *, value_col: str | None = None) -> None:
        to_messages(df, topic, value_col=value_col).select("value").write.mode("overwrite").text(
            self.path(topic, revision)
        )
