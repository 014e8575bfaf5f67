"""Readers for the landed tables of a tables folder (one Parquet per table).

``payment_lines``    -- every line of every delivered payment file.
``payment_messages`` -- every message read from the payment topic, with the
                        broker's columns.
``country_shapes``   -- country outlines for resolving coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.schema import LINES_SCHEMA, MESSAGES_SCHEMA, SHAPES_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_payment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_name, line_no, line)`` of the delivered payment files."""
    return read_table(spark, tables_dir, "payment_lines").select(*LINES_SCHEMA.names)


def read_payment_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed topic messages with Kafka's columns."""
    return read_table(spark, tables_dir, "payment_messages").select(*MESSAGES_SCHEMA.names)


def stream_payment_messages(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed messages as a streaming DataFrame (file source, Kafka's columns)."""
    reader = spark.readStream.schema(MESSAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_glob(table_path(tables_dir, "payment_messages")))


def _as_glob(path: str) -> str:
    """A file stream watches a folder or a glob; a one-file table becomes a glob."""
    head, _, last = path.rpartition("/")
    return f"{head}/{last[:-1]}[{last[-1]}]"


def read_country_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(shape_id, country, rings)`` outlines."""
    return read_table(spark, tables_dir, "country_shapes").select(*SHAPES_SCHEMA.names)
