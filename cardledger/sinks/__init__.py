"""Sinks: report files and topic publishing."""

from cardledger.sinks.files import read_back_csv, write_csv, write_json, write_parquet, write_text
from cardledger.sinks.topics import FolderPublisher, KafkaPublisher, to_messages

__all__ = [
    "FolderPublisher",
    "KafkaPublisher",
    "read_back_csv",
    "to_messages",
    "write_csv",
    "write_json",
    "write_parquet",
    "write_text",
]
