"""Sources: delivered files, landed tables and the payment topic."""

from cardledger.sources.files import read_delivered_files, read_payment_csv
from cardledger.sources.kafka import read_topic, subscribe
from cardledger.sources.tables import (
    read_country_shapes,
    read_payment_lines,
    read_payment_messages,
    stream_payment_messages,
)

__all__ = [
    "read_country_shapes",
    "read_delivered_files",
    "read_payment_csv",
    "read_payment_lines",
    "read_payment_messages",
    "read_topic",
    "stream_payment_messages",
    "subscribe",
]
