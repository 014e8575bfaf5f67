"""Column expressions shared by batch and streaming jobs."""

from cardledger.functions.categories import categorize, is_leisure, is_rental
from cardledger.functions.dates import parse_payment_date
from cardledger.functions.fields import decoded_fields, split_fields, unquote_field
from cardledger.functions.geometry import in_shape, ring_bounds, ring_edges
from cardledger.functions.values import (
    amount_is_invalid,
    coordinate_is_invalid,
    parse_amount,
    parse_coordinate,
)

__all__ = [
    "amount_is_invalid",
    "categorize",
    "coordinate_is_invalid",
    "decoded_fields",
    "in_shape",
    "is_leisure",
    "is_rental",
    "parse_amount",
    "parse_coordinate",
    "parse_payment_date",
    "ring_bounds",
    "ring_edges",
    "split_fields",
    "unquote_field",
]
