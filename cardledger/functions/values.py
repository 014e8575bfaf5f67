"""Parsing of amounts and coordinates from record text.

Only plain decimals are accepted: an optional minus, digits, and optionally a
point followed by digits.  Anything else (thousands separators, exponents,
spaces, words) is invalid and quarantines the record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.schema import MONEY

PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

def is_plain_decimal(text: Column) -> Column:
    return text.rlike(PLAIN_DECIMAL)


def parse_amount(text: Column) -> Column:
    """DECIMAL(18,2) amount rounded half away from zero; NULL if not valid or too large."""
    return F.when(is_plain_decimal(text), text.try_cast(MONEY))


def amount_is_invalid(text: Column, parsed: Column | None = None) -> Column:
    """True for a non-empty amount that is not a representable plain decimal.

    ``parsed`` is the already parsed amount, when the caller has it.
    """
    return text.isNotNull() & (parse_amount(text) if parsed is None else parsed).isNull()


def parse_coordinate(text: Column, bound: float) -> Column:
    """Decimal degrees within ``[-bound, bound]`` as DOUBLE; NULL otherwise."""
    value = text.try_cast("double")
    return F.when(is_plain_decimal(text) & (F.abs(value) <= F.lit(bound)), value)


def coordinate_is_invalid(text: Column, bound: float, parsed: Column | None = None) -> Column:
    """True for a non-empty coordinate that is not a plain decimal in range."""
    return text.isNotNull() & (parse_coordinate(text, bound) if parsed is None else parsed).isNull()
