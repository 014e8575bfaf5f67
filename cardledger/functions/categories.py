"""Purchase categories derived from the description text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.schema import DEFAULT_LABEL, LEISURE_DESCRIPTIONS, LEISURE_LABEL, RENTAL_DESCRIPTION

# Category rules: label -> descriptions that carry it (exact, case-sensitive).
DEFAULT_RULES: Mapping[str, Iterable[str]] = {LEISURE_LABEL: LEISURE_DESCRIPTIONS}


def categorize(description: Column, rules: Mapping[str, Iterable[str]] = DEFAULT_RULES,
               default: str = DEFAULT_LABEL) -> Column:
    """Label of the first rule whose descriptions contain ``description`` exactly.

    Matching is exact: case and surrounding spaces matter, NULL gets ``default``.
    """
    expr = None
    for label, descriptions in rules.items():
        cond = description.isin(list(descriptions))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def is_leisure(description: Column) -> Column:
    """True for the exact leisure descriptions; NULL description is false."""
    return F.coalesce(description.isin(list(LEISURE_DESCRIPTIONS)), F.lit(False))


def is_rental(description: Column) -> Column:
    """True for payments described exactly as a rental (leasing)."""
    return F.coalesce(description == F.lit(RENTAL_DESCRIPTION), F.lit(False))
