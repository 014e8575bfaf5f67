"""Quote-aware splitting of a comma-separated record into its fields.

A comma separates fields unless it lies inside double quotes; each double quote
toggles "inside quotes", so a doubled quote inside a quoted field toggles twice
and never ends the field.  A field wrapped in double quotes loses them and a
doubled quote inside it stands for one quote.  Empty fields are NULL.

Everything here is a JVM-side Column expression, no Python in the hot path.  Records
without any quote are split at their commas; the others take one linear
regular-expression scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: runs of characters that are neither comma nor quote, closed quoted
# segments (commas allowed inside), or a quote left open until the end of the
# record.  Possessive quantifiers keep the scan linear in the record length.
_FIELD = r'(?:[^,"]++|"[^"]*+"|"[^"]*+$)*+'

# Every field is matched together with the comma in front of it; a comma is
# prepended to the record so the first field has one too.  No match is ever
# empty, so leading, trailing and adjacent commas all count exactly.
_FIELD_WITH_SEPARATOR = "," + "(" + _FIELD + ")"


def _has_quote(line: Column) -> Column:
    return F.contains(line, F.lit('"'))


def split_fields(line: Column) -> Column:
    """Raw fields of a record, quotes still in place: ``ARRAY<STRING>``.

    An empty record has one empty field; NULL gives NULL.
    """
    scanned = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_WITH_SEPARATOR), 1)
    return F.when(_has_quote(line), scanned).otherwise(F.split(line, ",", -1))


def _without_quotes(field: Column) -> Column:
    wrapped = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(wrapped, inner).otherwise(field)


def unquote_field(field: Column) -> Column:
    """Strip enclosing double quotes and collapse doubled quotes; empty -> NULL."""
    return F.nullif(_without_quotes(field), F.lit(""))


def plain_fields(line: Column) -> Column:
    """Fields of a record with quotes removed; take them with ``plain_field``."""
    return F.when(_has_quote(line), F.transform(split_fields(line), _without_quotes)).otherwise(F.split(line, ",", -1))


def plain_field(fields: Column, position: int) -> Column:
    """One of the ``plain_fields``; NULL where it is empty or missing."""
    return F.nullif(F.get(fields, position), F.lit(""))


def decoded_fields(line: Column) -> Column:
    """Fields of a record with quotes removed and empty fields as NULL."""
    return F.transform(plain_fields(line), lambda field: F.nullif(field, F.lit("")))
