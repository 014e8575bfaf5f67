"""Parsing of month-first payment dates such as ``1/2/09 6:17``.

Accepted text, matched whole: one optional leading ``[``, then
``month/day/yy hour:minute`` with one or two digits for month, day and hour,
exactly two for minute and year.  Years 70-99 are 19yy, 00-69 are 20yy.  The
result is a ``TIMESTAMP_NTZ`` (local time, no zone); impossible dates (30
February, hour 25) and any other shape give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def local_time(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal for a naive ``datetime``, free of time zones.

    ``F.lit(datetime)`` would build a zoned timestamp from the Python process's
    clock zone and a cast would then apply the session zone; going through the
    ISO text keeps the wall-clock value exactly.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


DATE_PATTERN = r"^\[?([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})\z"


def date_parts(text: Column) -> Column:
    """``yy-month-day hour:minute:00`` of a date text; other text stays as it is."""
    return F.regexp_replace(text, DATE_PATTERN, "$3-$1-$2 $4:$5:00")


def timestamp_from_parts(text: Column, parts: Column) -> Column:
    """``TIMESTAMP_NTZ`` of ``text`` given its ``date_parts``; NULL if not valid.

    The pattern match checks the shape; the cast does the calendar check (30
    February or hour 25 give NULL).
    """
    century = F.when(parts >= "7", F.lit("19")).otherwise(F.lit("20"))
    return F.when(text.rlike(DATE_PATTERN), F.concat(century, parts).try_cast("timestamp_ntz"))


def parse_payment_date(text: Column) -> Column:
    """``TIMESTAMP_NTZ`` of a payment date text, NULL when it is not valid.

    When parsing many rows, stage ``date_parts`` as its own column and use
    ``timestamp_from_parts`` so the text is rewritten once per row.
    """
    return timestamp_from_parts(text, date_parts(text))
