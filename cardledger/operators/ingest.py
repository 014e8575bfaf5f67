"""Ingest of delivered payment lines into the typed ledger and its rejects.

Input is a DataFrame of ``(file_name, line_no, line)``: every line of every
delivered file.  The steps, all Column expressions except one windowed
numbering:

1. ``drop_headers``      -- remove every line equal to the header text.
2. ``record_ids``        -- number the remaining non-empty lines 1..N in
   ``(file_name, line_no)`` order; a line loaded twice counts once.
3. ``decode_records``    -- split each line quote-aware into raw text fields.
4. ``check_records``     -- parse amount, coordinates and date and decide the
   first failed check (``field_count``, ``amount``, ``coordinate``).
5. ``ledger`` / ``rejects`` -- the accepted rows, typed; the rejected lines
   with their reason.  Together they cover every id exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.dates import date_parts, timestamp_from_parts
from cardledger.functions.fields import plain_field, plain_fields
from cardledger.functions.values import (
    amount_is_invalid,
    coordinate_is_invalid,
    parse_amount,
    parse_coordinate,
)
from cardledger.operators.ordinals import number_in_order
from cardledger.schema import (
    F_ACCOUNT,
    F_AMOUNT,
    F_CARD,
    F_CITY,
    F_DATE,
    F_DESCRIPTION,
    F_LAT,
    F_LON,
    F_NAME,
    FIELD_COUNT,
    HEADER_TEXT,
    LEDGER_COLUMNS,
    REASON_AMOUNT,
    REASON_COORDINATE,
    REASON_ENCODING,
    REASON_FIELD_COUNT,
)

REJECT_COLUMNS = ("txn_id", "file_name", "line_no", "line", "reason")


def drop_headers(lines: DataFrame, header: str = HEADER_TEXT) -> DataFrame:
    """Every line except exact copies of the header, wherever they appear."""
    return lines.filter(F.col("line") != F.lit(header))


def is_record_line(line: Column, header: str = HEADER_TEXT) -> Column:
    """A line that carries a record: not empty and not the header."""
    return (line != F.lit("")) & (line != F.lit(header))


def record_ids(lines: DataFrame, header: str = HEADER_TEXT) -> DataFrame:
    """``(file_name, line_no, line, txn_id)``: one row per distinct record line.

    Ids run from 1 without gaps in ``(file_name, line_no)`` order (binary string
    order of the file name), the same for any split of the input.
    """
    records = lines.select("file_name", "line_no", "line").filter(is_record_line(F.col("line"), header))
    return number_in_order(records, "file_name", "line_no", id_col="txn_id")


def with_split(df: DataFrame, line: Column, name: str) -> DataFrame:
    """``df`` plus the field array of ``line`` as column ``name``.

    The split is produced by a generator (one row per one-element array), so a
    later filter on anything derived from it stops above the generator:
    pushing a filter through a projection copies the aliased expressions, and
    the regular-expression split would otherwise run once per reference.
    """
    return df.select(*df.columns, F.explode(F.array(plain_fields(line))).alias(name))


def decode_records(numbered: DataFrame) -> DataFrame:
    """Text fields f0..f10 and the field count of every numbered line."""
    raw = F.col("_raw")
    return with_split(numbered, F.col("line"), "_raw").select(
        "txn_id",
        F.size(raw).cast("int").alias("n_fields"),
        *(plain_field(raw, i).alias(f"f{i}") for i in range(FIELD_COUNT)),
    )


# Fields the ledger reads; the merchant reference (1) and channel (7) fields are dropped.
USED_FIELDS = (F_DATE, F_AMOUNT, F_CARD, F_NAME, F_CITY, F_ACCOUNT, F_LAT, F_LON, F_DESCRIPTION)
STAGING_COLUMNS = ("_n", *(f"_f{i}" for i in USED_FIELDS), "_date_parts", "_amount", "_lat", "_lon")


def stage_records(df: DataFrame, line: Column, valid: Column | None = None) -> DataFrame:
    """Adds the staged fields of ``line`` and the record's ``reason``.

    Every used field is taken once and amount and coordinates are parsed
    once; the reject reason is derived from those parsed values.  ``valid``
    marks records whose text could be decoded at all (reason ``encoding``).
    Drop ``STAGING_COLUMNS`` after taking ``typed_columns``.
    """
    raw = F.col("_raw")
    staged = with_split(df, line, "_raw").select(
        *df.columns,
        F.size(raw).alias("_n"),
        *(plain_field(raw, i).alias(f"_f{i}") for i in USED_FIELDS),
    )
    staged = staged.select(
        "*",
        date_parts(F.col(f"_f{F_DATE}")).alias("_date_parts"),
        parse_amount(F.col(f"_f{F_AMOUNT}")).alias("_amount"),
        parse_coordinate(F.col(f"_f{F_LAT}"), 90.0).alias("_lat"),
        parse_coordinate(F.col(f"_f{F_LON}"), 180.0).alias("_lon"),
    )
    reason = (
        F.when(F.col("_n") != FIELD_COUNT, F.lit(REASON_FIELD_COUNT))
        .when(amount_is_invalid(F.col(f"_f{F_AMOUNT}"), F.col("_amount")), F.lit(REASON_AMOUNT))
        .when(
            coordinate_is_invalid(F.col(f"_f{F_LAT}"), 90.0, F.col("_lat"))
            | coordinate_is_invalid(F.col(f"_f{F_LON}"), 180.0, F.col("_lon")),
            F.lit(REASON_COORDINATE),
        )
    )
    if valid is not None:
        reason = F.when(~valid, F.lit(REASON_ENCODING)).otherwise(reason)
    return staged.withColumn("reason", reason)


def typed_columns() -> list[Column]:
    """Ledger values of a staged record; NULL for rejected records."""
    accepted = F.col("reason").isNull()
    values = {
        "ts": timestamp_from_parts(F.col(f"_f{F_DATE}"), F.col("_date_parts")),
        "amount": F.col("_amount"),
        "card": F.col(f"_f{F_CARD}"),
        "name": F.col(f"_f{F_NAME}"),
        "city": F.col(f"_f{F_CITY}"),
        "account": F.col(f"_f{F_ACCOUNT}"),
        "lat": F.col("_lat"),
        "lon": F.col("_lon"),
        "description": F.col(f"_f{F_DESCRIPTION}"),
    }
    return [F.when(accepted, expr).alias(name) for name, expr in values.items()]


def check_records(numbered: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Numbered lines with their typed values and reject ``reason`` (or NULL).

    Columns: the ledger columns, ``file_name``, ``line_no``, ``line``, ``reason``.
    Typed values of rejected rows are NULL.  With ``on_error="fail"`` the first record
    that does not pass the checks stops the job, and the error names its file and line.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error is quarantine or fail, not {on_error}")
    staged = stage_records(numbered, F.col("line"))
    if on_error == "fail":
        place = F.concat(F.lit("bad record ("), "reason", F.lit(") in "), "file_name", F.lit(", line "), F.col("line_no").cast("string"))
        staged = staged.withColumn("reason", F.when(F.col("reason").isNotNull(), F.raise_error(place).cast("string")))
    return staged.select("txn_id", *typed_columns(), "file_name", "line_no", "line", "reason")


def ledger(checked: DataFrame) -> DataFrame:
    """Accepted rows of ``check_records`` with the ledger columns."""
    return checked.filter(F.col("reason").isNull()).select(*LEDGER_COLUMNS)


def rejects(checked: DataFrame) -> DataFrame:
    """Rejected rows of ``check_records``: id, location, raw line and reason."""
    return checked.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def build_ledger(lines: DataFrame, header: str = HEADER_TEXT, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """``(ledger, rejects)`` of a DataFrame of delivered lines."""
    checked = check_records(record_ids(lines, header), on_error)
    return ledger(checked), rejects(checked)


def payment_date_texts(numbered: DataFrame) -> DataFrame:
    """Distinct non-NULL date texts (field 0) with their parsed timestamp."""
    date_text = plain_field(F.col("_raw"), F_DATE)
    texts = (
        with_split(numbered.select("line"), F.col("line"), "_raw")
        .select(date_text.alias("date_text"))
        .filter(F.col("date_text").isNotNull())
        .distinct()
    )
    parts = texts.select("date_text", date_parts(F.col("date_text")).alias("_parts"))
    return parts.select("date_text", timestamp_from_parts(F.col("date_text"), F.col("_parts")).alias("ts"))
