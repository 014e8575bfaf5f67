"""Record layout, table schemas and default parameters."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

# Header line of a delivered payment file, exactly as written by the producer.
HEADER_TEXT = "date,ref,amount,card,name,city,account,channel,lat,lon,description"

# Positions of the eleven comma-separated fields of one payment record.
FIELD_COUNT = 11
F_DATE, F_REF, F_AMOUNT, F_CARD, F_NAME, F_CITY, F_ACCOUNT, F_CHANNEL, F_LAT, F_LON, F_DESCRIPTION = range(11)

# Purchase descriptions that form the leisure category, and the labels used.
LEISURE_DESCRIPTIONS = ("Cinema", "Restaurant", "Sports")
LEISURE_LABEL = "Ocio"
DEFAULT_LABEL = "N/A"

# Description that marks a rental (leasing) payment.
RENTAL_DESCRIPTION = "leasing"

# Default report parameters.
HIGH_VALUE_LIMIT = Decimal("5000.00")
#: An account whose payments of one day together pass this amount is reported.
DAILY_LIMIT = Decimal("5000.00")
#: No payer travels faster between two payments, in kilometres an hour.
MAX_TRAVEL_KMH = 900.0
RECENT_CUTOFF = dt.datetime(2009, 1, 20, 0, 0)
#: From this payment time on, the serving layer counts the topic instead of the files.
HANDOVER = dt.datetime(2009, 1, 21, 0, 0)
RECENT_FROM = dt.datetime(2009, 1, 21, 0, 0)
RECENT_UNTIL = dt.datetime(2009, 2, 1, 0, 0)
COMMISSION_RATE = Decimal("0.02")
LOOKUP_CITY = "Amsterdam"
PREVIEW_ROWS = 10
MICRO_BATCH_SECONDS = 5
LATE_LIMIT_SECONDS = 3600

# Money is exact: amounts are DECIMAL(18,2); sums widen to DECIMAL(28,2).
MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

# Reasons for quarantining a record, in the order they are checked.
REASON_ENCODING = "encoding"
REASON_FIELD_COUNT = "field_count"
REASON_AMOUNT = "amount"
REASON_COORDINATE = "coordinate"

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

SHAPES_SCHEMA = T.StructType(
    [
        T.StructField("shape_id", T.LongType(), False),
        T.StructField("country", T.StringType(), False),
        T.StructField(
            "rings",
            T.ArrayType(
                T.ArrayType(
                    T.StructType(
                        [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]
                    )
                )
            ),
            False,
        ),
    ]
)

LEDGER_COLUMNS = ("txn_id", "ts", "amount", "card", "name", "city", "account", "lat", "lon", "description")

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType(), False),
        T.StructField("ts", T.TimestampNTZType(), True),
        T.StructField("amount", MONEY, True),
        T.StructField("card", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("account", T.StringType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
        T.StructField("description", T.StringType(), True),
    ]
)

#: The written intake: ledger columns, where each row comes from, and whether it was accepted.
INTAKE_SCHEMA = T.StructType(
    [
        *LEDGER_SCHEMA.fields,
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("outcome", T.StringType(), True),
    ]
)
