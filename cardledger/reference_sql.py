"""Reference SQL (DuckDB) stating what each report returns.

Written independently of the Spark jobs, over the landed tables registered as
views under their own names (``payment_lines``, ``payment_messages``,
``country_shapes``).  Tests run these statements in DuckDB and compare them
with the Spark results as multisets of rows.  Reports whose answer SQL cannot
state (approximate counts, point-in-polygon, run summaries) have no entry.
"""

from __future__ import annotations

HEADER = "date,ref,amount,card,name,city,account,channel,lat,lon,description"

# Numbered record lines: distinct (file_name, line_no), no empty or header lines.
NUMBERED_LINES_SQL = f"""
numbered AS (
  SELECT file_name, line_no, line, row_number() OVER (ORDER BY file_name, line_no) AS txn_id
  FROM (SELECT DISTINCT file_name, line_no, line FROM payment_lines
        WHERE line <> '' AND line <> '{HEADER}') r
)"""

# Fields, checks and typed values of records given by CTE {source}(txn_id, line, ...).
# DuckDB lists are 1-based: field i of the record is f[i + 1].
CHECKED_RECORDS_SQL = r"""
fields AS (
  SELECT *, list_transform(
      regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"|"[^"]*$)*)', 1),
      lambda x: nullif(CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND suffix(x, '"')
                       THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END, '')) AS f
  FROM {source}
),
checked AS (
  SELECT *,
    CASE
      WHEN line IS NULL THEN 'encoding'
      WHEN len(f) <> 11 THEN 'field_count'
      WHEN f[3] IS NOT NULL AND NOT regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?') THEN 'amount'
      WHEN f[9] IS NOT NULL AND NOT (regexp_full_match(f[9], '-?[0-9]+(\.[0-9]+)?')
                                     AND abs(TRY_CAST(f[9] AS DOUBLE)) <= 90) THEN 'coordinate'
      WHEN f[10] IS NOT NULL AND NOT (regexp_full_match(f[10], '-?[0-9]+(\.[0-9]+)?')
                                      AND abs(TRY_CAST(f[10] AS DOUBLE)) <= 180) THEN 'coordinate'
    END AS reason
  FROM fields
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '\[?([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})')
      THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00',
          CASE WHEN CAST(regexp_extract(f[1], '([0-9]{2}) ', 1) AS INT) >= 70
               THEN 1900 ELSE 2000 END + CAST(regexp_extract(f[1], '/([0-9]{2}) ', 1) AS INT),
          CAST(regexp_extract(f[1], '^\[?([0-9]{1,2})/', 1) AS INT),
          CAST(regexp_extract(f[1], '/([0-9]{1,2})/', 1) AS INT),
          CAST(regexp_extract(f[1], ' ([0-9]{1,2}):', 1) AS INT),
          CAST(regexp_extract(f[1], ':([0-9]{2})$', 1) AS INT)) AS TIMESTAMP)
    END AS ts,
    CAST(round(CAST(regexp_extract(f[3], '^(-?[0-9]+(\.[0-9]{1,3})?)', 1) AS DECIMAL(38, 3)), 2)
         AS DECIMAL(18, 2)) AS amount,
    f[4] AS card, f[5] AS name, f[6] AS city, f[7] AS account,
    CAST(f[9] AS DOUBLE) AS lat, CAST(f[10] AS DOUBLE) AS lon, f[11] AS description
  FROM checked WHERE reason IS NULL
)"""

LEDGER_CTES_SQL = (
    "WITH " + NUMBERED_LINES_SQL + ","
    + CHECKED_RECORDS_SQL.replace("{source}", "numbered") + """,
ledger AS (
  SELECT txn_id, ts, amount, card, name, city, account, lat, lon, description FROM typed
)
"""
)

# Topic messages: 5-second batch of the broker timestamp, numbered per batch.
MESSAGES_CTES_SQL = (
    f"""WITH msgs AS (
  SELECT *, make_timestamp((epoch_us("timestamp") // 5000000) * 5000000) AS batch_start
  FROM payment_messages
  WHERE octet_length(value) > 0 AND value <> CAST('{HEADER}' AS BLOB)
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY "partition", "offset") AS txn_id,
         try(decode(value)) AS line
  FROM msgs
),"""
    + CHECKED_RECORDS_SQL.replace("{source}", "numbered") + """,
sledger AS (
  SELECT batch_start, txn_id, "partition", "offset", "timestamp", value,
         ts, amount, card, name, city, account, lat, lon, description FROM typed
)
"""
)

PAYMENT_LEDGER_SQL = LEDGER_CTES_SQL + "SELECT * FROM ledger"

PAYMENT_REJECTS_SQL = (
    "WITH " + NUMBERED_LINES_SQL + ","
    + CHECKED_RECORDS_SQL.replace("{source}", "numbered")
    + "\nSELECT txn_id, file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL"
)

DROP_REPEATED_HEADERS_SQL = f"SELECT file_name, line_no, line FROM payment_lines WHERE line <> '{HEADER}'"

ASSIGN_RECORD_IDS_SQL = "WITH " + NUMBERED_LINES_SQL + "\nSELECT file_name, line_no, txn_id FROM numbered"

DECODE_RECORDS_SQL = (
    "WITH " + NUMBERED_LINES_SQL + ","
    + CHECKED_RECORDS_SQL.replace("{source}", "numbered")
    + "\nSELECT txn_id, CAST(len(f) AS INT) AS n_fields, "
    + ", ".join(f"f[{i + 1}] AS f{i}" for i in range(11))
    + " FROM fields"
)

PARSE_PAYMENT_DATES_SQL = (
    "WITH " + NUMBERED_LINES_SQL + ","
    + CHECKED_RECORDS_SQL.replace("{source}", "numbered").replace("FROM checked WHERE reason IS NULL", "FROM checked")
    + "\nSELECT DISTINCT f[1] AS date_text, ts FROM typed WHERE f[1] IS NOT NULL"
)

LEISURE = "('Cinema', 'Restaurant', 'Sports')"

CITY_PAYMENT_COUNTS_SQL = LEDGER_CTES_SQL + "SELECT count(*) AS txn_count, city FROM ledger GROUP BY city"
CITY_PAYMENT_COUNTS_TRIMMED_SQL = (
    LEDGER_CTES_SQL + "SELECT count(*) AS txn_count, trim(city, ' ') AS city FROM ledger GROUP BY 2"
)
HIGH_VALUE_CUSTOMERS_SQL = LEDGER_CTES_SQL + "SELECT txn_id, name FROM ledger WHERE amount > 5000"
HIGH_VALUE_PAYMENTS_SQL = LEDGER_CTES_SQL + "SELECT txn_id, name, amount FROM ledger WHERE amount > 5000"
CUSTOMER_CITY_PAYMENT_COUNTS_SQL = (
    LEDGER_CTES_SQL + "SELECT count(*) AS txn_count, name, city FROM ledger GROUP BY name, city"
)
LEISURE_PAYMENTS_SQL = LEDGER_CTES_SQL + f"SELECT txn_id FROM ledger WHERE description IN {LEISURE}"
RECENT_PAYMENTS_SQL = (
    LEDGER_CTES_SQL + "SELECT txn_id, name, ts FROM ledger WHERE ts > TIMESTAMP '2009-01-20 00:00:00'"
)
CUSTOMERS_IN_CITY_SQL = LEDGER_CTES_SQL + "SELECT txn_id, name, city FROM ledger WHERE city = 'Amsterdam'"
CATEGORIZE_DESCRIPTIONS_SQL = (
    LEDGER_CTES_SQL
    + f"SELECT description, CASE WHEN description IN {LEISURE} THEN 'Ocio' ELSE 'N/A' END AS category "
    + "FROM (SELECT DISTINCT description FROM ledger) d"
)
CUSTOMER_ENTITIES_SQL = (
    LEDGER_CTES_SQL
    + "SELECT txn_id, name, account, CAST(0 AS DECIMAL(18, 2)) AS balance, card, city FROM ledger"
)
TRANSACTION_ENTITIES_SQL = (
    LEDGER_CTES_SQL
    + "SELECT txn_id, amount, description, "
    + f"CASE WHEN description IN {LEISURE} THEN 'Ocio' ELSE 'N/A' END AS category, card, city, ts FROM ledger"
)
GEOLOCATION_ENTITIES_SQL = LEDGER_CTES_SQL + "SELECT txn_id, lat, lon, city, 'N/A' AS country FROM ledger"
CARD_COMMISSIONS_SQL = (
    LEDGER_CTES_SQL + "SELECT card, CAST(sum(amount) * 0.02 AS DOUBLE) AS commission FROM ledger GROUP BY card"
)
RANK_CITIES_BY_COUNT_SQL = (
    LEDGER_CTES_SQL
    + "SELECT CAST(row_number() OVER (ORDER BY n DESC, city ASC NULLS FIRST) AS INT) AS position, "
    + "city, n AS txn_count FROM (SELECT city, count(*) AS n FROM ledger GROUP BY city) c"
)
LEDGER_PREVIEW_SQL = LEDGER_CTES_SQL + "SELECT * FROM ledger ORDER BY txn_id LIMIT 10"
RENTERS_SQL = LEDGER_CTES_SQL + "SELECT txn_id, name FROM ledger WHERE description = 'leasing'"
CUSTOMERS_PER_CITY_SQL = (
    LEDGER_CTES_SQL
    + "SELECT city, count(DISTINCT account) AS customers, count(*) AS payments FROM ledger "
    + "GROUP BY city HAVING count(account) > 0"
)
CUSTOMER_RECENT_ACTIVITY_SQL = (
    LEDGER_CTES_SQL
    + "SELECT account, count(*) AS payments, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount, "
    + "max(ts) AS last_ts FROM ledger WHERE account IS NOT NULL "
    + "AND ts >= TIMESTAMP '2009-01-21 00:00:00' AND ts < TIMESTAMP '2009-02-01 00:00:00' GROUP BY account"
)
LEISURE_SPEND_BY_CUSTOMER_SQL = (
    LEDGER_CTES_SQL
    + "SELECT account, count(*) AS payments, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount "
    + f"FROM ledger WHERE account IS NOT NULL AND description IN {LEISURE} GROUP BY account"
)
RENTER_CUSTOMERS_SQL = (
    LEDGER_CTES_SQL
    + "SELECT account, count(*) AS payments FROM ledger "
    + "WHERE account IS NOT NULL AND description = 'leasing' GROUP BY account"
)
HIGH_VALUE_CUSTOMER_ACCOUNTS_SQL = (
    LEDGER_CTES_SQL
    + "SELECT account, count(*) AS payments, max(amount) AS max_amount FROM ledger "
    + "WHERE account IS NOT NULL AND amount > 5000 GROUP BY account"
)
ACCOUNT_STATEMENTS_SQL = LEDGER_CTES_SQL + """
SELECT account, row_number() OVER w AS entry, txn_id, ts, description, amount,
       coalesce(sum(amount) OVER (w ROWS UNBOUNDED PRECEDING), 0)::DECIMAL(28,2) AS balance
FROM ledger WHERE account IS NOT NULL
WINDOW w AS (PARTITION BY account ORDER BY ts NULLS FIRST, txn_id)
"""
CITY_SPELLING_VARIANTS_SQL = (
    LEDGER_CTES_SQL
    + "SELECT city_key, city, txn_count FROM ("
    + "  SELECT lower(trim(city, ' ')) AS city_key, city, count(*) AS txn_count,"
    + "         count(*) OVER (PARTITION BY lower(trim(city, ' '))) AS spellings"
    + "  FROM ledger WHERE city IS NOT NULL GROUP BY city) s WHERE spellings >= 2"
)
CUSTOMER_DIMENSION_SQL = (
    LEDGER_CTES_SQL
    + "SELECT account, latest.name AS name, latest.city AS city, latest.card AS card, payments, first_ts, last_ts "
    + "FROM (SELECT account, arg_max(struct_pack(name := name, city := city, card := card), "
    + "(ts IS NOT NULL, ts, txn_id)) AS latest, count(*) AS payments, min(ts) AS first_ts, max(ts) AS last_ts "
    + "FROM ledger WHERE account IS NOT NULL GROUP BY account) d"
)
RESENT_PAYMENT_LINES_SQL = (
    "WITH " + NUMBERED_LINES_SQL
    + "\nSELECT line, count(*) AS copies, min(txn_id) AS first_txn_id FROM numbered "
    + "GROUP BY line HAVING count(*) >= 2"
)

STREAM_PAYMENT_LEDGER_SQL = (
    MESSAGES_CTES_SQL
    + 'SELECT batch_start, txn_id, "partition", "offset", ts, amount, card, name, city, account, '
    + "lat, lon, description FROM sledger"
)
STREAM_REJECTS_SQL = (
    MESSAGES_CTES_SQL
    + 'SELECT batch_start, txn_id, "partition", "offset", reason FROM checked WHERE reason IS NOT NULL'
)
STREAM_BATCH_SIZES_SQL = (
    'SELECT make_timestamp((epoch_us("timestamp") // 5000000) * 5000000) AS batch_start, '
    + "count(*) AS messages FROM payment_messages GROUP BY 1"
)
STREAM_CUSTOMERS_SQL = (
    MESSAGES_CTES_SQL
    + "SELECT batch_start, txn_id, name, account, CAST(0 AS DECIMAL(18, 2)) AS balance, card, city FROM sledger"
)
STREAM_TRANSACTIONS_SQL = (
    MESSAGES_CTES_SQL
    + "SELECT batch_start, txn_id, amount, description, "
    + f"CASE WHEN description IN {LEISURE} THEN 'Ocio' ELSE 'N/A' END AS category, card, city, ts FROM sledger"
)
STREAM_CITY_COUNTS_SQL = (
    MESSAGES_CTES_SQL
    + "SELECT batch_start, CAST(row_number() OVER (PARTITION BY batch_start "
    + "ORDER BY n DESC, city ASC NULLS FIRST) AS INT) AS position, city, n AS txn_count "
    + "FROM (SELECT batch_start, city, count(*) AS n FROM sledger GROUP BY 1, 2) c"
)
STREAM_CUSTOMER_CITY_COUNTS_SQL = (
    MESSAGES_CTES_SQL
    + "SELECT batch_start, CAST(row_number() OVER (PARTITION BY batch_start "
    + "ORDER BY n DESC, name ASC NULLS FIRST, city ASC NULLS FIRST) AS INT) AS position, name, city, n AS txn_count "
    + "FROM (SELECT batch_start, name, city, count(*) AS n FROM sledger GROUP BY 1, 2, 3) c"
)
STREAM_HIGH_VALUE_PAYMENTS_SQL = (
    MESSAGES_CTES_SQL + "SELECT batch_start, txn_id, name, amount FROM sledger WHERE amount > 5000"
)
STREAM_LEISURE_PAYMENTS_SQL = (
    MESSAGES_CTES_SQL + f"SELECT batch_start, txn_id FROM sledger WHERE description IN {LEISURE}"
)
STREAM_RECENT_PAYMENTS_SQL = (
    MESSAGES_CTES_SQL
    + "SELECT batch_start, txn_id, name, ts FROM sledger WHERE ts > TIMESTAMP '2009-01-20 00:00:00'"
)
STREAM_CARD_COMMISSIONS_SQL = (
    MESSAGES_CTES_SQL
    + "SELECT batch_start, card, CAST(sum(amount) * 0.02 AS DOUBLE) AS commission FROM sledger GROUP BY 1, 2"
)
STREAM_RENTERS_SQL = MESSAGES_CTES_SQL + "SELECT batch_start, txn_id, name FROM sledger WHERE description = 'leasing'"
STREAM_RUNNING_CITY_COUNTS_SQL = MESSAGES_CTES_SQL + "SELECT city, count(*) AS txn_count FROM sledger GROUP BY city"
STREAM_RUNNING_COMMISSIONS_SQL = (
    MESSAGES_CTES_SQL + "SELECT card, CAST(sum(amount) * 0.02 AS DOUBLE) AS commission FROM sledger GROUP BY card"
)
STREAM_DEDUPLICATED_PAYMENTS_SQL = (
    MESSAGES_CTES_SQL
    + 'SELECT batch_start, txn_id, "partition", "offset", account, amount FROM ('
    + '  SELECT *, row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS k'
    + "  FROM sledger) d WHERE k = 1"
)
STREAM_DAILY_CITY_COUNTS_SQL = (
    MESSAGES_CTES_SQL
    + "SELECT CAST(ts AS DATE) AS day, city, count(*) AS txn_count FROM sledger WHERE ts IS NOT NULL GROUP BY 1, 2"
)
STREAM_LATE_PAYMENTS_SQL = (
    MESSAGES_CTES_SQL
    + 'SELECT batch_start, txn_id, ts, "timestamp" AS arrival, delay_seconds FROM ('
    + '  SELECT *, (epoch_us("timestamp") // 1000000) - CAST(epoch(ts) AS BIGINT) AS delay_seconds'
    + "  FROM sledger WHERE ts IS NOT NULL) l WHERE delay_seconds > 3600"
)
REJECT_REASONS_BY_DAY_SQL = (
    "WITH " + NUMBERED_LINES_SQL + ","
    + CHECKED_RECORDS_SQL.replace("{source}", "numbered")
    + "\nSELECT CAST(regexp_extract(file_name, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2) AS DATE) AS delivery_day, "
    + "reason, count(*) AS lines FROM checked WHERE reason IS NOT NULL GROUP BY 1, 2"
)
LATE_REPORTED_PAYMENTS_SQL = (
    "WITH " + NUMBERED_LINES_SQL + ","
    + CHECKED_RECORDS_SQL.replace("{source}", "numbered")
    + ", d AS (SELECT CAST(regexp_extract(file_name, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2) AS DATE) AS delivery_day, "
    + "datediff('day', CAST(ts AS DATE), CAST(regexp_extract(file_name, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2) AS DATE)) "
    + "AS late FROM typed)\n"
    + "SELECT delivery_day, count(*) AS payments, count(*) FILTER (WHERE late > 0) AS late_payments, "
    + "CAST(max(late) FILTER (WHERE late > 0) AS INT) AS max_days_late FROM d GROUP BY 1"
)

ORACLE_SQL: dict[str, str] = {
    "payment_ledger": PAYMENT_LEDGER_SQL,
    "payment_rejects": PAYMENT_REJECTS_SQL,
    "drop_repeated_headers": DROP_REPEATED_HEADERS_SQL,
    "assign_record_ids": ASSIGN_RECORD_IDS_SQL,
    "decode_records": DECODE_RECORDS_SQL,
    "parse_payment_dates": PARSE_PAYMENT_DATES_SQL,
    "city_payment_counts": CITY_PAYMENT_COUNTS_SQL,
    "city_payment_counts_trimmed": CITY_PAYMENT_COUNTS_TRIMMED_SQL,
    "high_value_customers": HIGH_VALUE_CUSTOMERS_SQL,
    "high_value_payments": HIGH_VALUE_PAYMENTS_SQL,
    "customer_city_payment_counts": CUSTOMER_CITY_PAYMENT_COUNTS_SQL,
    "leisure_payments": LEISURE_PAYMENTS_SQL,
    "recent_payments": RECENT_PAYMENTS_SQL,
    "customers_in_city": CUSTOMERS_IN_CITY_SQL,
    "categorize_descriptions": CATEGORIZE_DESCRIPTIONS_SQL,
    "customer_entities": CUSTOMER_ENTITIES_SQL,
    "transaction_entities": TRANSACTION_ENTITIES_SQL,
    "geolocation_entities": GEOLOCATION_ENTITIES_SQL,
    "card_commissions": CARD_COMMISSIONS_SQL,
    "rank_cities_by_count": RANK_CITIES_BY_COUNT_SQL,
    "ledger_preview": LEDGER_PREVIEW_SQL,
    "renters": RENTERS_SQL,
    "customers_per_city": CUSTOMERS_PER_CITY_SQL,
    "customer_recent_activity": CUSTOMER_RECENT_ACTIVITY_SQL,
    "leisure_spend_by_customer": LEISURE_SPEND_BY_CUSTOMER_SQL,
    "renter_customers": RENTER_CUSTOMERS_SQL,
    "high_value_customer_accounts": HIGH_VALUE_CUSTOMER_ACCOUNTS_SQL,
    "account_statements": ACCOUNT_STATEMENTS_SQL,
    "city_spelling_variants": CITY_SPELLING_VARIANTS_SQL,
    "customer_dimension": CUSTOMER_DIMENSION_SQL,
    "resent_payment_lines": RESENT_PAYMENT_LINES_SQL,
    "stream_payment_ledger": STREAM_PAYMENT_LEDGER_SQL,
    "stream_rejects": STREAM_REJECTS_SQL,
    "stream_batch_sizes": STREAM_BATCH_SIZES_SQL,
    "stream_customers": STREAM_CUSTOMERS_SQL,
    "stream_transactions": STREAM_TRANSACTIONS_SQL,
    "stream_city_counts": STREAM_CITY_COUNTS_SQL,
    "stream_customer_city_counts": STREAM_CUSTOMER_CITY_COUNTS_SQL,
    "stream_high_value_payments": STREAM_HIGH_VALUE_PAYMENTS_SQL,
    "stream_leisure_payments": STREAM_LEISURE_PAYMENTS_SQL,
    "stream_recent_payments": STREAM_RECENT_PAYMENTS_SQL,
    "stream_card_commissions": STREAM_CARD_COMMISSIONS_SQL,
    "stream_renters": STREAM_RENTERS_SQL,
    "stream_running_city_counts": STREAM_RUNNING_CITY_COUNTS_SQL,
    "stream_running_commissions": STREAM_RUNNING_COMMISSIONS_SQL,
    "stream_deduplicated_payments": STREAM_DEDUPLICATED_PAYMENTS_SQL,
    "stream_daily_city_counts": STREAM_DAILY_CITY_COUNTS_SQL,
    "stream_late_payments": STREAM_LATE_PAYMENTS_SQL,
    "reject_reasons_by_day": REJECT_REASONS_BY_DAY_SQL,
    "late_reported_payments": LATE_REPORTED_PAYMENTS_SQL,
}
