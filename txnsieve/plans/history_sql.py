"""DuckDB reference SQL for the queries in :mod:`txnsieve.plans.history`."""

from txnsieve.plans.common_sql import (
    EVENT_TIME,
    FIELDS,
    FINITE_CTE,
    RECORDS_CTE,
    TIMED_CTE,
    percentile_sql,
)

CLEAN_HISTORY = f"""
SELECT row_no, {EVENT_TIME} AS event_time, {FIELDS}
FROM (SELECT * REPLACE (try_cast(amount::VARCHAR AS DECIMAL(18,2)) AS amount) FROM txn_history)
WHERE amount IS NOT NULL"""

AMOUNT_PERCENTILES = f"""
WITH {FINITE_CTE}
SELECT pct, count(amount) AS n_rows, {percentile_sql("amount", "pct")} AS amount
FROM (SELECT unnest([0, 1, 5, 25, 50, 75, 95, 99, 100]) AS pct) LEFT JOIN finite ON true
GROUP BY pct"""

MERCHANT_OUTLIERS = f"""
WITH {FINITE_CTE},
limits AS (
    SELECT merchant, txn_type, count(*) AS group_rows, {percentile_sql("amount", 95)} AS threshold
    FROM finite GROUP BY merchant, txn_type
)
SELECT row_no, f.merchant, f.txn_type, amount, group_rows, threshold
FROM finite f JOIN limits l ON f.merchant IS NOT DISTINCT FROM l.merchant AND f.txn_type IS NOT DISTINCT FROM l.txn_type
WHERE amount > threshold"""

ACCOUNT_OUTLIERS = f"""
WITH {FINITE_CTE}
SELECT row_no, account_id, amount, count(*) OVER own AS account_rows, avg(amount) OVER own AS account_mean,
       (amount - account_mean) / stddev_pop(amount) OVER own AS z
FROM finite WHERE account_id IS NOT NULL
WINDOW own AS (PARTITION BY account_id)
QUALIFY min(amount) OVER own < max(amount) OVER own AND round(abs(z), 9) > 3"""

ACCOUNT_VELOCITY = f"""
WITH {TIMED_CTE}
SELECT row_no, account_id, event_time,
       count(*) OVER (PARTITION BY account_id ORDER BY event_time RANGE INTERVAL 59 MINUTE PRECEDING) AS n_last_hour,
       count(*) OVER (PARTITION BY account_id ORDER BY event_time RANGE INTERVAL 1439 MINUTE PRECEDING) AS n_last_day
FROM timed"""

ACTIVITY_BURSTS = f"""
WITH {TIMED_CTE},
gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY account_id ORDER BY event_time) AS gap FROM timed
),
runs AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTE) OVER (PARTITION BY account_id ORDER BY event_time) AS run_no
    FROM gaps
)
SELECT account_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS n_rows,
       count(DISTINCT txn_location) AS n_locations, max(amount) FILTER (isfinite(amount)) AS max_amount
FROM runs GROUP BY account_id, run_no HAVING count(*) >= 5"""

LOCATION_CHANGES = f"""
WITH {TIMED_CTE}
SELECT row_no, account_id, txn_location, lag(row_no) OVER own AS previous_row_no,
       lag(txn_location) OVER own AS previous_location,
       date_diff('minute', lag(event_time) OVER own, event_time)::INT AS gap_minutes
FROM timed WHERE txn_location IS NOT NULL
WINDOW own AS (PARTITION BY account_id ORDER BY event_time, row_no)
QUALIFY txn_location <> previous_location AND gap_minutes <= 30"""

DUPLICATE_IDS = f"""
SELECT txn_id, count(*) AS n_rows, count(DISTINCT ({FIELDS})) AS n_versions,
       count(DISTINCT account_id) AS n_accounts, min(row_no) AS first_row_no
FROM txn_history WHERE txn_id IS NOT NULL GROUP BY txn_id HAVING count(*) > 1"""

_VALIDITY_PREDICATES = {
    "txn_time": f"{EVENT_TIME} IS NOT NULL",
    "amount": "isfinite(amount)",
    **{
        field: f"NOT regexp_full_match({field}, ' *') AND length({field}) <= 100"
        for field in ("txn_id", "account_id", "merchant", "txn_type", "txn_location")
    },
}
_SOURCES = {
    "txn_history": "txn_history",
    "topic_messages": "records WHERE has_field",
    "stored_txns": "stored_txns",
}

FIELD_QUALITY = f"WITH {RECORDS_CTE} " + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS source_name, '{field}' AS field_name, count(*) AS n_rows, count(*) - count({field}) AS n_nulls,
           count({field}) FILTER (NOT ({is_valid})) AS n_invalid,
           count(DISTINCT {field}) FILTER ({is_valid}) AS n_distinct
    FROM {source}"""
    for name, source in _SOURCES.items()
    for field, is_valid in _VALIDITY_PREDICATES.items()
)
