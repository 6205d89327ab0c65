"""DuckDB batch equivalents of the streaming queries in :mod:`txnsieve.plans.streams`."""

from txnsieve.plans.common_sql import (
    DISTANCE_THRESHOLD,
    FIELDS,
    FINITE_CTE,
    RECORDS_CTE,
    cluster_scores_sql,
    percentile_sql,
    type_predictions_sql,
    reconstructions_sql,
)

STORABLE_RECORDS = f"WITH {RECORDS_CTE} SELECT {FIELDS} FROM storable"

SCORABLE_RECORDS = f"WITH {RECORDS_CTE} SELECT {FIELDS} FROM scorable"

DISTINCT_RECORDS = f"WITH {RECORDS_CTE} SELECT DISTINCT {FIELDS} FROM storable"

ENVELOPE_VALUES = f'WITH {RECORDS_CTE} SELECT "transaction" FROM records'

ENVELOPES_WITH_OFFSETS = (
    f'WITH {RECORDS_CTE} SELECT msg_partition, msg_offset, "transaction" FROM records'
)

MESSAGE_ROUTES = f"""
WITH {RECORDS_CTE}
SELECT msg_partition, msg_offset,
       CASE WHEN has_field AND longest <= 100 THEN 'result'
            WHEN "transaction" IS NOT NULL THEN 'archive'
            ELSE 'quarantine' END AS route,
       CASE route WHEN 'result' THEN txn_id WHEN 'archive' THEN "transaction" ELSE value_str END AS content
FROM records"""

LATEST_VERSIONS = f"""
WITH {RECORDS_CTE}
SELECT {FIELDS}, msg_time, count(*) OVER same AS n_messages
FROM storable WHERE txn_id IS NOT NULL AND account_id IS NOT NULL AND txn_time IS NOT NULL
WINDOW same AS (PARTITION BY txn_id, account_id, txn_time)
QUALIFY row_number() OVER (same ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1"""

DISTANCE_OUTLIER_RECORDS = f"""
WITH {FINITE_CTE}, {RECORDS_CTE}
SELECT {FIELDS} FROM {cluster_scores_sql("scorable")} WHERE distance > {DISTANCE_THRESHOLD}"""

CLUSTER_RESIDUAL_ALERTS = f"""
WITH {RECORDS_CTE}
SELECT msg_partition, msg_offset, {FIELDS}, cluster_no AS prediction
FROM {cluster_scores_sql("scorable")} WHERE abs(amount - cluster_no) >= 50"""

TYPE_RESIDUAL_ALERTS = f"""
WITH {FINITE_CTE}, {RECORDS_CTE}
SELECT msg_partition, msg_offset, txn_id, txn_type, amount, prediction, residual
FROM {type_predictions_sql("scorable")} WHERE round(abs(residual), 6) >= 50"""

RECONSTRUCTION_ALERTS = f"""
WITH {FINITE_CTE}, {RECORDS_CTE},
limits AS (SELECT {percentile_sql("squared_error", 95)} AS threshold FROM {reconstructions_sql("finite")})
SELECT msg_partition, msg_offset, txn_id, account_id, amount, squared_error, threshold
FROM {reconstructions_sql("scorable")}, limits WHERE round(squared_error, 9) > round(threshold, 9)"""

HOURLY_ALERT_RATES = f"""
WITH {FINITE_CTE}, {RECORDS_CTE}
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS n_scored,
       count(*) FILTER (distance > threshold) AS n_flagged,
       coalesce(sum(amount) FILTER (distance > threshold), 0)::DECIMAL(28,2) AS flagged_amount,
       count(*) FILTER (msg_time > event_time + INTERVAL 1 HOUR) AS n_late
FROM {cluster_scores_sql("scorable")}, {DISTANCE_THRESHOLD}
WHERE event_time IS NOT NULL GROUP BY hour_start"""

LIVE_PROFILES = f"""
WITH {RECORDS_CTE}
SELECT account_id, count(*) AS n_rows, sum(amount)::DECIMAL(28,2) AS total_amount, max(amount) AS max_amount,
       max(event_time) AS last_time,
       last(txn_location ORDER BY event_time, msg_partition, msg_offset)
           FILTER (event_time IS NOT NULL) AS last_location
FROM records WHERE account_id IS NOT NULL GROUP BY account_id"""

NEW_LOCATION_ALERTS = f"""
WITH {RECORDS_CTE},
known AS (
    SELECT account_id, list(DISTINCT txn_location) AS places
    FROM txn_history WHERE txn_location IS NOT NULL GROUP BY account_id
)
SELECT msg_partition, msg_offset, txn_id, account_id, amount, txn_location, len(places) AS n_known
FROM records JOIN known USING (account_id) WHERE NOT list_contains(places, txn_location)"""
