"""DuckDB statements for the queries of :mod:`txnsieve.plans.topic`."""

from txnsieve.plans.common_sql import EVENT_TIME, FIELDS, RECORDS_CTE

DECODED_MESSAGES = f"""
WITH {RECORDS_CTE}
SELECT topic, msg_partition, msg_offset, msg_time, msg_time_type, key_str, value_str FROM texts"""

TYPED_RECORDS = rf"""
WITH {RECORDS_CTE}
SELECT msg_partition, msg_offset, {FIELDS},
       CASE WHEN value_str IS NULL OR regexp_full_match(value_str, '\s*') THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'bad_amount'
            WHEN NOT has_field THEN 'no_fields'
            ELSE 'ok' END AS status
FROM records"""

PARTITION_AUDIT = f"""
WITH {RECORDS_CTE}
SELECT msg_partition, count(*) AS n_messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - n_messages AS n_missing_offsets,
       count(*) FILTER (msg_time < time_before) AS n_out_of_order,
       count(event_time) AS n_timed,
       count(*) FILTER (msg_time > event_time + INTERVAL 1 HOUR) AS n_late
FROM (SELECT *, lag(msg_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS time_before FROM records)
GROUP BY msg_partition"""

DAILY_REJECTIONS = f"""
WITH {RECORDS_CTE}
SELECT msg_time::DATE AS sent_day,
       CASE WHEN "transaction" IS NOT NULL THEN 'envelope' WHEN NOT has_field THEN status
            WHEN longest > 100 THEN 'text_too_long' ELSE 'no_amount' END AS reason,
       count(*) AS n_messages, min(msg_partition) AS first_partition,
       first(msg_offset ORDER BY msg_partition, msg_offset) AS first_offset
FROM records JOIN ({TYPED_RECORDS}) USING (msg_partition, msg_offset)
WHERE records.amount IS NULL OR longest > 100
GROUP BY sent_day, reason"""

DAILY_RECONCILIATION = f"""
WITH {RECORDS_CTE},
sent AS (SELECT {FIELDS} FROM storable),
copies AS (
    SELECT *, 'matched' AS fate FROM (FROM sent INTERSECT ALL FROM stored_txns)
    UNION ALL SELECT *, 'missing' FROM (FROM sent EXCEPT ALL FROM stored_txns)
    UNION ALL SELECT *, 'surplus' FROM (FROM stored_txns EXCEPT ALL FROM sent)
)
SELECT ({EVENT_TIME})::DATE AS event_day,
       count(*) FILTER (fate <> 'surplus') AS n_topic, count(*) FILTER (fate <> 'missing') AS n_stored,
       count(*) FILTER (fate = 'matched') AS n_matched, count(*) FILTER (fate = 'missing') AS n_missing,
       count(*) FILTER (fate = 'surplus') AS n_surplus,
       coalesce(sum(amount) FILTER (fate = 'missing'), 0)::DECIMAL(28,2) AS missing_amount
FROM copies GROUP BY event_day"""

MERGED_STORE = f"""
WITH {RECORDS_CTE}
SELECT * FROM stored_txns UNION ALL (SELECT {FIELDS} FROM storable EXCEPT ALL SELECT * FROM stored_txns)"""

RAW_MESSAGES = f'WITH {RECORDS_CTE} SELECT value_str AS "transaction" FROM texts'

PUBLISHED_HISTORY = f"""
SELECT false AS has_key, 7 AS n_members, {FIELDS}
FROM (SELECT * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount) FROM txn_history)"""
