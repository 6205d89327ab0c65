"""DuckDB reference SQL for the queries in :mod:`txnsieve.plans.analysis`."""

from txnsieve.plans.common_sql import EVENT_TIME, FIELDS, RECORDS_CTE, percentile_sql
from txnsieve.schemas import RESULT_COLUMN_TYPES

ALL_STORED_TXNS = "SELECT * FROM stored_txns"

HOURLY_ACTIVITY = f"""
SELECT date_trunc('hour', {EVENT_TIME}) AS hour_start, count(*) AS n_rows, count(DISTINCT account_id) AS n_accounts,
       sum(amount)::DECIMAL(28,2) AS total_amount
FROM stored_txns GROUP BY hour_start"""

TRANSACTION_LOOKUP = f"""
WITH asked AS (
    SELECT DISTINCT question_id, upper(unnest(regexp_extract_all(question, '[Tt][Xx][Nn][0-9]+'))) AS asked_id
    FROM analyst_questions
)
SELECT question_id, asked_id, txn_id IS NOT NULL AS is_found, {FIELDS}
FROM asked LEFT JOIN stored_txns ON txn_id = asked_id"""

ACCOUNT_PROFILES = f"""
SELECT account_id, count(*) AS n_rows, count(amount) AS n_amounts, sum(amount)::DECIMAL(28,2) AS total_amount,
       min(amount) AS min_amount, max(amount) AS max_amount, count(DISTINCT merchant) AS n_merchants,
       min({EVENT_TIME}) AS first_time, max({EVENT_TIME}) AS last_time
FROM stored_txns GROUP BY account_id"""

AMOUNT_EXTREMES = f"""
SELECT {FIELDS}, if(amount < low, 'low', 'high') AS side, if(amount < low, low, high) AS cutoff
FROM stored_txns, (SELECT {percentile_sql("amount", 1)} AS low, {percentile_sql("amount", 99)} AS high FROM stored_txns)
WHERE amount < low OR amount > high"""

MERCHANT_TYPE_MIX = """
SELECT merchant, txn_type, count(*) AS n_rows, sum(amount)::DECIMAL(28,2) AS total_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY merchant) AS merchant_share
FROM stored_txns GROUP BY merchant, txn_type"""

UNUSUAL_LOCATIONS = """
SELECT account_id, txn_location, count(*) AS n_rows,
       (sum(count(*)) OVER (PARTITION BY account_id))::BIGINT AS account_rows,
       n_rows / account_rows AS location_share, sum(amount)::DECIMAL(28,2) AS total_amount
FROM stored_txns WHERE account_id IS NOT NULL AND txn_location IS NOT NULL
GROUP BY account_id, txn_location QUALIFY n_rows * 20 < account_rows"""

LOCATION_SPENDING = """
SELECT lower(rtrim(txn_location, ' ')) AS location_key, count(DISTINCT txn_location) AS n_spellings,
       count(*) AS n_rows, count(DISTINCT account_id) AS n_accounts, sum(amount)::DECIMAL(28,2) AS total_amount
FROM stored_txns GROUP BY location_key"""

LARGEST_ROWS = """
SELECT row_number() OVER (
           ORDER BY amount DESC, txn_time, txn_id, account_id, merchant, txn_type, txn_location
       )::INT AS rank_no, *
FROM stored_txns QUALIFY rank_no <= 25"""

TABLE_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT table_name, ordinal_position AS position_no, column_name,
           coalesce(MAP {{'VARCHAR': 'string', 'INTEGER': 'int', 'BLOB': 'binary',
                          'TIMESTAMP WITH TIME ZONE': 'timestamp'}}[data_type], lower(data_type)) AS data_type,
           n_rows, n_rows - filled[ordinal_position] AS n_nulls
    FROM information_schema.columns, (SELECT count(*) AS n_rows FROM {table}),
         (SELECT list_value(*COLUMNS(*)) AS filled FROM (SELECT count(COLUMNS(*)) FROM {table}))
    WHERE table_name = '{table}'"""
    for table in ("txn_history", "topic_messages", "stored_txns")
)

RELOADED_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT {position} AS position_no, '{name}' AS column_name, '{data_type}' AS data_type,
           0::BIGINT AS rows_after_reset, count(*) AS n_rows, count({name}) AS n_filled
    FROM stored_txns"""
    for position, (name, data_type) in enumerate(RESULT_COLUMN_TYPES.items(), start=1)
)


def _valid_embeddings_sql(table: str) -> str:
    return f"""(
    SELECT * FROM {table}
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
          AND len([x FOR x IN embedding IF x <> 0]) > 0)"""


NEAREST_TABLES = f"""
SELECT question_id,
       row_number() OVER (PARTITION BY question_id ORDER BY round(similarity, 9) DESC, table_id)::INT AS rank_no,
       table_id, card_name, similarity
FROM (
    SELECT question_id, table_id, card_name,
           list_cosine_similarity(q.embedding::DOUBLE[], c.embedding::DOUBLE[]) AS similarity
    FROM {_valid_embeddings_sql("analyst_questions")} q, {_valid_embeddings_sql("table_cards")} c)
QUALIFY rank_no <= 3"""

PROVISIONED_COLUMNS = f"""
WITH {RECORDS_CTE},
cells AS (
    SELECT 'flagged_txns' AS table_name, unnest(string_split('{FIELDS}', ', ')) AS column_name,
           unnest(range(1, 8))::INT AS position_no,
           unnest([txn_time, txn_id, account_id, amount::VARCHAR, merchant, txn_type, txn_location]) AS value
    FROM storable
    UNION ALL SELECT 'raw_messages', 'transaction', 1, value_str FROM records
    UNION ALL SELECT 'raw_envelopes', 'transaction', 1, "transaction" FROM records
)
SELECT table_name, column_name, position_no, column_name = 'amount' AS is_numeric, count(*) AS n_rows,
       count(*) - count(value) AS n_nulls, count(DISTINCT value) AS n_distinct,
       if(is_numeric, NULL, max(length(value)))::INT AS max_length
FROM cells GROUP BY table_name, column_name, position_no"""
