"""Shared DuckDB SQL fragments for the reference queries."""

FIELDS = "txn_time, txn_id, account_id, amount, merchant, txn_type, txn_location"

NUMBER_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"

EVENT_TIME = r"""
    CASE WHEN regexp_full_match(txn_time, '\d\d-\d\d-\d{4} \d\d:\d\d')
         THEN try_strptime(txn_time, '%d-%m-%Y %H:%M') END"""

FINITE_CTE = "finite AS (SELECT * FROM txn_history WHERE isfinite(amount))"

TIMED_CTE = f"""
timed AS (
    SELECT *, {EVENT_TIME} AS event_time FROM txn_history WHERE account_id IS NOT NULL AND event_time IS NOT NULL
)"""


def json_object(text_expr: str) -> str:
    """Build an expression that returns the text if it is a JSON object, or null otherwise."""
    return f"CASE WHEN json_valid({text_expr}) THEN CASE WHEN json_type({text_expr}) = 'OBJECT' THEN {text_expr} END END"


def utf8_text(bytes_expr: str) -> str:
    """Build an expression that decodes UTF-8, replacing invalid bytes with U+FFFD.

    DuckDB uses a question mark as its replacement character, so literal question marks are escaped first.
    """
    escaped = rf"replace({bytes_expr}::VARCHAR, '?', '\x01\x02')::BLOB"
    return f"replace(replace(decode({escaped}, 'replace'), '?', chr(65533)), chr(1) || chr(2), '?')"


RECORDS_CTE = f"""
texts AS (
    SELECT * REPLACE (timezone('UTC', msg_time) AS msg_time),
           {utf8_text("msg_key")} AS key_str, {utf8_text("msg_value")} AS value_str
    FROM topic_messages
),
members AS (
    SELECT *, doc->>'Timestamp' AS txn_time, doc->>'TransactionID' AS txn_id, doc->>'AccountID' AS account_id,
           doc->>'Amount' AS amount_text, doc->>'Merchant' AS merchant, doc->>'TransactionType' AS txn_type,
           doc->>'Location' AS txn_location, doc->>'transaction' AS "transaction"
    FROM (SELECT *, {json_object("value_str")} AS doc FROM texts)
),
records AS (
    SELECT *, {EVENT_TIME} AS event_time,
           CASE WHEN regexp_full_match(replace(amount_text, ',', ''), {NUMBER_PATTERN})
                THEN try_cast(replace(amount_text, ',', '') AS DECIMAL(18,2)) END AS amount,
           greatest(-1, length(txn_time), length(txn_id), length(account_id),
                    length(merchant), length(txn_type), length(txn_location)) AS longest,
           longest >= 0 OR amount IS NOT NULL AS has_field
    FROM members
),
storable AS (SELECT * FROM records WHERE has_field AND longest <= 100),
scorable AS (SELECT * FROM storable WHERE amount IS NOT NULL),
with_amount AS (SELECT * FROM records WHERE amount IS NOT NULL)"""

CURRENT_KMEANS = "(SELECT * FROM kmeans_models ORDER BY model_id DESC LIMIT 1)"
OLDEST_KMEANS = "(SELECT * FROM kmeans_models ORDER BY model_id LIMIT 1)"
CURRENT_AUTOENCODER = (
    "(SELECT * FROM autoencoder_models ORDER BY model_id DESC LIMIT 1)"
)


def cluster_scores_sql(relation: str, model: str = CURRENT_KMEANS) -> str:
    """Build a subquery that scores full feature vectors, adding ``model_id``, ``cluster_no`` and ``distance``."""
    return f"""(
    SELECT * EXCLUDE (gaps), (list_position(gaps, list_min(gaps)) - 1)::INT AS cluster_no, list_min(gaps) AS distance
    FROM (
        SELECT * EXCLUDE (centres, features), [list_distance(centre, features) FOR centre IN centres] AS gaps
        FROM (
            SELECT r.*, model_id, centres,
                   [amount::DOUBLE]
                   || [(known IS NOT DISTINCT FROM merchant)::DOUBLE FOR known IN merchants]
                   || [(known IS NOT DISTINCT FROM txn_type)::DOUBLE FOR known IN txn_types]
                   || [(known IS NOT DISTINCT FROM txn_location)::DOUBLE FOR known IN txn_locations] AS features
            FROM {relation} r, {model})))"""


def reconstructions_sql(relation: str, model: str = CURRENT_AUTOENCODER) -> str:
    """Build a subquery that adds ``model_id``, ``z``, ``reconstruction`` and ``squared_error``."""
    return f"""(
    SELECT r.*, model_id, (amount::DOUBLE - amount_mean) / amount_deviation AS z,
           greatest(0, out_bias + list_sum(
               [out_weights[j] * greatest(0, in_weights[j] * z + in_biases[j]) FOR j IN range(1, 33)]
           )) AS reconstruction,
           (z - reconstruction) ** 2 AS squared_error
    FROM {relation} r, {model})"""


def percentile_sql(value_expr: str, pct: object) -> str:
    """Build an aggregate expression for an interpolated percentile, using integer arithmetic for its position."""
    sorted_values = f"list({value_expr}::DOUBLE ORDER BY {value_expr})"
    position = f"(count({value_expr}) - 1) * {pct}"
    lower = f"{sorted_values}[{position} // 100 + 1]"
    upper = f"{sorted_values}[({position} + 99) // 100 + 1]"
    return f"{lower} + ({upper} - {lower}) * ({position} % 100 / 100)"


DISTANCE_THRESHOLD = f"(SELECT {percentile_sql('distance', 95)} AS threshold FROM {cluster_scores_sql('finite')})"


def type_predictions_sql(relation: str) -> str:
    """Build a subquery that adds ``prediction`` (the transaction type's historical mean amount) and ``residual``."""
    return f"""(
    SELECT r.*, coalesce(mean, fallback) AS prediction, r.amount::DOUBLE - prediction AS residual
    FROM {relation} r LEFT JOIN (SELECT txn_type, avg(amount) AS mean FROM finite GROUP BY txn_type) USING (txn_type),
         (SELECT coalesce(avg(amount) FILTER (txn_type IS NULL), avg(amount)) AS fallback FROM finite))"""


def two_means_outliers_sql(
    relation: str, value_expr: str, initial_pcts: tuple[int, int], max_iterations: int
) -> str:
    """Build a subquery that runs Lloyd's k-means (k=2) on ``value_expr`` over all rows and keeps distance outliers."""
    is_high = f"abs({value_expr} - high) < abs({value_expr} - low)"
    return f"""(
    WITH RECURSIVE centres (step, low, high) AS (
        SELECT 0, {percentile_sql(value_expr, initial_pcts[0])}, {percentile_sql(value_expr, initial_pcts[1])} FROM {relation}
        UNION ALL
        SELECT step + 1, coalesce(avg({value_expr}) FILTER (NOT {is_high}), low) AS next_low,
               coalesce(avg({value_expr}) FILTER ({is_high}), high) AS next_high
        FROM centres, {relation} WHERE step < {max_iterations}
        GROUP BY step, low, high HAVING abs(next_low - low) + abs(next_high - high) > 1e-12
    ),
    assigned AS (
        SELECT r.*, ({is_high})::INT AS cluster_no, least(abs({value_expr} - low), abs({value_expr} - high)) AS distance
        FROM {relation} r, (SELECT * FROM centres ORDER BY step DESC LIMIT 1)
    )
    SELECT * FROM assigned, (SELECT {percentile_sql("distance", 95)} AS threshold FROM assigned)
    WHERE round(distance, 9) > round(threshold, 9))"""
