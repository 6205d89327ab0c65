"""DuckDB statements for the queries of :mod:`txnsieve.plans.scoring`."""

from txnsieve.plans.common_sql import (
    CURRENT_KMEANS,
    EVENT_TIME,
    FINITE_CTE,
    OLDEST_KMEANS,
    RECORDS_CTE,
    cluster_scores_sql,
    percentile_sql,
    reconstructions_sql,
    two_means_outliers_sql,
)

CLUSTER_SCORES = f"WITH {FINITE_CTE} SELECT row_no, cluster_no, distance FROM {cluster_scores_sql('finite')}"

RECONSTRUCTIONS = f"WITH {FINITE_CTE} SELECT row_no, z, reconstruction, squared_error FROM {reconstructions_sql('finite')}"

RECONSTRUCTION_OUTLIERS = f"""
WITH {FINITE_CTE}, scored AS {reconstructions_sql("finite")}
SELECT row_no, txn_id, amount, reconstruction, cluster_no, distance, threshold
FROM {two_means_outliers_sql("scored", "reconstruction", (0, 100), 300)}"""

RESCORED_DAYS = f"""
WITH {FINITE_CTE},
dated AS (
    SELECT *, ({EVENT_TIME})::DATE AS event_day, coalesce(event_day > max(event_day) OVER () - 30, false) AS is_recent
    FROM finite
)
SELECT row_no, event_day, model_id, cluster_no, distance
FROM (FROM {cluster_scores_sql("dated")} WHERE is_recent
      UNION ALL FROM {cluster_scores_sql("dated", OLDEST_KMEANS)} WHERE NOT is_recent)"""

THRESHOLD_SWEEP = f"""
WITH {FINITE_CTE}, {RECORDS_CTE}, past AS {cluster_scores_sql("finite")},
options AS (
    SELECT pct, {percentile_sql("distance", "pct")} AS threshold
    FROM (SELECT unnest([90, 95, 98, 99]) AS pct) LEFT JOIN past ON true GROUP BY pct
)
SELECT pct, threshold, (SELECT count(*) FROM past WHERE past.distance > threshold) AS history_flagged,
       count(amount) AS topic_flagged, count(DISTINCT account_id) AS topic_accounts,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS topic_amount
FROM options LEFT JOIN {cluster_scores_sql("scorable")} ON distance > threshold
GROUP BY pct, threshold"""


def _most_frequent_sql(field: str) -> str:
    return f"""(
        SELECT {field} FROM scored WHERE cluster_no = s.cluster_no AND {field} IS NOT NULL
        GROUP BY {field} ORDER BY count(*) DESC, {field} LIMIT 1)"""


CLUSTER_PROFILES = f"""
WITH {FINITE_CTE}, scored AS {cluster_scores_sql("finite")}
SELECT cluster_no, count(*) AS n_rows, count(DISTINCT account_id) AS n_accounts, min(amount) AS min_amount,
       avg(amount) AS mean_amount, max(amount) AS max_amount, avg(distance) AS mean_distance,
       {_most_frequent_sql("merchant")} AS top_merchant,
       {_most_frequent_sql("txn_type")} AS top_type,
       {_most_frequent_sql("txn_location")} AS top_location
FROM scored s GROUP BY cluster_no"""

DETECTOR_AGREEMENT = f"""
WITH {FINITE_CTE},
scored AS (
    SELECT k.account_id, k.amount, distance, squared_error
    FROM {cluster_scores_sql("finite")} k JOIN {reconstructions_sql("finite")} USING (row_no)
),
limits AS (SELECT {percentile_sql("distance", 95)} AS far, {percentile_sql("squared_error", 95)} AS wrong FROM scored)
SELECT round(distance, 9) > round(far, 9) AS by_kmeans, round(squared_error, 9) > round(wrong, 9) AS by_autoencoder,
       count(*) AS n_rows, count(DISTINCT account_id) AS n_accounts,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM scored, limits GROUP BY by_kmeans, by_autoencoder"""

CATEGORY_DRIFT = f"""
WITH {FINITE_CTE}, {RECORDS_CTE},
sides AS (
    SELECT false AS is_live, merchant, txn_type, txn_location FROM finite
    UNION ALL SELECT true, merchant, txn_type, txn_location FROM with_amount
),
counts AS (
    SELECT field_name, label, count(*) FILTER (NOT is_live) AS history_rows, count(*) FILTER (is_live) AS topic_rows
    FROM sides UNPIVOT (label FOR field_name IN (merchant, txn_type, txn_location)) GROUP BY field_name, label
)
SELECT counts.*, history_rows / (SELECT nullif(count(*), 0) FROM finite) AS history_share,
       topic_rows / (SELECT nullif(count(*), 0) FROM with_amount) AS topic_share,
       list_contains(
           CASE field_name WHEN 'merchant' THEN merchants WHEN 'txn_type' THEN txn_types ELSE txn_locations END, label
       ) AS is_known
FROM counts, {CURRENT_KMEANS}"""

AUTOENCODER_LOSSES = f"""
WITH {RECORDS_CTE}
SELECT model_id, count(z) AS n_rows, avg(squared_error) AS mse, avg(z * z * (z < 0)::INT) AS floor_mse,
       count(*) FILTER (reconstruction = 0) AS n_zero
FROM autoencoder_models LEFT JOIN {reconstructions_sql("with_amount", "autoencoder_models")} USING (model_id)
GROUP BY model_id"""

AMOUNT_DRIFT = f"""
WITH {FINITE_CTE}, {RECORDS_CTE},
deciles AS (SELECT DISTINCT {percentile_sql("amount", "pct")} AS edge FROM range(10, 100, 10) p(pct), finite GROUP BY pct),
sides AS (SELECT false AS is_live, amount FROM finite UNION ALL SELECT true, amount FROM with_amount),
bands AS (
    SELECT len([edge FOR edge IN edges IF edge < amount])::INT AS band_no,
           edges[band_no] AS low, edges[band_no + 1] AS high,
           count(*) FILTER (NOT is_live) AS history_rows, count(*) FILTER (is_live) AS topic_rows
    FROM sides, (SELECT coalesce(list(edge ORDER BY edge), []) AS edges FROM deciles) GROUP BY band_no, edges
),
shares AS (
    SELECT *,
           if(sum(history_rows) OVER () > 0, (history_rows + 5e-1) / sum(history_rows + 5e-1) OVER (), NULL) AS past,
           if(sum(topic_rows) OVER () > 0, (topic_rows + 5e-1) / sum(topic_rows + 5e-1) OVER (), NULL) AS present
    FROM bands
)
SELECT * EXCLUDE (past, present), (present - past) * ln(present / past) AS shift FROM shares"""

MODEL_CHANGE = f"""
WITH {FINITE_CTE}, {RECORDS_CTE},
old_limit AS (SELECT {percentile_sql("distance", 95)} AS threshold FROM {cluster_scores_sql("finite", OLDEST_KMEANS)}),
new_limit AS (SELECT {percentile_sql("distance", 95)} AS threshold FROM {cluster_scores_sql("finite")})
SELECT o.cluster_no AS old_cluster, n.cluster_no AS new_cluster, o.distance > old_limit.threshold AS old_flagged,
       n.distance > new_limit.threshold AS new_flagged, count(*) AS n_rows, sum(o.amount)::DECIMAL(28,2) AS total_amount
FROM {cluster_scores_sql("scorable", OLDEST_KMEANS)} o JOIN {cluster_scores_sql("scorable")} n USING (msg_partition, msg_offset),
     old_limit, new_limit
GROUP BY ALL"""
