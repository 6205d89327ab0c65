"""DuckDB statements for the queries of :mod:`txnsieve.plans.supervision`."""

from txnsieve.plans.common_sql import (
    FINITE_CTE,
    RECORDS_CTE,
    TIMED_CTE,
    cluster_scores_sql,
    percentile_sql,
    reconstructions_sql,
)

VERDICTS_CTE = """
verdicts AS (
    SELECT row_no, first(is_fraud ORDER BY decided_at DESC, outcome_id DESC) AS is_fraud
    FROM txn_outcomes WHERE is_fraud IS NOT NULL GROUP BY row_no
)"""

PRECISION_AND_RECALL = f"""
WITH {FINITE_CTE}, {VERDICTS_CTE},
scores AS (
    SELECT 'kmeans' AS detector, row_no, distance AS score FROM {cluster_scores_sql("finite")}
    UNION ALL SELECT 'autoencoder', row_no, squared_error FROM {reconstructions_sql("finite")}
    UNION ALL SELECT 'linear', row_no, abs(amount - avg(amount) OVER (PARTITION BY txn_type)) FROM finite
),
limits AS (
    SELECT detector, pct, {percentile_sql("score", "pct")} AS threshold
    FROM scores, (VALUES (90), (95), (98), (99)) p(pct) GROUP BY detector, pct
)
SELECT detector, pct, threshold, count(*) FILTER (is_flagged) AS n_flagged,
       count(*) FILTER (is_flagged AND is_fraud) AS true_positives,
       count(*) FILTER (is_flagged AND NOT is_fraud) AS false_positives,
       count(*) FILTER (NOT is_flagged AND is_fraud) AS false_negatives,
       count(*) FILTER (NOT is_flagged AND NOT is_fraud) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM (SELECT *, round(score, 9) > round(threshold, 9) AS is_flagged
      FROM scores JOIN limits USING (detector) LEFT JOIN verdicts USING (row_no))
GROUP BY detector, pct, threshold"""

VICTIM_SHARES = f"""
WITH {TIMED_CTE}, {VERDICTS_CTE},
frauds AS (FROM timed JOIN verdicts USING (row_no) WHERE is_fraud),
visits AS (
    SELECT merchant, date_trunc('week', event_time)::DATE AS week_start, account_id,
           EXISTS (FROM frauds f WHERE f.account_id = v.account_id AND f.event_time > v.event_time
                                   AND f.event_time <= v.event_time + INTERVAL 14 DAYS) AS precedes_fraud
    FROM timed v WHERE merchant IS NOT NULL
),
weeks AS (
    SELECT merchant, week_start, count(DISTINCT account_id) AS n_accounts,
           count(DISTINCT account_id) FILTER (precedes_fraud) AS n_victims, n_victims / n_accounts AS victim_share
    FROM visits GROUP BY merchant, week_start
)
SELECT *, victim_share / nullif(sum(n_victims) OVER week / sum(n_accounts) OVER week, 0) AS lift
FROM weeks WINDOW week AS (PARTITION BY week_start)"""


def _all_model_scores_sql(relation: str, key: str) -> str:
    return f"""(
    SELECT 'kmeans' AS detector, model_id, {key}, distance AS score FROM {cluster_scores_sql(relation, "kmeans_models")}
    UNION ALL SELECT 'autoencoder', model_id, {key}, squared_error FROM {reconstructions_sql(relation, "autoencoder_models")})"""


DETECTOR_RANKING = f"""
WITH {FINITE_CTE}, {RECORDS_CTE}, {VERDICTS_CTE},
scores AS {_all_model_scores_sql("finite", "row_no")},
live AS {_all_model_scores_sql("scorable", "msg_offset")},
judged AS (SELECT detector, model_id, round(score, 9) AS score, is_fraud FROM scores JOIN verdicts USING (row_no)),
areas AS (
    SELECT detector, model_id, avg((sign(f.score - g.score) + 1) / 2) AS auc
    FROM judged f JOIN judged g USING (detector, model_id) WHERE f.is_fraud AND NOT g.is_fraud
    GROUP BY detector, model_id
),
ranked AS (
    SELECT detector, model_id, auc, threshold,
           row_number() OVER (ORDER BY round(auc, 9) DESC, detector DESC, model_id DESC) = 1 AS is_promoted
    FROM (SELECT detector, model_id, {percentile_sql("score", 95)} AS threshold FROM scores GROUP BY detector, model_id)
    LEFT JOIN areas USING (detector, model_id)
)
SELECT detector, model_id, auc, threshold, is_promoted,
       if(is_promoted, count(*) FILTER (round(score, 9) > round(threshold, 9)), NULL) AS n_stored
FROM ranked LEFT JOIN live USING (detector, model_id) GROUP BY detector, model_id, auc, threshold, is_promoted"""
