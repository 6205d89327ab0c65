"""Verify that each built-in query with a DuckDB reference query returns the same results."""

import pytest

from tests.compare import assert_matches_sql
from txnsieve.plans import (
    analysis,
    analysis_sql,
    history,
    history_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    supervision,
    supervision_sql,
    topic,
    topic_sql,
    training,
    training_sql,
)

STATEMENTS = [
    (topic.decode_messages, topic_sql.DECODED_MESSAGES),
    (topic.parse_transaction_typed, topic_sql.TYPED_RECORDS),
    (topic.audit_topic_partitions, topic_sql.PARTITION_AUDIT),
    (topic.quarantine_reasons, topic_sql.DAILY_REJECTIONS),
    (topic.reconcile_topic_with_store, topic_sql.DAILY_RECONCILIATION),
    (topic.merge_topic_into_store, topic_sql.MERGED_STORE),
    (topic.job_backfill_raw, topic_sql.RAW_MESSAGES),
    (topic.job_publish_transactions, topic_sql.PUBLISHED_HISTORY),
    (history.clean_history, history_sql.CLEAN_HISTORY),
    (history.amount_percentiles, history_sql.AMOUNT_PERCENTILES),
    (history.merchant_amount_outliers, history_sql.MERCHANT_OUTLIERS),
    (history.account_amount_outliers, history_sql.ACCOUNT_OUTLIERS),
    (history.account_velocity, history_sql.ACCOUNT_VELOCITY),
    (history.account_activity_bursts, history_sql.ACTIVITY_BURSTS),
    (history.rapid_location_changes, history_sql.LOCATION_CHANGES),
    (history.reused_transaction_ids, history_sql.DUPLICATE_IDS),
    (history.profile_field_quality, history_sql.FIELD_QUALITY),
    (training.index_categories, training_sql.LABEL_INDEXES),
    (training.encode_features, training_sql.FEATURE_SLOTS),
    (training.standardize_amounts, training_sql.Z_SCORES),
    (training.linear_holdout_rmse, training_sql.HOLDOUT_ERRORS),
    (training.amount_kmeans_outliers, training_sql.AMOUNT_OUTLIERS),
    (scoring.score_history_kmeans, scoring_sql.CLUSTER_SCORES),
    (scoring.autoencoder_reconstruct, scoring_sql.RECONSTRUCTIONS),
    (scoring.reconstruction_kmeans_outliers, scoring_sql.RECONSTRUCTION_OUTLIERS),
    (scoring.rescore_recent_days, scoring_sql.RESCORED_DAYS),
    (scoring.autoencoder_validation_mse, scoring_sql.AUTOENCODER_LOSSES),
    (scoring.threshold_sweep, scoring_sql.THRESHOLD_SWEEP),
    (scoring.cluster_profiles, scoring_sql.CLUSTER_PROFILES),
    (scoring.detector_agreement, scoring_sql.DETECTOR_AGREEMENT),
    (scoring.category_drift, scoring_sql.CATEGORY_DRIFT),
    (scoring.amount_drift, scoring_sql.AMOUNT_DRIFT),
    (scoring.model_change_impact, scoring_sql.MODEL_CHANGE),
    (analysis.sql_all_frauds, analysis_sql.ALL_STORED_TXNS),
    (analysis.sql_activity_over_time, analysis_sql.HOURLY_ACTIVITY),
    (analysis.sql_transaction_lookup, analysis_sql.TRANSACTION_LOOKUP),
    (analysis.sql_account_profile, analysis_sql.ACCOUNT_PROFILES),
    (analysis.sql_amount_extremes, analysis_sql.AMOUNT_EXTREMES),
    (analysis.sql_merchant_type_mix, analysis_sql.MERCHANT_TYPE_MIX),
    (analysis.sql_unusual_locations, analysis_sql.UNUSUAL_LOCATIONS),
    (analysis.sql_location_spending, analysis_sql.LOCATION_SPENDING),
    (analysis.preview_largest_rows, analysis_sql.LARGEST_ROWS),
    (analysis.describe_tables, analysis_sql.TABLE_COLUMNS),
    (analysis.job_reset_result_table, analysis_sql.RELOADED_COLUMNS),
    (analysis.retrieve_tables, analysis_sql.NEAREST_TABLES),
    (streams.job_ingest_transactions, streams_sql.STORABLE_RECORDS),
    (streams.job_tap_envelopes, streams_sql.ENVELOPES_WITH_OFFSETS),
    (streams.job_stage_and_flush, streams_sql.ENVELOPE_VALUES),
    (streams.stream_route_messages, streams_sql.MESSAGE_ROUTES),
    (streams.stream_drop_redelivered, streams_sql.DISTINCT_RECORDS),
    (streams.stream_upsert_corrections, streams_sql.LATEST_VERSIONS),
    (streams.job_detect_linear, streams_sql.SCORABLE_RECORDS),
    (streams.job_detect_kmeans, streams_sql.DISTANCE_OUTLIER_RECORDS),
    (streams.job_detect_kmeans_residual, streams_sql.CLUSTER_RESIDUAL_ALERTS),
    (streams.stream_detect_type_residuals, streams_sql.TYPE_RESIDUAL_ALERTS),
    (streams.stream_detect_autoencoder, streams_sql.RECONSTRUCTION_ALERTS),
    (streams.stream_hourly_alert_rates, streams_sql.HOURLY_ALERT_RATES),
    (streams.stream_account_profiles, streams_sql.LIVE_PROFILES),
    (streams.stream_new_location_alerts, streams_sql.NEW_LOCATION_ALERTS),
    (supervision.detector_precision_recall, supervision_sql.PRECISION_AND_RECALL),
    (supervision.merchants_before_fraud, supervision_sql.VICTIM_SHARES),
    (supervision.job_promote_detector, supervision_sql.DETECTOR_RANKING),
    (analysis.job_provision_database, analysis_sql.PROVISIONED_COLUMNS),
]


@pytest.mark.parametrize(
    ("query", "sql"), STATEMENTS, ids=[query.__name__ for query, _ in STATEMENTS]
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), sql, tables)
