"""Test the code paths for large or skewed data by lowering the size limits that trigger them."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tests.samples import make_history_df
from txnsieve.models import features
from txnsieve.operators import accounts, quality, similarity, skew
from txnsieve.plans import (
    analysis,
    analysis_sql,
    history,
    history_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    topic,
    topic_sql,
)
from txnsieve.session import session_setting
from txnsieve.sources.literal import create_dataframe


@pytest.fixture(autouse=True)
def low_limits(monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 200)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(skew, "COPIES_PER_CHUNK", 7)
    monkeypatch.setattr(accounts, "ROWS_PER_BLOCK", 300_000)
    monkeypatch.setattr(accounts, "MAX_QUIET_ROWS", 200)
    monkeypatch.setattr(quality, "OFFSETS_PER_BLOCK", 5000)
    monkeypatch.setattr(features, "MAX_SEARCHED_LABELS", 1)
    monkeypatch.setattr(similarity, "MAX_BROADCAST_CARDS", 2)
    monkeypatch.setattr(similarity, "VECTORS_PER_TASK", 2)


STATEMENTS = [
    (history.account_amount_outliers, history_sql.ACCOUNT_OUTLIERS),
    (history.merchant_amount_outliers, history_sql.MERCHANT_OUTLIERS),
    (history.account_velocity, history_sql.ACCOUNT_VELOCITY),
    (history.account_activity_bursts, history_sql.ACTIVITY_BURSTS),
    (history.rapid_location_changes, history_sql.LOCATION_CHANGES),
    (topic.audit_topic_partitions, topic_sql.PARTITION_AUDIT),
    (topic.merge_topic_into_store, topic_sql.MERGED_STORE),
    (scoring.score_history_kmeans, scoring_sql.CLUSTER_SCORES),
    (analysis.retrieve_tables, analysis_sql.NEAREST_TABLES),
    (analysis.sql_transaction_lookup, analysis_sql.TRANSACTION_LOOKUP),
    (streams.stream_hourly_alert_rates, streams_sql.HOURLY_ALERT_RATES),
    (streams.stream_new_location_alerts, streams_sql.NEW_LOCATION_ALERTS),
]


@pytest.mark.parametrize(
    ("query", "sql"), STATEMENTS, ids=[query.__name__ for query, _ in STATEMENTS]
)
def test_results_are_independent_of_size_limits(spark, awkward_tables, query, sql):
    assert_matches_sql(query(spark, awkward_tables), sql, awkward_tables)


def test_hot_key_join_is_distributed_across_partitions(spark):
    df = spark.range(1200, numPartitions=16).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id") % 100).alias("key")
    )
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = skew.join_group_summary(
            df, df.groupBy("key").count(), ["key"], size="count"
        )
        rows = joined_df.select(
            "id", "key", F.spark_partition_id().alias("task")
        ).collect()
    assert sorted(row.id for row in rows) == list(range(1200))
    assert max(Counter(row.task for row in rows if row.key is None).values()) <= 200


def test_velocity_for_skewed_minute_is_distributed_across_partitions(spark):
    df = make_history_df(spark, [{}] * 600).withColumn(
        "row_no", F.col("row_no") * 10_000
    )
    rows = (
        accounts.compute_velocity(df)
        .select("n_last_hour", F.spark_partition_id().alias("task"))
        .collect()
    )
    assert [row.n_last_hour for row in rows] == [600] * 600
    assert max(Counter(row.task for row in rows).values()) <= 300


def test_row_replication_is_distributed_across_partitions(spark):
    df = create_dataframe(
        spark,
        [("hot", 700), ("one", 1), ("seven", 7), ("none", 0), ("less", -2)],
        "key string, n int",
    )
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        rows = (
            skew.repeat_rows(df, F.col("n"))
            .select("key", F.spark_partition_id().alias("task"))
            .collect()
        )
    assert Counter(row.key for row in rows) == {"hot": 700, "one": 1, "seven": 7}
    assert max(Counter(row.task for row in rows).values()) < 200
