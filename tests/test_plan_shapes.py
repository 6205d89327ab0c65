"""Tests for physical plan properties that determine scalability on a large cluster."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from txnsieve.plans import analysis, history, scoring, topic, training
from txnsieve.scratch import create_scratch_dir
from txnsieve.sources import tables as standard_tables


def get_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_executed_plan(df, capsys) -> str:
    df.collect()
    return get_plan(df, capsys).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "query",
    [
        topic.parse_transaction_typed,
        training.encode_features,
        training.split_train_test,
        training.amount_kmeans_outliers,
        scoring.score_history_kmeans,
        scoring.autoencoder_reconstruct,
        analysis.sql_amount_extremes,
    ],
)
def test_plan_has_no_shuffle_join_or_python_udf(spark, small_tables, capsys, query):
    operators = " ".join(
        re.findall(
            r"^\(\d+\) (\w+)",
            get_plan(query(spark, small_tables), capsys),
            re.MULTILINE,
        )
    )
    assert "Scan" in operators and not re.search(
        "Exchange|Python|Arrow|Join", operators
    )


def test_scoring_uses_column_pruning_and_predicate_pushdown(
    spark, small_tables, capsys
):
    plan = get_plan(scoring.autoencoder_reconstruct(spark, small_tables), capsys)
    assert "ReadSchema: struct<row_no:bigint,amount:double>" in plan
    assert (
        "PushedFilters: [IsNotNull(amount), GreaterThan(amount,-Infinity), LessThan(amount,Infinity)]"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        history.account_velocity,
        history.account_activity_bursts,
        history.rapid_location_changes,
        history.reused_transaction_ids,
        topic.audit_topic_partitions,
        analysis.sql_transaction_lookup,
        analysis.retrieve_tables,
        analysis.approx_similar_questions,
    ],
)
def test_plan_has_no_cross_join_or_single_partition_exchange(
    spark, small_tables, capsys, query
):
    plan = get_plan(query(spark, small_tables), capsys)
    assert not any(
        operator in plan
        for operator in ("SinglePartition", "CartesianProduct", "NestedLoop")
    )


def test_velocity_uses_single_shuffle_for_low_volume_accounts(
    spark, small_tables, capsys
):
    plan = get_executed_plan(history.account_velocity(spark, small_tables), capsys)
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_activity_bursts_shuffle_most_rows_once_for_low_volume_accounts(
    spark, medium_tables, capsys
):
    plan = get_executed_plan(
        history.account_activity_bursts(spark, medium_tables), capsys
    )
    n_shuffled = sum(
        map(float, re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)", plan))
    )
    assert (
        0
        < n_shuffled
        < 1.25 * standard_tables.read_table(spark, medium_tables, "txn_history").count()
    )


def test_topic_is_repartitioned_only_when_requested(spark, medium_tables, capsys):
    default_topic = standard_tables.get_messages_topic(medium_tables)
    repartitioned_df = replace(default_topic, n_tasks=5).snapshot(spark)
    assert "Exchange" not in get_plan(
        topic.parse_transaction_typed(spark, medium_tables), capsys
    )
    assert repartitioned_df.rdd.getNumPartitions() == 5 and sorted(
        repartitioned_df.collect()
    ) == sorted(default_topic.snapshot(spark).collect())


def test_scoring_selects_latest_of_over_a_thousand_models(
    spark, small_tables, tmp_path
):
    latest_model_df = (
        standard_tables.read_table(spark, small_tables, "kmeans_models")
        .orderBy(F.desc("model_id"))
        .limit(1)
    )
    models_df = latest_model_df.withColumn(
        "model_id", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(1001)))
    )
    models_df.write.parquet(
        standard_tables.get_table_path(str(tmp_path), "kmeans_models")
    )
    (tmp_path / "txn_history.parquet").symlink_to(
        standard_tables.get_table_path(small_tables, "txn_history")
    )
    actual, expected = (
        scoring.score_history_kmeans(spark, data_dir)
        for data_dir in (str(tmp_path), small_tables)
    )
    assert actual.collect() == expected.collect()


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_dir(spark)
    second = create_scratch_dir(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and checkpoint_dir in second
