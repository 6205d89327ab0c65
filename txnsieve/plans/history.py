"""Queries that clean, profile and search the transaction history without a model."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsieve.jobs import loading
from txnsieve.operators import accounts, outliers, percentiles, quality
from txnsieve.operators.messages import has_any_field, parse_records
from txnsieve.plans.inputs import (
    Workspace,
    read_history,
    read_messages,
    read_scorable_history,
    read_stored_txns,
)
from txnsieve.schemas import RESULT_SCHEMA


def clean_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the history with parsed event times and cent-precision amounts, dropping rows without a valid amount."""
    workspace = Workspace(spark)
    table = workspace.table(
        "clean", f"row_no bigint, event_time timestamp, {RESULT_SCHEMA}"
    )
    loading.clean_history(
        read_history(spark, sf_dir), table, workspace.table("dropped")
    )
    return table.read(spark)


def amount_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact percentiles of all finite amounts."""
    return percentiles.percentile_table(
        read_scorable_history(spark, sf_dir),
        "amount",
        (0, 1, 5, 25, 50, 75, 95, 99, 100),
    )


def approx_merchant_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each merchant's median, 95th and 99th percentile amounts in a single pass."""
    history_df = read_scorable_history(spark, sf_dir)
    return percentiles.estimate_group_percentiles(
        history_df, ["merchant"], "amount", (50, 95, 99)
    )


def merchant_amount_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find amounts above the 95th percentile for their merchant and transaction type."""
    outliers_df = outliers.filter_above_group_percentile(
        read_scorable_history(spark, sf_dir), ["merchant", "txn_type"]
    )
    return outliers_df.select(
        "row_no", "merchant", "txn_type", "amount", "group_rows", "threshold"
    )


def account_amount_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find amounts more than three standard deviations from their account's mean."""
    outliers_df = outliers.find_account_outliers(read_scorable_history(spark, sf_dir))
    return outliers_df.select(
        "row_no", "account_id", "amount", "account_rows", "account_mean", "z"
    )


def account_velocity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each transaction, count its account's transactions in the trailing hour and day."""
    return accounts.compute_velocity(read_history(spark, sf_dir))


def account_activity_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find per-account bursts of five or more transactions with gaps of at most ten minutes."""
    return accounts.find_activity_bursts(read_history(spark, sf_dir))


def rapid_location_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find consecutive transactions on the same account at different locations within 30 minutes."""
    return accounts.find_location_changes(read_history(spark, sf_dir))


def approx_active_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of active accounts for each day and its trailing week."""
    return accounts.estimate_active_accounts(read_history(spark, sf_dir))


def reused_transaction_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate ids, distinguishing exact duplicates from different transactions that share an id."""
    return quality.find_duplicate_ids(read_history(spark, sf_dir))


def profile_field_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null, invalid and distinct values per field in the history, the topic and the result table."""
    sources = {
        "txn_history": read_history(spark, sf_dir),
        "topic_messages": parse_records(read_messages(spark, sf_dir)).filter(
            has_any_field()
        ),
        "stored_txns": read_stored_txns(spark, sf_dir),
    }
    profiles = (
        quality.field_quality(df).select(F.lit(name).alias("source_name"), "*")
        for name, df in sources.items()
    )
    return reduce(DataFrame.union, profiles)
