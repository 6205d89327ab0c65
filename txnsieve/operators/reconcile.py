"""Reconcile the topic's records with the result table.

Neither side has a primary key, so they are compared as multisets, using null-safe equality on all seven fields.
A single aggregation counts both sides, and its partial aggregation collapses duplicates before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsieve.functions.amounts import total_or_zero
from txnsieve.functions.times import event_time, utc_day
from txnsieve.operators.skew import repeat_rows
from txnsieve.schemas import TRANSACTION_FIELDS


def _count_occurrences(topic_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    combined_df = topic_df.select(
        *TRANSACTION_FIELDS, F.lit(True).alias("in_topic")
    ).union(stored_df.select(*TRANSACTION_FIELDS, F.lit(False)))
    return combined_df.groupBy(*TRANSACTION_FIELDS).agg(
        F.count_if("in_topic").alias("n_topic"),
        F.count_if(~F.col("in_topic")).alias("n_stored"),
    )


def find_missing_records(topic_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the topic records missing from the table, with one row per missing occurrence (like ``EXCEPT ALL``)."""
    counts_df = _count_occurrences(topic_df, stored_df)
    return repeat_rows(counts_df, F.col("n_topic") - F.col("n_stored")).select(
        *TRANSACTION_FIELDS
    )


def reconcile_by_day(topic_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Count, per event day, the rows on each side and how many are matched, missing from the table or surplus."""
    n_matched = F.least("n_topic", "n_stored")
    n_missing = F.col("n_topic") - n_matched
    return (
        _count_occurrences(topic_df, stored_df)
        .groupBy(utc_day(event_time()).alias("event_day"))
        .agg(
            F.sum("n_topic").alias("n_topic"),
            F.sum("n_stored").alias("n_stored"),
            F.sum(n_matched).alias("n_matched"),
            F.sum(n_missing).alias("n_missing"),
            F.sum(F.col("n_stored") - n_matched).alias("n_surplus"),
            total_or_zero(n_missing * F.col("amount")).alias("missing_amount"),
        )
    )
