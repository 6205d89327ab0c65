"""Cleaning and validation of raw transactions for storage and modelling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsieve.functions.amounts import is_finite, to_cents
from txnsieve.functions.expressions import expand_struct_once
from txnsieve.functions.times import event_time
from txnsieve.schemas import TRANSACTION_FIELDS

# The smallest magnitude that overflows decimal(18,2). No smaller double rounds up to it.
MONEY_LIMIT = 1e16


def rename_by_position(
    df: DataFrame, names: Sequence[str] = TRANSACTION_FIELDS
) -> DataFrame:
    """Rename the leading columns by position, leaving the rest unchanged."""
    if len(df.columns) < len(names):
        raise ValueError(
            f"expected at least {len(names)} columns, found {len(df.columns)}"
        )
    return df.toDF(*names, *df.columns[len(names) :])


def filter_finite_amounts(df: DataFrame) -> DataFrame:
    """Return rows with a finite amount, as required for scoring."""
    return df.filter(is_finite(F.col("amount")))


def filter_invalid_amounts(df: DataFrame) -> DataFrame:
    """Return rows with a null or non-finite amount, each with a rejection ``reason``."""
    return df.filter(F.col("amount").isNull() | ~is_finite(F.col("amount"))).withColumn(
        "reason", _invalid_amount_reason()
    )


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time``, null where ``txn_time`` cannot be parsed."""
    return df.select(
        "*", expand_struct_once(F.struct(event_time().alias("event_time")))
    )


def clean_transactions(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid rows, with an event time and the amount rounded to cents, and rejected rows with a ``reason``."""
    amount = F.col("amount")
    is_in_range = (amount > -MONEY_LIMIT) & (amount < MONEY_LIMIT)
    valid_df = with_event_time(df.filter(is_in_range)).withColumn(
        "amount", to_cents(amount)
    )
    return valid_df, df.filter(amount.isNull() | ~is_in_range).withColumn(
        "reason", _invalid_amount_reason()
    )


def _invalid_amount_reason() -> Column:
    return (
        F.when(F.col("amount").isNull(), "null")
        .when(F.isnan("amount"), "not_a_number")
        .otherwise("out_of_range")
    )
