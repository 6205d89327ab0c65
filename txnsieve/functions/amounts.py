"""Column expressions for validating and converting monetary amounts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnsieve.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE

DECIMAL_NUMBER = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"


def is_finite(number: Column) -> Column:
    """Return true unless the number is NaN or infinite; null input gives null.

    Spark orders NaN above infinity, so two comparisons are enough, and both can be pushed down to a Parquet scan.
    """
    return (number > -math.inf) & (number < math.inf)


def to_cents(number: Column) -> Column:
    """Round half away from zero to the nearest cent, returning null on overflow."""
    return number.try_cast(MONEY_TYPE)


def parse_number(text: Column) -> Column:
    """Parse a string in decimal notation as a double, returning null if it is invalid or not finite.

    A plain cast would also accept surrounding whitespace, ``NaN``, ``1d`` and hexadecimal floats.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_NUMBER) & (F.abs(number) < math.inf), number)


def total_or_zero(amount: Column) -> Column:
    """Return an aggregate expression for the exact sum of the amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)
