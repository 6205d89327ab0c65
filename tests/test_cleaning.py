"""Tests for timestamp parsing, amount rounding and splitting raw rows into valid and dropped rows."""

import math
import random
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.samples import BAD_TIMES, make_history_df
from txnsieve.operators import cleaning
from txnsieve.sources.literal import create_dataframe


def parse_event_times(spark, time_strings):
    parsed_df = cleaning.with_event_time(
        make_history_df(spark, [{"txn_time": text} for text in time_strings])
    )
    return parsed_df.orderBy("row_no").toArrow()["event_time"].to_pylist()


def test_event_times_are_utc(spark):
    time_strings = [
        "29-02-2024 23:59",
        "10-03-2024 02:30",
        "31-12-1969 00:00",
        "10-10-1582 10:10",
        "31-12-9999 23:59",
    ]
    expected = [
        datetime.strptime(text, "%d-%m-%Y %H:%M").replace(tzinfo=timezone.utc)
        for text in time_strings
    ]
    assert parse_event_times(spark, time_strings) == expected


def test_invalid_timestamps_parse_to_null(spark):
    out_of_range = [
        "29-02-2023 10:00",
        "00-01-2024 10:00",
        "01-13-2024 10:00",
        "01-01-2024 10:60",
        "01-01-0000 10:00",
    ]
    malformed = [
        "+1-01-2024 10:00",
        " 1-01-2024 10:00",
        "01-01-2024 10:0 ",
        "01-01-2024T10:00",
        "01/01/2024 10:00",
    ]
    padded = [
        "01-01-2024 10:00\n",
        "01-01- 024 10:00",
        "01-01-+024 10:00",
        "01-01-2024 1:0:0",
        "٠١-01-2024 10:00",
    ]
    assert set(
        parse_event_times(spark, [*BAD_TIMES, *out_of_range, *malformed, *padded])
    ) == {None}


def test_amounts_round_half_up_from_shortest_decimal_repr(spark):
    rng = random.Random(1)
    amounts = [1.005, -2.675, 9999999999999998.0]
    amounts += [rng.uniform(-1, 1) * 10 ** rng.randint(-3, 16) for _ in range(3000)]
    amounts += [round(rng.uniform(0, 1e6), 3) for _ in range(3000)]
    valid_df, _ = cleaning.clean_transactions(
        make_history_df(spark, [{"amount": amount} for amount in amounts])
    )
    expected = [
        Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
    ]
    assert [row.amount for row in valid_df.orderBy("row_no").collect()] == expected


def test_every_row_is_kept_or_dropped_with_a_reason(spark):
    history_df = make_history_df(
        spark, [{"amount": amount} for amount in (None, math.nan, -math.inf, 1e16, 1.0)]
    )
    valid_df, dropped_df = cleaning.clean_transactions(history_df)
    assert [row.row_no for row in valid_df.collect()] == [5]
    assert [row.reason for row in dropped_df.collect()] == [
        "null",
        "not_a_number",
        "out_of_range",
        "out_of_range",
    ]
    assert [
        row.row_no for row in cleaning.filter_finite_amounts(history_df).collect()
    ] == [4, 5]
    assert [
        row.row_no for row in cleaning.filter_invalid_amounts(history_df).collect()
    ] == [1, 2, 3]


def test_rename_by_position_keeps_extra_columns_and_rejects_too_few(spark):
    df = create_dataframe(spark, [(1, 2, 3)], "a int, b int, c int")
    assert cleaning.rename_by_position(df, ["b", "a"]).columns == ["b", "a", "c"]
    with pytest.raises(ValueError, match="at least 7"):
        cleaning.rename_by_position(df)
