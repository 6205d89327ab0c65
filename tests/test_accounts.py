"""Boundary tests for the per-account time windows."""

import pytest
from pyspark.sql import functions as F

from tests.samples import make_history_df
from txnsieve.operators import accounts


@pytest.fixture(params=[1000, 2, 0], ids=["quiet", "mixed", "busy"])
def any_load(request, monkeypatch):
    """Vary the row threshold so that none, some or all of the accounts are treated as hot keys."""
    monkeypatch.setattr(accounts, "MAX_QUIET_ROWS", request.param)


def test_velocity_excludes_rows_exactly_one_hour_or_day_earlier(spark, any_load):
    # Weekly buckets start on Thursdays, so these times also cross a bucket boundary.
    times = [
        "03-01-2024 00:10",
        "03-01-2024 23:10",
        "04-01-2024 00:09",
        "04-01-2024 00:10",
        "04-01-2024 00:10",
    ]
    counts = (
        accounts.compute_velocity(
            make_history_df(spark, [{"txn_time": time} for time in times])
        )
        .orderBy("row_no")
        .collect()
    )
    assert [(row.n_last_hour, row.n_last_day) for row in counts] == [
        (1, 1),
        (1, 2),
        (2, 3),
        (3, 4),
        (3, 4),
    ]


def test_velocity_counts_duplicates_and_null_row_numbers_but_skips_missing_account_or_time(
    spark, any_load
):
    overrides = [
        {},
        {},
        {"account_id": ""},
        {"account_id": None},
        {"txn_time": None},
        {"txn_time": "31-02-2024 10:00"},
    ]
    history_df = make_history_df(spark, overrides).withColumn(
        "row_no", F.nullif("row_no", F.lit(2))
    )
    counts_df = accounts.compute_velocity(
        history_df.union(history_df.filter("row_no = 1"))
    ).select("row_no", "n_last_hour", "n_last_day")
    assert sorted(counts_df.collect()) == [(1, 3, 3), (1, 3, 3), (3, 1, 1)]


@pytest.mark.parametrize("changes", [[], [{"account_id": None}]])
def test_velocity_and_bursts_are_empty_without_accounts(spark, changes):
    assert accounts.compute_velocity(make_history_df(spark, changes)).collect() == []
    assert (
        accounts.find_activity_bursts(
            make_history_df(spark, changes), min_rows=1
        ).collect()
        == []
    )


def test_burst_spans_ten_minute_gaps_and_multiple_days(spark, any_load):
    regular_times = [
        f"{day:02d}-01-2024 {hour:02d}:{tens}0"
        for day in (2, 3)
        for hour in range(24)
        for tens in range(6)
    ]
    times = ["01-01-2024 23:39", "01-01-2024 23:50", *regular_times]
    times += ["03-01-2024 23:59", "04-01-2024 00:09", "04-01-2024 00:20"]
    history_df = make_history_df(
        spark,
        [
            {"txn_time": time, "txn_location": time[:2], "amount": None}
            for time in times
        ],
    )
    [burst] = accounts.find_activity_bursts(history_df).toArrow().to_pylist()
    assert (f"{burst['start_time']:%d %H:%M}", f"{burst['end_time']:%d %H:%M}") == (
        "01 23:50",
        "04 00:09",
    )
    assert (burst["n_rows"], burst["n_locations"], burst["max_amount"]) == (
        len(times) - 2,
        4,
        None,
    )


@pytest.mark.parametrize(
    ("max_gap_minutes", "min_rows", "sizes"),
    [(10, 5, [5]), (10, 4, [5, 4]), (11, 5, [9]), (0, 2, [2]), (10, 0, [5, 4, 1])],
)
def test_burst_includes_boundary_rows_and_excludes_adjacent_bursts(
    spark, any_load, max_gap_minutes, min_rows, sizes
):
    times = [
        "10:00",
        "10:10",
        "10:20",
        "10:30",
        "10:40",
        "10:51",
        "10:51",
        "10:52",
        "10:53",
        "15:00",
    ]
    history_df = make_history_df(
        spark, [{"txn_time": f"01-01-2024 {time}"} for time in times]
    )
    bursts = (
        accounts.find_activity_bursts(history_df, max_gap_minutes, min_rows)
        .orderBy("start_time")
        .collect()
    )
    assert [burst.n_rows for burst in bursts] == sizes


def test_burst_counts_duplicates_and_rows_without_amount_or_location(spark, any_load):
    overrides = [
        {"amount": amount, "txn_location": None}
        for amount in (None, float("nan"), float("inf"), -3.0)
    ]
    overrides += [
        {"account_id": "", "amount": None, "txn_location": ""},
        {"account_id": None},
        {"txn_time": None},
    ]
    history_df = make_history_df(spark, overrides)
    bursts_df = accounts.find_activity_bursts(
        history_df.union(history_df), min_rows=2
    ).drop("start_time", "end_time")
    assert sorted(bursts_df.collect()) == [("", 2, 1, None), ("ACC1", 8, 0, -3.0)]


def test_location_changes_include_thirty_minute_gaps_and_break_ties_by_row_number(
    spark,
):
    visits = [
        ("23:29", "a"),
        ("23:59", "b"),
        ("23:59", "c"),
        ("23:59", "c"),
        ("23:59", "d"),
        ("22:58", "e"),
    ]
    overrides = [
        {"txn_time": f"01-01-2024 {time}", "txn_location": location}
        for time, location in visits
    ]
    history_df = make_history_df(
        spark, [*overrides, {"txn_time": "02-01-2024 00:29", "txn_location": "f"}]
    )
    changes_df = (
        accounts.find_location_changes(history_df)
        .orderBy("row_no")
        .select("row_no", "previous_row_no", "gap_minutes")
    )
    assert changes_df.collect() == [(2, 1, 30), (3, 2, 0), (5, 4, 0), (7, 5, 30)]
