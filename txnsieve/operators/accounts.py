"""Temporal patterns in each account's transactions.

A window partitioned only by account would put all of a skewed account's rows in one task. Windows over these accounts
are also partitioned by time span, and run only after the rows have been reduced per minute.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnsieve.functions.amounts import is_finite
from txnsieve.functions.times import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    epoch_minute,
    minute_start,
    utc_day,
)
from txnsieve.operators.cleaning import with_event_time

# Rows with the same account and minute are bucketed into blocks of this many row numbers.
ROWS_PER_BLOCK = 2**14
MAX_SALTS = 1024
# An account with more than one block of rows is treated as skewed.
MAX_QUIET_ROWS = ROWS_PER_BLOCK
# A top-k sketch of this size finds every account with at least 1/2,000 of the rows.
TRACKED_ACCOUNTS = 10_000
# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def _with_event_minute(df: DataFrame) -> DataFrame:
    """Keep rows with an account and an event time, and add that time as an epoch ``minute``."""
    parsed_df = with_event_time(df.filter(F.col("account_id").isNotNull()))
    return parsed_df.filter(F.col("event_time").isNotNull()).withColumn(
        "minute", epoch_minute(F.col("event_time"))
    )


def _assign_time_spans(
    df: DataFrame, span_minutes: int, lookback_minutes: int
) -> DataFrame:
    """Add ``span``. Rows near the end of a span are copied into the next for lookback, with ``is_own`` false."""
    primary_span = F.floor(F.col("minute") / span_minutes)
    spans = F.sequence(
        primary_span, F.floor((F.col("minute") + lookback_minutes) / span_minutes)
    )
    return df.withColumn("span", F.explode(spans)).withColumn(
        "is_own", F.col("span") == primary_span
    )


def _split_skewed_accounts(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows with a non-null account into regular accounts, which fit in one window, and skewed accounts.

    Skewed accounts are detected in one pass over ``account_id`` with a fixed-size sketch. Its estimates affect only
    how a row is processed, never the result.
    """
    valid_df = df.filter(F.col("account_id").isNotNull())
    [top_accounts] = valid_df.selectExpr(
        f"approx_top_k(account_id, {TRACKED_ACCOUNTS}, {TRACKED_ACCOUNTS})"
    ).first()
    is_skewed = F.col("account_id").isin(
        [account for account, n_rows in top_accounts if n_rows > MAX_QUIET_ROWS]
    )
    return valid_df.filter(~is_skewed), valid_df.filter(is_skewed)


def _repartition_skewed_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition the rows of skewed accounts across all shuffle partitions.

    They compress so well that AQE, which coalesces partitions by byte size, would put too many of them in one task.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def compute_velocity(df: DataFrame) -> DataFrame:
    """For each row, count its account's transactions in the trailing hour and day, including the current minute.

    Regular accounts are shuffled once and counted in one window. Skewed accounts are aggregated and joined back
    by minute and salt, so even a single hot minute is distributed across tasks.
    """
    regular_df, skewed_df = _split_skewed_accounts(df)
    regular_counts_df = _with_rolling_counts(
        _with_event_minute(regular_df), ["account_id"], F.lit(1)
    ).filter(F.col("row_no").isNotNull())

    join_keys = ["account_id", "minute", "salt"]
    span_keys = ["account_id", "span"]
    salted_df = _with_event_minute(skewed_df).withColumn(
        "salt", F.pmod(F.floor(F.col("row_no") / ROWS_PER_BLOCK), MAX_SALTS)
    )
    per_minute_df = _assign_time_spans(
        salted_df.groupBy(*join_keys).count(), 7 * MINUTES_PER_DAY, MINUTES_PER_DAY
    )
    rolling_df = _with_rolling_counts(
        _repartition_skewed_rows(per_minute_df, span_keys), span_keys, F.col("count")
    ).filter("is_own")
    skewed_counts_df = _repartition_skewed_rows(salted_df, join_keys).join(
        rolling_df.hint("shuffle_merge"), join_keys
    )

    columns = [
        "row_no",
        "account_id",
        minute_start(F.col("minute")).alias("event_time"),
        "n_last_hour",
        "n_last_day",
    ]
    return regular_counts_df.select(columns).union(skewed_counts_df.select(columns))


def _with_rolling_counts(df: DataFrame, keys: list[str], weight: Column) -> DataFrame:
    """Add ``n_last_hour`` and ``n_last_day`` as rolling sums of ``weight``, partitioned by ``keys``."""
    window = Window.partitionBy(*keys).orderBy("minute")
    # Subtracting two cumulative sums takes linear time, whereas a sliding frame is recomputed for every row.
    total_now, total_hour_ago, total_day_ago = (
        F.coalesce(
            F.sum(weight).over(
                window.rangeBetween(Window.unboundedPreceding, -minutes)
            ),
            F.lit(0),
        )
        for minutes in (0, MINUTES_PER_HOUR, MINUTES_PER_DAY)
    )
    return df.withColumns(
        {
            "n_last_hour": total_now - total_hour_ago,
            "n_last_day": total_now - total_day_ago,
        }
    )


def find_activity_bursts(
    df: DataFrame, max_gap_minutes: int = 10, min_rows: int = 5
) -> DataFrame:
    """Find account sessions of at least ``min_rows`` rows, with consecutive rows at most ``max_gap_minutes`` apart.

    Regular accounts are shuffled once to drop rows too isolated to be in a burst, and skewed accounts are
    pre-aggregated by day. The partial sessions from both are then merged.
    """
    regular_df, skewed_df = _split_skewed_accounts(df)
    partial_sessions_df = _filter_burst_candidates(
        regular_df, max_gap_minutes, min_rows
    ).unionByName(_aggregate_daily_sessions(skewed_df, max_gap_minutes, min_rows))
    return (
        _with_session_start(partial_sessions_df, ["account_id"], max_gap_minutes)
        .groupBy("account_id", minute_start(F.col("run")).alias("start_time"))
        .agg(
            minute_start(F.max("last")).alias("end_time"),
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("txn_location").alias("n_locations"),
            F.max("amount").alias("max_amount"),
        )
        .filter(F.col("n_rows") >= min_rows)
    )


def _filter_burst_candidates(
    df: DataFrame, max_gap_minutes: int, min_rows: int
) -> DataFrame:
    """Return rows with enough neighbours to be in a burst, each as a single-row partial session.

    Every row in a burst has at least ``min_rows`` rows, itself included, within ``min_rows - 1`` maximum gaps of it.
    """
    radius = max((min_rows - 1) * max_gap_minutes, 0)
    window = Window.partitionBy("account_id").orderBy("minute")
    count_through_end, count_before_start = (
        F.count("*").over(window.rangeBetween(Window.unboundedPreceding, minutes))
        for minutes in (radius, -radius - 1)
    )
    return (
        _with_event_minute(df)
        .withColumn("n_nearby", count_through_end - count_before_start)
        .filter(F.col("n_nearby") >= min_rows)
        .select(
            "account_id",
            F.col("minute").alias("first"),
            F.col("minute").alias("last"),
            "txn_location",
            F.lit(1).alias("n_rows"),
            F.when(is_finite(F.col("amount")), F.col("amount")).alias("amount"),
        )
    )


def _aggregate_daily_sessions(
    df: DataFrame, max_gap_minutes: int, min_rows: int
) -> DataFrame:
    """Aggregate each day's sessions by location, keeping those that reach ``min_rows`` or may cross midnight.

    An account has at most one partial session per ``max_gap_minutes`` interval, regardless of its row count.
    """
    per_minute_df = (
        _with_event_minute(df)
        .groupBy("account_id", "minute", "txn_location")
        .agg(
            F.count("*").alias("n_rows"),
            F.max(F.when(is_finite(F.col("amount")), F.col("amount"))).alias("amount"),
        )
        .withColumns({"first": F.col("minute"), "last": F.col("minute")})
        .withColumn("day", F.floor(F.col("minute") / MINUTES_PER_DAY))
    )
    day_keys = ["account_id", "day"]
    session_window = Window.partitionBy("account_id", "day", "run")
    day_start = F.col("day") * MINUTES_PER_DAY
    return (
        _with_session_start(
            _repartition_skewed_rows(per_minute_df, day_keys), day_keys, max_gap_minutes
        )
        .withColumns(
            {
                "last": F.max("minute").over(session_window),
                "piece_rows": F.sum("n_rows").over(session_window),
            }
        )
        .filter(
            (F.col("piece_rows") >= min_rows)
            | (F.col("run") - max_gap_minutes < day_start)
            | (F.col("last") + max_gap_minutes >= day_start + MINUTES_PER_DAY)
        )
        .groupBy(
            "account_id", "day", F.col("run").alias("first"), "last", "txn_location"
        )
        .agg(F.sum("n_rows").alias("n_rows"), F.max("amount").alias("amount"))
        .drop("day")
    )


def _with_session_start(
    intervals_df: DataFrame, keys: list[str], max_gap_minutes: int
) -> DataFrame:
    """Sessionise intervals from minute ``first`` to ``last``, adding the session's start minute as ``run``."""
    window = Window.partitionBy(*keys).orderBy("first")
    is_same_session = F.col("first") - F.lag("last").over(window) <= max_gap_minutes
    marked_df = intervals_df.withColumn(
        "run", F.when(is_same_session, None).otherwise(F.col("first"))
    )
    return marked_df.withColumn("run", F.max("run").over(window))


def find_location_changes(df: DataFrame, within_minutes: int = 30) -> DataFrame:
    """Find transactions at most ``within_minutes`` after the account's previous one and in a different location.

    Rows are ordered by time and ``row_no``, so those sharing an account, minute and row-number block are contiguous.
    Predecessors are resolved within each block first; only each block's first and last rows share the span window.
    """
    txn = F.struct("row_no", "txn_location", "minute")
    block_window = Window.partitionBy(
        "account_id", "minute", F.floor(F.col("row_no") / ROWS_PER_BLOCK)
    ).orderBy("row_no")
    gap = F.col("minute") - F.col("previous.minute")
    is_location_change = (F.col("txn_location") != F.col("previous.txn_location")) & (
        gap <= within_minutes
    )
    candidates_df = (
        _with_event_minute(df.filter(F.col("txn_location").isNotNull()))
        .select("row_no", "account_id", "txn_location", "minute")
        .withColumns(
            {
                "previous": F.lag(txn).over(block_window),
                "is_last": F.lead("row_no").over(block_window).isNull(),
            }
        )
        .withColumn(
            "settled_row",
            F.when(F.col("previous").isNotNull() & ~F.col("is_last"), F.col("row_no")),
        )
        .filter(F.col("settled_row").isNull() | is_location_change)
    )
    span_window = Window.partitionBy("account_id", "span", "settled_row").orderBy(
        "minute", "row_no"
    )
    return (
        _assign_time_spans(candidates_df, 12 * max(within_minutes, 1), within_minutes)
        .withColumn("previous", F.coalesce("previous", F.lag(txn).over(span_window)))
        .filter(F.col("is_own") & is_location_change)
        .select(
            "row_no",
            "account_id",
            "txn_location",
            F.col("previous.row_no").alias("previous_row_no"),
            F.col("previous.txn_location").alias("previous_location"),
            gap.cast("int").alias("gap_minutes"),
        )
    )


def estimate_active_accounts(df: DataFrame) -> DataFrame:
    """Return the row count and approximate daily and trailing-week distinct accounts for each day with data.

    One HyperLogLog sketch is built per day and merged into the seven rolling windows that contain it. IDs are hashed
    first because the sketch ignores empty strings.
    """
    daily_df = (
        _with_event_minute(df)
        .groupBy(utc_day(F.col("event_time")).alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("account_id"), SKETCH_BITS).alias("sketch"),
        )
    )
    is_same_day = F.col("day") == F.col("event_day")
    return (
        daily_df.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .withColumn("event_day", F.date_add("day", "days_later"))
        .groupBy("event_day")
        .agg(
            F.max(F.when(is_same_day, F.col("n_rows"))).alias("n_rows"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_accounts"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_accounts"),
        )
        .filter(F.col("n_rows").isNotNull())
    )
