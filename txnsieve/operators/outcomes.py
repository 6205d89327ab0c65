"""Investigation outcomes: fraud verdicts, score evaluation, and merchants visited before a fraud."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnsieve.functions.times import MINUTES_PER_DAY, epoch_minute
from txnsieve.operators.cleaning import with_event_time
from txnsieve.operators.outliers import SCORE_DECIMALS
from txnsieve.operators.skew import broadcast_if_small
from txnsieve.scratch import checkpoint_dataframe

# 1 January 1970 was a Thursday.
EPOCH_WEEKDAY_OFFSET = 3
FRAUD_LOOKAHEAD_WEEKS = 2


def get_latest_verdicts(outcomes: DataFrame) -> DataFrame:
    """Return ``is_fraud`` from the latest conclusive outcome per ``row_no``, breaking ties by highest ``outcome_id``.

    The result is ready to join to the transaction history: it is broadcast if its measured size is small.
    """
    latest_verdict = F.max_by("is_fraud", F.struct("decided_at", "outcome_id")).alias(
        "is_fraud"
    )
    conclusive_df = outcomes.dropna(subset=["row_no", "is_fraud"])
    return broadcast_if_small(
        checkpoint_dataframe(conclusive_df.groupBy("row_no").agg(latest_verdict))
    )


def area_under_curve(labelled_df: DataFrame, score: Column) -> float | None:
    """Compute the exact ROC AUC: the fraction of (fraud, genuine) pairs in which the fraud scores higher.

    Ties count as half. Pairs are never materialized: fraud counts are multiplied by the running count of genuine rows
    within each range partition of the distinct scores, and then by the totals of the lower partitions.
    Returns ``None`` if either class is empty.
    """
    class_counts = (
        F.count_if("is_fraud").alias("n_frauds"),
        F.count_if(~F.col("is_fraud")).alias("n_genuine"),
    )
    scores_df = labelled_df.groupBy(F.round(score, SCORE_DECIMALS).alias("score")).agg(
        *class_counts
    )
    partitioned_df = checkpoint_dataframe(
        scores_df.repartitionByRange("score").withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    n_genuine_below = (
        F.sum("n_genuine").over(Window.partitionBy("range_no").orderBy("score"))
        - F.col("n_genuine") / 2
    )
    ranges = partitioned_df.withColumn(
        "wins", F.col("n_frauds") * n_genuine_below
    ).groupBy("range_no")
    n_frauds = n_genuine = u_statistic = 0
    for _, range_frauds, range_genuine, range_u in sorted(
        ranges.sum("n_frauds", "n_genuine", "wins").collect()
    ):
        u_statistic += range_u + range_frauds * n_genuine
        n_frauds = n_frauds + range_frauds
        n_genuine = n_genuine + range_genuine
    return u_statistic / (n_frauds * n_genuine) if n_frauds and n_genuine else None


def merchants_before_fraud(history: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count, per merchant and UTC week, the visiting accounts and those with a fraud in the two weeks after a visit.

    ``lift`` is the merchant's victim rate divided by the week's base rate; a high value suggests that account details
    leaked there. Time is bucketed into two-week periods, so only an account's last fraud in the visit's period and its
    first fraud in the next one matter. Both sides are aggregated before the join to limit skew from very busy accounts.
    """
    period_minutes = FRAUD_LOOKAHEAD_WEEKS * 7 * MINUTES_PER_DAY
    minute = epoch_minute(F.col("event_time")) + EPOCH_WEEKDAY_OFFSET * MINUTES_PER_DAY
    events_df = (
        with_event_time(history)
        .dropna(subset=["account_id", "event_time"])
        .withColumn("minute", minute)
    )
    events_df = events_df.withColumn(
        "period", F.floor(F.col("minute") / period_minutes)
    )

    is_same_period = F.col("periods_ahead") == 0
    frauds_df = (
        events_df.join(get_latest_verdicts(outcomes).filter("is_fraud"), "row_no")
        .withColumn("periods_ahead", F.explode(F.lit([0, 1])))
        .groupBy(
            "account_id", (F.col("period") - F.col("periods_ahead")).alias("period")
        )
        .agg(
            F.max(F.when(is_same_period, F.col("minute"))).alias("last_fraud"),
            F.min(F.when(~is_same_period, F.col("minute"))).alias("next_fraud"),
        )
    )
    monday = F.floor(F.col("minute") / (7 * MINUTES_PER_DAY)) * 7 - EPOCH_WEEKDAY_OFFSET
    visits_df = (
        events_df.dropna(subset="merchant")
        .groupBy(
            "merchant",
            F.date_from_unix_date(monday.cast("int")).alias("week_start"),
            "account_id",
            "period",
        )
        .agg(F.min("minute").alias("first_visit"), F.max("minute").alias("last_visit"))
    )
    is_victim = F.expr(
        f"first_visit < last_fraud OR next_fraud - last_visit <= {period_minutes}"
    )
    week_window = Window.partitionBy("week_start")
    base_rate = F.sum("n_victims").over(week_window) / F.sum("n_accounts").over(
        week_window
    )
    return (
        visits_df.join(frauds_df, ["account_id", "period"], "left")
        .groupBy("merchant", "week_start")
        .agg(F.count("*").alias("n_accounts"), F.count_if(is_victim).alias("n_victims"))
        .withColumn("victim_share", F.col("n_victims") / F.col("n_accounts"))
        .withColumn("lift", F.try_divide("victim_share", base_rate))
    )
