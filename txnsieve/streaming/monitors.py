"""Streaming jobs that monitor account activity and detector alert rates.

The aggregations have no watermark, because records must be counted no matter how late they arrive. Their state has
one entry per hour or per account, and does not grow with the number of messages.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnsieve.functions.amounts import total_or_zero
from txnsieve.functions.times import hour_start, is_late
from txnsieve.models.store import load_model
from txnsieve.operators.cleaning import with_event_time
from txnsieve.operators.messages import parse_records, scorable_records
from txnsieve.operators.skew import join_group_summary
from txnsieve.schemas import OFFSET_FIELDS, MONEY_TYPE, MONEY_TOTAL_TYPE
from txnsieve.scratch import cached
from txnsieve.session import session_setting
from txnsieve.sinks.bucketed import BucketedRows
from txnsieve.sinks.keyed import KeyedTable
from txnsieve.sinks.tables import Table
from txnsieve.sources.topics import Topic
from txnsieve.streaming.detect import flag_anomalies
from txnsieve.streaming.runner import for_each_batch

# A few partitions are enough: there are under 9,000 hourly keys per year, and each task partially aggregates its
# records before the shuffle.
HOURLY_STATE_PARTITIONS = 4
ACCOUNT_LOCATION_COLUMNS = ["account_id", "txn_location"]


def _start_upsert_stream(
    aggregates: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    state_partitions: int | None,
    **trigger,
) -> StreamingQuery:
    """Upsert the groups updated by each micro-batch. The number of state partitions is fixed on the first run."""

    def upsert_batch(updates: DataFrame, batch_id: str) -> None:
        if not table.upsert(updates, batch_id):
            # State is committed only when a batch is evaluated, so force evaluation even if the table skips a replay.
            updates.write.format("noop").mode("append").save()

    with session_setting(
        aggregates.sparkSession, "spark.sql.shuffle.partitions", state_partitions
    ):
        return for_each_batch(
            aggregates, upsert_batch, checkpoint, mode="update", **trigger
        )


def get_hourly_rates_table(path: str) -> KeyedTable:
    """Return the table maintained by :func:`monitor_alert_rates`."""
    schema = f"hour_start timestamp, n_scored bigint, n_flagged bigint, flagged_amount {MONEY_TOTAL_TYPE}, n_late bigint"
    return KeyedTable(path, schema, ["hour_start"])


def monitor_alert_rates(
    spark: SparkSession,
    topic: Topic,
    model_path: str,
    table_path: str,
    checkpoint: str,
    **trigger,
) -> StreamingQuery:
    """Score records with a saved model, and count the scored, flagged and late records per event-time hour."""
    records = with_event_time(scorable_records(topic.stream(spark, checkpoint))).filter(
        "event_time IS NOT NULL"
    )
    hourly_totals = (
        flag_anomalies(records, load_model(spark, model_path))
        .groupBy(hour_start(F.col("event_time")).alias("hour_start"))
        .agg(
            F.count("*").alias("n_scored"),
            F.count_if("is_flagged").alias("n_flagged"),
            total_or_zero(F.when(F.col("is_flagged"), F.col("amount"))).alias(
                "flagged_amount"
            ),
            F.count_if(is_late(F.col("msg_time"), F.col("event_time"))).alias("n_late"),
        )
    )
    return _start_upsert_stream(
        hourly_totals,
        get_hourly_rates_table(table_path),
        checkpoint,
        HOURLY_STATE_PARTITIONS,
        **trigger,
    )


def get_account_profiles_table(path: str) -> KeyedTable:
    """Return the table maintained by :func:`profile_accounts`."""
    schema = (
        f"account_id string, n_rows bigint, total_amount {MONEY_TOTAL_TYPE}, max_amount {MONEY_TYPE}, "
        "last_time timestamp, last_location string"
    )
    return KeyedTable(path, schema, ["account_id"])


def profile_accounts(
    spark: SparkSession,
    topic: Topic,
    table_path: str,
    checkpoint: str,
    *,
    state_partitions: int | None = None,
    **trigger,
) -> StreamingQuery:
    """Maintain each account's record count, total and maximum amount, and latest event time and location."""
    records = with_event_time(
        parse_records(topic.stream(spark, checkpoint)).filter("account_id IS NOT NULL")
    )
    latest_event = F.max(
        F.when(
            F.col("event_time").isNotNull(),
            F.struct("event_time", *OFFSET_FIELDS, "txn_location"),
        )
    )
    profiles = records.groupBy("account_id").agg(
        F.count("*").alias("n_rows"),
        F.sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
        latest_event["event_time"].alias("last_time"),
        latest_event["txn_location"].alias("last_location"),
    )
    return _start_upsert_stream(
        profiles,
        get_account_profiles_table(table_path),
        checkpoint,
        state_partitions,
        **trigger,
    )


def alert_new_locations(
    spark: SparkSession,
    topic: Topic,
    history: DataFrame,
    alerts: Table,
    checkpoint: str,
    **trigger,
) -> StreamingQuery:
    """Alert on records whose location is not in the account's history, skipping accounts with no known location.

    Known locations are written once at startup into size-bounded buckets. Each micro-batch reads only the buckets
    for its own accounts, so its cost scales with the batch size rather than the history size.
    """
    known_locations = BucketedRows.write(
        history.select(*ACCOUNT_LOCATION_COLUMNS).dropna().distinct(), "account_id"
    )

    def write_alerts(records: DataFrame, batch_id: str) -> None:
        with cached(records), cached(
            _find_new_account_locations(records, known_locations)
        ) as new_locations:
            alerts.append(
                join_group_summary(
                    records, new_locations, ACCOUNT_LOCATION_COLUMNS, size="n_records"
                ).drop("n_records"),
                batch_id,
            )

    records_with_location = parse_records(topic.stream(spark, checkpoint)).dropna(
        subset=ACCOUNT_LOCATION_COLUMNS
    )
    stream = records_with_location.select(
        *OFFSET_FIELDS, "txn_id", "account_id", "amount", "txn_location"
    )
    return for_each_batch(stream, write_alerts, checkpoint, **trigger)


def _find_new_account_locations(
    records: DataFrame, known_locations: BucketedRows
) -> DataFrame:
    """Return the distinct new (account, location) pairs in ``records``, for accounts that have known locations."""
    return (
        records.select(*ACCOUNT_LOCATION_COLUMNS, F.lit(False).alias("is_known"))
        .union(
            known_locations.matching(records).select(
                *ACCOUNT_LOCATION_COLUMNS, F.lit(True)
            )
        )
        .groupBy(*ACCOUNT_LOCATION_COLUMNS)
        .agg(F.count("*").alias("n_records"), F.bool_or("is_known").alias("is_known"))
        .withColumn(
            "n_known", F.count_if("is_known").over(Window.partitionBy("account_id"))
        )
        .filter(~F.col("is_known") & (F.col("n_known") > 0))
        .drop("is_known")
    )
