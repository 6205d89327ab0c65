"""Data quality checks for transaction IDs, field values and message ordering."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnsieve.functions.amounts import is_finite
from txnsieve.functions.times import event_time, is_late, utc_day
from txnsieve.operators.cleaning import with_event_time
from txnsieve.operators.messages import (
    parse_as_text,
    scoring_rejection_reason,
    validate_messages,
)
from txnsieve.operators.skew import join_group_summary
from txnsieve.schemas import OFFSET_FIELDS, MAX_TEXT_LENGTH, TRANSACTION_FIELDS
from txnsieve.scratch import checkpoint_dataframe
from txnsieve.sources.literal import create_dataframe

OFFSETS_PER_BLOCK = 2**16


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return each duplicated ``txn_id`` with its counts of rows, distinct versions and distinct accounts.

    Nearly all IDs are unique, so duplicates are found first and only their rows are compared on all fields.
    """
    with_id_df = df.filter(F.col("txn_id").isNotNull())
    duplicate_ids_df = with_id_df.groupBy("txn_id").count().filter(F.col("count") > 1)
    versions_df = (
        join_group_summary(
            with_id_df, checkpoint_dataframe(duplicate_ids_df), ["txn_id"], size="count"
        )
        .groupBy(*TRANSACTION_FIELDS)
        .agg(F.count("*").alias("n_rows"), F.min("row_no").alias("row_no"))
    )
    return versions_df.groupBy("txn_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.count_distinct("account_id").alias("n_accounts"),
        F.min("row_no").alias("first_row_no"),
    )


def field_quality(df: DataFrame) -> DataFrame:
    """Count rows, nulls, invalid values and distinct valid values for each of the seven transaction fields.

    A timestamp is invalid if it cannot be parsed, an amount if it is not finite, and any other string if it is blank
    or too long to store. Values are aggregated first, so each distinct value is validated only once.
    """
    stack_args = ", ".join(
        (
            f"{field_no}, NULL, amount"
            if field == "amount"
            else f"{field_no}, {field}, NULL"
        )
        for field_no, field in enumerate(TRANSACTION_FIELDS)
    )
    unpivoted_df = df.selectExpr(
        f"stack({len(TRANSACTION_FIELDS)}, {stack_args}) AS (field_no, text, number)"
    )
    is_valid = (
        F.when(F.col("text").isNull(), is_finite(F.col("number")))
        .when(
            F.col("field_no") == TRANSACTION_FIELDS.index("txn_time"),
            event_time("text").isNotNull(),
        )
        .otherwise((F.trim("text") != "") & (F.length("text") <= MAX_TEXT_LENGTH))
    )
    counts_df = (
        unpivoted_df.groupBy("field_no", "text", "number")
        .count()
        .withColumn("is_valid", is_valid)
        .groupBy("field_no")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(F.col("is_valid").isNull(), F.col("count"))).alias("n_nulls"),
            F.sum(F.when(~F.col("is_valid"), F.col("count"))).alias("n_invalid"),
            F.count_if("is_valid").alias("n_distinct"),
        )
    )
    fields_df = create_dataframe(
        df.sparkSession,
        enumerate(TRANSACTION_FIELDS),
        "field_no int, field_name string",
    )
    return fields_df.join(counts_df, "field_no", "left").fillna(0).drop("field_no")


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report the offset range, offset gaps, and out-of-order and late message counts for each topic partition.

    Consecutive messages are compared within offset blocks and then across block boundaries, so that no task has to
    sort a whole partition.
    """
    events_df = with_event_time(parse_as_text(messages)).select(
        "msg_partition",
        "msg_offset",
        "msg_time",
        F.floor(F.col("msg_offset") / OFFSETS_PER_BLOCK).alias("block"),
        is_late(F.col("msg_time"), F.col("event_time")).alias("is_late"),
    )
    block_window = Window.partitionBy("msg_partition", "block").orderBy("msg_offset")
    blocks_df = (
        events_df.withColumn(
            "steps_back", F.col("msg_time") < F.lag("msg_time").over(block_window)
        )
        .groupBy("msg_partition", "block")
        .agg(
            F.count("*").alias("n_messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.min_by("msg_time", "msg_offset").alias("first_time"),
            F.max_by("msg_time", "msg_offset").alias("last_time"),
            F.count_if("steps_back").alias("n_out_of_order"),
            F.count("is_late").alias("n_timed"),
            F.count_if("is_late").alias("n_late"),
        )
    )
    partition_window = Window.partitionBy("msg_partition").orderBy("block")
    return (
        blocks_df.withColumn(
            "steps_back",
            F.col("first_time") < F.lag("last_time").over(partition_window),
        )
        .groupBy("msg_partition")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (
                F.max("last_offset") - F.min("first_offset") + 1 - F.sum("n_messages")
            ).alias("n_missing_offsets"),
            (F.sum("n_out_of_order") + F.count_if("steps_back")).alias(
                "n_out_of_order"
            ),
            F.sum("n_timed").alias("n_timed"),
            F.sum("n_late").alias("n_late"),
        )
    )


def count_rejections_by_day(messages: DataFrame) -> DataFrame:
    """Count messages a detector would quarantine by send date and reason, with the first partition and offset."""
    first_position = F.min(F.struct(*OFFSET_FIELDS))
    return (
        validate_messages(
            messages, scoring_rejection_reason(), "msg_time", "transaction"
        )
        .filter(F.col("reason").isNotNull())
        .groupBy(
            utc_day(F.col("msg_time")).alias("sent_day"),
            F.when(F.col("transaction").isNull(), F.col("reason"))
            .otherwise("envelope")
            .alias("reason"),
        )
        .agg(
            F.count("*").alias("n_messages"),
            first_position["msg_partition"].alias("first_partition"),
            first_position["msg_offset"].alias("first_offset"),
        )
    )
