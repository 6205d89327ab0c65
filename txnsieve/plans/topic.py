"""Batch queries that read from or publish to the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsieve.jobs import loading
from txnsieve.jobs.replay import replay_quarantine
from txnsieve.operators import messages as codec
from txnsieve.operators.quality import audit_partitions, count_rejections_by_day
from txnsieve.operators.reconcile import reconcile_by_day
from txnsieve.plans.inputs import (
    Workspace,
    read_history,
    read_messages,
    read_stored_txns,
)
from txnsieve.schemas import (
    OFFSET_FIELDS,
    RESULT_WITH_OFFSET_SCHEMA,
    ENVELOPE_SCHEMA,
    MEMBER_NAMES,
    RESULT_SCHEMA,
    TRANSACTION_FIELDS,
)
from txnsieve.sinks.quarantine import Quarantine
from txnsieve.sources.tables import get_messages_topic
from txnsieve.sources.topics import FolderTopic


def decode_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each message's metadata with its key and value decoded as strings."""
    decoded_df = codec.decode_messages(get_messages_topic(sf_dir).snapshot(spark))
    return decoded_df.select(
        "topic", *OFFSET_FIELDS, "msg_time", "msg_time_type", "key_str", "value_str"
    )


def parse_transaction_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each message into seven string fields, so that unparseable amounts are preserved."""
    return codec.parse_as_exact_text(read_messages(spark, sf_dir)).select(
        *OFFSET_FIELDS, *TRANSACTION_FIELDS
    )


def parse_transaction_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each message into a typed transaction, with a status that identifies any parse error."""
    return codec.parse_records(read_messages(spark, sf_dir)).select(
        *OFFSET_FIELDS, *TRANSACTION_FIELDS, "status"
    )


def audit_topic_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each partition's offset range, gaps, and out-of-order and late messages for review before a replay."""
    return audit_partitions(read_messages(spark, sf_dir))


def quarantine_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count unscorable messages by day and rejection reason, to detect producers that start sending invalid data."""
    return count_rejections_by_day(read_messages(spark, sf_dir))


def reconcile_topic_with_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the result table against the topic, counting missing and surplus transactions per day."""
    return reconcile_by_day(
        codec.storable_records(read_messages(spark, sf_dir)),
        read_stored_txns(spark, sf_dir),
    )


def merge_topic_into_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a copy of the result table backfilled from the topic, skipping records that are already stored."""
    workspace = Workspace(spark)
    results = workspace.table("results", RESULT_SCHEMA)
    results.append(read_stored_txns(spark, sf_dir))
    loading.merge_topic(
        spark, get_messages_topic(sf_dir), results, workspace.quarantine
    )
    return results.read(spark)


def job_replay_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay unscorable messages and return both the recovered records and those still quarantined."""
    workspace = Workspace(spark)
    quarantine = Quarantine(workspace.path("held"))
    results = workspace.table("results", RESULT_WITH_OFFSET_SCHEMA)
    quarantine.append(
        codec.to_quarantine_rows(
            codec.validate_messages(
                read_messages(spark, sf_dir), codec.scoring_rejection_reason()
            )
        )
    )
    replay_quarantine(spark, quarantine, results)
    recovered_df = results.read(spark).select(
        *OFFSET_FIELDS, F.lit(True).alias("is_recovered"), *TRANSACTION_FIELDS
    )
    quarantined_df = quarantine.read(spark).select(
        *OFFSET_FIELDS, codec.value_text().alias("value_str")
    )
    return recovered_df.unionByName(
        quarantined_df.withColumn("is_recovered", F.lit(False)),
        allowMissingColumns=True,
    )


def job_backfill_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the raw table with all retained messages, unparsed, and return it."""
    raw_table = Workspace(spark).table("raw", ENVELOPE_SCHEMA)
    loading.backfill_raw(spark, get_messages_topic(sf_dir), raw_table)
    return raw_table.read(spark)


def job_publish_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the history to a new topic and read the messages back as a consumer would."""
    topic = FolderTopic(Workspace(spark).path("topic"))
    loading.publish_transactions(read_history(spark, sf_dir), topic)
    published_df = topic.snapshot(spark).withColumn(
        "members", F.from_json(codec.value_json(), "map<string, string>")
    )
    return published_df.select(
        F.col("msg_key").isNotNull().alias("has_key"),
        F.size("members").alias("n_members"),
        *(
            F.col("members")[json_key].alias(field)
            for field, json_key in MEMBER_NAMES.items()
        ),
    ).withColumn("amount", F.col("amount").cast("double"))
