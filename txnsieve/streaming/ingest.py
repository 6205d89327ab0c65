"""Streaming jobs that ingest transactions from a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnsieve.operators.messages import (
    decode_messages,
    to_quarantine_rows,
    storable_records,
    storage_rejection_reason,
    validate_messages,
)
from txnsieve.schemas import (
    OFFSET_FIELDS,
    OFFSET_SCHEMA,
    RESULT_SCHEMA,
    TRANSACTION_FIELDS,
)
from txnsieve.scratch import cached, computed
from txnsieve.session import session_setting
from txnsieve.sinks.keyed import KeyedTable
from txnsieve.sinks.tables import Table, append_in_parallel
from txnsieve.sources.topics import Topic
from txnsieve.streaming.runner import for_each_batch, write_stream_to_files

# Transaction IDs are reused, so identifying a transaction requires this composite key.
TRANSACTION_KEY_COLUMNS = ("txn_id", "account_id", "txn_time")


def ingest_transactions(
    spark: SparkSession,
    topic: Topic,
    results: Table,
    quarantine: Table,
    checkpoint: str,
    **trigger,
) -> StreamingQuery:
    """Append records that pass storage validation to the results table, and quarantine all other messages."""

    def write_batch(messages: DataFrame, batch_id: str) -> None:
        with computed(messages):
            valid_records = messages.filter(F.col("reason").isNull()).select(
                *TRANSACTION_FIELDS
            )
            append_in_parallel(
                [(results, valid_records), (quarantine, to_quarantine_rows(messages))],
                batch_id,
            )

    validated = validate_messages(
        topic.stream(spark, checkpoint), storage_rejection_reason()
    )
    return for_each_batch(validated, write_batch, checkpoint, **trigger)


def route_messages(
    spark: SparkSession,
    topic: Topic,
    results: Table,
    archive: Table,
    quarantine: Table,
    checkpoint: str,
    **trigger,
) -> StreamingQuery:
    """Read the topic once and route each message, with its partition and offset, to one of three tables.

    Valid records go to ``results``, envelopes with a non-null payload to ``archive``, and the rest to ``quarantine``.
    """

    def route_batch(messages: DataFrame, batch_id: str) -> None:
        with computed(messages):
            valid_records = messages.filter(F.col("reason").isNull())
            rejected = messages.filter(F.col("reason").isNotNull())
            has_envelope = F.col("transaction").isNotNull()
            outputs = [
                (results, valid_records.select(*OFFSET_FIELDS, *TRANSACTION_FIELDS)),
                (
                    archive,
                    rejected.filter(has_envelope).select(*OFFSET_FIELDS, "transaction"),
                ),
                (quarantine, to_quarantine_rows(rejected.filter(~has_envelope))),
            ]
            append_in_parallel(outputs, batch_id)

    validated = validate_messages(
        topic.stream(spark, checkpoint), storage_rejection_reason(), "transaction"
    )
    return for_each_batch(validated, route_batch, checkpoint, **trigger)


def ingest_from_latest(
    spark: SparkSession, topic: Topic, folder: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Append decoded messages to a Parquet directory, starting from the latest offsets on the first run.

    Messages that arrive while the job is stopped are ingested on restart.
    """
    decoded = decode_messages(topic.stream(spark, checkpoint, "latest")).select(
        *OFFSET_FIELDS, "msg_time", "value_str"
    )
    return write_stream_to_files(decoded, folder, "parquet", checkpoint, **trigger)


def deduplicate_records(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    checkpoint: str,
    *,
    state_partitions: int | None = None,
    **trigger,
) -> StreamingQuery:
    """Append deduplicated records to a Parquet directory, dropping duplicates no matter how late they arrive.

    Previously seen records are keys in the state store, which is disk-backed under the recommended settings. Each
    micro-batch looks up only its own records and never reads the output directory. The number of state partitions
    is fixed on the first run.
    """
    deduplicated = (
        storable_records(topic.stream(spark, checkpoint))
        .select(*TRANSACTION_FIELDS)
        .dropDuplicates()
    )
    with session_setting(spark, "spark.sql.shuffle.partitions", state_partitions):
        return write_stream_to_files(
            deduplicated, folder, "parquet", checkpoint, **trigger
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each transaction by message time, with its total message count.

    The aggregation is associative and commutative, so the result does not depend on how versions are batched.
    """
    value_columns = [
        field for field in TRANSACTION_FIELDS if field not in TRANSACTION_KEY_COLUMNS
    ]
    latest_versions = versions.groupBy(*TRANSACTION_KEY_COLUMNS).agg(
        F.max(F.struct("msg_time", *OFFSET_FIELDS, *value_columns)).alias("newest"),
        F.sum("n_messages").alias("n_messages"),
    )
    return latest_versions.select(*TRANSACTION_KEY_COLUMNS, "newest.*", "n_messages")


def get_latest_transactions_table(path: str) -> KeyedTable:
    """Return the table maintained by :func:`apply_corrections`."""
    schema = f"{RESULT_SCHEMA}, msg_time timestamp, n_messages bigint, {OFFSET_SCHEMA}"
    return KeyedTable(
        path, schema, TRANSACTION_KEY_COLUMNS, combine=_get_latest_versions
    )


def apply_corrections(
    spark: SparkSession,
    topic: Topic,
    table_path: str,
    quarantine: Table,
    checkpoint: str,
    **trigger,
) -> StreamingQuery:
    """Upsert the latest version of each transaction by message time, even if messages arrive out of order."""
    table = get_latest_transactions_table(table_path)

    def upsert_batch(messages: DataFrame, batch_id: str) -> None:
        with cached(messages):
            versions = messages.filter(F.col("reason").isNull()).withColumn(
                "n_messages", F.lit(1)
            )
            table.upsert(_get_latest_versions(versions), batch_id)
            quarantine.append(to_quarantine_rows(messages), batch_id)

    has_null_key = F.expr(
        " OR ".join(f"{field} IS NULL" for field in TRANSACTION_KEY_COLUMNS)
    )
    rejection_reason = storage_rejection_reason().when(has_null_key, "no_identity")
    validated = validate_messages(
        topic.stream(spark, checkpoint), rejection_reason, "msg_time"
    )
    return for_each_batch(validated, upsert_batch, checkpoint, **trigger)
