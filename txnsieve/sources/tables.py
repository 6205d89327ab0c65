"""Schemas and readers for the standard tables, stored as ``<base_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from txnsieve.schemas import MESSAGE_SCHEMA, RESULT_SCHEMA, transaction_schema
from txnsieve.sources.topics import FolderTopic

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

TABLE_SCHEMAS = {
    "txn_history": f"row_no bigint, {transaction_schema('double')}",
    "topic_messages": MESSAGE_SCHEMA,
    "stored_txns": RESULT_SCHEMA,
    "txn_outcomes": "outcome_id bigint, row_no bigint, is_fraud boolean, decided_at timestamp",
    "csv_lines": LINES_SCHEMA,
    "archive_lines": LINES_SCHEMA,
    "analyst_questions": "question_id bigint, question string, embedding array<float>",
    "table_cards": "table_id bigint, card_name string, card_text string, embedding array<float>",
    "kmeans_models": (
        "model_id bigint, merchants array<string>, txn_types array<string>, txn_locations array<string>, "
        "centres array<array<double>>"
    ),
    "autoencoder_models": (
        "model_id bigint, amount_mean double, amount_deviation double, in_weights array<double>, "
        "in_biases array<double>, out_weights array<double>, out_bias double"
    ),
}


def get_table_path(base_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory of part files."""
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(base_dir, name)
    )


def get_messages_topic(base_dir: str) -> FolderTopic:
    """Return the ``topic_messages`` table as a source topic."""
    return FolderTopic(get_table_path(base_dir, "topic_messages"))
