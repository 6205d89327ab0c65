"""Tests for Kafka topic read options and message schema mapping."""

from pyspark.sql.types import StructType

from tests.samples import SENT_AT, make_messages_df
from txnsieve.schemas import MESSAGE_SCHEMA
from txnsieve.sources.literal import create_dataframe
from txnsieve.sources.topics import KafkaTopic, rename_kafka_columns


def test_kafka_read_options_include_starting_offsets_and_custom_options():
    # The broker address and credentials are dummy values.
    topic = KafkaTopic(
        "broker.example:9092", "feed", {"kafka.sasl.jaas.config": "login"}
    )
    assert topic.read_options("latest") == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.sasl.jaas.config": "login",
        "maxOffsetsPerTrigger": "500000000",
        "subscribe": "feed",
        "startingOffsets": "latest",
    }
    assert "login" not in repr(topic)


def test_kafka_columns_are_mapped_to_message_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    messages_df = rename_kafka_columns(
        create_dataframe(spark, [(None, b"x", "feed", 0, 0, SENT_AT, 0)], kafka_schema)
    )
    assert messages_df.schema == StructType.fromDDL(MESSAGE_SCHEMA)
    assert messages_df.collect() == make_messages_df(spark, ["x"]).collect()
