"""Message topics backed by Kafka or by a Parquet directory that emulates it.

Both implementations return rows matching ``MESSAGE_SCHEMA``, so every job can run on either.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsieve import files
from txnsieve.functions.expressions import array_literal
from txnsieve.schemas import OFFSET_FIELDS, MESSAGE_SCHEMA
from txnsieve.sinks.tables import FolderTable

StartingOffsets = Literal["earliest", "latest"]

# Cap the micro-batch size when processing a large backlog, so that each batch fits in the executor caches and
# little has to be reprocessed after a failure.
MAX_BATCH_MESSAGES = 500_000_000
MAX_BATCH_BYTES = 32 * 2**30


class Topic(Protocol):
    """A partitioned log of messages."""

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""

    def stream(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Read messages as a streaming DataFrame. ``start`` applies only the first time ``checkpoint`` is used."""

    def publish(self, values: DataFrame) -> None:
        """Publish each row's binary ``msg_value`` as a message with a null key."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package; ``options`` are passed to the connector."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self, start: StartingOffsets = "earliest") -> dict[str, str]:
        """Return the connector options for reading from ``start``."""
        subscription = {"subscribe": self.name, "startingOffsets": start}
        return {
            "maxOffsetsPerTrigger": str(MAX_BATCH_MESSAGES),
            **self._connection(),
            **subscription,
        }

    def snapshot(self, spark: SparkSession) -> DataFrame:
        return rename_kafka_columns(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        return rename_kafka_columns(
            spark.readStream.format("kafka").options(**self.read_options(start)).load()
        )

    def publish(self, values: DataFrame) -> None:
        writer = values.select(F.col("msg_value").alias("value")).write.format("kafka")
        writer.options(**self._connection(), topic=self.name).save()

    def _connection(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers}


def rename_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match ``MESSAGE_SCHEMA``."""
    return df.select(
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_time"),
        F.col("timestampType").alias("msg_time_type"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic for replays and deployments without a broker. Supports one publisher at a time.

    ``n_tasks`` repartitions the messages into that many Spark partitions, for when there are too few files to use
    all cores.
    """

    path: str
    name: str = "transactions"
    n_partitions: int = 8
    max_batch_bytes: int = MAX_BATCH_BYTES
    n_tasks: int | None = None

    def create(self, spark: SparkSession) -> "FolderTopic":
        """Create the directory so that jobs can subscribe before the first message is published."""
        files.make_folder(spark, self.path)
        return self

    def snapshot(self, spark: SparkSession) -> DataFrame:
        return self._dealt_out(
            spark.read.schema(MESSAGE_SCHEMA).parquet(
                self.path, recursiveFileLookup=True
            )
        )

    def stream(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
            "maxBytesPerTrigger", self.max_batch_bytes
        )
        # The file stream source rejects a path to a single file, but accepts a glob that matches only that file.
        path = (
            f"{self.path[:-1]}[{self.path[-1]}]"
            if files.is_file(spark, self.path)
            else self.path
        )
        messages = self._dealt_out(reader.parquet(path, recursiveFileLookup=True))
        if start == "earliest":
            return messages
        backlog_offsets = self.backlog(spark, checkpoint)
        if not backlog_offsets:
            return messages
        last_skipped = F.map_from_arrays(
            *(array_literal(column, "bigint") for column in zip(*backlog_offsets))
        )
        return messages.filter(
            F.coalesce(
                F.col("msg_offset") > last_skipped[F.col("msg_partition")], F.lit(True)
            )
        )

    def publish(self, values: DataFrame) -> None:
        spark = values.sparkSession
        next_offset = max(
            (offset + 1 for _, offset in self.create(spark).last_offsets(spark)),
            default=0,
        )
        self.deliver(
            values.select(
                (F.spark_partition_id() % self.n_partitions)
                .cast("bigint")
                .alias("msg_partition"),
                (F.monotonically_increasing_id() + next_offset).alias("msg_offset"),
                F.lit(self.name).alias("topic"),
                F.lit(None).cast("binary").alias("msg_key"),
                "msg_value",
                F.current_timestamp().alias("msg_time"),
                F.lit(0).alias("msg_time_type"),
            )
        )

    def deliver(self, messages: DataFrame) -> None:
        """Append messages that already have a partition and offset, e.g. when mirroring another topic."""
        FolderTable(self.path).append(messages)

    def backlog(self, spark: SparkSession, checkpoint: str) -> list[list[int]]:
        """Return the :meth:`last_offsets` saved in the checkpoint when its job first subscribed from ``latest``."""
        return files.load_or_compute(
            spark, f"{checkpoint}/backlog.json", lambda: self.last_offsets(spark)
        )

    def last_offsets(self, spark: SparkSession) -> list[list[int]]:
        """Return a ``[partition, max_offset]`` pair for each partition."""
        messages = self.snapshot(spark)
        if not messages.inputFiles():
            return []
        return [
            list(row)
            for row in messages.groupBy("msg_partition").max("msg_offset").collect()
        ]

    def _dealt_out(self, messages: DataFrame) -> DataFrame:
        return (
            messages.repartition(self.n_tasks, *OFFSET_FIELDS)
            if self.n_tasks
            else messages
        )
