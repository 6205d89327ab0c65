"""A quarantine (dead-letter) table from which repaired messages can be released."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnsieve.schemas import OFFSET_FIELDS, OFFSET_SCHEMA, QUARANTINE_SCHEMA
from txnsieve.sinks.tables import FolderTable


@dataclass(frozen=True)
class Quarantine(FolderTable):
    """A table of rejected messages. The offsets of released messages are recorded in ``<path>.released``.

    Files are never rewritten, so streams can keep appending during a replay.
    """

    schema: str = QUARANTINE_SCHEMA

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages that have not been released."""
        return (
            super()
            .read(spark)
            .join(self._released.read(spark), list(OFFSET_FIELDS), "left_anti")
        )

    def release(self, messages_df: DataFrame) -> None:
        """Atomically mark the messages at these offsets as released."""
        self._released.append(messages_df.select(*OFFSET_FIELDS))

    @property
    def _released(self) -> FolderTable:
        return FolderTable(f"{self.path.rstrip('/')}.released", OFFSET_SCHEMA)
