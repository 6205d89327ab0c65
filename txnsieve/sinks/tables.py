"""The table interface used by jobs, and a basic file-based implementation."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from txnsieve import files
from txnsieve.session import run_concurrently
from txnsieve.sources.literal import create_dataframe


class Table(Protocol):
    """A sink that supports appending rows and reading them back."""

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append rows. A ``batch`` that is already committed is skipped, which makes replays idempotent."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows appended so far."""


@dataclass(frozen=True)
class FolderTable:
    """A directory with one ``batch=<name>`` subdirectory per append, which any Spark job can read as a table."""

    path: str
    schema: str | None = None
    format: str = "parquet"

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        batch_path = f"{self.path}/batch={batch or uuid.uuid4().hex}"
        if not files.exists(df.sparkSession, batch_path):
            files.create_atomically(
                df.sparkSession, batch_path, df.write.format(self.format).save
            )

    def read(self, spark: SparkSession) -> DataFrame:
        if self.schema and not files.exists(spark, self.path):
            return create_dataframe(spark, [], self.schema)
        return spark.read.load(
            self.path, self.format, self.schema, recursiveFileLookup=True
        )


def append_in_parallel(
    outputs: Sequence[tuple[Table, DataFrame]], batch: str | None = None
) -> None:
    """Append to several tables concurrently. If any append fails, raise after all of them have finished."""
    run_concurrently(
        outputs[0][1].sparkSession,
        lambda output: output[0].append(output[1], batch),
        outputs,
    )
