"""A table partitioned by ``event_day``, so that jobs read and write only the days they need."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsieve import files
from txnsieve.session import limit_listing_parallelism
from txnsieve.sources.literal import create_dataframe

# Spark's directory name for rows with a null partition value.
NULL_DAY_PARTITION = "event_day=__HIVE_DEFAULT_PARTITION__"
TASKS_PER_DAY = 8


def _write_partitioned_by_day(df: DataFrame, path: str) -> None:
    """Write one partition per day. Skewed days are salted across ``TASKS_PER_DAY`` tasks, or more if still too big."""
    salted_df = df.withColumn("salt", F.spark_partition_id() % TASKS_PER_DAY)
    salted_df.hint("rebalance", "event_day", "salt").drop("salt").write.partitionBy(
        "event_day"
    ).parquet(path)


def _read_partitions(
    spark: SparkSession, path: str, schema: str, partition_paths: Collection[str]
) -> DataFrame:
    empty_df = create_dataframe(spark, [], schema)
    if not partition_paths:
        return empty_df
    with limit_listing_parallelism(spark):
        return (
            spark.read.schema(schema)
            .option("basePath", path)
            .parquet(*partition_paths)
            .select(*empty_df.columns)
        )


@dataclass(frozen=True)
class DailyTable:
    """A table stored as ``revision=<n>/event_day=<day>``. Each day is read from the latest revision containing it.

    Revisions are committed atomically, so a failed job leaves the table unchanged. Overwriting
    partitions in place could lose the days being replaced. Concurrent writers are not supported.
    """

    path: str
    schema: str

    def replace_days(self, df: DataFrame) -> None:
        """Replace the partitions for the days present in ``df``, leaving all other days unchanged."""
        spark = df.sparkSession
        revisions = files.list_names(spark, self.path, prefix="revision=")
        next_revision = (
            int(revisions[-1].removeprefix("revision=")) + 1 if revisions else 0
        )
        revision_path = f"{self.path}/revision={next_revision:09d}"
        files.create_atomically(
            spark,
            revision_path,
            lambda staging_path: _write_partitioned_by_day(df, staging_path),
        )

    def last_day(self, spark: SparkSession) -> date | None:
        """Return the latest day with data, using only the partition names."""
        partitions = self._day_folders(spark).keys() - {NULL_DAY_PARTITION}
        return max(
            (
                date.fromisoformat(name.removeprefix("event_day="))
                for name in partitions
            ),
            default=None,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current snapshot. Filters on ``event_day`` benefit from partition pruning."""
        return _read_partitions(
            spark, self.path, self.schema, self._day_folders(spark).values()
        )

    def _day_folders(self, spark: SparkSession) -> dict[str, str]:
        return {
            day: f"{self.path}/{revision}/{day}"
            for revision in files.list_names(spark, self.path, prefix="revision=")
            for day in files.list_names(
                spark, f"{self.path}/{revision}", prefix="event_day="
            )
        }
