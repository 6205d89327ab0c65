"""A table with one row per key, maintained by streaming upserts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnsieve import files
from txnsieve.sources.literal import create_dataframe


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each batch writes only its own rows, and reads merge them by key.

    By default the latest row per key is kept; ``combine`` overrides the merge logic. ``fold_every`` sets the compaction
    interval: at 16, every 16th batch is compacted with the previous 15, every 256th with the previous 255, and so on.
    This keeps read and write amplification low for long-running streams. Concurrent writers are not supported.
    """

    path: str
    schema: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame] | None = None
    fold_every: int = 16
    # Version cache. There is only one writer, so it lists the directory once and then tracks its own commits.
    _written: dict[int, str] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self):
        if self.fold_every < 2:
            raise ValueError("a fold takes at least two batches")

    def upsert(self, df: DataFrame, batch: str) -> bool:
        """Upsert rows, whose keys must be unique. Return ``False`` without writing if the batch was already applied."""
        spark = df.sparkSession
        versions = self._written
        if not versions:
            versions.update(self._versions(spark))
        if any(dir_name.partition(".")[2] == batch for dir_name in versions.values()):
            return False
        version = max(versions, default=0) + 1
        dirs_to_compact = [
            versions[v]
            for v in self._in_use(version - 1)
            if v not in self._in_use(version)
        ]
        version_column = F.lit(version).cast("bigint")
        if dirs_to_compact:
            df = self._combined(
                self._scan(spark, dirs_to_compact).unionByName(
                    df.withColumn("version", version_column)
                )
            )
        writer = df.withColumn("version", version_column).write
        dir_name = f"v{version:012d}.{batch}"
        files.create_atomically(spark, f"{self.path}/{dir_name}", writer.parquet)
        versions[version] = dir_name
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current snapshot of the table."""
        versions = self._versions(spark)
        if not versions:
            return create_dataframe(spark, [], self.schema)
        active_dirs = [versions[version] for version in self._in_use(max(versions))]
        changes_df = self._scan(spark, active_dirs)
        return (
            changes_df.drop("version")
            if len(active_dirs) == 1
            else self._combined(changes_df)
        )

    def absorbed_folders(self, spark: SparkSession) -> list[str]:
        """Return the directories superseded by compaction. New reads skip them, so they are eligible for cleanup."""
        versions = self._versions(spark)
        active_versions = self._in_use(max(versions, default=0))
        return [
            f"{self.path}/{name}"
            for version, name in versions.items()
            if version not in active_versions
        ]

    def _versions(self, spark: SparkSession) -> dict[int, str]:
        return {
            int(name[1:].partition(".")[0]): name
            for name in files.list_names(spark, self.path, prefix="v")
        }

    def _in_use(self, version: int) -> list[int]:
        """Return the active versions that together cover batches 1 through ``version``."""
        active_versions, span = [], 1
        while version:
            while version % (span * self.fold_every) == 0:
                span *= self.fold_every
            active_versions.append(version)
            version -= span
        return active_versions

    def _scan(self, spark: SparkSession, names: list[str]) -> DataFrame:
        return spark.read.schema(f"{self.schema}, version bigint").parquet(
            *(f"{self.path}/{name}" for name in names)
        )

    def _combined(self, changes_df: DataFrame) -> DataFrame:
        columns = StructType.fromDDL(self.schema).names
        if self.combine:
            return self.combine(changes_df).select(*columns)
        latest_df = changes_df.groupBy(*self.keys).agg(
            F.max_by(F.struct(*columns), "version").alias("latest")
        )
        return latest_df.select("latest.*")
