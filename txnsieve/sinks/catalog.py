"""Spark catalog tables that can be queried by name in SQL."""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsieve import files
from txnsieve.functions.expressions import identifier_sql, text_sql
from txnsieve.schemas import RESULT_COLUMN_TYPES
from txnsieve.sinks.tables import FolderTable


def _describe(spark: SparkSession, target: str) -> dict[str, str]:
    return {row[0]: row[1] for row in spark.sql(f"DESCRIBE {target}").collect()}


def _cast_to_declared_type(name: str, declared_type: str) -> Column:
    """Cast a column to its declared type. Strings over a varchar limit raise an error instead of being truncated."""
    varchar_match = re.fullmatch(r"varchar\((\d+)\)", declared_type)
    if not varchar_match:
        return F.col(name).cast(declared_type)
    length_error = F.raise_error(f"{name} does not fit {declared_type}")
    return (
        F.when(F.length(name) > int(varchar_match[1]), length_error)
        .otherwise(F.col(name))
        .alias(name)
    )


def read_catalog_database(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Read all tables in a catalog database, keyed by table name."""
    tables = (
        spark.sql(f"SHOW TABLES IN {identifier_sql(database)}")
        .filter("NOT isTemporary")
        .collect()
    )
    return {
        row.tableName: CatalogTable(database, row.tableName).read(spark)
        for row in tables
    }


@dataclass(frozen=True)
class CatalogTable:
    """A Parquet table in the catalog. ``database_folder`` is the location used if the database has to be created."""

    database: str
    table: str
    database_folder: str | None = None

    @property
    def name(self) -> str:
        """The qualified table name, quoted for SQL."""
        return f"{identifier_sql(self.database)}.{identifier_sql(self.table)}"

    def create_database(self, spark: SparkSession) -> None:
        """Create the table's database if it does not exist."""
        location = (
            f" LOCATION {text_sql(self.database_folder)}"
            if self.database_folder
            else ""
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier_sql(self.database)}{location}"
        )

    def reset(self, spark: SparkSession) -> None:
        """Recreate the table as an empty result table. Other tables in the database are unaffected.

        The new table is external and has a unique location, so the next reset drops its metadata but keeps its files.
        """
        self.create_database(spark)
        database_location = _describe(
            spark, f"DATABASE {identifier_sql(self.database)}"
        )["Location"]
        table_location = files.make_folder(
            spark, f"{database_location}/table-{uuid.uuid4().hex}"
        )
        columns = ", ".join(
            f"{name} {dtype}" for name, dtype in RESULT_COLUMN_TYPES.items()
        )
        spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        spark.sql(
            f"CREATE TABLE {self.name} ({columns}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION {text_sql(table_location)}"
        )

    def column_types(self, spark: SparkSession) -> dict[str, str]:
        """Return the declared type of each column, in schema order."""
        return _describe(spark, f"TABLE {self.name}")

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append rows to a table created by :meth:`reset`. Any string over its length limit fails the whole append."""
        spark = df.sparkSession
        metadata = _describe(spark, f"TABLE EXTENDED {self.name}")
        if (
            "recursivefilelookup=true"
            not in metadata.get("Storage Properties", "").lower()
        ):
            raise ValueError(
                f"{self.name} does not read batch folders; create it with reset()"
            )
        typed_df = df.select(
            *(
                _cast_to_declared_type(name, dtype)
                for name, dtype in self.column_types(spark).items()
            )
        )
        FolderTable(metadata["Location"]).append(typed_df, batch)
        spark.catalog.refreshTable(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Refresh the table and return a snapshot that includes streaming writes since the last read."""
        spark.catalog.refreshTable(self.name)
        return spark.sql(f"SELECT * FROM {self.name}")
