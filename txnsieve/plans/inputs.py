"""Input readers, model loaders and scratch workspaces for the predefined queries."""

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnsieve.models.autoencoder import AmountAutoencoder
from txnsieve.models.features import NoTrainingData
from txnsieve.models.kmeans import ClusterModel
from txnsieve.models.store import (
    Model,
    autoencoder_from_row,
    kmeans_from_row,
    save_model,
)
from txnsieve.operators.cleaning import filter_finite_amounts
from txnsieve.schemas import QUARANTINE_SCHEMA
from txnsieve.scratch import create_scratch_dir
from txnsieve.sinks.catalog import CatalogTable
from txnsieve.sinks.jdbc import JdbcDatabase
from txnsieve.sinks.tables import FolderTable
from txnsieve.sources.literal import create_dataframe
from txnsieve.sources.tables import read_table, get_messages_topic

Query = Callable[[SparkSession, str], DataFrame]


def read_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the raw transaction history used for training."""
    return read_table(spark, sf_dir, "txn_history")


def read_scorable_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read historical transactions that have a finite amount."""
    return filter_finite_amounts(read_history(spark, sf_dir))


def read_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read a snapshot of the topic's retained messages."""
    return get_messages_topic(sf_dir).snapshot(spark)


def read_stored_txns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the result table written by previous runs."""
    return read_table(spark, sf_dir, "stored_txns")


def read_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read investigation outcomes, which cover a subset of the historical transactions."""
    return read_table(spark, sf_dir, "txn_outcomes")


def load_current_kmeans(spark: SparkSession, sf_dir: str) -> ClusterModel:
    """Load the saved clustering model with the highest id."""
    return kmeans_from_row(
        read_table(spark, sf_dir, "kmeans_models").orderBy(F.desc("model_id")).first()
    )


def load_oldest_kmeans(spark: SparkSession, sf_dir: str) -> ClusterModel:
    """Load the saved clustering model with the lowest id."""
    return kmeans_from_row(
        read_table(spark, sf_dir, "kmeans_models").orderBy("model_id").first()
    )


def load_current_autoencoder(spark: SparkSession, sf_dir: str) -> AmountAutoencoder:
    """Load the saved autoencoder with the highest id."""
    return autoencoder_from_row(
        read_table(spark, sf_dir, "autoencoder_models")
        .orderBy(F.desc("model_id"))
        .first()
    )


def kmeans_models(spark: SparkSession, sf_dir: str) -> list[ClusterModel]:
    """Load all saved clustering models for model comparison jobs."""
    return [
        kmeans_from_row(row)
        for row in read_table(spark, sf_dir, "kmeans_models").collect()
    ]


def load_autoencoders(spark: SparkSession, sf_dir: str) -> list[AmountAutoencoder]:
    """Load all saved autoencoders for model comparison jobs."""
    return [
        autoencoder_from_row(row)
        for row in read_table(spark, sf_dir, "autoencoder_models").collect()
    ]


def empty_if_no_training_data(schema: str) -> Callable[[Query], Query]:
    """Decorate a query that scores its own training data to return an empty DataFrame on ``NoTrainingData``."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, sf_dir: str) -> DataFrame:
            try:
                return query(spark, sf_dir).select(*StructType.fromDDL(schema).names)
            except NoTrainingData:
                return create_dataframe(spark, [], schema)

        return wrapper

    return decorator


class Workspace:
    """A new scratch directory for a single run's tables, model and checkpoint."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = create_scratch_dir(spark)
        self.checkpoint = self.path("checkpoint")
        self.model_path = self.path("model")
        self.quarantine = self.table("quarantine", QUARANTINE_SCHEMA)

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the workspace."""
        return f"{self._folder}/{name}"

    def table(
        self, name: str, schema: str | None = None, file_format: str = "parquet"
    ) -> FolderTable:
        """Return a file-based table in the workspace."""
        return FolderTable(self.path(name), schema, file_format)

    def catalog_table(self, name: str) -> CatalogTable:
        """Return a table in a uniquely named database located in the workspace."""
        return CatalogTable(f"txnsieve_{uuid.uuid4().hex}", name, self.path("database"))

    def embedded_database(self) -> JdbcDatabase:
        """Return a handle to an embedded Derby database without creating it.

        The database is only accessible from this process. It is in-memory unless the workspace is on a locally
        mounted file system.
        """
        scheme, _, path = self.path("derby").partition(":")
        return JdbcDatabase(
            f"jdbc:derby:{'directory' if scheme == 'file' else 'memory'}:{path}"
        )

    def saved(self, model: Model) -> str:
        """Save the model to the workspace, overwriting any existing one, and return its path."""
        save_model(self._spark, model, self.model_path, overwrite=True)
        return self.model_path
