"""End-to-end job that trains on historical data and writes flagged transactions to a SQL-queryable table."""

from pyspark.sql import DataFrame, SparkSession

from txnsieve import files
from txnsieve.jobs.training import Source, fit_clusters, training_features
from txnsieve.models.store import save_model
from txnsieve.operators.reports import run_sql
from txnsieve.sinks.catalog import CatalogTable
from txnsieve.sinks.jdbc import JdbcTable
from txnsieve.sinks.tables import Table
from txnsieve.sources.topics import Topic
from txnsieve.streaming.detect import detect


def train_then_detect(
    spark: SparkSession,
    source: Source,
    topic: Topic,
    model_path: str,
    results: CatalogTable | JdbcTable,
    quarantine: Table,
    checkpoint: str,
    scores: Table | None = None,
) -> DataFrame:
    """Train and save the k-means detector, reset the result table, and run detection on the topic.

    Returns the rows of the result table. A rerun with the same checkpoint keeps the table and the model, and
    processes only new messages.
    """

    def train_and_reset_results() -> str:
        features_df = training_features(spark, source)
        save_model(
            spark,
            fit_clusters(features_df).calibrated(features_df),
            model_path,
            overwrite=True,
        )
        results.reset(spark)
        return model_path

    saved_path = files.load_or_compute(
        spark, f"{checkpoint}/model-path.json", train_and_reset_results
    )
    detect(
        spark,
        topic,
        saved_path,
        quarantine,
        checkpoint,
        results=results,
        scores=scores,
        start="earliest",
        drain=True,
    )
    return run_sql(
        spark, "SELECT * FROM flagged_txns", {"flagged_txns": results.read(spark)}
    )
