"""Queries that run a streaming job over all retained messages and return its output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsieve.functions.expressions import array_literal
from txnsieve.jobs.anomalies import wide_autoencoder_anomalies
from txnsieve.jobs.deployment import train_then_detect
from txnsieve.jobs.loading import flush_staging
from txnsieve.models.linear import fit_categories, fit_numeric
from txnsieve.models.store import Model, load_model
from txnsieve.operators.messages import value_text
from txnsieve.operators.skew import join_group_summary
from txnsieve.plans.inputs import (
    Workspace,
    load_current_autoencoder,
    load_current_kmeans,
    read_history,
    read_scorable_history,
)
from txnsieve.schemas import (
    OFFSET_FIELDS,
    OFFSET_SCHEMA,
    RESULT_WITH_OFFSET_SCHEMA,
    ENVELOPE_SCHEMA,
    MONEY_TYPE,
    RESULT_SCHEMA,
    TRANSACTION_FIELDS,
)
from txnsieve.scratch import checkpoint_dataframe
from txnsieve.sources.tables import get_messages_topic
from txnsieve.sources.topics import FolderTopic
from txnsieve.streaming import envelopes, ingest, monitors
from txnsieve.streaming.detect import detect


class ReplayWorkspace(Workspace):
    """A workspace for replaying the topic's retained messages through one streaming job."""

    def __init__(self, spark: SparkSession, sf_dir: str):
        super().__init__(spark)
        self.topic = get_messages_topic(sf_dir)

    def detect(self, model: Model | None = None, **options) -> None:
        """Run detection with ``model``, defaulting to the model already saved in the workspace.

        A new detector starts at the latest offsets, so the checkpoint is initialised on an empty topic to skip nothing.
        """
        FolderTopic(self.path("empty")).create(self._spark).backlog(
            self._spark, self.checkpoint
        )
        model_path = self.saved(model) if model else self.model_path
        detect(
            self._spark,
            self.topic,
            model_path,
            self.quarantine,
            self.checkpoint,
            drain=True,
            **options,
        )


def job_ingest_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest every storable record and return the result table."""
    workspace = ReplayWorkspace(spark, sf_dir)
    results = workspace.table("results", RESULT_SCHEMA)
    ingest.ingest_transactions(
        spark,
        workspace.topic,
        results,
        workspace.quarantine,
        workspace.checkpoint,
        drain=True,
    )
    return results.read(spark)


def job_tap_envelopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the partition, offset and envelope value of each message passed to a callback."""
    workspace = ReplayWorkspace(spark, sf_dir)
    recorder = envelopes.recorder_in(spark, workspace.path("received"))
    envelopes.tap_envelopes(
        spark, workspace.topic, recorder, workspace.checkpoint, drain=True
    )
    return recorder.read(spark)


def job_stage_and_flush(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage all envelope values, flush them into the raw table and return that table."""
    workspace = ReplayWorkspace(spark, sf_dir)
    staging_table = workspace.catalog_table("staged_envelopes")
    raw_table = workspace.table("raw", ENVELOPE_SCHEMA)
    envelopes.stage_envelopes(
        spark, workspace.topic, staging_table, workspace.checkpoint, drain=True
    )
    flush_staging(spark, staging_table, raw_table)
    return raw_table.read(spark)


def stream_route_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each message's route with its transaction ID, envelope value or raw text."""
    workspace = ReplayWorkspace(spark, sf_dir)
    results = workspace.table("results", RESULT_WITH_OFFSET_SCHEMA)
    quarantine = workspace.quarantine
    archive = workspace.table("archive", f"{OFFSET_SCHEMA}, {ENVELOPE_SCHEMA}", "json")
    ingest.route_messages(
        spark,
        workspace.topic,
        results,
        archive,
        quarantine,
        workspace.checkpoint,
        drain=True,
    )
    routes = {
        "result": (results, F.col("txn_id")),
        "archive": (archive, F.col("transaction")),
        "quarantine": (quarantine, value_text()),
    }
    route_dfs = (
        table.read(spark).select(
            *OFFSET_FIELDS, F.lit(route).alias("route"), content.alias("content")
        )
        for route, (table, content) in routes.items()
    )
    return reduce(DataFrame.union, route_dfs)


def stream_drop_redelivered(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate redelivered messages and return the distinct transactions."""
    workspace = ReplayWorkspace(spark, sf_dir)
    path = workspace.path("transactions")
    n_cores = spark.sparkContext.defaultParallelism
    ingest.deduplicate_records(
        spark,
        workspace.topic,
        path,
        workspace.checkpoint,
        state_partitions=n_cores,
        drain=True,
    )
    return spark.read.schema(RESULT_SCHEMA).parquet(path)


def stream_upsert_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert corrections and return the latest version of each transaction with its message count."""
    workspace = ReplayWorkspace(spark, sf_dir)
    path = workspace.path("transactions")
    ingest.apply_corrections(
        spark,
        workspace.topic,
        path,
        workspace.quarantine,
        workspace.checkpoint,
        drain=True,
    )
    return ingest.get_latest_transactions_table(path).read(spark).drop(*OFFSET_FIELDS)


def job_detect_linear(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the self-regression detector's output at a threshold of 0, which flags every scorable record."""
    workspace = ReplayWorkspace(spark, sf_dir)
    results = workspace.table("results", RESULT_SCHEMA)
    workspace.detect(
        fit_numeric(read_scorable_history(spark, sf_dir)),
        results=results,
        threshold=0.0,
    )
    return results.read(spark)


def job_detect_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return live transactions whose distance to the nearest centroid exceeds the historical 95th percentile."""
    workspace = ReplayWorkspace(spark, sf_dir)
    results = workspace.table("results", RESULT_SCHEMA)
    model = load_current_kmeans(spark, sf_dir).calibrated(
        read_scorable_history(spark, sf_dir)
    )
    workspace.detect(model, results=results)
    return results.read(spark)


def job_detect_kmeans_residual(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return live transactions flagged by the legacy rule: amount and cluster number differ by at least 50."""
    workspace = ReplayWorkspace(spark, sf_dir)
    results = workspace.table("results")
    alerts = workspace.table("alerts", f"{RESULT_WITH_OFFSET_SCHEMA}, prediction int")
    model = load_current_kmeans(spark, sf_dir)
    workspace.detect(
        model, results=results, alerts=alerts, rule="residual", threshold=50.0
    )
    return alerts.read(spark)


def stream_detect_type_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return live transactions whose amount differs from their type's historical mean by at least 50."""
    workspace = ReplayWorkspace(spark, sf_dir)
    columns_ddl = f"txn_id string, txn_type string, amount {MONEY_TYPE}, prediction double, residual double"
    alerts = workspace.table("alerts", f"{OFFSET_SCHEMA}, {columns_ddl}")
    workspace.detect(
        fit_categories(read_scorable_history(spark, sf_dir), ["txn_type"]),
        alerts=alerts,
    )
    return alerts.read(spark)


def stream_detect_autoencoder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return live transactions whose error under the current autoencoder exceeds the historical 95th percentile."""
    workspace = ReplayWorkspace(spark, sf_dir)
    columns_ddl = f"txn_id string, account_id string, amount {MONEY_TYPE}, squared_error double, threshold double"
    alerts = workspace.table("alerts", f"{OFFSET_SCHEMA}, {columns_ddl}")
    model = load_current_autoencoder(spark, sf_dir).calibrated(
        read_scorable_history(spark, sf_dir)
    )
    workspace.detect(model, alerts=alerts)
    return alerts.read(spark)


def stream_detect_wide_autoencoder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train an autoencoder on amount and categories and return live transactions with high reconstruction error."""
    workspace = ReplayWorkspace(spark, sf_dir)
    alerts = workspace.table(
        "alerts", f"{RESULT_WITH_OFFSET_SCHEMA}, model_error double, threshold double"
    )
    wide_autoencoder_anomalies(read_history(spark, sf_dir), workspace.model_path)
    workspace.detect(alerts=alerts)
    return alerts.read(spark)


def job_train_then_detect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a detector and return each live transaction's score and whether it is in the catalog result table."""
    workspace = ReplayWorkspace(spark, sf_dir)
    scores = workspace.table(
        "scores",
        f"{RESULT_WITH_OFFSET_SCHEMA}, cluster_no int, distance double, threshold double",
    )
    flagged_df = train_then_detect(
        spark,
        read_history(spark, sf_dir),
        workspace.topic,
        workspace.model_path,
        workspace.catalog_table("flagged_txns"),
        workspace.quarantine,
        workspace.checkpoint,
        scores,
    )
    counts_df = checkpoint_dataframe(flagged_df.groupBy(*TRANSACTION_FIELDS).count())
    centroid_amounts = array_literal(
        [centroid[0] for centroid in load_model(spark, workspace.model_path).centres],
        "double",
    )
    return join_group_summary(
        scores.read(spark), counts_df, TRANSACTION_FIELDS, size="count", how="left"
    ).select(
        *OFFSET_FIELDS,
        "amount",
        "cluster_no",
        centroid_amounts[F.col("cluster_no")].alias("centre_amount"),
        "distance",
        "threshold",
        F.col("count").isNotNull().alias("is_stored"),
    )


def stream_hourly_alert_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the k-means detector's scored, flagged and late transaction counts per event-time hour."""
    workspace = ReplayWorkspace(spark, sf_dir)
    model_path = workspace.saved(
        load_current_kmeans(spark, sf_dir).calibrated(
            read_scorable_history(spark, sf_dir)
        )
    )
    path = workspace.path("rates")
    monitors.monitor_alert_rates(
        spark, workspace.topic, model_path, path, workspace.checkpoint, drain=True
    )
    return monitors.get_hourly_rates_table(path).read(spark)


def stream_account_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each account's running profile after processing all messages."""
    workspace = ReplayWorkspace(spark, sf_dir)
    path = workspace.path("profiles")
    n_cores = spark.sparkContext.defaultParallelism
    monitors.profile_accounts(
        spark,
        workspace.topic,
        path,
        workspace.checkpoint,
        state_partitions=n_cores,
        drain=True,
    )
    return monitors.get_account_profiles_table(path).read(spark)


def stream_new_location_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return live transactions whose location does not appear in their account's history."""
    workspace = ReplayWorkspace(spark, sf_dir)
    columns_ddl = f"txn_id string, account_id string, amount {MONEY_TYPE}, txn_location string, n_known bigint"
    alerts = workspace.table("alerts", f"{OFFSET_SCHEMA}, {columns_ddl}")
    monitors.alert_new_locations(
        spark,
        workspace.topic,
        read_history(spark, sf_dir),
        alerts,
        workspace.checkpoint,
        drain=True,
    )
    return alerts.read(spark)
