"""Streaming jobs that score live transactions with a saved model.

The model and its threshold are loaded once at startup and embedded as literals in the query plan. Scoring therefore
needs no state, shuffle or Python worker, and incoming messages never change the threshold.
"""

import logging
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnsieve.models.autoencoder import AmountAutoencoder
from txnsieve.models.kmeans import ClusterModel
from txnsieve.models.linear import LinearModel
from txnsieve.models.logistic import FraudClassifier
from txnsieve.models.store import Model, load_model
from txnsieve.models.wide_autoencoder import WideAutoencoder
from txnsieve.operators.messages import (
    records_with_amount,
    to_quarantine_rows,
    scoring_rejection_reason,
    validate_messages,
)
from txnsieve.operators.outliers import SCORE_DECIMALS, exceeds_threshold
from txnsieve.schemas import OFFSET_FIELDS, TRANSACTION_FIELDS
from txnsieve.scratch import computed
from txnsieve.sinks.tables import Table, append_in_parallel
from txnsieve.sources.topics import StartingOffsets, Topic
from txnsieve.streaming.runner import for_each_batch, write_stream_to_files

log = logging.getLogger(__name__)

DetectionRule = Literal["distance", "residual"]

RESIDUAL_THRESHOLD = 50.0
RESIDUAL_DECIMALS = 6
# The score column and default rounding precision that the distance rule uses for each model type.
SCORE_SPECS_BY_MODEL = {
    ClusterModel: ("distance", None),
    AmountAutoencoder: ("squared_error", SCORE_DECIMALS),
    WideAutoencoder: ("model_error", None),
    FraudClassifier: ("fraud_probability", None),
}


def flag_anomalies(
    records: DataFrame,
    model: Model,
    rule: DetectionRule | None = None,
    threshold: float | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Score batch or streaming records that have an amount, and add ``threshold`` and ``is_flagged`` columns.

    The ``distance`` rule flags records whose distance, reconstruction error or fraud probability exceeds the
    threshold, which defaults to the model's own; ``decimals`` rounds both sides of that comparison.

    The ``residual`` rule flags amounts that differ from the prediction by at least the threshold (default 50).
    It is the default for linear models. A clustering model's prediction is its cluster index, which is not an
    estimate of the amount; that combination is supported only to reproduce legacy deployments.
    """
    rule = rule or ("residual" if isinstance(model, LinearModel) else "distance")
    scored = model.score(records)
    if rule == "distance" and type(model) in SCORE_SPECS_BY_MODEL:
        score_column, default_decimals = SCORE_SPECS_BY_MODEL[type(model)]
        threshold = model.threshold if threshold is None else threshold
        if threshold is None:
            log.warning(
                "the model was never calibrated and no threshold is given, so nothing will be flagged"
            )
        is_flagged = exceeds_threshold(
            F.col(score_column),
            threshold,
            default_decimals if decimals is None else decimals,
        )
    elif rule == "residual" and isinstance(model, (LinearModel, ClusterModel)):
        scored = scored.withColumnRenamed("cluster_no", "prediction")
        threshold = RESIDUAL_THRESHOLD if threshold is None else threshold
        is_flagged = (
            F.round(F.abs(F.col("amount") - F.col("prediction")), RESIDUAL_DECIMALS)
            >= threshold
        )
    else:
        raise ValueError(
            f"the rule {rule!r} does not apply to a {type(model).__name__}"
        )
    return scored.withColumns(
        {"threshold": F.lit(threshold).cast("double"), "is_flagged": is_flagged}
    )


def detect(
    spark: SparkSession,
    topic: Topic,
    model_path: str,
    quarantine: Table,
    checkpoint: str,
    *,
    results: Table | None = None,
    alerts: Table | None = None,
    scores: Table | None = None,
    rule: DetectionRule | None = None,
    threshold: float | None = None,
    decimals: int | None = None,
    start: StartingOffsets = "latest",
    **trigger,
) -> StreamingQuery:
    """Flag live transactions with a saved model. By default, the first run skips the topic's backlog.

    ``results`` receives the seven transaction fields of flagged records. ``alerts`` also includes their partition,
    offset and scores, and ``scores`` receives the same for all scored records. Messages that cannot be scored or
    stored are quarantined.
    """
    if not (results or alerts or scores):
        raise ValueError("a detector needs a table for its results, alerts or scores")
    model = load_model(spark, model_path)

    def process_batch(messages: DataFrame, batch_id: str) -> None:
        with computed(messages):
            valid_records = messages.filter(F.col("reason").isNull()).select(
                *OFFSET_FIELDS, *TRANSACTION_FIELDS
            )
            scored = flag_anomalies(valid_records, model, rule, threshold, decimals)
            outputs = [
                (results, scored.filter("is_flagged").select(*TRANSACTION_FIELDS)),
                (alerts, scored.filter("is_flagged").drop("is_flagged")),
                (scores, scored),
                (quarantine, to_quarantine_rows(messages)),
            ]
            append_in_parallel(
                [(table, df) for table, df in outputs if table], batch_id
            )

    validated = validate_messages(
        topic.stream(spark, checkpoint, start), scoring_rejection_reason()
    )
    return for_each_batch(validated, process_batch, checkpoint, **trigger)


def log_cluster_scores(
    spark: SparkSession,
    topic: Topic,
    model_path: str,
    folder: str,
    checkpoint: str,
    **trigger,
) -> StreamingQuery:
    """Append each record's cluster, distance and ``model_id`` to a Parquet directory.

    To switch models, stop the job, overwrite the model and restart. Each message is still scored exactly once.
    """
    model = load_model(spark, model_path)
    scored = model.score(records_with_amount(topic.stream(spark, checkpoint))).select(
        *OFFSET_FIELDS,
        F.lit(model.model_id).cast("bigint").alias("model_id"),
        "cluster_no",
        "distance",
    )
    return write_stream_to_files(scored, folder, "parquet", checkpoint, **trigger)
