"""Jobs that use confirmed fraud labels for detector evaluation, model selection and classifier training."""

import logging
from collections.abc import Sequence
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsieve import files
from txnsieve.models.autoencoder import AmountAutoencoder
from txnsieve.models.kmeans import ClusterModel
from txnsieve.models.logistic import fit_fraud_classifier
from txnsieve.models.store import save_model
from txnsieve.operators.cleaning import with_event_time, filter_finite_amounts
from txnsieve.operators.histogram import Histogram
from txnsieve.operators.outcomes import area_under_curve, get_latest_verdicts
from txnsieve.operators.outliers import SCORE_DECIMALS, exceeds_threshold
from txnsieve.operators.skew import join_group_summary
from txnsieve.schemas import CATEGORY_FIELDS
from txnsieve.scratch import cached, checkpoint_dataframe, materialize_to_parquet
from txnsieve.session import run_concurrently
from txnsieve.sinks.tables import Table
from txnsieve.sources.literal import create_dataframe
from txnsieve.sources.topics import Topic
from txnsieve.streaming.detect import SCORE_SPECS_BY_MODEL, detect

log = logging.getLogger(__name__)

Detector = ClusterModel | AmountAutoencoder

DETECTOR_NAMES = {ClusterModel: "kmeans", AmountAutoencoder: "autoencoder"}
RANKING_SCHEMA = "detector string, model_id bigint, auc double, threshold double, is_promoted boolean"
# Maximum number of models scored per pass over the history. Bounds the query plan size and the scores stored per row.
MODELS_PER_PASS = 8


def precision_and_recall(
    cluster_model: ClusterModel,
    autoencoder: AmountAutoencoder,
    history_df: DataFrame,
    outcomes_df: DataFrame,
    pcts: Sequence[int] = (90, 95, 98, 99),
) -> DataFrame:
    """Return the flagged count, confusion matrix, precision and recall for each detector and threshold percentile.

    A third detector, ``linear``, scores each row by its absolute deviation from the mean amount for its transaction
    type. Rows are scored once, and a single aggregation computes the counts for all thresholds.
    """
    valid_df = filter_finite_amounts(history_df)
    means_df = checkpoint_dataframe(
        valid_df.groupBy("txn_type").agg(
            F.avg("amount").alias("mean"), F.count("*").alias("n_rows")
        )
    )
    scored_df = join_group_summary(
        autoencoder.score(cluster_model.score(valid_df)),
        means_df,
        ["txn_type"],
        "n_rows",
    )
    score_exprs = {
        "kmeans": "distance",
        "autoencoder": "squared_error",
        "linear": "abs(amount - mean)",
    }
    scored_df = scored_df.selectExpr(
        "row_no", *(f"{expr} AS {name}" for name, expr in score_exprs.items())
    )
    joined_df = materialize_to_parquet(
        scored_df.join(get_latest_verdicts(outcomes_df), "row_no", "left").drop(
            "row_no"
        )
    )
    thresholds = run_concurrently(
        history_df.sparkSession,
        lambda name: Histogram(joined_df, name).percentiles(pcts),
        score_exprs,
    )

    options = list(
        zip(
            product(score_exprs, pcts),
            (value for values in thresholds for value in values),
        )
    )
    flags = F.array(
        *(
            exceeds_threshold(F.col(name), threshold, SCORE_DECIMALS)
            for (name, _), threshold in options
        )
    )
    flag_counts_df = joined_df.groupBy("is_fraud", flags.alias("flags")).count()
    conditions = {
        "n_flagged": "is_flagged",
        "true_positives": "is_flagged AND is_fraud",
        "false_positives": "is_flagged AND NOT is_fraud",
        "false_negatives": "NOT is_flagged AND is_fraud",
        "true_negatives": "NOT is_flagged AND NOT is_fraud",
    }
    confusion_df = (
        flag_counts_df.select(
            "*", F.posexplode("flags").alias("option_no", "is_flagged")
        )
        .groupBy("option_no")
        .agg(
            *(
                F.sum(F.when(F.expr(condition), F.col("count"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    option_rows = (
        (option_no, *option, threshold)
        for option_no, (option, threshold) in enumerate(options)
    )
    return (
        create_dataframe(
            history_df.sparkSession,
            option_rows,
            "option_no int, detector string, pct int, threshold double",
        )
        .join(confusion_df, "option_no", "left")
        .fillna(0, list(conditions))
        .selectExpr(
            "* EXCEPT (option_no)",
            "try_divide(true_positives, true_positives + false_positives) AS precision_rate",
            "try_divide(true_positives, true_positives + false_negatives) AS recall_rate",
        )
    )


def promote_detector(
    candidates: Sequence[Detector],
    history_df: DataFrame,
    outcomes_df: DataFrame,
    topic: Topic,
    model_path: str,
    results: Table,
    quarantine: Table,
    checkpoint: str,
) -> DataFrame:
    """Save the candidate with the highest AUC and run it on the topic.

    Ties go to clustering models, then to the higher ``model_id``. Returns one row per candidate, with the result
    table's row count for the promoted one. A rerun with the same checkpoint keeps the selection and reads new messages.
    """
    if not candidates:
        raise ValueError("there is no model to promote")
    spark = history_df.sparkSession
    valid_df = filter_finite_amounts(history_df)

    def select_and_save_best() -> list[tuple]:
        batches = [
            candidates[start : start + MODELS_PER_PASS]
            for start in range(0, len(candidates), MODELS_PER_PASS)
        ]
        joined_df = valid_df.join(
            get_latest_verdicts(outcomes_df), "row_no", "left"
        ).select("amount", *CATEGORY_FIELDS, "is_fraud")
        if len(batches) > 1:
            joined_df = materialize_to_parquet(joined_df)

        def ranking_key(model: Detector, auc: float | None) -> tuple:
            return (
                round(auc or 0, SCORE_DECIMALS),
                isinstance(model, ClusterModel),
                model.model_id or 0,
            )

        evaluated = [
            pair for models in batches for pair in _evaluate(models, joined_df)
        ]
        best, _ = max(evaluated, key=lambda pair: ranking_key(*pair))
        save_model(spark, best, model_path, overwrite=True)
        return [
            (
                DETECTOR_NAMES[type(model)],
                model.model_id,
                auc,
                model.threshold,
                model is best,
            )
            for model, auc in evaluated
        ]

    ranking = files.load_or_compute(
        spark, f"{checkpoint}/ranking.json", select_and_save_best
    )
    options = {"results": results, "decimals": SCORE_DECIMALS, "start": "earliest"}
    detect(spark, topic, model_path, quarantine, checkpoint, drain=True, **options)
    n_stored = F.when(
        F.col("is_promoted"), F.lit(results.read(spark).count()).cast("bigint")
    )
    return create_dataframe(spark, ranking, RANKING_SCHEMA).withColumn(
        "n_stored", n_stored
    )


def _evaluate(
    models: Sequence[Detector], df: DataFrame
) -> list[tuple[Detector, float | None]]:
    """Return each model calibrated on all rows, paired with its AUC on the rows where ``is_fraud`` is not null.

    All models are scored in a single pass, keeping only the scores and labels.
    """
    spark = df.sparkSession
    models_by_col = {f"score_{i}": model for i, model in enumerate(models)}
    for name, model in models_by_col.items():
        df = model.score(df).select(
            *df.columns, F.col(SCORE_SPECS_BY_MODEL[type(model)][0]).alias(name)
        )
    with cached(df.select("is_fraud", *models_by_col)) as scores_df:
        labelled_df = materialize_to_parquet(
            scores_df.filter(F.col("is_fraud").isNotNull())
        )
        # Calibrate sequentially: every plan on the cache embeds all models, so concurrent planning is memory-intensive.
        calibrated = [
            model.calibrated(scores_df, scored_as=name)
            for name, model in models_by_col.items()
        ]
    aucs = run_concurrently(
        spark, lambda name: area_under_curve(labelled_df, F.col(name)), models_by_col
    )
    return list(zip(calibrated, aucs))


def train_fraud_classifier(
    spark: SparkSession,
    history_df: DataFrame,
    outcomes_df: DataFrame,
    split_time: datetime,
    model_path: str,
) -> DataFrame:
    """Train on labelled rows before ``split_time``, test on those from then on, and overwrite any saved model.

    Returns one row with ``n_train`` and ``test_loss``. Use :func:`detect` to score a stream with the saved model.
    """
    labelled_df = with_event_time(
        filter_finite_amounts(history_df).join(
            get_latest_verdicts(outcomes_df), "row_no"
        )
    )
    is_test = (F.col("event_time") >= split_time).alias("is_test")
    examples_df = materialize_to_parquet(
        labelled_df.select("amount", *CATEGORY_FIELDS, "is_fraud", is_test)
    )
    model = fit_fraud_classifier(examples_df.filter(~F.col("is_test"))).tested(
        examples_df.filter("is_test")
    )
    log.info(
        "trained on %d rows; the mean log loss on later rows is %s",
        model.n_train,
        model.test_loss,
    )
    save_model(spark, model, model_path, overwrite=True)
    return create_dataframe(
        spark, [(model.n_train, model.test_loss)], "n_train bigint, test_loss double"
    )
