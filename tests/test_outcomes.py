"""Tests for jobs that use fraud labels, imported models and the quarantine. All messages are synthetic."""

from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from tests import brute_force as slow
from tests.compare import run_duckdb
from tests.samples import SENT_AT, make_history_df, make_messages_df, make_payload
from txnsieve.jobs.replay import replay_quarantine
from txnsieve.models.logistic import fit_fraud_classifier
from txnsieve.models.store import load_model
from txnsieve.operators.outcomes import area_under_curve, merchants_before_fraud
from txnsieve.plans import supervision, topic
from txnsieve.plans.common_sql import EVENT_TIME, FINITE_CTE, RECORDS_CTE
from txnsieve.plans.supervision_sql import VERDICTS_CTE
from txnsieve.schemas import (
    OFFSET_FIELDS,
    RESULT_WITH_OFFSET_SCHEMA,
    CATEGORY_FIELDS,
    MEMBER_NAMES,
)
from txnsieve.session import session_setting
from txnsieve.sinks.quarantine import Quarantine
from txnsieve.sinks.tables import FolderTable
from txnsieve.sources.literal import create_dataframe
from txnsieve.sources.tables import TABLE_SCHEMAS


def test_fraud_counts_only_if_strictly_after_visit_and_within_two_weeks(spark):
    visits = {
        "too early": "01-04-2024 11:59",
        "just": "01-04-2024 12:00",
        "same time": "15-04-2024 12:00",
    }
    fraud_rows = [{"merchant": None, "txn_time": "15-04-2024 12:00"}]
    history_df = make_history_df(
        spark,
        fraud_rows
        + [{"merchant": name, "txn_time": time} for name, time in visits.items()],
    )
    outcomes_df = create_dataframe(
        spark,
        [(1, 1, False, SENT_AT), (2, 1, True, SENT_AT)],
        TABLE_SCHEMAS["txn_outcomes"],
    )
    actual = {
        row.merchant: (row.n_victims, row.lift)
        for row in merchants_before_fraud(history_df, outcomes_df).collect()
    }
    assert actual == {"too early": (0, 0.0), "just": (1, 2.0), "same time": (0, None)}


def test_auc_is_correct_across_range_partitions(spark):
    scores = [(1.0, False), (2.0, True), (2.0, False), (3.0, False), (4.0, True)]
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert (
            area_under_curve(
                create_dataframe(spark, scores, "x double, is_fraud boolean"),
                F.col("x"),
            )
            == 4.5 / 6
        )


def test_fraud_classifier_matches_dense_newton_solver(spark, tables):
    sql = f"WITH {FINITE_CTE}, {VERDICTS_CTE} SELECT *, {EVENT_TIME} AS moment FROM finite JOIN verdicts USING (row_no)"
    labelled_pdf = run_duckdb(sql, tables).to_pandas()
    train_pdf = labelled_pdf[labelled_pdf.moment < "2024-03-01"]
    test_pdf = labelled_pdf[labelled_pdf.moment >= "2024-03-01"]
    labels = {
        field: sorted(train_pdf[field].dropna().unique()) for field in CATEGORY_FIELDS
    }

    def build_features(pdf):
        log_amount = np.log1p(pdf.amount.astype(float).abs())
        return np.column_stack(
            [
                np.ones(len(pdf)),
                log_amount**2,
                slow.feature_vectors(pdf.assign(amount=log_amount), labels),
            ]
        )

    def predict_proba(pdf):
        return 1 / (1 + np.exp(-build_features(pdf) @ weights))

    design_matrix = build_features(train_pdf)
    weights, penalty = np.zeros(design_matrix.shape[1]), np.diag(
        np.arange(design_matrix.shape[1]) > 0
    )
    for _ in range(30):
        p = predict_proba(train_pdf)
        gradient = (
            design_matrix.T @ (p - train_pdf.is_fraud.to_numpy()) + penalty @ weights
        )
        weights -= np.linalg.solve(
            design_matrix.T * (p * (1 - p)) @ design_matrix + penalty, gradient
        )

    scorable_pdf = run_duckdb(
        f"WITH {RECORDS_CTE} FROM scorable ORDER BY msg_partition, msg_offset", tables
    ).to_pandas()
    actual = (
        supervision.job_train_fraud_classifier(spark, tables)
        .orderBy(*OFFSET_FIELDS)
        .toArrow()
        .to_pandas()
    )
    assert_allclose(actual.fraud_probability, predict_proba(scorable_pdf), rtol=1e-4)
    assert_allclose(
        actual.test_loss,
        -np.log(np.abs(predict_proba(test_pdf) - ~test_pdf.is_fraud.to_numpy())).mean(),
        rtol=1e-4,
    )
    assert set(actual.n_train) == {len(train_pdf)}


def test_single_class_training_data_gives_null_probability(spark):
    labelled_df = make_history_df(spark, [{}, {}]).withColumn("is_fraud", F.lit(True))
    model = fit_fraud_classifier(labelled_df).tested(labelled_df)
    assert (
        model.n_train,
        model.test_loss,
        model.score(labelled_df).first().fraud_probability,
    ) == (2, None, None)


def test_mllib_pipeline_loads_as_cluster_model_without_modifying_files(spark, tmp_path):
    overrides = [
        {"amount": n % 3 / 4, "merchant": f"M{n % 5}", "txn_location": f"L{n % 2}"}
        for n in range(40)
    ]
    df = make_history_df(
        spark, [*overrides, {"merchant": None}, {"merchant": "unseen", "amount": 0.0}]
    )
    renamed_df = df.withColumnsRenamed(MEMBER_NAMES)
    path = str(tmp_path / "pipeline")
    stages = [
        StringIndexer(
            inputCols=["Location", "Merchant"],
            outputCols=["a", "b"],
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=["b", "a"], outputCols=["shops", "places"]),
        VectorAssembler(inputCols=["Amount", "places", "shops"], outputCol="features"),
        KMeans(k=3, seed=1, maxIter=2),
    ]
    pipeline = Pipeline(stages=stages).fit(renamed_df.where("row_no <= 40"))
    pipeline.save(path)
    mtimes_before = {file: file.stat().st_mtime_ns for file in Path(path).rglob("*")}
    actual = load_model(spark, path).score(df).select("row_no", "cluster_no")
    assert dict(actual.collect()) == dict(
        pipeline.transform(renamed_df).select("row_no", "prediction").collect()
    )
    assert {
        file: file.stat().st_mtime_ns for file in Path(path).rglob("*")
    } == mtimes_before


# Maps each quarantined payload to the amount recovered on replay, or None if it cannot be repaired.
REPAIR_CASES = {
    f" [ {make_payload(amount=1)} ] ": "1",
    '{"amount": 2, "Merchant": null, "merchant": "shadowed"}': "2",
    '[{"amount": "$1,003.005"}]': "1003.01",
    '[{"Amount": 1.00499999999999999999, "Location": NaN}]': "1.00",
    '{"Amount": null, "amount": 4}': None,
    '{"AMOUNT": 4}': None,
    '{"Amount": "$$5"}': None,
    '{"amount": 05}': None,
    f"[{make_payload()}, {make_payload()}]": None,
    f"[{make_payload()}, 7]": None,
    f"[[{make_payload()}]]": None,
    f"[{make_payload()}": None,
    f"[{make_payload(merchant='x' * 101)}]": None,
    '{"amount": 6, "merch': None,
    "[]": None,
    None: None,
}


def test_replay_recovers_repairable_messages_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    quarantine = Quarantine(str(tmp_path / "held"))
    results = FolderTable(str(tmp_path / "results"), RESULT_WITH_OFFSET_SCHEMA)
    quarantine.append(
        make_messages_df(spark, REPAIR_CASES).select(
            *OFFSET_FIELDS, "msg_value", F.lit("any").alias("reason")
        )
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Quarantine, "release", None)
        replay_quarantine(spark, quarantine, results)
    for _ in range(2):
        replay_quarantine(spark, quarantine, results)
    recovered = sorted(results.read(spark).collect())
    expected = [
        (offset, Decimal(amount))
        for offset, amount in enumerate(REPAIR_CASES.values())
        if amount
    ]
    assert [
        (row.msg_offset, row.amount) for row in recovered
    ] == expected and recovered[1].merchant is None
    quarantined = [
        row.msg_value and row.msg_value.decode()
        for row in sorted(quarantine.read(spark).collect())
    ]
    assert quarantined == [
        payload for payload, amount in REPAIR_CASES.items() if not amount
    ]


def test_every_unscorable_message_is_recovered_or_stays_quarantined(spark, tables):
    sql = f"WITH {RECORDS_CTE} SELECT msg_partition, msg_offset FROM (FROM records EXCEPT FROM scorable) ORDER BY ALL"
    actual = (
        topic.job_replay_quarantine(spark, tables).orderBy(*OFFSET_FIELDS).collect()
    )
    assert [row[:2] for row in actual] == [
        tuple(row.values()) for row in run_duckdb(sql, tables).to_pylist()
    ]
    assert {(row.is_recovered, row.amount is not None) for row in actual} == {
        (True, True),
        (False, False),
    }
