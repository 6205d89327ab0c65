"""Test the solver against a known optimum and the classifier on edge-case input."""

import numpy as np
import pytest

from tests.llm.corpus import edge_case_rows, make_documents_df, generate_text
from txnsieve.llm.classifier import (
    dual_coordinate_descent,
    fit_quality_model,
    filter_by_model,
    score_documents,
)

LABEL_SCHEMA = "doc_id bigint, quality int, text string"


def generate_spam(seed):
    """Generate synthetic spam: uppercase words separated by symbols."""
    return "$$$ ".join(generate_text(seed, 60).upper().split())


@pytest.mark.parametrize(("cost", "weight"), [(10.0, 0.5), (0.05, 0.2)])
def test_solver_finds_optimum_for_two_symmetric_samples(cost, weight):
    features = [np.array([3]), np.array([3])]
    values = [np.array([2.0]), np.array([-2.0])]
    weights, bias = dual_coordinate_descent(features, values, np.array([1, -1]), cost)
    assert (weights[3], bias) == pytest.approx((weight, 0), abs=0.02)


def test_classifies_held_out_documents_regardless_of_partitioning_and_dirty_data(spark):
    rows = [
        (doc_id, generate_text(doc_id, 80) if doc_id % 4 else generate_spam(doc_id))
        for doc_id in range(1000, 1300)
    ]
    clean_labels = [(doc_id, int(doc_id % 4 > 0), "clash") for doc_id, _ in rows[:200]]
    dirty_labels = [
        clean_labels[0],
        (None, 1, None),
        (1200, None, None),
        (1201, 7, None),
        (1202, 0, None),
        (1202, 1, None),
    ]
    docs = make_documents_df(spark, rows + edge_case_rows())
    model = fit_quality_model(
        docs,
        spark.createDataFrame(clean_labels + dirty_labels, LABEL_SCHEMA),
        max_rows=100,
    )
    baseline = fit_quality_model(
        make_documents_df(spark, rows, 1),
        spark.createDataFrame(clean_labels, LABEL_SCHEMA),
        max_rows=100,
    )
    assert (model.weights == baseline.weights).all() and model.bias == baseline.bias

    scored = score_documents(docs, model).collect()
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
    held_out_df = docs.filter("doc_id >= 1200")
    assert set(filter_by_model(held_out_df, model).collect()) == set(
        held_out_df.filter("doc_id % 4 > 0").collect()
    )


@pytest.mark.parametrize("labels", [[], [(1, 1, None)]])
def test_keeps_all_documents_without_negative_examples(spark, labels):
    docs = make_documents_df(
        spark, [(1, generate_text(1, 50)), (2, generate_spam(2)), (3, None)]
    )
    model = fit_quality_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert filter_by_model(docs, model).count() == 3
    assert score_documents(make_documents_df(spark, []), model).collect() == []
