"""Tests for exact percentiles and 1-D k-means, with limits lowered to force multiple passes on small inputs."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests import brute_force as slow
from txnsieve.models.two_means import (
    init_from_best_split,
    fit_two_means,
    init_from_percentiles,
)
from txnsieve.operators import histogram, percentiles, skew
from txnsieve.operators.histogram import Histogram
from txnsieve.operators.outliers import filter_above_percentile
from txnsieve.sources.literal import create_dataframe

RNG = np.random.default_rng(3)
DISTRIBUTIONS = {
    "heavy tail": RNG.lognormal(4, 2, 5000).round(2) - 30,
    "one narrow cell": 1e6 + RNG.random(5000) * 1e-3,
    "mostly one value": np.concatenate(
        [np.full(4000, 7.0), 7 + RNG.normal(size=1000) * 1e-9]
    ),
    "all magnitudes": np.array(
        [-1e150, -1.0, -5e-324, -0.0, 0.0, 5e-324, 1e-300, 3.0, 1e150]
    ),
    "single row": np.array([2.5]),
}
PCTS = [0, 0.1, 1, 25, 50, 95, 99.9, 100]


@pytest.fixture(autouse=True)
def few_cells(monkeypatch):
    monkeypatch.setattr(histogram, "CELLS_PER_PASS", 256)
    monkeypatch.setattr(percentiles, "PARTS_PER_GROUP", 32)


def make_values_df(spark, values):
    return create_dataframe(spark, [(value,) for value in values], "x double")


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_percentiles_are_exact(spark, shape):
    actual = Histogram(
        make_values_df(spark, [*DISTRIBUTIONS[shape], None]), "x"
    ).percentiles(PCTS)
    assert_allclose(actual, np.percentile(DISTRIBUTIONS[shape], PCTS), rtol=1e-12)


@pytest.mark.parametrize("shape", ["heavy tail", "one narrow cell"])
def test_weighted_histogram_matches_repeated_rows(spark, shape):
    values = DISTRIBUTIONS[shape]
    weights = np.arange(len(values)) % 7 + 1
    df = create_dataframe(
        spark,
        [*zip(values.tolist(), weights.tolist()), (None, 9)],
        "x double, n bigint",
    )
    weighted_hist = Histogram(df, "x", "n")
    repeated = values.repeat(weights)
    assert_allclose(
        weighted_hist.percentiles(PCTS), np.percentile(repeated, PCTS), rtol=1e-12
    )
    assert weighted_hist.n_rows == len(repeated) and weighted_hist.cells[
        "total"
    ].sum() == pytest.approx(repeated.sum())


def test_percentiles_count_duplicate_values(spark):
    values = DISTRIBUTIONS["one narrow cell"][:300].repeat(RNG.integers(1, 50, 300))
    assert_allclose(
        Histogram(make_values_df(spark, values), "x").percentiles(PCTS),
        np.percentile(values, PCTS),
        rtol=1e-15,
    )


def test_null_or_empty_input_has_no_percentile(spark):
    assert percentiles.percentile_table(
        make_values_df(spark, [None]), "x", [50]
    ).collect() == [(50, 0, None)]
    assert filter_above_percentile(make_values_df(spark, []), "x").collect() == []


def test_score_equal_to_percentile_is_not_an_outlier(spark):
    assert (
        filter_above_percentile(
            make_values_df(spark, [1.0] * 10 + [5.0] * 30 + [5.0 + 1e-12, 6.0]), "x"
        ).count()
        == 1
    )


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_group_percentiles_are_exact(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000)
    groups = {**DISTRIBUTIONS, None: np.arange(21.0), "pair": np.array([1.0, 1000.0])}
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = create_dataframe(spark, pairs, "g string, x double")
    actual = percentiles.exact_group_percentile(df, ["g"], "x", 95).collect()
    assert len(actual) == len(groups)
    for key, group_size, threshold in actual:
        assert group_size == len(groups[key])
        assert threshold == pytest.approx(np.percentile(groups[key], 95), rel=1e-13)


@pytest.mark.parametrize("shape", ["heavy tail", "one narrow cell", "single row"])
@pytest.mark.parametrize(
    ("start_pcts", "iterations"), [((25, 75), 5), ((0, 100), 300), ((50, 50), 4)]
)
def test_two_means_matches_brute_force_lloyd(spark, shape, start_pcts, iterations):
    values = DISTRIBUTIONS[shape]
    hist = Histogram(make_values_df(spark, values), "x")
    initial_centres = init_from_percentiles(hist, *start_pcts)
    expected, _ = slow.run_lloyd(
        values[:, None], np.array(initial_centres)[:, None], iterations
    )
    assert_allclose(
        fit_two_means(hist, initial_centres, iterations), expected.ravel(), rtol=1e-13
    )


def test_best_split_init_is_robust_to_single_outlier(spark):
    hist = Histogram(make_values_df(spark, [0.0] * 500 + [10.0] * 500 + [60.0]), "x")
    assert fit_two_means(hist, init_from_percentiles(hist, 0, 100)) == (5.0, 60.0)
    assert fit_two_means(hist, init_from_best_split(hist)) == pytest.approx(
        (0.0, 5060 / 501)
    )
