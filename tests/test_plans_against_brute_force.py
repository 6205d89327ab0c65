"""Test built-in queries that cannot be expressed in SQL against brute-force reference implementations."""

import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tests import brute_force as slow
from tests.compare import run_duckdb
from tests.samples import make_history_df, make_messages_df
from txnsieve.models.network import Network
from txnsieve.models.wide_autoencoder import fit_wide_autoencoder
from txnsieve.operators.messages import parse_as_exact_text
from txnsieve.operators.neighbours import find_similar_questions
from txnsieve.plans import history, scoring, streams, topic, training
from txnsieve.plans.common_sql import RECORDS_CTE, TIMED_CTE
from txnsieve.plans.inputs import read_scorable_history
from txnsieve.schemas import OFFSET_FIELDS, CATEGORY_FIELDS, TEXT_FIELDS
from txnsieve.sources.tables import read_table, get_table_path


def to_sorted_pandas(df, *sort_keys) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_keys), ignore_index=True)


def records(data_dir: str, cte_name: str) -> pd.DataFrame:
    return run_duckdb(
        f"WITH {RECORDS_CTE} FROM {cte_name} ORDER BY msg_partition, msg_offset",
        data_dir,
    ).to_pandas()


def assert_top_five_percent(scores: pd.Series, flags: pd.Series) -> None:
    assert_array_equal(flags, scores > np.percentile(scores, 95))


def assert_depends_only_on_features(pdf: pd.DataFrame, scores: pd.Series) -> None:
    assert (
        pdf.assign(score=scores)
        .groupby(["amount", *CATEGORY_FIELDS], dropna=False)
        .score.nunique()
        == 1
    ).all()


def test_parsed_text_fields_match_source_records(spark, tables):
    actual = to_sorted_pandas(
        topic.parse_transaction_strings(spark, tables), *OFFSET_FIELDS
    )
    expected = records(tables, "records")
    pd.testing.assert_frame_equal(
        actual[list(TEXT_FIELDS)], expected[list(TEXT_FIELDS)]
    )
    for text, original in zip(actual.amount, expected.amount_text):
        assert (
            text == original
            or text.strip('"') == original
            or Decimal(text) == Decimal(original)
        )


def test_parsing_as_text_preserves_numeric_precision(spark):
    numbers = [
        "99999999999999.99",
        "1.00499999999999999999",
        "-1e400",
        "1e-400",
        "12.50",
        "1" * 30,
    ]
    template = '{"Merchant": "a \\"1.5\\" o\'clock", "x": {"Amount": -2}, "y": NaN, "Amount": %s}'
    parsed_df = parse_as_exact_text(
        make_messages_df(
            spark, [template % text for text in [*numbers, '"1234567890123456 x"']]
        )
    )
    *amounts, text = [row.amount for row in parsed_df.collect()]
    assert (
        list(map(Decimal, amounts)) == list(map(Decimal, numbers))
        and text == "1234567890123456 x"
    )


def test_approx_merchant_percentiles_are_within_rank_tolerance(spark, medium_tables):
    history_pdf = slow.read_finite_history(medium_tables)
    actual = history.approx_merchant_percentiles(spark, medium_tables).collect()
    assert len(actual) == 3 * history_pdf.merchant.nunique(dropna=False)
    for merchant, pct, n_rows, estimate in actual:
        amounts = history_pdf.amount[
            (
                history_pdf.merchant.isna()
                if merchant is None
                else history_pdf.merchant == merchant
            )
        ]
        ranks = np.flatnonzero(np.sort(amounts) == estimate) + 1
        assert n_rows == len(amounts)
        assert np.abs(ranks - n_rows * pct / 100).min() <= 1 + 0.001 * n_rows


def test_approx_active_accounts_are_close_to_exact_counts(spark, tables):
    activity_pdf = run_duckdb(
        f"WITH {TIMED_CTE} SELECT account_id, event_time::DATE AS day FROM timed",
        tables,
    ).to_pandas()
    actual = history.approx_active_accounts(spark, tables).collect()
    assert {
        row.event_day: row.n_rows for row in actual
    } == activity_pdf.day.value_counts().to_dict()
    for day, _, *estimates in actual:
        for n_days, estimate in zip((1, 7), estimates):
            exact = activity_pdf.account_id[
                [0 <= (day - event_day).days < n_days for event_day in activity_pdf.day]
            ].nunique()
            assert abs(estimate - exact) <= 0.05 * exact


def test_split_holds_out_about_twenty_percent_of_each_subset(spark, medium_tables):
    history_pdf = slow.read_finite_history(medium_tables)
    is_test = (
        to_sorted_pandas(training.split_train_test(spark, medium_tables), "row_no").side
        == "test"
    )
    subsets = [
        is_test,
        is_test[: len(history_pdf) // 2],
        *(subset for _, subset in is_test.groupby(history_pdf.txn_type)),
    ]
    assert len(is_test) == len(history_pdf)
    assert all(
        abs(subset.sum() - 0.2 * len(subset)) <= 1 + 2.5 * math.sqrt(len(subset))
        for subset in subsets
    )


def test_categorical_fit_matches_least_squares(spark, tables):
    history_pdf = slow.read_finite_history(tables)
    design_matrix = slow.feature_vectors(history_pdf)
    design_matrix[:, 0] = 1
    expected = design_matrix @ np.linalg.lstsq(design_matrix, history_pdf.amount)[0]
    actual = to_sorted_pandas(training.linear_fit_categories(spark, tables), "row_no")
    assert_allclose(actual.prediction, expected, atol=1e-7)
    assert_allclose(actual.residual, history_pdf.amount - expected, atol=1e-7)
    assert_allclose(
        actual.rmse, math.sqrt(((history_pdf.amount - expected) ** 2).mean())
    )


def test_reloaded_model_scores_match_original(spark, tables):
    actual = to_sorted_pandas(training.model_save_reload(spark, tables), *OFFSET_FIELDS)
    records_pdf = records(tables, "with_amount")
    labels = slow.labels_by_frequency(slow.read_finite_history(tables))
    assert_array_equal(
        actual.n_known,
        sum(
            records_pdf[field].isin(known_labels)
            for field, known_labels in labels.items()
        ),
    )
    assert_array_equal(
        actual[["cluster_before", "distance_before"]],
        actual[["cluster_after", "distance_after"]],
    )
    assert_depends_only_on_features(records_pdf, actual.distance_after)


def test_kmeans_refresh_matches_twenty_lloyd_iterations_from_saved_centres(
    spark, tables
):
    labels, centres = slow.load_kmeans_models(tables)[-1]
    updated_centres, clusters = slow.run_lloyd(
        slow.feature_vectors(slow.read_finite_history(tables), labels), centres, 20
    )
    actual = to_sorted_pandas(
        training.kmeans_refresh(spark, tables), "cluster_no", "slot_no"
    )
    assert_array_equal(actual.old_coordinate, centres.ravel())
    assert_allclose(
        actual.new_coordinate, updated_centres.ravel(), rtol=1e-10, atol=1e-12
    )
    assert_array_equal(
        actual.groupby("cluster_no").cluster_rows.first(),
        np.bincount(clusters, minlength=3),
    )


def test_choose_k_selects_highest_silhouette(spark, tables):
    history_pdf = slow.read_finite_history(tables)
    actual = to_sorted_pandas(
        training.kmeans_choose_k(spark, tables), "k", "cluster_no"
    )
    assert actual.groupby("k").size().to_dict() == {k: k for k in range(2, 7)}
    assert set(actual.k[actual.is_best]) == {actual.k[actual.silhouette.idxmax()]}
    for _, model_pdf in actual.groupby("k"):
        amount_cost = (
            (
                np.subtract.outer(
                    history_pdf.amount.values, model_pdf.centre_amount.values
                )
                ** 2
            )
            .min(axis=1)
            .sum()
        )
        assert (
            model_pdf.centre_amount.is_monotonic_increasing
            and model_pdf.cluster_rows.sum() == len(history_pdf)
        )
        assert 0 <= model_pdf.cost.iloc[0] - amount_cost <= 6 * len(history_pdf)
        assert model_pdf.cost.iloc[0] < slow.within_cluster_sum_of_squares(
            slow.feature_vectors(history_pdf), np.zeros(len(history_pdf))
        )


def test_scaled_kmeans_converges(spark, tables):
    history_pdf = slow.read_finite_history(tables)
    points = slow.feature_vectors(history_pdf, scaled=True)
    actual = to_sorted_pandas(training.kmeans_scaled_outliers(spark, tables), "row_no")
    cost = (actual.distance**2).sum()
    assert_allclose(actual.z, points[:, 0])
    assert (
        1 - 1e-9
        <= cost / slow.within_cluster_sum_of_squares(points, actual.cluster_no.values)
        <= 1.02
    )
    assert cost < slow.within_cluster_sum_of_squares(points, np.zeros(len(history_pdf)))
    assert_top_five_percent(actual.distance, actual.is_anomaly)
    assert_depends_only_on_features(history_pdf, actual.distance)


def test_autoencoder_loss_converges_near_lower_bound(spark, tables):
    z = slow.z_scores(slow.read_finite_history(tables).amount)
    actual = to_sorted_pandas(
        training.autoencoder_training_losses(spark, tables), "epoch_no"
    )
    floor_mse = (np.minimum(z, 0) ** 2).mean()
    overall_mse = (
        actual.train_mse * (len(z) - actual.n_valid) + actual.valid_mse * actual.n_valid
    ) / len(z)
    assert list(actual.epoch_no) == list(range(1, 51)) and set(actual.n_rows) == {
        len(z)
    }
    assert abs(actual.n_valid[0] - len(z) / 5) <= 2.5 * math.sqrt(len(z))
    assert_allclose(actual.floor_mse, floor_mse)
    assert overall_mse.min() >= floor_mse and overall_mse.iloc[-1] < min(
        floor_mse + 0.1, overall_mse.iloc[0]
    )


def test_wide_autoencoder_outperforms_mean_baseline(spark, tables):
    history_pdf = slow.read_finite_history(tables)
    points = slow.feature_vectors(history_pdf, scaled=True)
    actual = to_sorted_pandas(
        training.autoencoder_wide_outliers(spark, tables), "row_no"
    )
    assert_allclose(
        actual.baseline_error, ((points - points.mean(axis=0)) ** 2).sum(axis=1)
    )
    assert (
        actual.model_error.min() >= 0
        and actual.model_error.mean() <= 0.5 * actual.baseline_error.mean()
    )
    assert_top_five_percent(actual.model_error, actual.is_anomaly)
    assert_depends_only_on_features(history_pdf, actual.model_error)


def test_approx_threshold_is_within_rank_tolerance(spark, medium_tables):
    actual = to_sorted_pandas(
        scoring.approx_distance_outliers(spark, medium_tables), "row_no"
    )
    [threshold] = actual.threshold.unique()
    assert (actual.distance <= threshold).sum() >= 0.949 * len(actual) - 1
    assert (actual.distance < threshold).sum() <= 0.951 * len(actual) + 1
    assert_array_equal(actual.is_anomaly, actual.distance > threshold)


def clustered_points(data_dir: str, model: tuple) -> tuple[np.ndarray, np.ndarray]:
    labels, centres = model
    points = slow.feature_vectors(slow.read_finite_history(data_dir), labels)
    return points, slow.squared_distances(points, centres).argmin(axis=1)


def test_squared_silhouettes_match_brute_force(spark, tables):
    actual = to_sorted_pandas(scoring.silhouette_squared(spark, tables), "model_id")
    for row, model in zip(
        actual.itertuples(), slow.load_kmeans_models(tables), strict=True
    ):
        points, clusters = clustered_points(tables, model)
        assert (row.n_rows, row.n_clusters) == (len(points), len(set(clusters)))
        assert_allclose(
            row.silhouette,
            slow.silhouette_scores(
                slow.squared_distances(points, points), clusters
            ).mean(),
            rtol=1e-9,
        )


def test_amount_silhouettes_match_brute_force(spark, tables):
    points, clusters = clustered_points(tables, slow.load_kmeans_models(tables)[-1])
    scores = pd.Series(
        slow.silhouette_scores(np.abs(points[:, :1] - points[:, 0]), clusters)
    )
    actual = to_sorted_pandas(scoring.silhouette_euclidean(spark, tables), "cluster_no")
    assert_array_equal(actual.n_rows, scores.groupby(clusters).size())
    assert_allclose(actual.silhouette, scores.groupby(clusters).mean(), rtol=1e-9)
    assert_allclose(actual.overall_silhouette, scores.mean(), rtol=1e-9)


def test_approx_silhouettes_are_deterministic_and_close_to_brute_force(spark, tables):
    points, clusters = clustered_points(tables, slow.load_kmeans_models(tables)[-1])
    scores = pd.Series(
        slow.silhouette_scores(
            np.sqrt(slow.squared_distances(points, points)), clusters
        )
    )
    actual, rerun = (
        to_sorted_pandas(
            scoring.approx_silhouette_features(spark, tables), "cluster_no"
        )
        for _ in range(2)
    )
    assert_array_equal(actual.n_rows, scores.groupby(clusters).size())
    assert_allclose(actual.silhouette, scores.groupby(clusters).mean(), atol=0.005)
    assert actual.equals(rerun)


def test_similar_questions_are_exact_nearest_neighbours_at_zero_tolerance(
    spark, tables
):
    embeddings = (
        pd.read_parquet(get_table_path(tables, "analyst_questions"))
        .set_index("question_id")
        .embedding.dropna()
    )
    valid_embeddings = embeddings[
        [
            len(vector) == 64 and np.isfinite(vector).all() and vector.any()
            for vector in embeddings
        ]
    ]
    unit_vectors = pd.DataFrame(
        {
            key: vector / np.linalg.norm(vector.astype(float))
            for key, vector in valid_embeddings.items()
        }
    )
    cosine_similarities = unit_vectors.T @ unit_vectors
    questions_df = read_table(spark, tables, "analyst_questions")
    actual = to_sorted_pandas(
        find_similar_questions(questions_df, tolerance=0, share=1),
        "question_id",
        "rank_no",
    )
    assert set(actual.question_id) == set(valid_embeddings.index)
    for question_id, neighbours_pdf in actual.groupby("question_id"):
        candidate_similarities = cosine_similarities[question_id].drop(question_id)
        assert (
            list(neighbours_pdf.rank_no) == [1, 2, 3]
            and neighbours_pdf.neighbour_id.is_unique
        )
        assert_allclose(
            neighbours_pdf.similarity,
            candidate_similarities[neighbours_pdf.neighbour_id],
        )
        assert_allclose(neighbours_pdf.similarity, candidate_similarities.nlargest(3))


def test_trained_detector_stores_exactly_the_records_above_threshold(spark, tables):
    actual = to_sorted_pandas(
        streams.job_train_then_detect(spark, tables), *OFFSET_FIELDS
    )
    categorical_sq_distance = (
        actual.distance**2 - (actual.amount.astype(float) - actual.centre_amount) ** 2
    )
    assert_array_equal(
        actual[[*OFFSET_FIELDS, "amount"]],
        records(tables, "scorable")[[*OFFSET_FIELDS, "amount"]],
    )
    assert_array_equal(actual.is_stored, actual.distance > actual.threshold)
    assert (
        actual.threshold.nunique() == 1 and categorical_sq_distance.between(0, 6).all()
    )
    assert actual.groupby("cluster_no").centre_amount.first().is_monotonic_increasing
    assert actual.is_stored.mean() == pytest.approx(0.05, abs=0.04)


def test_wide_detector_flags_records_with_highest_dense_reconstruction_error(
    spark, tables
):
    history_pdf = slow.read_finite_history(tables)
    scorable_pdf = records(tables, "scorable")
    model = fit_wide_autoencoder(read_scorable_history(spark, tables))
    network = Network(model.space.size, rectified_output=False)
    scaler = model.space.scaler

    def compute_errors(pdf: pd.DataFrame) -> np.ndarray:
        z = (pdf.amount.astype(float) - scaler.mean) / scaler.deviation
        points = slow.feature_vectors(pdf.assign(amount=z), model.space.labels)
        outputs = network.reconstruct(
            np.array(model.weights), np.column_stack([points, np.ones(len(points))])
        )
        return ((outputs - points) ** 2).sum(axis=1)

    actual = to_sorted_pandas(
        streams.stream_detect_wide_autoencoder(spark, tables), *OFFSET_FIELDS
    )
    is_flagged = compute_errors(scorable_pdf) > np.percentile(
        compute_errors(history_pdf), 95
    ) * (1 + 1e-9)
    assert_array_equal(
        actual[list(OFFSET_FIELDS)], scorable_pdf[is_flagged][list(OFFSET_FIELDS)]
    )
    assert_allclose(actual.model_error, compute_errors(scorable_pdf)[is_flagged])


@pytest.mark.parametrize(
    "query",
    [
        training.linear_fit_categories,
        training.kmeans_scaled_outliers,
        training.autoencoder_wide_outliers,
    ],
)
def test_empty_training_data_returns_empty_result_with_same_schema(
    spark, tmp_path, query
):
    for name, amount in (("none", math.nan), ("one", 1.0)):
        make_history_df(spark, [{"amount": amount}]).write.parquet(
            get_table_path(str(tmp_path / name), "txn_history")
        )
    empty_df = query(spark, str(tmp_path / "none"))
    single_row_df = query(spark, str(tmp_path / "one"))
    assert (empty_df.count(), single_row_df.count(), empty_df.dtypes) == (
        0,
        1,
        single_row_df.dtypes,
    )
