"""Tests for feature encoding, model training and model persistence."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from tests import brute_force as slow
from tests.samples import make_history_df
from txnsieve.jobs.training import fit_clusters
from txnsieve.models import autoencoder, network, seeding, wide_autoencoder
from txnsieve.models.features import FeatureSpace, NoTrainingData, Scaler, is_held_out
from txnsieve.models.kmeans import ClusterModel
from txnsieve.models.linear import LinearModel, fit_categories, fit_numeric
from txnsieve.models.network import Network, Schedule
from txnsieve.models.silhouette import univariate_silhouettes, squared_silhouette
from txnsieve.models.store import load_model, save_model
from txnsieve.models.wide_autoencoder import fit_wide_autoencoder
from txnsieve.models.wide_network import WideNetwork
from txnsieve.plans.inputs import read_scorable_history
from txnsieve.session import session_setting
from txnsieve.sources.literal import create_dataframe

SHORT_SCHEDULE = Schedule(epochs=4, epochs_per_average=2)


@pytest.fixture
def rows(spark, awkward_tables):
    return read_scorable_history(spark, awkward_tables)


def test_label_order_matches_mllib_string_indexer(rows):
    indexer = StringIndexer(inputCol="txn_location", outputCol="index").fit(rows)
    assert FeatureSpace.fit(rows).labels["txn_location"] == indexer.labels


def test_assembled_vectors_match_brute_force(rows, awkward_tables):
    space = FeatureSpace.fit(rows)
    assembled = space.assemble(space.encode(rows)).orderBy("row_no").collect()
    assert_array_equal(
        [row.features.toArray() for row in assembled],
        slow.feature_vectors(slow.read_finite_history(awkward_tables)),
    )


def test_constant_amounts_have_zero_z_score(spark):
    df = make_history_df(spark, [{"amount": 0.1}] * 7)
    assert set(df.select(Scaler.fit(df).z()).collect()) == {(0.0,)}


def test_holdout_split_is_independent_of_row_order_and_partitioning(rows):
    input_dfs = (rows, rows.repartition(5, "amount"))
    held_out = [
        set(df.filter(is_held_out()).select("row_no").collect()) for df in input_dfs
    ]
    assert (
        held_out[0]
        == held_out[1]
        != set(rows.filter(is_held_out(seed=1)).select("row_no").collect())
    )


def test_distance_tie_resolves_to_lowest_cluster_index(spark):
    model = ClusterModel(
        FeatureSpace({"merchant": ["a", "b"]}), [[99, 0, 0], [7, 1, 0], [13, 0, 1]]
    )
    df = make_history_df(
        spark, [{"merchant": merchant} for merchant in (None, "unknown", "b")]
    )
    assert [(row.cluster_no, row.distance**2) for row in model.score(df).collect()] == [
        (1, pytest.approx(10)),
        (1, pytest.approx(10)),
        (2, 9),
    ]


def test_calibration_on_aggregated_points_matches_calibration_on_rows(rows):
    model = fit_clusters(rows)
    assert model.calibrated_on_points(
        model.space.folded_points(rows)
    ) == model.calibrated(rows)


def test_kmeans_recovers_synthetic_clusters(spark):
    true_clusters = [(1000, "far"), (10, "near"), (400, "middle")]
    df = make_history_df(
        spark,
        [
            {"amount": centre + n, "merchant": name}
            for centre, name in true_clusters
            for n in range(-5, 6)
        ],
    )
    model = fit_clusters(df).calibrated(df)
    assert model.space.labels["merchant"] == ["far", "middle", "near"]
    assert_allclose(
        model.centres,
        [[10, 0, 0, 1, 1, 1], [400, 0, 1, 0, 1, 1], [1000, 1, 0, 0, 1, 1]],
    )
    assert model.threshold == pytest.approx(5)


def test_kmeans_handles_fewer_points_than_centres_and_no_labels(spark):
    df = make_history_df(
        spark, [{"merchant": None, "txn_type": None, "txn_location": None}] * 4
    )
    assert fit_clusters(df).centres == [[10.0]]


def test_kmeans_recovers_centres_merged_by_seeding_summary(spark, monkeypatch):
    monkeypatch.setattr(seeding, "PARTS_PER_BAND", 1)
    df = make_history_df(
        spark, [{"amount": 0.1, "merchant": name} for name in "aaabbc"]
    )
    assert_allclose(
        sorted(centre[1:4] for centre in fit_clusters(df).centres), np.eye(3)[::-1]
    )


@pytest.mark.parametrize("scaled", [False, True])
def test_kmeans_is_no_worse_than_mllib_and_independent_of_partitioning(
    spark, small_tables, scaled
):
    df = read_scorable_history(spark, small_tables)
    scaler = Scaler.fit(df) if scaled else Scaler()
    model, repartitioned_model = (
        fit_clusters(input_df, scaler=scaler)
        for input_df in (df, df.repartition(5, "txn_id"))
    )
    points_df = model.space.points(df)
    mllib_cost = (
        KMeans(k=3, seed=123).fit(model.space.assemble(points_df)).summary.trainingCost
    )
    assert model.stats(points_df).costs.sum() <= 1.001 * mllib_cost
    assert_allclose(model.centres, repartitioned_model.centres)


@pytest.mark.parametrize(
    "fit",
    [
        fit_clusters,
        fit_numeric,
        fit_categories,
        autoencoder.fit_autoencoder,
        fit_wide_autoencoder,
    ],
)
def test_fit_raises_on_empty_input(spark, fit):
    with pytest.raises(NoTrainingData):
        fit(make_history_df(spark, []))


def test_squared_silhouette_matches_mllib(rows):
    model = fit_clusters(rows)
    points_df = model.space.points(rows)
    expected = ClusteringEvaluator(predictionCol="cluster_no").evaluate(
        model.space.assemble(model.assign(points_df))
    )
    assert squared_silhouette(
        points_df, model, model.stats(points_df)
    ) == pytest.approx(expected)


def test_univariate_silhouettes_are_correct_across_range_partitions(spark):
    rng = np.random.default_rng(2)
    values = rng.integers(-40, 40, 400).astype(float)
    clusters = np.append(rng.integers(0, 2, 399), 3)
    df = create_dataframe(spark, zip(values, clusters), "x double, cluster_no int")
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        actual = univariate_silhouettes(df, "x", 4).orderBy("cluster_no").collect()
    scores = slow.silhouette_scores(np.abs(values[:, None] - values), clusters)
    assert_allclose(
        [row.silhouette for row in actual],
        [scores[clusters == cluster_no].mean() for cluster_no in (0, 1, 3)],
    )
    assert (
        univariate_silhouettes(df.filter("cluster_no = 1"), "x", 4).first().silhouette
        is None
    )


def test_numeric_fit_recovers_linear_coefficients(spark):
    points = [
        (a, b, 0.1, 3.0 + 2 * a - 5 * b) for a in range(4) for b in (1.0, 2.5, a * a)
    ]
    model = fit_numeric(
        create_dataframe(spark, points, "a int, b double, c double, amount double"),
        ["a", "b", "c"],
    )
    assert (model.intercept, model.slopes) == (
        pytest.approx(3),
        pytest.approx({"a": 2, "b": -5}),
    )


@pytest.mark.parametrize(("extra", "fallback"), [([], 20), ([(None, 7.0)], 7)])
def test_unseen_categories_fall_back_to_null_category_or_overall_mean(
    spark, extra, fallback
):
    train_rows = [("a", 10.0), ("a", 20.0), ("b", 30.0), *extra]
    model = fit_categories(
        make_history_df(spark, [{"txn_type": t, "amount": a} for t, a in train_rows]),
        ["txn_type"],
    )
    scored_df = model.score(
        make_history_df(
            spark, [{"txn_type": txn_type} for txn_type in ("a", "b", "new", None)]
        )
    )
    assert [row.prediction for row in scored_df.collect()] == pytest.approx(
        [15, 30, fallback, fallback]
    )


@pytest.mark.parametrize(
    "shape", [Network(1), Network(5, hidden=4, rectified_output=False)]
)
def test_gradients_match_finite_differences(shape):
    rng = np.random.default_rng(0)
    weights = rng.normal(0.1, 0.5, len(shape.random_weights(rng)))
    inputs = shape.inputs(rng.normal(size=16), rng.integers(1, shape.width + 1, 16))

    def compute_loss(params):
        return ((shape.reconstruct(params, inputs) - inputs[:, :-1]) ** 2).mean()

    expected = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert np.any(expected)
    assert_allclose(shape.gradient(weights, inputs), expected, atol=1e-6)


@pytest.mark.parametrize(
    ("n_rows", "n_labels"), [(1, 3), (128, 0), (300, 2), (8000, 60)]
)
def test_sparse_training_gradients_match_dense_training(n_rows, n_labels):
    rng = np.random.default_rng(0)
    width = 1 + 3 * n_labels
    label_indexes = rng.integers(0, n_labels + 1, (3, n_rows))
    slots = [
        np.where(index < n_labels, 1 + i * n_labels + index, width)
        for i, index in enumerate(label_indexes)
    ]
    features = [rng.normal(size=n_rows), *slots]
    order = rng.permutation(n_rows)
    nets = WideNetwork(width), Network(width, rectified_output=False)
    weights = rng.normal(0, 0.2, len(nets[0].random_weights(rng)))
    for actual, expected in zip(
        *(net.gradients(weights, features, order, 128) for net in nets), strict=True
    ):
        assert np.any(expected)
        assert_allclose(actual, expected, rtol=1e-10, atol=1e-14)
        weights -= 0.1 * expected


def test_wide_training_reuses_buffers_and_overwrites_stale_values():
    rng = np.random.default_rng(0)
    net = WideNetwork(301)
    order = np.arange(1280)
    features = [
        rng.normal(size=1280),
        *(rng.integers(offset, offset + 100, 1280) for offset in (1, 101, 201)),
    ]
    weights = net.random_weights(rng)
    gradients = net.gradients(weights, features, order, 128)
    _, *expected_gradients = Network(301, rectified_output=False).gradients(
        weights, features, order, 128
    )
    actual = next(gradients)
    for expected in expected_gradients:
        actual.fill(np.nan)
        tracemalloc.start()
        try:
            actual, (_, peak_bytes) = next(gradients), tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        assert_allclose(actual, expected, rtol=1e-10, atol=1e-14)
        assert peak_bytes < weights.nbytes / 4


def test_wide_training_does_not_build_dense_feature_vectors(spark, monkeypatch):
    def train_on_driver(shards, n_rows, shape, start, schedule, every_epoch):
        _, amounts, *slots = (column.to_numpy() for column in shards.toArrow().columns)
        features = [amounts.astype(np.float32), *slots]
        [state] = network._run_adam_epochs(
            shape, schedule, network.init_adam_state(start), range(1), features
        )
        assert not np.allclose(state[0], start)
        return state[:1]

    monkeypatch.setattr(wide_autoencoder, "train", train_on_driver)
    monkeypatch.setattr(
        Network,
        "inputs",
        lambda *_: pytest.fail("a batch was spread out to its full width"),
    )
    fit_wide_autoencoder(
        make_history_df(
            spark, [{"merchant": f"Shop {i}", "amount": float(i)} for i in range(200)]
        )
    )


def test_sharded_training_is_independent_of_input_partitioning(spark, monkeypatch):
    monkeypatch.setattr(network, "MIN_SHARD_ROWS", 100)
    df = spark.range(2000).select(
        F.col("id").alias("row_no"), (F.col("id") % 50 / 10 - 1).alias("z")
    )
    net = Network(1)
    initial_weights = autoencoder.ranked_starts(1)[0]
    first, second = (
        network.train(
            network.partition_into_shards(input_df, "row_no", ["z"], 2000),
            2000,
            net,
            initial_weights,
            SHORT_SCHEDULE,
            every_epoch=True,
        )
        for input_df in (df, df.repartition(3, "z"))
    )
    assert (
        network.shard_count(2000) == 8
        and len(first) == 4
        and not np.allclose(first[0], first[-1])
    )
    assert_array_equal(first, second)


@pytest.mark.parametrize("n_rows", [100, 400_000])
def test_training_schedule_is_independent_of_row_count(spark, monkeypatch, n_rows):
    captured_schedules = []

    def capture_schedule(shards, n_rows, shape, start, schedule, every_epoch):
        captured_schedules.append(schedule)
        return [start]

    monkeypatch.setattr(wide_autoencoder, "train", capture_schedule)
    category_cols = (
        F.lit("x").alias(name) for name in ("merchant", "txn_type", "txn_location")
    )
    fit_wide_autoencoder(
        spark.range(n_rows).select(
            F.col("id").alias("row_no"), F.sin("id").alias("amount"), *category_cols
        )
    )
    assert captured_schedules == [wide_autoencoder.WIDE_SCHEDULE]


def test_averaging_preserves_optimiser_state_for_single_shard(spark):
    df = spark.range(1000).selectExpr("id AS row_no", "2 * sin(id) AS z")
    shards = network.partition_into_shards(df, "row_no", ["z"], 1000)
    initial_weights = autoencoder.ranked_starts(1)[0]
    baseline, averaged = (
        network.train(
            shards,
            1000,
            Network(1),
            initial_weights,
            Schedule(epochs=4, epochs_per_average=n),
            every_epoch=True,
        )
        for n in (4, 1)
    )
    assert not np.allclose(baseline[0], baseline[-1], atol=1e-3)
    assert np.allclose(averaged, baseline, atol=1e-5)


def test_adam_moments_are_clipped_to_avoid_integer_overflow():
    amounts = np.full(128, 3e4, np.float32)
    [state] = network._run_adam_epochs(
        Network(1),
        SHORT_SCHEDULE,
        network.init_adam_state(np.ones(97)),
        range(1),
        [amounts],
    )
    assert np.abs(state).max() == pytest.approx(network.LARGEST_MOMENT)


def test_each_epoch_processes_every_row_in_shard(monkeypatch):
    batch_sizes = []
    monkeypatch.setattr(
        Network,
        "gradient",
        lambda _, weights, inputs: batch_sizes.append(len(inputs)) or 0 * weights,
    )
    initial_weights = autoencoder.ranked_starts(1)[0]
    state = network.init_adam_state(initial_weights)
    amounts = np.ones(12_800, np.float32)
    assert (
        len(
            list(
                network._run_adam_epochs(
                    Network(1), SHORT_SCHEDULE, state, range(2), [amounts]
                )
            )
        )
        == 2
    )
    assert batch_sizes == [128] * 200


def test_held_out_rows_do_not_affect_weights(rows, monkeypatch):
    monkeypatch.setattr(Scaler, "fit", lambda _: Scaler(100.0, 300.0))
    modified_df = rows.withColumn(
        "amount", F.when(is_held_out(), 5000.0).otherwise(F.col("amount"))
    )
    first, second = (
        autoencoder.fit_autoencoder(df, schedule=SHORT_SCHEDULE)
        for df in (rows, modified_df)
    )
    assert first.model == second.model and first.valid_mse != second.valid_mse


def test_reported_losses_match_returned_model(rows):
    fit = autoencoder.fit_autoencoder(rows, schedule=SHORT_SCHEDULE)
    losses = dict(
        fit.model.score(rows).groupBy(is_held_out()).avg("squared_error").collect()
    )
    assert losses == pytest.approx({False: fit.train_mse[-1], True: fit.valid_mse[-1]})


def test_autoencoder_reconstructs_extreme_held_out_amount(rows):
    held_out_row_no = rows.filter(is_held_out()).first().row_no
    fit = autoencoder.fit_autoencoder(
        rows.withColumn(
            "amount", F.expr(f"IF(row_no = {held_out_row_no}, 1e9, amount)")
        )
    )
    assert fit.valid_mse[-1] * fit.n_valid / fit.n_rows < fit.floor_mse + 0.1


def test_training_retries_with_new_initial_weights_on_constant_output(
    rows, monkeypatch, caplog
):
    good_weights = autoencoder.ranked_starts(42)[0]
    monkeypatch.setattr(
        autoencoder,
        "ranked_starts",
        lambda _: [np.zeros_like(good_weights), good_weights],
    )
    model = autoencoder.fit_autoencoder(rows, schedule=SHORT_SCHEDULE).model
    assert "trying another start" in caplog.text
    assert model.score(rows).select("reconstruction").distinct().count() > 1


def test_reloaded_wide_autoencoder_errors_match_dense_network(
    spark, rows, awkward_tables, tmp_path
):
    model = fit_wide_autoencoder(rows, schedule=SHORT_SCHEDULE)
    save_model(spark, model, str(tmp_path / "model"))
    points = slow.feature_vectors(slow.read_finite_history(awkward_tables), scaled=True)
    inputs = np.column_stack([points, np.ones(len(points))])
    outputs = Network(model.space.size, rectified_output=False).reconstruct(
        np.array(model.weights), inputs
    )
    scored = (
        load_model(spark, str(tmp_path / "model"))
        .score(rows)
        .orderBy("row_no")
        .collect()
    )
    assert_allclose(
        [row.model_error for row in scored], ((outputs - points) ** 2).sum(axis=1)
    )


def test_save_model_rejects_existing_path_without_overwrite(spark, tmp_path):
    path = str(tmp_path / "model")
    space = FeatureSpace({"merchant": ["", "é'\"😀"]}, Scaler(0.1, 3.0))
    cluster_model = ClusterModel(
        space, [[0.1 + 0.2, 0.0, 1.0]], threshold=2.5, model_id=7
    )
    with pytest.raises(FileNotFoundError):
        load_model(spark, path)
    save_model(spark, cluster_model, path)
    with pytest.raises(FileExistsError):
        save_model(spark, replace(cluster_model, threshold=9.0), path)
    assert load_model(spark, path) == cluster_model
    save_model(spark, LinearModel(1.0), path, overwrite=True)
    assert load_model(spark, path) == LinearModel(1.0)
