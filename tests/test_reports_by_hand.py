"""Test the most complex reports against hand-computed results on small synthetic datasets."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.samples import SENT_AT, make_history_df, make_messages_df, make_payload
from txnsieve.models import diagnostics
from txnsieve.models.autoencoder import AmountAutoencoder
from txnsieve.models.features import FeatureSpace, Scaler
from txnsieve.models.kmeans import ClusterModel
from txnsieve.operators.quality import audit_partitions, count_rejections_by_day
from txnsieve.operators.reconcile import reconcile_by_day

ONE_CENTRE_MODEL = ClusterModel(FeatureSpace({}), [[0.0]])
TWO_CENTRE_MODEL = ClusterModel(FeatureSpace({}), [[0.0], [10.0]])


def amounts(spark, values):
    return make_history_df(spark, [{"amount": float(value)} for value in values])


def collect_row_set(df) -> set[tuple]:
    return set(map(tuple, df.collect()))


def test_empty_bin_increases_drift_index(spark):
    history_df = amounts(spark, range(100))
    assert {
        row.shift
        for row in diagnostics.compare_amounts(history_df, history_df).collect()
    } == {0}
    drift_by_bin = dict(
        diagnostics.compare_amounts(history_df, amounts(spark, range(90)))
        .select("band_no", "shift")
        .collect()
    )
    assert drift_by_bin[9] == pytest.approx((0.5 / 95 - 0.1) * math.log(0.5 / 95 / 0.1))
    assert sum(drift_by_bin.values()) > 0.25


def test_sweep_flags_only_scores_strictly_above_threshold(spark):
    report_df = diagnostics.sweep_thresholds(
        ONE_CENTRE_MODEL,
        amounts(spark, range(11)),
        amounts(spark, [5, 6, -9]),
        (50, 95),
    )
    assert collect_row_set(report_df) == {
        (50, 5.0, 5, 2, 1, -3.0),
        (95, 9.5, 1, 0, 0, 0.0),
    }


def test_version_comparison_reports_cluster_and_flag_changes(spark):
    # The threshold is 9.5 for the old model and 4.5 for the new one.
    history_df = amounts(spark, range(11))
    live_df = amounts(spark, [1, 2, 5, 10, 30])
    assert collect_row_set(
        diagnostics.compare_versions(
            ONE_CENTRE_MODEL, TWO_CENTRE_MODEL, history_df, live_df
        )
    ) == {
        (0, 0, False, False, 2, 3.0),
        (0, 0, False, True, 1, 5.0),
        (0, 1, True, False, 1, 10.0),
        (0, 1, True, True, 1, 30.0),
    }


def test_cluster_profiles_break_ties_lexicographically_and_ignore_nulls(spark):
    overrides = [
        {"amount": -1.0, "merchant": "b"},
        {"amount": 3.0, "merchant": "a", "account_id": "2"},
    ]
    overrides.append({"merchant": None})
    assert collect_row_set(
        diagnostics.profile_clusters(
            TWO_CENTRE_MODEL, make_history_df(spark, overrides)
        )
    ) == {
        (0, 2, 2, -1.0, 1.0, 3.0, 2.0, "a", "Purchase", "Harbour"),
        (1, 1, 1, 10.0, 10.0, 10.0, 0.0, None, "Purchase", "Harbour"),
    }


def test_detectors_disagree_on_large_and_negative_amounts(spark):
    relu_autoencoder = AmountAutoencoder(Scaler(), [1.0], [0.0], [1.0], 0.0)
    assert collect_row_set(
        diagnostics.compare_detectors(
            ONE_CENTRE_MODEL, relu_autoencoder, amounts(spark, [-2, 1, 2, 3, 50])
        )
    ) == {
        (False, False, 3, 1, 1.0, 3.0),
        (False, True, 1, 1, -2.0, -2.0),
        (True, False, 1, 1, 50.0, 50.0),
    }


@pytest.mark.parametrize("n_models", [0, 20])
def test_autoencoder_comparison_reports_loss_per_model(spark, n_models):
    # Model n multiplies positive amounts by n, so its absolute error is 2n - 2 for input 2 and 3 for input -3.
    models = [
        AmountAutoencoder(Scaler(), [1.0], [0.0], [float(n)], 0.0, model_id=n)
        for n in range(1, n_models + 1)
    ]
    report_df = diagnostics.compare_autoencoders(models, amounts(spark, [2, 2, -3, 0]))
    assert collect_row_set(report_df) == {
        (n, 4, (2 * (2 * n - 2) ** 2 + 9) / 4, 9 / 4, 2) for n in range(1, n_models + 1)
    }


def test_category_shares_include_nulls_in_denominator(spark):
    history_df, live_df = (
        make_history_df(spark, [{"merchant": name} for name in names])
        for names in ([*"aab", None], "ac")
    )
    report_df = diagnostics.compare_categories(
        ClusterModel(FeatureSpace({"merchant": ["a"]}), []), history_df, live_df
    )
    assert collect_row_set(
        report_df.filter("field_name = 'merchant'").drop("field_name")
    ) == {
        ("a", 2, 1, 0.5, 0.5, True),
        ("b", 1, 0, 0.25, 0.0, False),
        ("c", 0, 1, 0.0, 0.5, False),
    }


def test_audit_detects_offset_gap_out_of_order_timestamp_and_late_message(spark):
    late_df = make_messages_df(
        spark, [make_payload()], 10, sent=SENT_AT + timedelta(minutes=61)
    )
    on_time_df = make_messages_df(
        spark, [make_payload(), "text"], 100_000, sent=SENT_AT + timedelta(minutes=60)
    )
    assert collect_row_set(audit_partitions(late_df.union(on_time_df))) == {
        (0, 3, 10, 100_001, 99_989, 1, 2, 1)
    }


def test_rejected_messages_are_counted_under_first_matching_reason(spark):
    payloads = [
        make_payload(),
        "",
        "{",
        "[]",
        '{"transaction": 1}',
        make_payload(amount=None),
    ]
    payloads.append(make_payload(amount=None, txn_id="x" * 101))
    expected = {
        ("empty", 1, 1),
        ("malformed", 2, 2),
        ("envelope", 1, 4),
        ("no_amount", 1, 5),
        ("text_too_long", 1, 6),
    }
    report_df = count_rejections_by_day(make_messages_df(spark, payloads))
    assert collect_row_set(report_df) == {
        (SENT_AT.date(), reason, count, 0, offset) for reason, count, offset in expected
    }


def test_reconciliation_matches_duplicates_one_to_one(spark):
    topic_df = make_history_df(spark, [{}, {}, {}, {"amount": 7.0}, {"txn_time": None}])
    stored_df = make_history_df(spark, [{}, {"txn_time": None}, {"txn_time": None}])
    assert collect_row_set(reconcile_by_day(topic_df, stored_df)) == {
        (date(2024, 4, 1), 4, 1, 1, 3, 0, Decimal(27)),
        (None, 1, 2, 1, 0, 1, Decimal(0)),
    }
