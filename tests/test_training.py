import math
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from cardsieve.models.registry import ModelRegistry
from cardsieve.plans.linear_models import (
    Calibration,
    calibrate,
    register_logistic_baseline,
)
from cardsieve.plans.model_selection import backtest_by_month
from cardsieve.plans.retraining import retrain_and_promote
from cardsieve.queries import feedback_sql, preparation_sql, scoring_sql, training
from cardsieve.schema import FEATURES, VERIFICATION_TYPES
from cardsieve.sources.tables import create_small_dataframe
from tests.brute_force import group_by_column, compute_roc_auc
from tests.builders import (
    NOON_DATETIME,
    make_amount_threshold_model,
    columns,
    payments,
    prediction_log,
    make_verification,
)
from tests.compare import (
    assert_rows_equal,
    records,
    run_duckdb_query,
    read_table_records,
)


def make_separable_payments(count, **overrides):
    """Build payments where every second row is fraudulent and has a large amount."""
    return [
        {"amt": i + 500.0 * (i % 2), "is_fraud": i % 2, **overrides}
        for i in range(count)
    ]


def fit_logistic_newton(features, labels, weights, l2_penalty):
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    ridge = np.diag([0, *[2 * l2_penalty] * features.shape[1]])
    coefs = np.zeros(len(ridge))
    norm_weights = weights / weights.sum()
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design_matrix @ coefs))
        hessian = (
            design_matrix.T * norm_weights * probs * (1 - probs)
        ) @ design_matrix + ridge
        coefs -= np.linalg.solve(
            hessian, design_matrix.T @ (norm_weights * (probs - labels)) + ridge @ coefs
        )
    return coefs


def test_forest_detects_fraud_in_holdout_set(spark, data):
    class_counts = Counter(
        row["is_fraud"]
        for row in run_duckdb_query(data, preparation_sql.BALANCED_CLASS_WEIGHTS)
    )
    result = training.train_fraud_model(spark, data).first()
    assert (
        result.test_rows
        == math.ceil(class_counts.total() / 5)
        == result.tp + result.fp + result.fn + result.tn
    )
    assert result.train_rows == class_counts.total() - result.test_rows
    assert result.synthetic_rows == result.train_rows - 2 * (
        class_counts[1] - result.test_frauds
    )
    assert result.recall == result.tp / result.test_frauds
    assert result.roc_auc >= 0.85


def test_training_run_logs_params_metrics_and_tags(spark, tiny_data):
    rows_by_kind = group_by_column(
        training.log_training_run(spark, tiny_data).collect(), "kind"
    )
    assert {kind: len(rows) for kind, rows in rows_by_kind.items()} == {
        "param": 3,
        "metric": 10,
        "tag": 2,
    }
    assert {row.name: row.param_value for row in rows_by_kind["param"]}[
        "N Estimators"
    ] == 150
    metrics = {row.name: row.metric_value for row in rows_by_kind["metric"]}
    for name, value in metrics.items():
        assert (
            0
            <= value
            == round(value, 2)
            <= (metrics["total_run_time"] if name.endswith("_time") else 1)
        )


def test_holdout_scores_cover_valid_rows_and_meet_auc_thresholds(spark, data):
    rows = records(training.forest_holdout_scores(spark, data))
    assert len(rows) == len(
        run_duckdb_query(data, preparation_sql.BALANCED_CLASS_WEIGHTS)
    )
    assert all(row["prediction"] == (row["score"] > 0.5) for row in rows)
    assert compute_roc_auc(group_by_column(rows, "subset")["train"]) > 0.99
    assert compute_roc_auc(group_by_column(rows, "subset")["test"]) >= 0.85


def test_register_and_reload_preserves_scores_and_previous_version(spark, tiny_data):
    published_scores = {
        row["row_id"]: row
        for row in run_duckdb_query(tiny_data, scoring_sql.SCORE_TRANSACTION_TABLE)
    }
    rows = training.register_and_reload_model(spark, tiny_data).collect()
    assert any(row.score_before != row.previous_score for row in rows)
    for row in rows:
        assert row.score_before == row.score_after
        assert row.previous_score == pytest.approx(
            published_scores[row.row_id]["score"]
        )
        assert row.new_version == published_scores[row.row_id]["model_version"] + 1


def test_new_model_scores_transaction_stream(spark, data):
    rows = records(training.stream_score_with_new_model(spark, data))
    published_scores = run_duckdb_query(data, scoring_sql.SCORE_TRANSACTION_STREAM)
    assert Counter(row["scorable"] for row in rows) == Counter(
        row["prediction"] is not None for row in published_scores
    )
    assert compute_roc_auc(rows) >= 0.8


def test_cross_validation_selects_highest_mean_auc(spark, tiny_data):
    rows = training.tune_forest(spark, tiny_data).collect()
    assert len(rows) == 12
    best = min(rows, key=lambda row: (-row.mean_auc, row.n_trees, row.max_depth))
    assert sorted(row[:3] for row in rows if row.chosen) == [
        (*best[:2], fold) for fold in range(3)
    ]
    assert best.mean_auc == pytest.approx(
        np.mean([row.roc_auc for row in rows if row.chosen])
    )
    assert best.mean_auc >= 0.7


def test_all_classifiers_outperform_never_fraud_baseline(spark, data):
    results = {
        row.candidate: row
        for row in training.compare_classifiers(spark, data).collect()
    }
    assert all(row.tp + row.fn == row.test_frauds for row in results.values())
    baseline = results.pop("never_fraud")
    assert (baseline.tp, baseline.fp, baseline.roc_auc) == (0, 0, 0.5)
    assert len(results) == 5
    assert all(row.roc_auc >= 0.85 for row in results.values())


def test_monthly_backtest_uses_expanding_training_window(spark, tiny_data):
    months = sorted(training.backtest_monthly_retraining(spark, tiny_data).collect())
    assert len(months) == 5
    for previous, current in zip(months, months[1:]):
        assert current.train_rows == previous.train_rows + previous.test_rows
        assert (current.roc_auc is None) == (
            0 in (current.train_frauds, current.test_frauds)
        )


def test_logistic_baseline_matches_newton_solution(spark, awkward_data):
    rows = run_duckdb_query(awkward_data, preparation_sql.STANDARDIZE_FEATURES)
    features = np.array([[row[f"z_{name}"] for name in FEATURES] for row in rows])
    labels = np.array([row["is_fraud"] for row in rows])
    coefs = fit_logistic_newton(
        features, labels, 1 / np.bincount(labels)[labels], 0.005
    )
    expected = [
        {"term": name, "odds_ratio": math.exp(coef), "n_rows": len(rows)}
        for name, coef in zip(["intercept", *FEATURES], coefs)
    ]
    assert_rows_equal(
        training.fit_logistic_baseline(spark, awkward_data), expected, tolerance=1e-6
    )


def test_logistic_model_supports_registry_and_scoring_interface(spark, folder):
    registry = ModelRegistry(spark, folder)
    assert register_logistic_baseline(payments(spark, [{}] * 3), registry).count() == 0
    register_logistic_baseline(payments(spark, make_separable_payments(20)), registry)
    scored_df = registry.load(1).score(
        payments(spark, [{"amt": 900.0}, {"amt": 1.0}, {"amt": None}])
    )
    assert [row.prediction for row in scored_df.collect()] == [1, 0, None]


def test_calibration_matches_newton_solution(spark, data):
    labels_by_log_id = {
        row["log_id"]: row["true_value"]
        for row in run_duckdb_query(data, feedback_sql.ATTACH_TRUE_VALUES)
    }
    pairs = np.array(
        [
            (row["score"], labels_by_log_id[row["log_id"]])
            for row in read_table_records(data, "prediction_log")
        ],
        float,
    )
    scores, labels = pairs[~np.isnan(pairs).any(axis=1)].T
    intercept, slope = fit_logistic_newton(
        scores[:, None], labels, np.ones(len(labels)), 0.00005
    )
    values_by_metric = {
        "mean_score": scores,
        "fraud_share": labels,
        "mean_calibrated": 1 / (1 + np.exp(-intercept - slope * scores)),
    }
    bins = np.minimum((10 * scores).astype(int), 9)
    expected = [
        {
            "score_bin": score_bin,
            "n": count,
            **{
                name: float(values[bins == score_bin].mean())
                for name, values in values_by_metric.items()
            },
        }
        for score_bin, count in Counter(bins.tolist()).items()
    ]
    assert_rows_equal(
        training.calibrate_stored_scores(spark, data), expected, tolerance=1e-6
    )


def test_calibration_requires_both_classes_and_is_saved(spark, folder):
    log_df = prediction_log(spark, [{"score": 0.2}, {"score": 1.0, "trans_num": "b"}])
    verifications_df = create_small_dataframe(
        spark,
        [
            make_verification(1, "a", 0, NOON_DATETIME),
            make_verification(2, "b", 1, NOON_DATETIME),
        ],
        VERIFICATION_TYPES,
    )
    assert (
        calibrate(log_df, verifications_df.limit(1), f"{folder}/curve.json").count()
        == 0
    )
    assert sorted(
        row.score_bin
        for row in calibrate(log_df, verifications_df, f"{folder}/curve.json").collect()
    ) == [2, 9]
    assert Calibration.load(spark, f"{folder}/curve.json").slope > 0


def test_retraining_promotes_only_when_auc_does_not_regress(spark, tiny_data):
    result = training.retrain_with_verified_rows(spark, tiny_data).first()
    assert result.verified_rows > 0
    assert result.test_rows == math.ceil(
        (result.original_rows + result.verified_rows) / 5
    )
    assert result.promoted == (result.new_auc >= result.current_auc)
    assert result.serving_version == result.current_version + result.promoted


def test_registry_caches_only_two_most_recently_used_versions(spark, folder):
    registry = ModelRegistry(spark, folder)
    model_v1, model_v2, model_v3 = (
        registry.register(make_amount_threshold_model(limit=threshold))
        for threshold in range(3)
    )
    assert registry.shared() is model_v3 and registry.shared(2) is model_v2
    assert registry.load(2) is not model_v2
    assert registry.shared(1) is not model_v1
    assert registry.shared(1).classifier.nodes.equals(model_v1.classifier.nodes)
    assert registry.shared(2) is model_v2 and registry.shared(3) is not model_v3


def test_retraining_loop_scores_entire_topic(spark, tiny_data):
    cycles = sorted(training.retrain_and_redeploy_loop(spark, tiny_data).collect())
    assert sum(row.scored_rows for row in cycles) == len(
        run_duckdb_query(tiny_data, scoring_sql.SCORE_TRANSACTION_STREAM)
    )
    assert [row.scored_by for row in cycles[1:]] == [
        row.serving_version for row in cycles[:-1]
    ]
    assert cycles[0].action in ("promoted", "rejected")
