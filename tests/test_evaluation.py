import numpy as np
import pytest

from cardsieve.operators import evaluation
from cardsieve.queries import evaluation as queries
from cardsieve.queries import evaluation_sql
from tests.brute_force import compute_roc_auc
from tests.builders import NAN, columns
from tests.compare import records, run_duckdb_query


def scored(spark, positive_scores, negative_scores):
    scores = [*map(float, positive_scores), *map(float, negative_scores), NAN]
    labels = [1] * len(positive_scores) + [0] * len(negative_scores) + [1]
    return columns(
        spark,
        is_fraud=labels,
        score=scores,
        prediction=[int(score > 0.5) for score in scores],
    )


def test_metrics_match_hand_computed_values(spark):
    counts_df = evaluation.score_counts(
        scored(spark, [0.9, 0.8, 0.6, 0.5, 0.3], [0.7, 0.5, 0.2, 0.1, 0.05])
    )
    actual = evaluation.evaluate(counts_df).first().asDict()
    confusion_counts = {
        "positives": 5,
        "negatives": 5,
        "tp": 3,
        "fp": 1,
        "fn": 2,
        "tn": 4,
    }
    assert actual == pytest.approx(
        confusion_counts
        | {
            "accuracy": 0.7,
            "precision": 0.75,
            "recall": 0.6,
            "f1": 2 / 3,
            "roc_auc": 0.82,
        }
    )


@pytest.mark.parametrize(
    ("frauds", "others", "area"),
    [([0.3] * 2, [0.3] * 5, 0.5), ([], [0.1], None), ([], [], None)],
)
def test_degenerate_scores(spark, frauds, others, area):
    metrics = evaluation.evaluate(
        evaluation.score_counts(scored(spark, frauds, others))
    ).first()
    assert (metrics.roc_auc, metrics.precision, metrics.f1) == (area, 0, 0)


def test_roc_curve_drops_evenly_spaced_collinear_points(spark):
    curve_df = evaluation.roc_points(
        evaluation.score_counts(scored(spark, [9, 8, 7], [3, 2, 1]))
    )
    assert sorted(curve_df.select("point_no", "threshold", "tp", "fp").collect()) == [
        (0, None, 0, 0),
        (1, 9.0, 1, 0),
        (2, 7.0, 3, 0),
        (3, 1.0, 3, 3),
    ]


def test_reports_handle_input_without_valid_scores(spark):
    nan_only_df = scored(spark, [], [])
    assert evaluation.roc_points(evaluation.score_counts(nan_only_df)).collect() == [
        (0, None, 0, 0, None, None)
    ]
    assert evaluation.estimate_roc(nan_only_df).count() == 0
    sweep = evaluation.sweep_thresholds(nan_only_df).collect()
    assert (len(sweep), [row.threshold_pct for row in sweep if row.best]) == (101, [0])


def test_score_equal_to_threshold_is_not_flagged(spark):
    thresholds = np.arange(101) / 100
    scores = [*thresholds, *np.nextafter(thresholds, 2), -5, 1e300]
    actual = dict(
        evaluation.sweep_thresholds(scored(spark, scores, []))
        .select("threshold_pct", "tp")
        .collect()
    )
    assert actual == {
        pct: sum(score > pct / 100 for score in scores) for pct in range(101)
    }


def assert_roc_curve_close(estimate_df, exact_points, expected_auc):
    vertices = np.array(
        [
            (point["fpr"], point["tpr"])
            for point in sorted(exact_points, key=lambda p: p["point_no"])
        ]
    )
    grid = np.linspace(0, 2, 20_001)
    curve = np.column_stack(
        [np.interp(grid, vertices.sum(axis=1), coords) for coords in vertices.T]
    )
    rows = sorted(estimate_df.collect())
    assert [row.fpr_pct for row in rows] == list(range(101))
    assert [row.tpr for row in rows] == sorted(row.tpr for row in rows)
    assert rows[-1].tpr == 1
    for row in rows:
        assert abs(curve - (row.fpr_pct / 100, row.tpr)).max(axis=1).min() <= 0.002
        assert row.roc_auc == pytest.approx(expected_auc, abs=0.002)


def test_approx_roc_curve_is_close_to_exact_curve_for_stored_scores(
    spark, awkward_data
):
    (exact,) = run_duckdb_query(awkward_data, evaluation_sql.ROC_AUC)
    points = run_duckdb_query(awkward_data, evaluation_sql.ROC_CURVE)
    assert_roc_curve_close(
        queries.approx_roc_curve(spark, awkward_data), points, exact["roc_auc"]
    )


def test_estimate_roc_handles_arbitrary_score_range(spark):
    rng = np.random.default_rng(2)
    scored_df = scored(
        spark,
        1e-9 * rng.lognormal(1, 3, 300),
        [*1e-9 * rng.lognormal(0, 3, 6000), *[0] * 3000],
    )
    points = records(evaluation.roc_points(evaluation.score_counts(scored_df)))
    assert_roc_curve_close(
        evaluation.estimate_roc(scored_df), points, compute_roc_auc(records(scored_df))
    )
