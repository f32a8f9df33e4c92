"""Classifier evaluation for any DataFrame of labels, predicted classes and scores.

Fraud (1) is the positive class, and a metric whose denominator is 0 is 0.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, lit

from cardsieve.functions.numbers import is_finite, ratio_or_zero, rounded_ratio
from cardsieve.functions.sql_text import aliased_columns, quoted
from cardsieve.operators.binning import with_bin
from cardsieve.operators.columns import filter_labelled, melt
from cardsieve.operators.ordering import with_running_totals, with_row_number
from cardsieve.operators.sketches import estimate_bin_edges
from cardsieve.schema import LABEL
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import create_small_dataframe

# Confusion matrix outcomes as (true class, predicted class).
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
# Each metric as (numerator, denominator) SQL expressions.
METRICS = {
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}
_CLASS_COUNTS = {
    "positives": f"count_if({LABEL} = 1)",
    "negatives": f"count_if({LABEL} = 0)",
}
_ROC_EDGES = 1023


def outcome_counts(label: str = LABEL) -> dict[str, str]:
    """Return SQL aggregates for the four outcomes, ignoring non-binary labels and predictions."""
    return {
        name: f"count_if({label} = {actual} AND prediction = {predicted})"
        for name, (actual, predicted) in OUTCOMES.items()
    }


def metrics(*names: str) -> list[str]:
    """Return SQL expressions that compute the named metrics from the outcome counts."""
    return [f"{ratio_or_zero(*METRICS[name])} AS {name}" for name in names]


def to_confusion_matrix(counts: DataFrame) -> DataFrame:
    """Unpivot outcome counts into the four rows of a confusion matrix, including zero counts."""
    stack_args = ", ".join(
        f"{actual}L, {predicted}L, {name}"
        for name, (actual, predicted) in OUTCOMES.items()
    )
    return counts.selectExpr(
        f"stack({len(OUTCOMES)}, {stack_args}) AS (true_class, predicted_class, n)"
    )


def to_metric_rows(counts: DataFrame) -> DataFrame:
    """Return one row per metric, both exact and rounded to two decimal places for logging."""
    stack_args = ", ".join(
        f"'{name}', {num}, {denom}" for name, (num, denom) in METRICS.items()
    )
    fractions = counts.selectExpr(
        f"stack({len(METRICS)}, {stack_args}) AS (metric, numerator, denominator)"
    )
    return fractions.selectExpr(
        "*",
        f"{ratio_or_zero('numerator', 'denominator')} AS value",
        f"coalesce({rounded_ratio('numerator', 'denominator', places=2)}, 0D) AS rounded",
    )


def count_outcomes(predictions: DataFrame) -> DataFrame:
    """Return a single row with the four outcome counts."""
    return predictions.agg(*aliased_columns(**outcome_counts()))


def _scored(predictions: DataFrame) -> DataFrame:
    return filter_labelled(predictions).filter(is_finite("score"))


def score_counts(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count classes and outcomes per group and distinct finite score, as input for evaluation."""
    count_exprs = aliased_columns(**_CLASS_COUNTS, **outcome_counts())
    return materialize(
        _scored(predictions).groupBy(*group_cols, "score").agg(*count_exprs)
    )


def evaluate(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute class and outcome counts, metrics and exact ROC AUC from :func:`score_counts`.

    The AUC is the fraction of (fraudulent, legitimate) payment pairs in which the fraud scores
    higher, with ties counting as half. It is null if either class is absent.
    """
    cumulative = with_running_totals(counts, group_cols, ["score"], ["negatives"])
    u_statistic = "sum(positives * (negatives_upto - negatives / 2))"
    totals = {name: f"coalesce(sum({name}), 0)" for name in (*_CLASS_COUNTS, *OUTCOMES)}
    auc_expr = f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives))"
    return (
        cumulative.groupBy(*group_cols)
        .agg(*aliased_columns(**totals, roc_auc=auc_expr))
        .selectExpr("*", *metrics(*METRICS))
    )


def evaluate_segments(predictions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Evaluate the predictions for each value of each column, treating null as its own segment."""
    valid_predictions = predictions.filter("prediction IN (0, 1)")
    group_cols = ["column_name", "value"]
    melted = melt(valid_predictions, columns, "string", [LABEL, "prediction", "score"])
    return evaluate(score_counts(melted, group_cols), group_cols).withColumnRenamed(
        "value", "segment"
    )


def roc_points(counts: DataFrame) -> DataFrame:
    """Compute the exact ROC curve from :func:`score_counts`, starting at the origin.

    An intermediate point is dropped when its TP and FP increments equal those of the next point.
    """
    total_exprs = [f"coalesce(sum({name}), 0)" for name in _CLASS_COUNTS]
    positives, negatives, num_thresholds = counts.selectExpr(
        *total_exprs, "count(*)"
    ).first()
    increments = counts.selectExpr(
        "score AS threshold", "-score AS depth", *_CLASS_COUNTS
    )
    cumulative = with_running_totals(
        increments, [], ["depth"], [*_CLASS_COUNTS], [*_CLASS_COUNTS], num_thresholds
    )
    is_first = "positives_upto + negatives_upto = positives + negatives"
    is_redundant = "positives <=> positives_next AND negatives <=> negatives_next"
    vertices = cumulative.filter(f"{is_first} OR NOT ({is_redundant})").selectExpr(
        "depth", "threshold", "positives_upto AS tp", "negatives_upto AS fp"
    )
    numbered = with_row_number(materialize(vertices), "point_no", ["depth"], start=1)
    origin_row = dict.fromkeys(("point_no", "tp", "fp"), 0)
    origin = create_small_dataframe(
        counts.sparkSession, [origin_row], dict.fromkeys(origin_row, "bigint")
    )
    return numbered.unionByName(origin, allowMissingColumns=True).selectExpr(
        "point_no",
        "threshold",
        "tp",
        "fp",
        f"try_divide(tp, {positives}) AS tpr",
        f"try_divide(fp, {negatives}) AS fpr",
    )


def estimate_roc(predictions: DataFrame) -> DataFrame:
    """Approximate the ROC curve at each whole percent of FPR, and its AUC, without a global sort.

    Scores are counted exactly at and between quantiles of the negative class's scores. Bin
    endpoints lie on the true curve, which is linear across a tied score; any other bin covers
    about 0.1% of the false positive rate, which bounds the error.
    """
    scored = _scored(predictions).select(LABEL, "score")
    edges_row = estimate_bin_edges(
        scored.filter(f"{LABEL} = 0"), ["score"], _ROC_EDGES
    ).first()
    edges = from_json(
        lit(json.dumps(edges_row.edges if edges_row else [])), "array<double>"
    )
    bins = (
        with_bin(scored, "score", edges, _ROC_EDGES)
        .groupBy("bin")
        .agg(*aliased_columns(**_CLASS_COUNTS))
    )
    # Unpartitioned windows are safe here: there are at most two bins per quantile.
    segments = bins.selectExpr(
        "positives AS rise",
        "negatives AS run",
        "sum(positives) OVER (ORDER BY bin DESC) - positives AS tp",
        "sum(negatives) OVER (ORDER BY bin DESC) - negatives AS fp",
        "sum(positives) OVER () AS positives",
        "sum(negatives) OVER () AS negatives",
    ).filter("positives > 0 AND negatives > 0")
    with_auc = segments.selectExpr(
        "*", "sum(run * (tp + rise / 2)) OVER () / positives / negatives AS roc_auc"
    )
    fpr_grid = with_auc.selectExpr("*", "explode(sequence(0, 100)) AS fpr_pct")
    segments_up_to_fpr = fpr_grid.filter("100 * fp <= fpr_pct * negatives")
    interp_weight = "least(1D, try_divide(fpr_pct * negatives - 100 * fp, 100 * run))"
    curve = segments_up_to_fpr.groupBy("fpr_pct", "roc_auc", *_CLASS_COUNTS).agg(
        *aliased_columns(tpr=f"max((tp + rise * {interp_weight}) / positives)")
    )
    return curve.select("fpr_pct", "tpr", "roc_auc", *_CLASS_COUNTS)


def sweep_thresholds(predictions: DataFrame) -> DataFrame:
    """Evaluate ``score > threshold`` at each whole-percent threshold and flag the best F1."""
    nearest_pct = "int(floor(least(greatest(score, 0D), 1D) * 100 + 0.5D))"
    binned = _scored(predictions).selectExpr(
        LABEL, f"{nearest_pct} + int(score > {nearest_pct} / 100) AS passed"
    )
    bins = binned.groupBy("passed").agg(*aliased_columns(**_CLASS_COUNTS))
    # An empty bin keeps all thresholds in the report when there is nothing to evaluate.
    empty_bin = create_small_dataframe(
        predictions.sparkSession, [dict.fromkeys(bins.columns, 0)], dict(bins.dtypes)
    )
    threshold_grid = bins.unionByName(empty_bin).selectExpr(
        "*", "explode(sequence(0, 100)) AS threshold_pct"
    )
    counts = threshold_grid.groupBy("threshold_pct").agg(
        *aliased_columns(
            tp="sum(if(threshold_pct < passed, positives, 0))",
            fp="sum(if(threshold_pct < passed, negatives, 0))",
            fn="sum(if(threshold_pct < passed, 0, positives))",
            tn="sum(if(threshold_pct < passed, 0, negatives))",
        )
    )
    report = counts.selectExpr("*", *metrics("precision", "recall", "f1"))
    return mark_best(report, "best", "f1 DESC, threshold_pct")


def mark_best(report: DataFrame, output_col: str, order_by: str) -> DataFrame:
    """Flag the top-ranked rows of a small report (one row per candidate, not per payment)."""
    return report.selectExpr(
        "*", f"rank() OVER (ORDER BY {order_by}) = 1 AS {quoted(output_col)}"
    )
