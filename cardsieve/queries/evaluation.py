"""Queries that evaluate logged predictions and scores against the payments' original labels."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import evaluation
from cardsieve.queries.profile import SEGMENT_COLUMNS
from cardsieve.sources.tables import read_table


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged predictions by true and predicted class."""
    return evaluation.to_confusion_matrix(
        evaluation.count_outcomes(_read_prediction_log(spark, data_dir))
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1, both exact and rounded for logging."""
    return evaluation.to_metric_rows(
        evaluation.count_outcomes(_read_prediction_log(spark, data_dir))
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve, dropping redundant points."""
    return evaluation.roc_points(
        evaluation.score_counts(_read_prediction_log(spark, data_dir))
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    counts = evaluation.score_counts(_read_prediction_log(spark, data_dir))
    return evaluation.evaluate(counts).select("positives", "negatives", "roc_auc")


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 101-point ROC curve and its AUC, each within 0.002 of the exact values."""
    return evaluation.estimate_roc(_read_prediction_log(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall trade-off across decision thresholds."""
    return evaluation.sweep_thresholds(_read_prediction_log(spark, data_dir))


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per category, state and gender to find underperforming segments."""
    segment_metrics = evaluation.evaluate_segments(
        _read_prediction_log(spark, data_dir), SEGMENT_COLUMNS
    )
    return segment_metrics.select(
        "column_name", "segment", *evaluation.OUTCOMES, "precision", "recall", "roc_auc"
    )
