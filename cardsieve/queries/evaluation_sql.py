"""DuckDB SQL equivalents of the exact queries in :mod:`cardsieve.queries.evaluation`."""

from cardsieve.queries.profile import SEGMENT_COLUMNS
from cardsieve.queries.shared_sql import (
    F1,
    PRECISION_RECALL,
    RANK_BASED_AUC,
    cells,
    divide_half_even,
    mid_rank,
    confusion_counts,
    safe_divide,
)

_SCORED = "(FROM prediction_log WHERE is_fraud IN (0, 1) AND isfinite(score))"

CONFUSION_MATRIX = """
SELECT true_class::BIGINT AS true_class, predicted_class::BIGINT AS predicted_class,
    count(log_id) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cell (true_class, predicted_class)
LEFT JOIN prediction_log ON is_fraud = true_class AND prediction = predicted_class
GROUP BY ALL
"""

CLASSIFICATION_METRICS = f"""
WITH counts AS (SELECT {confusion_counts()} FROM prediction_log),
fractions AS (
    SELECT unnest(['accuracy', 'precision', 'recall', 'f1']) AS metric,
        unnest([tp + tn, tp, tp, 2 * tp]) AS numerator,
        unnest([tp + fp + fn + tn, tp + fp, tp + fn, 2 * tp + fp + fn]) AS denominator
    FROM counts)
SELECT *, {safe_divide("numerator", "denominator")} AS value,
    coalesce({divide_half_even("numerator", "denominator", 2)}, 0) AS rounded
FROM fractions
"""

ROC_CURVE = f"""
WITH steps AS (
    SELECT score, sum(is_fraud) AS up, sum(1 - is_fraud) AS across FROM {_SCORED} GROUP BY score),
points AS (
    SELECT score AS threshold, sum(up) OVER falling AS tp, sum(across) OVER falling AS fp FROM steps
    WINDOW falling AS (ORDER BY score DESC)
    QUALIFY row_number() OVER falling = 1
        OR [up, across] IS DISTINCT FROM lead([up, across]) OVER falling
    UNION ALL SELECT NULL, 0, 0)
SELECT row_number() OVER (ORDER BY tp + fp) - 1 AS point_no, threshold, tp::BIGINT AS tp,
    fp::BIGINT AS fp, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr
FROM points
"""

ROC_AUC = f"""
SELECT count(*) FILTER (is_fraud = 1) AS positives, count(*) FILTER (is_fraud = 0) AS negatives,
    {RANK_BASED_AUC}
FROM (SELECT is_fraud, {mid_rank("score", "0")} FROM {_SCORED})
"""

THRESHOLD_SWEEP = f"""
WITH counts AS (
    SELECT pct::INT AS threshold_pct, {confusion_counts(predicted="(score > pct / 100)::INT")}
    FROM range(101) AS tried (pct) LEFT JOIN {_SCORED} ON true GROUP BY pct)
SELECT *, {PRECISION_RECALL}, {F1}, row_number() OVER (ORDER BY f1 DESC, threshold_pct) = 1 AS best
FROM counts
"""

METRICS_BY_SEGMENT = f"""
SELECT column_name, value AS segment, {confusion_counts()}, {PRECISION_RECALL}, {RANK_BASED_AUC}
FROM (
    SELECT *, {mid_rank("score", "column_name, value")}
    FROM {cells(_SCORED, SEGMENT_COLUMNS, "VARCHAR", "is_fraud, prediction, score")}
    WHERE prediction IN (0, 1))
GROUP BY column_name, value
"""
