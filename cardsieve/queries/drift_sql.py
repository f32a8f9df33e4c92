"""DuckDB SQL equivalents of the :mod:`cardsieve.queries.drift` queries that need no p-value."""

from itertools import combinations

from cardsieve.queries.drift import CATEGORICAL_COLUMNS
from cardsieve.queries.shared_sql import (
    REQUEST_ROWS,
    cells,
    decoded_payments,
    unpivot_finite,
)
from cardsieve.schema import FEATURES, NUMERIC_COLUMNS

_BASELINE_PER_FILE = "(FROM drift_baseline, (SELECT DISTINCT file_id FROM drift_rows))"
_BASELINE_AND_CURRENT = """(SELECT 'baseline' AS side, * FROM drift_baseline
    UNION ALL BY NAME SELECT file_id::VARCHAR AS side, * FROM drift_rows)"""


def _aligned(baseline: str, current: str, keys: str) -> str:
    return f"""(
    SELECT {keys}, value, count(*) FILTER (old) AS b, count(*) FILTER (NOT old) AS c
    FROM (SELECT *, true AS old FROM {baseline} UNION ALL BY NAME SELECT *, false AS old
        FROM {current})
    WHERE value IS NOT NULL GROUP BY ALL)"""


def _wasserstein(baseline: str, current: str, keys: str) -> str:
    return f"""(
    SELECT * EXCLUDE (scale), distance / greatest(scale, 0.001) AS drift_score,
        drift_score >= 0.1 AS drifted
    FROM (
        SELECT {keys}, sum(b)::BIGINT AS n_baseline, sum(c)::BIGINT AS n_current,
            coalesce(sum(gap * width), 0) AS distance
        FROM (
            SELECT *, lead(value) OVER rising - value AS width,
                abs(sum(b) OVER rising / sum(b) OVER whole - sum(c) OVER rising / sum(c) OVER whole)
                    AS gap
            FROM {_aligned(baseline, current, keys)}
            WINDOW whole AS (PARTITION BY {keys}), rising AS (PARTITION BY {keys} ORDER BY value))
        GROUP BY ALL HAVING n_baseline > 0 AND n_current > 0)
    JOIN (SELECT {keys}, stddev_pop(value) AS scale FROM {baseline} GROUP BY ALL) USING ({keys}))"""


_GROUP_KEYS = "file_id, column_name"
_NUMERIC_VALUES = [
    unpivot_finite(table, NUMERIC_COLUMNS, "file_id")
    for table in (_BASELINE_PER_FILE, "drift_rows")
]
_CATEGORICAL_VALUES = [
    cells(table, CATEGORICAL_COLUMNS, "VARCHAR", "file_id")
    for table in (_BASELINE_PER_FILE, "drift_rows")
]

DRIFT_VALUE_COUNTS = f"SELECT {_GROUP_KEYS}, value, b AS n_baseline, c AS n_current FROM {_aligned(*_NUMERIC_VALUES, _GROUP_KEYS)}"

DRIFT_WASSERSTEIN = f"SELECT * FROM {_wasserstein(*_NUMERIC_VALUES, _GROUP_KEYS)}"

DRIFT_JENSEN_SHANNON = f"""
SELECT {_GROUP_KEYS}, sum(b)::BIGINT AS n_baseline, sum(c)::BIGINT AS n_current, count(*) AS n_values,
    sqrt(greatest(sum(if(b > 0, p * ln(p / h), 0) + if(c > 0, q * ln(q / h), 0)) / 2, 0))
        AS drift_score,
    drift_score >= 0.1 AS drifted
FROM (
    SELECT *, b / sum(b) OVER whole AS p, c / sum(c) OVER whole AS q, (p + q) / 2 AS h
    FROM {_aligned(*_CATEGORICAL_VALUES, _GROUP_KEYS)} WINDOW whole AS (PARTITION BY {_GROUP_KEYS}))
GROUP BY {_GROUP_KEYS} HAVING n_baseline > 0 AND n_current > 0
"""

DRIFT_HISTOGRAMS = f"""
WITH placed AS (
    SELECT *, min(value) OVER whole AS lo, max(value) OVER whole AS hi,
        if(hi = lo, 0, least(floor(10 * (value - lo) / (hi - lo)), 9)) AS own_bin
    FROM {unpivot_finite(_BASELINE_AND_CURRENT, NUMERIC_COLUMNS, "side")}
        WINDOW whole AS (PARTITION BY side, column_name))
SELECT side, column_name, bin::INT AS bin, lo AS min_value, (hi - lo) / 10 AS bin_width,
    count(*) FILTER (own_bin = bin) AS n, n / count(*) AS share
FROM placed, range(10) AS bins (bin) GROUP BY side, column_name, bin, lo, hi
"""

_COEFFICIENTS = " UNION ALL ".join(
    f"""SELECT side, '{col_a}' AS column_a, '{col_b}' AS column_b, count(x) AS n,
        if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
    FROM (
        SELECT side, isfinite("{col_a}"::DOUBLE) AND isfinite("{col_b}"::DOUBLE) AS filled,
            if(filled, "{col_a}"::DOUBLE, NULL) AS x, if(filled, "{col_b}"::DOUBLE, NULL) AS y
        FROM sides)
    GROUP BY side""" for col_a, col_b in combinations(NUMERIC_COLUMNS, 2)
)
DRIFT_CORRELATIONS = f"""
WITH sides AS MATERIALIZED {_BASELINE_AND_CURRENT}
SELECT *, max(correlation) FILTER (side = 'baseline') OVER (PARTITION BY column_a, column_b)
    AS baseline_correlation
FROM ({_COEFFICIENTS})
"""

_ROWS_WITH_HOUR = (
    "(SELECT *, floor(unix_time / 3600)::BIGINT * 3600 AS hour_start FROM drift_rows)"
)
DRIFT_TREND = f"""
SELECT *, abs(mean - baseline_mean) > baseline_std AS outside
FROM (
    SELECT {_GROUP_KEYS}, hour_start, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std
    FROM {unpivot_finite(_ROWS_WITH_HOUR, NUMERIC_COLUMNS, "file_id, hour_start")}
    WHERE hour_start IS NOT NULL GROUP BY ALL)
LEFT JOIN (
    SELECT column_name, avg(value) AS baseline_mean, stddev_samp(value) AS baseline_std
    FROM {unpivot_finite("drift_baseline", NUMERIC_COLUMNS)} GROUP BY ALL) USING (column_name)
"""

_FIRST_WEEK = """(
    SELECT weeks.week_start, value FROM scores, (SELECT DISTINCT week_start FROM scores) AS weeks
    WHERE scores.week_start = (SELECT min(week_start) FROM scores))"""
WEEKLY_SCORE_DRIFT = f"""
WITH scores AS (
    SELECT date_trunc('week', stored_at)::DATE AS week_start, score AS value, prediction
    FROM prediction_log WHERE isfinite(score))
SELECT week_start, n, mean_score, flagged_share, drift_score, drifted
FROM (
    SELECT week_start, count(*) AS n, avg(value) AS mean_score,
        count(*) FILTER (prediction = 1) / n AS flagged_share
    FROM scores GROUP BY week_start)
JOIN {_wasserstein(_FIRST_WEEK, "scores", "week_start")} USING (week_start)
"""

REQUEST_FEATURE_DRIFT = f"""
WITH requested AS MATERIALIZED {REQUEST_ROWS},
sent AS {unpivot_finite("requested", FEATURES)},
known AS {unpivot_finite("drift_baseline", FEATURES)},
ranges AS (SELECT column_name, avg(value) AS baseline_mean, min(value) AS lo, max(value) AS hi
    FROM known GROUP BY ALL)
SELECT column_name AS feature, n_baseline, n_current, baseline_mean, avg(value) AS current_mean,
    count(*) FILTER (value < lo OR value > hi) AS out_of_range, drift_score, drifted
FROM sent JOIN ranges USING (column_name)
    JOIN {_wasserstein("known", "sent", "column_name")} USING (column_name)
GROUP BY ALL
"""

STREAM_RUNNING_PROFILE = f"""
WITH payments AS MATERIALIZED {decoded_payments()}
SELECT column_name AS feature, count(*) AS n_rows, count(*) - count(value) AS n_missing,
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, max(value) AS max_value
FROM {cells("payments", FEATURES, "DOUBLE")} GROUP BY ALL
"""
