"""Model monitoring before labels are available: input drift, score drift and latency."""

from pyspark.sql import DataFrame

from cardsieve.functions.numbers import is_finite
from cardsieve.functions.sql_text import aliased_columns
from cardsieve.functions.times import epoch_seconds, week_start
from cardsieve.operators.columns import melt_finite_values
from cardsieve.operators.drift import (
    THRESHOLD,
    compare_numeric_columns,
    distance_verdict,
)
from cardsieve.operators.joins import broadcast_if_small
from cardsieve.operators.moments import column_moments
from cardsieve.operators.profiling import describe
from cardsieve.schema import FEATURES
from cardsieve.sources.scratch import materialize, materialize_summary

_LATENCY_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def score_drift_by_week(
    predictions: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Measure drift in each week's score distribution, using the first week as the baseline."""
    scored = predictions.filter(is_finite("score")).selectExpr(
        "*", f"{week_start('stored_at')} AS week_start"
    )
    agg_exprs = aliased_columns(
        n="count(*)",
        mean_score="avg(score)",
        flagged_share="count_if(prediction = 1) / count(*)",
    )
    weekly_stats = materialize_summary(scored.groupBy("week_start").agg(*agg_exprs))
    (first_week,) = weekly_stats.selectExpr("min(week_start)").first()
    baseline = scored.filter(scored.week_start == first_week)
    distances = compare_numeric_columns(baseline, scored, ["score"], ["week_start"])
    return weekly_stats.join(distances, "week_start").selectExpr(
        *weekly_stats.columns, *distance_verdict("wasserstein", threshold)
    )


def input_drift(
    baseline: DataFrame, inputs: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Measure each input feature's drift from the baseline and count its out-of-range values."""
    current = materialize(inputs.select(*FEATURES))
    baseline_stats = broadcast_if_small(
        column_moments(baseline, FEATURES), len(FEATURES)
    )
    agg_exprs = {
        "baseline_mean": "max(mean)",
        "current_mean": "avg(value)",
        "out_of_range": "count_if(value NOT BETWEEN min_value AND max_value)",
    }
    feature_stats = (
        melt_finite_values(current, FEATURES)
        .join(baseline_stats, "column_name")
        .groupBy("column_name")
        .agg(*aliased_columns(**agg_exprs))
    )
    return (
        compare_numeric_columns(baseline, current, FEATURES)
        .join(feature_stats, "column_name")
        .selectExpr(
            "column_name AS feature",
            "n_baseline",
            "n_current",
            *agg_exprs,
            *distance_verdict("wasserstein", threshold),
        )
    )


def daily_latency(predictions: DataFrame) -> DataFrame:
    """Summarize payment-to-storage latency in seconds per storage date, with exact percentiles."""
    latencies = predictions.filter("unix_time IS NOT NULL").selectExpr(
        "date(stored_at) AS stored_date",
        f"double({epoch_seconds('stored_at')} - unix_time) AS delay",
    )
    outlier_counts = {
        "n_negative": "count_if(delay < 0)",
        "n_over_minute": "count_if(delay > 60)",
    }
    daily_stats = describe(latencies, ["delay"], ["stored_date"], _LATENCY_PERCENTILES)
    return daily_stats.join(
        latencies.groupBy("stored_date").agg(*aliased_columns(**outlier_counts)),
        "stored_date",
    ).selectExpr(
        "stored_date",
        "n",
        *outlier_counts,
        "mean AS mean_seconds",
        *_LATENCY_PERCENTILES,
        "max_value AS max_seconds",
    )
