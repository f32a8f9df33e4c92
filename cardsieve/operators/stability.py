"""Data quality checks against a baseline: missing values, ranges, categories and mean shift."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cardsieve.functions.numbers import finite_or_null
from cardsieve.functions.sql_text import aliased_columns, quoted
from cardsieve.operators.columns import melt, union_all
from cardsieve.operators.moments import stable_stddev, exact_mean

# Maximum missing-value rate of a column, as a multiple of its baseline rate.
MISSING_RATE_TOLERANCE = Fraction(11, 10)
# Maximum mean shift, in sample standard deviations of the baseline.
MEAN_SHIFT_TOLERANCE = 2


def check_stability(
    baseline_df: DataFrame,
    current_df: DataFrame,
    group_column: str,
    numeric_columns: Sequence[str],
    text_columns: Sequence[str],
) -> DataFrame:
    """Return counts, check results and an overall ``passed`` flag per group and ``column_name``.

    Null, NaN, infinite and empty values count as missing. Numbers outside the baseline range and
    strings absent from the baseline count as unexpected. ``mean_ok`` is null for text columns and
    where the check is undefined.
    """
    results_df = union_all(
        [
            _check_numeric_columns(
                baseline_df, current_df, group_column, numeric_columns
            ),
            _check_text_columns(baseline_df, current_df, group_column, text_columns),
        ]
    )
    numerator, denominator = MISSING_RATE_TOLERANCE.as_integer_ratio()
    missing_ok = f"""{denominator}BD * n_missing * coalesce(old_rows, 1)
        <= {numerator}BD * coalesce(old_missing, 0) * n_rows"""
    return results_df.selectExpr(
        quoted(group_column),
        *["column_name", "n_rows", "n_missing", "n_unexpected"],
        *[f"{missing_ok} AS missing_ok", "mean_ok"],
    ).selectExpr(
        "*", "missing_ok AND n_unexpected = 0 AND mean_ok IS NOT FALSE AS passed"
    )


def _check_numeric_columns(
    baseline_df: DataFrame,
    current_df: DataFrame,
    group_column: str,
    columns: Sequence[str],
) -> DataFrame:
    baseline_values, current_values = (
        melt(df, columns, "double", id_columns).withColumn(
            "value", expr(finite_or_null("value"))
        )
        for df, id_columns in ((baseline_df, []), (current_df, [group_column]))
    )
    baseline_stats = baseline_values.groupBy("column_name").agg(
        *aliased_columns(
            old_rows="count(*)",
            old_missing="count_if(value IS NULL)",
            low="min(value)",
            high="max(value)",
            mean=exact_mean("value"),
            std=stable_stddev("value"),
        )
    )
    agg_exprs = aliased_columns(
        n_rows="count(*)",
        n_missing="count_if(value IS NULL)",
        n_unexpected="count(value) - count_if(value BETWEEN low AND high)",
        mean_ok=f"abs({exact_mean('value')} - max(mean)) <= {MEAN_SHIFT_TOLERANCE} * max(std)",
    )
    joined_df = current_values.join(broadcast(baseline_stats), "column_name", "left")
    return joined_df.groupBy(
        group_column, "column_name", "old_rows", "old_missing"
    ).agg(*agg_exprs)


def _check_text_columns(
    baseline_df: DataFrame,
    current_df: DataFrame,
    group_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Count missing and unseen values, pre-aggregating so frequent values do not skew the join."""
    baseline_counts, current_counts = (
        melt(df, columns, "string", id_columns)
        .groupBy(*id_columns, "column_name", "value")
        .count()
        for df, id_columns in ((baseline_df, []), (current_df, [group_column]))
    )
    missing_expr = "sum(if(coalesce(value, '') = '', count, 0))"
    baseline_stats = baseline_counts.groupBy("column_name").agg(
        *aliased_columns(old_rows="sum(count)", old_missing=missing_expr)
    )
    known_values = baseline_counts.selectExpr("column_name", "value", "true AS known")
    unexpected_expr = "sum(if(value != '' AND known IS NULL, count, 0))"
    return (
        current_counts.join(known_values, ["column_name", "value"], "left")
        .groupBy(group_column, "column_name")
        .agg(
            *aliased_columns(
                n_rows="sum(count)",
                n_missing=missing_expr,
                n_unexpected=unexpected_expr,
            )
        )
        .join(broadcast(baseline_stats), "column_name", "left")
    )
