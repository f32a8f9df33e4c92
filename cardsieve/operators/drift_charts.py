"""Chart data for drift reports: histograms, correlations and trends."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from cardsieve.functions.numbers import ratio_or_zero
from cardsieve.functions.sql_text import aliased_columns, quoted, string_array_literal
from cardsieve.functions.times import hour_start
from cardsieve.operators.columns import melt_finite_values
from cardsieve.operators.joins import broadcast_if_small, broadcast_summary
from cardsieve.operators.moments import stable_stddev, exact_mean, to_finite_doubles
from cardsieve.sources.scratch import materialize_summary

BASELINE_SIDE = "baseline"


def union_sides(
    baseline_df: DataFrame,
    current_df: DataFrame,
    group_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Union both inputs, setting ``side`` to "baseline" or the current group key as a string."""
    return baseline_df.selectExpr(
        f"'{BASELINE_SIDE}' AS side", *map(quoted, columns)
    ).unionByName(
        current_df.selectExpr(
            f"string({quoted(group_column)}) AS side", *map(quoted, columns)
        )
    )


def histograms(
    combined_df: DataFrame, columns: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute equal-width histograms over each side's own range.

    Empty bins are included, and the maximum value falls in the last bin.
    """
    keys = ["side", "column_name"]
    values_df = melt_finite_values(combined_df, columns, ["side"])
    ranges_df = materialize_summary(
        values_df.groupBy(*keys).agg(
            *aliased_columns(low="min(value)", high="max(value)", total="count(*)")
        )
    )
    offset_expr = ratio_or_zero(f"{num_bins} * (value - low)", "high - low")
    bin_expr = f"int(least(floor({offset_expr}), {num_bins - 1}))"
    counts_df = (
        values_df.join(broadcast_summary(ranges_df), keys)
        .groupBy(*keys, *aliased_columns(bin=bin_expr))
        .count()
    )
    all_bins_df = ranges_df.selectExpr(
        "*", f"explode(sequence(0, {num_bins - 1})) AS bin"
    )
    return all_bins_df.join(counts_df, [*keys, "bin"], "left").selectExpr(
        *keys,
        "bin",
        "low AS min_value",
        f"(high - low) / {num_bins} AS bin_width",
        "coalesce(count, 0) AS n",
        "coalesce(count, 0) / total AS share",
    )


def compute_correlations(combined_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations per side, using rows where both values are finite.

    The result is null for fewer than two rows or a constant column. Each column is first shifted
    by its value nearest to zero, to preserve precision for large values with low variance.
    """
    doubles_df = to_finite_doubles(combined_df, columns, ["side"])
    offset_exprs = {
        f"origin_{i}": f"min_by({quoted(c)}, abs({quoted(c)}))"
        for i, c in enumerate(columns)
    }
    per_side_df = doubles_df.groupBy("side").agg(*aliased_columns(**offset_exprs))
    offsets_df = materialize_summary(
        per_side_df.selectExpr("*", "monotonically_increasing_id() AS side_no")
    )
    shifted_exprs = ", ".join(
        f"{quoted(name)} - origin_{i}" for i, name in enumerate(columns)
    )
    pair_structs = ", ".join(
        f"struct({a} AS a, {b} AS b)" for a, b in combinations(range(len(columns)), 2)
    )
    points_df = (
        doubles_df.join(broadcast_summary(offsets_df), "side")
        .selectExpr("side_no", f"array({shifted_exprs}) AS cells")
        .selectExpr("*", f"inline(array({pair_structs}))")
        .selectExpr(
            "side_no",
            "a",
            "b",
            "nvl2(cells[b], cells[a], NULL) AS x",
            "nvl2(cells[a], cells[b], NULL) AS y",
        )
    )
    corr_expr = "greatest(-1D, least(1D, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))))"
    correlations_df = points_df.groupBy("side_no", "a", "b").agg(
        *aliased_columns(
            n="count(x)",
            correlation=f"CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN {corr_expr} END",
        )
    )
    baseline_corr_expr = (
        f"max(if(side = '{BASELINE_SIDE}', correlation, NULL)) OVER (PARTITION BY a, b)"
    )
    return correlations_df.join(offsets_df, "side_no").selectExpr(
        "side",
        f"{string_array_literal(columns)}[a] AS column_a",
        f"{string_array_literal(columns)}[b] AS column_b",
        "n",
        "correlation",
        f"{baseline_corr_expr} AS baseline_correlation",
    )


def hourly_trend(
    baseline_df: DataFrame,
    current_df: DataFrame,
    group_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Compute each column's mean and standard deviation per group and hour.

    ``outside`` flags means more than one baseline standard deviation from the baseline mean.
    """
    mean_expr = exact_mean("value")
    std_expr = stable_stddev("value")
    with_hour_df = current_df.filter("unix_time IS NOT NULL").selectExpr(
        "*", f"{hour_start('unix_time')} AS hour_start"
    )
    hourly_groups = melt_finite_values(
        with_hour_df, columns, [group_column, "hour_start"]
    ).groupBy(group_column, "column_name", "hour_start")
    trend_df = hourly_groups.agg(
        *aliased_columns(n="count(*)", mean=mean_expr, std=std_expr)
    )
    baseline_stats_df = (
        melt_finite_values(baseline_df, columns)
        .groupBy("column_name")
        .agg(*aliased_columns(baseline_mean=mean_expr, baseline_std=std_expr))
    )
    return trend_df.join(
        broadcast_if_small(baseline_stats_df, len(columns)), "column_name", "left"
    ).selectExpr(
        *map(quoted, trend_df.columns),
        "baseline_mean",
        "baseline_std",
        "abs(mean - baseline_mean) > baseline_std AS outside",
    )
