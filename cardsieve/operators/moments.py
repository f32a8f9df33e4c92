"""Single-pass aggregation of many columns, with moments that are exact for constant columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardsieve.functions.numbers import finite_or_null
from cardsieve.functions.sql_text import aliased_columns, quoted, text_literal

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def exact_mean(expr: str) -> str:
    """Return a SQL aggregate for the mean that avoids summation error when all values are equal."""
    return f"if(min({expr}) = max({expr}), min({expr}), avg({expr}))"


def stable_stddev(expr: str, stddev_func: str = "stddev_samp") -> str:
    """Return a SQL standard deviation that, where defined, is exactly 0 for constant input."""
    return f"{stddev_func}({expr}) * int(min({expr}) < max({expr}))"


def to_finite_doubles(
    df: DataFrame, columns: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Cast the columns to double, replacing NaN and infinities with null."""
    cast_exprs = [
        f"double({finite_or_null(quoted(name))}) AS {quoted(name)}" for name in columns
    ]
    return df.selectExpr(*map(quoted, passthrough_cols), *cast_exprs)


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Apply the same aggregates to several columns, returning a row per group and ``column_name``.

    Each aggregate is a SQL template with ``{0}`` as the column placeholder.
    """

    def build_summary_struct(name: str) -> str:
        fields = (
            f"{sql.format(quoted(name))} AS {alias}"
            for alias, sql in aggregates.items()
        )
        return f"struct({text_literal(name)} AS column_name, {', '.join(fields)})"

    summaries = aliased_columns(
        summaries=f"array({', '.join(map(build_summary_struct, columns))})"
    )
    return (
        df.groupBy(*group_cols)
        .agg(*summaries)
        .selectExpr(*group_cols, "inline(summaries)")
    )


def column_moments(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    deviation: str = "stddev_samp",
) -> DataFrame:
    """Compute count, mean, stddev, min and max of finite values per group and ``column_name``."""
    return aggregate_per_column(
        to_finite_doubles(df, columns, group_cols),
        columns,
        group_cols,
        n="count({0})",
        mean=exact_mean("{0}"),
        std=stable_stddev("{0}", deviation),
        min_value="min({0})",
        max_value="max({0})",
    )
