"""Exact column profiling and summary statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsieve.functions.sql_text import (
    aliased_columns,
    quoted,
    string_array_literal,
    text_literal,
)
from cardsieve.operators.columns import (
    feature_columns,
    filter_labelled,
    numeric_columns,
    melt_text_values,
    union_all,
)
from cardsieve.operators.distributions import exact_quantiles
from cardsieve.operators.joins import broadcast_if_small, null_safe_join
from cardsieve.operators.moments import QUARTILES, column_moments
from cardsieve.operators.ordering import with_row_number
from cardsieve.schema import LABEL
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import create_small_dataframe

NUMERIC_STATISTICS = ("mean", "std", "min_value", *QUARTILES, "max_value")
_STATISTIC_TYPES = {
    **dict.fromkeys(NUMERIC_STATISTICS, "double"),
    "n_unique": "bigint",
    "top_value": "string",
    "top_freq": "bigint",
}
PROFILE_TYPES = {
    "column_name": "string",
    "n_rows": "bigint",
    "null_pct": "double",
    "n": "bigint",
    **_STATISTIC_TYPES,
}


def describe(
    rows: DataFrame,
    columns: Sequence[str],
    group_columns: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quantiles over finite values."""
    join_keys = [*group_columns, "column_name"]
    quantiles_df = exact_quantiles(rows, columns, quantiles, group_columns)
    return null_safe_join(
        column_moments(rows, columns, group_columns), quantiles_df, join_keys, "left"
    ).select(*join_keys, "n", "mean", "std", "min_value", *quantiles, "max_value")


def _describe_text(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts_df = melt_text_values(rows, columns).groupBy("column_name", "value").count()
    return counts_df.groupBy("column_name").agg(
        *aliased_columns(
            n="sum(count)",
            n_unique="count(*)",
            top_value="min(struct(-count, value)).value",
            top_freq="max(count)",
        )
    )


def _count_rows_and_infinities(rows: DataFrame) -> DataFrame:
    """Return the total row count and the number of infinite values for each column."""
    float_columns = [
        name for name, dtype in rows.dtypes if dtype in ("float", "double")
    ]

    def build_count_struct(name: str) -> str:
        inf_count_expr = (
            f"count_if(abs({quoted(name)}) = double('inf'))"
            if name in float_columns
            else "0L"
        )
        return (
            f"struct({text_literal(name)} AS column_name, {inf_count_expr} AS infinite)"
        )

    entries_expr = (
        f"array({', '.join(map(build_count_struct, rows.columns))}) AS entries"
    )
    return rows.selectExpr("count(*) AS n_rows", entries_expr).selectExpr(
        "n_rows", "inline(entries)"
    )


def profile(rows: DataFrame) -> DataFrame:
    """Return one row per column with its null/NaN percentage and type-specific statistics.

    ``n`` counts finite values for numeric columns and non-null values for all other columns.
    """
    numeric_names = numeric_columns(rows)
    text_names = [name for name in rows.columns if name not in numeric_names]
    schema = {"column_name": "string", "n": "bigint", **_STATISTIC_TYPES}
    summary_dfs = [create_small_dataframe(rows.sparkSession, [], schema)]
    if numeric_names:
        summary_dfs.append(describe(rows, numeric_names))
    if text_names:
        summary_dfs.append(_describe_text(rows, text_names))
    is_text = f"array_contains({string_array_literal(text_names)}, column_name)"
    count_exprs = {
        "null_pct": expr(
            "try_divide(100 * (n_rows - coalesce(n, 0) - infinite), n_rows)"
        ),
        "n": expr("coalesce(n, 0)"),
        "n_unique": expr(f"CASE WHEN {is_text} THEN coalesce(n_unique, 0) END"),
    }
    stats_df = _count_rows_and_infinities(rows).join(
        union_all(summary_dfs), "column_name", "left"
    )
    return stats_df.withColumns(count_exprs).selectExpr(*PROFILE_TYPES)


def table_shape(rows: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return rows.selectExpr("count(*) AS n_rows", f"{len(rows.columns)} AS n_columns")


def describe_by_class(rows: DataFrame) -> DataFrame:
    """Compute feature statistics separately for fraudulent and legitimate payments."""
    stats_df = describe(filter_labelled(rows), feature_columns(rows), [LABEL])
    return stats_df.withColumnRenamed("column_name", "feature")


def frequency_tables(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each text value's count, share and rank per column; rank 1 is the most frequent."""
    counts_df = materialize(
        melt_text_values(rows, columns).groupBy("column_name", "value").count()
    )
    totals_df = counts_df.groupBy("column_name").agg(
        *aliased_columns(total="sum(count)")
    )
    sortable_df = counts_df.selectExpr("*", "-count AS rarity")
    ranked_df = with_row_number(
        sortable_df, "value_rank", ["rarity", "value"], ["column_name"], start=1
    )
    return ranked_df.join(
        broadcast_if_small(totals_df, len(columns)), "column_name"
    ).selectExpr(
        "column_name", "value", "count AS n", "count / total AS share", "value_rank"
    )
