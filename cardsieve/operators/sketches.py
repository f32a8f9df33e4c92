"""Single-pass approximate statistics with error bounds, for tables too large to profile exactly."""

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from cardsieve.functions.sql_text import aliased_columns, quoted
from cardsieve.functions.times import utc_month
from cardsieve.operators.moments import (
    QUARTILES,
    to_finite_doubles,
    aggregate_per_column,
)
from cardsieve.session import task_count
from cardsieve.sources.tables import create_small_dataframe

# 2^14 registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a standard error below 0.0001 in normalized rank.
_QUANTILE_SKETCH_SIZE = 16_384
_SKETCHES_PER_MERGE = 128


def _build_sketches(
    df: DataFrame,
    columns: Sequence[str],
    group_columns: Sequence[str] = (),
    **sketch_specs: tuple[str, str],
) -> DataFrame:
    """Compute each column's non-null count ``n`` and sketches from (build, merge) SQL templates.

    The input is coalesced and the partial sketches are merged in two stages, which bounds the
    number of sketches merged per task regardless of table size.
    """
    sketch_specs = {"n": ("count({0})", "sum({0})"), **sketch_specs}
    coalesced_df = df.coalesce(4 * task_count(df.sparkSession)).selectExpr(
        *map(quoted, [*group_columns, *columns]),
        f"spark_partition_id() div {_SKETCHES_PER_MERGE} AS bundle",
    )
    build_templates = {name: build for name, (build, _) in sketch_specs.items()}
    merge_exprs = {
        name: merge.format(name) for name, (_, merge) in sketch_specs.items()
    }
    partial_df = aggregate_per_column(
        coalesced_df, columns, [*group_columns, "bundle"], **build_templates
    )
    return partial_df.groupBy(*group_columns, "column_name").agg(
        *aliased_columns(**merge_exprs)
    )


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Iterable[float]
) -> DataFrame:
    """Return the count, min, max and approximate ``quantiles`` of each column's finite values.

    Each quantile is an observed value with a normalized rank error below 0.0005. Columns with no
    finite values are omitted.
    """
    sketches_df = _build_sketches(
        to_finite_doubles(df, columns),
        columns,
        min_value=("min({0})", "min({0})"),
        max_value=("max({0})", "max({0})"),
        sketch=(
            f"kll_sketch_agg_double({{0}}, {_QUANTILE_SKETCH_SIZE})",
            "kll_merge_agg_double({0})",
        ),
    )
    probabilities_expr = (
        f"from_json('{json.dumps(list(probabilities))}', 'array<double>')"
    )
    quantiles_expr = f"CASE WHEN n > 0 THEN kll_sketch_get_quantile_double(sketch, {probabilities_expr}) END"
    return sketches_df.filter("n > 0").selectExpr(
        "* EXCEPT (sketch)", f"{quantiles_expr} AS quantiles"
    )


def estimate_bin_edges(
    df: DataFrame, columns: Sequence[str], max_edges: int
) -> DataFrame:
    """Estimate up to ``max_edges`` ascending ``edges`` per column for equal-frequency binning."""
    quantiles_df = estimate_quantiles(
        df, columns, (i / (max_edges + 1) for i in range(1, max_edges + 1))
    )
    # Adding zero normalizes -0.0 to 0.0, so they deduplicate to one edge.
    edges_expr = "array_distinct(transform(quantiles, edge -> edge + 0D))"
    return quantiles_df.selectExpr("column_name", f"{edges_expr} AS edges")


def estimate_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact count, min and max and approximate quartiles, including for empty columns."""
    name_rows = [{"column_name": name} for name in columns]
    columns_df = create_small_dataframe(
        df.sparkSession, name_rows, {"column_name": "string"}
    )
    quantiles_df = estimate_quantiles(df, columns, QUARTILES.values())
    quartile_exprs = [f"quantiles[{i}] AS {name}" for i, name in enumerate(QUARTILES)]
    return columns_df.join(quantiles_df, "column_name", "left").selectExpr(
        "column_name", "coalesce(n, 0) AS n", "min_value", *quartile_exprs, "max_value"
    )


def build_monthly_distinct_sketches(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a HyperLogLog sketch and an exact non-null count per column and payment month."""
    # Values are hashed first because the sketch would skip an empty string.
    hash_template = "CASE WHEN {0} IS NOT NULL THEN xxhash64({0}) END"
    sketches_df = _build_sketches(
        df.selectExpr("*", f"{utc_month('unix_time')} AS month"),
        columns,
        ["month"],
        sketch=(
            f"hll_sketch_agg({hash_template}, {_DISTINCT_SKETCH_BITS})",
            "hll_union_agg({0})",
        ),
    )
    return sketches_df.selectExpr(
        "coalesce(left(string(month), 7), 'unknown') AS period",
        "column_name",
        "n",
        "sketch",
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Merge stored sketches to estimate distinct counts per period and overall (``all``)."""
    exploded_df = sketches_df.selectExpr(
        "* EXCEPT (period)", "explode(array(period, 'all')) AS period"
    )
    estimate_expr = "least(sum(n), hll_sketch_estimate(hll_union_agg(sketch)))"
    return exploded_df.groupBy("period", "column_name").agg(
        *aliased_columns(n="sum(n)", n_unique=estimate_expr)
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return, as strings, all values whose relative frequency in a column exceeds ``support``.

    False positives are possible, but none has a frequency below ``support / 2``. The sketch uses
    a fixed number of counters, enough to keep the error below ``support / 4``.
    """
    num_candidates = math.ceil(2 / support)
    num_counters = 10 * num_candidates
    build_template = f"approx_top_k_accumulate(string({{0}}), {num_counters}) FILTER (WHERE {{0}} IS NOT NULL)"
    return (
        _build_sketches(
            df,
            columns,
            sketch=(build_template, f"approx_top_k_combine({{0}}, {num_counters})"),
        )
        .selectExpr(
            "column_name",
            "n",
            f"inline(approx_top_k_estimate(sketch, {num_candidates}))",
        )
        .filter(f"count > {0.75 * support!r}D * n")
        .selectExpr("column_name", "item AS value", "n", "count AS est_count")
    )
