"""Two-sample tests for detecting drift between current data and a baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, monotonically_increasing_id

from cardsieve.functions.p_values import p_value
from cardsieve.functions.sql_text import (
    identifier_list,
    aliased_columns,
    quoted,
    string_array_literal,
)
from cardsieve.operators.class_balance import class_sizes
from cardsieve.operators.columns import (
    melt_finite_values,
    filter_labelled,
    melt_text_values,
    union_all,
)
from cardsieve.operators.distributions import (
    SLICE_ROWS,
    SortedBaseline,
    slice_comparisons,
)
from cardsieve.operators.joins import broadcast_summary, null_safe_join
from cardsieve.schema import LABEL
from cardsieve.session import map_concurrently
from cardsieve.sources.scratch import materialize_summary

THRESHOLD = 0.1
# Comparison operator and conventional threshold that indicate drift for each test.
DRIFT_RULES = {
    "wasserstein": (">=", 0.1),
    "jensen_shannon": (">=", 0.1),
    "ks": ("<=", 0.05),
    "chi_square": ("<", 0.05),
    "z": ("<", 0.05),
}
# Above this baseline size even tiny differences are significant, so distances replace p-values.
LARGE_BASELINE_ROWS = 1000
# A column with at most this many distinct values is treated as categorical.
LOW_CARDINALITY_LIMIT = 5
MIN_SCALE = 0.001
DRIFT = "data_drift_detected"
NO_DRIFT = "no_data_drift_detected"
FAILED = "failed"

REPORT_TYPES = {
    "column_name": "string",
    "n_baseline": "bigint",
    "n_current": "bigint",
    "n_values": "bigint",
    "test_name": "string",
    "drift_score": "double",
    "drifted": "boolean",
}
_SIZE_COLUMNS = ("n_baseline", "n_current")
# Number of groups whose counts are pivoted into one row. The counts use as much space as the group
# key and column name they replace; larger blocks would waste memory on values unique to one group.
_GROUPS_PER_BLOCK = 4


def has_drifted(test: str, score_expr: str, threshold: float | None = THRESHOLD) -> str:
    """Build a SQL drift predicate. A ``None`` threshold uses the one in ``DRIFT_RULES``."""
    comparison, default_threshold = DRIFT_RULES[test]
    return f"{score_expr} {comparison} {float(default_threshold if threshold is None else threshold)!r}D"


def distance_verdict(test: str, threshold: float | None = THRESHOLD) -> list[str]:
    """Build ``drift_score`` and ``drifted`` expressions from the test's distance column."""
    return [
        f"{test} AS drift_score",
        f"{has_drifted(test, test, threshold)} AS drifted",
    ]


def has_dataset_drift(drifted_count: str, tested_count: str) -> str:
    """Build a SQL predicate checking that at least half of the tested columns have drifted."""
    return f"({tested_count} > 0 AND 2 * {drifted_count} >= {tested_count})"


def _pooled_z(baseline_successes: str, current_successes: str) -> str:
    pooled = (
        f"(({baseline_successes} + {current_successes}) / (n_baseline + n_current))"
    )
    std_error = (
        f"sqrt({pooled} * (1 - {pooled}) * (try_divide(1, n_baseline) + 1 / n_current))"
    )
    difference = f"{current_successes} / n_current - try_divide({baseline_successes}, n_baseline)"
    return f"coalesce(try_divide({difference}, {std_error}), 0D)"


def _share_statistics() -> dict[str, str]:
    """Build categorical test aggregates over per-value ``in_baseline``/``in_current`` counts."""
    p = "(in_baseline / n_baseline)"
    q = "(in_current / n_current)"
    divergence = " + ".join(
        f"if({prob} > 0, {prob} * ln(2 * {prob} / ({p} + {q})), 0)" for prob in (p, q)
    )
    expected = "(double(in_baseline) * n_current / n_baseline)"
    chi_square = f"sum(try_divide(pow(in_current - {expected}, 2), {expected}))"
    return {
        "jensen_shannon": f"sqrt(greatest(sum({divergence}) / 2, 0))",
        "chi_square": f"CASE WHEN min(in_baseline) > 0 THEN {chi_square} END",
    }


def _value_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(*aliased_columns(n="count(*)"))


def _assign_blocks(pairs_df: DataFrame) -> DataFrame:
    """Batch each column's groups into blocks, adding a unique ``_block`` ID and ``_slot`` index."""
    position_expr = f"row_number() OVER (PARTITION BY column_name ORDER BY {identifier_list(pairs_df.columns)}) - 1"
    block_expr = (
        f"min(_id) OVER (PARTITION BY column_name, _place div {_GROUPS_PER_BLOCK})"
    )
    return (
        pairs_df.selectExpr("*", f"{position_expr} AS _place")
        .withColumn("_id", monotonically_increasing_id())
        .select(
            "*",
            *aliased_columns(_block=block_expr, _slot=f"_place % {_GROUPS_PER_BLOCK}"),
        )
        .drop("_place", "_id")
    )


def _align(
    baseline_df: DataFrame, current_df: DataFrame, pairs_df: DataFrame
) -> DataFrame:
    """Align baseline and current value counts for each (group, column) pair in ``pairs_df``.

    Groups in a block share one copy of the baseline and expand to separate rows after the shuffle.
    """
    slots_df = broadcast_summary(materialize_summary(_assign_blocks(pairs_df)))
    baseline_counts_df = baseline_df.join(
        slots_df.filter("_slot = 0"), "column_name"
    ).select("_block", "value", "n")
    current_counts_df = null_safe_join(current_df, slots_df, pairs_df.columns).select(
        "_block", "value", "n", "_slot"
    )
    count_exprs = {
        f"_n{slot}": f"sum(if(_slot = {slot}, n, 0))"
        for slot in range(_GROUPS_PER_BLOCK)
    }
    blocks_df = (
        union_all([baseline_counts_df, current_counts_df])
        .groupBy("_block", "value")
        .agg(
            *aliased_columns(in_baseline="sum(if(_slot IS NULL, n, 0))", **count_exprs)
        )
    )
    return (
        blocks_df.join(slots_df, "_block")
        .withColumn("in_current", array(*count_exprs)[col("_slot")])
        .filter("in_baseline > 0 OR in_current > 0")
        .select(*map(quoted, pairs_df.columns), "value", "in_baseline", "in_current")
    )


def align_value_counts(
    baseline_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    group_column: str,
) -> DataFrame:
    """Return baseline and current counts of every finite value, per group and numeric column."""
    pairs_df = (
        current_df.select(group_column)
        .distinct()
        .selectExpr("*", f"explode({string_array_literal(columns)}) AS column_name")
    )
    aligned_df = _align(
        _value_counts(melt_finite_values(baseline_df, columns)),
        melt_finite_values(current_df, columns, [group_column]).selectExpr(
            "*", "1L AS n"
        ),
        pairs_df,
    )
    return aligned_df.withColumnsRenamed(
        {"in_baseline": "n_baseline", "in_current": "n_current"}
    )


def compare_categories(
    baseline_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    group_column: str,
) -> DataFrame:
    """Compute ``jensen_shannon`` and ``chi_square`` per group and column, ignoring nulls.

    ``chi_square`` is null if the group has categories unseen in the baseline (``new_values``).
    """
    keys = [group_column, "column_name"]
    melted_dfs = melt_text_values(baseline_df, columns), melt_text_values(
        current_df, columns, [group_column]
    )
    baseline_counts_df, current_counts_df = map_concurrently(
        current_df.sparkSession,
        lambda df: materialize_summary(_value_counts(df)),
        melted_dfs,
    )
    sizes_df = (
        current_counts_df.groupBy(*keys)
        .agg(*aliased_columns(n_current="sum(n)"))
        .join(
            baseline_counts_df.groupBy("column_name").agg(
                *aliased_columns(n_baseline="sum(n)")
            ),
            "column_name",
        )
    )
    aligned_df = _align(
        baseline_counts_df, current_counts_df, sizes_df.select(*keys)
    ).join(sizes_df, keys)
    return aligned_df.groupBy(*keys, *_SIZE_COLUMNS).agg(
        *aliased_columns(
            n_values="count(*)",
            new_values="count_if(in_baseline = 0)",
            **_share_statistics(),
        )
    )


def compare_numeric_columns(
    baseline: DataFrame | SortedBaseline,
    current_df: DataFrame,
    columns: Sequence[str],
    group_columns: Sequence[str] = (),
    strata: Sequence[str] = (),
    weight: str | None = None,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Compute exact test statistics for each numeric column with finite values in both datasets.

    ``group_columns`` (e.g. file or day) split only the current data, and each group is compared
    with the full baseline. ``strata`` (e.g. region) split both datasets. ``weight`` names an
    optional column of frequency weights.

    ``ks`` is the maximum difference between the CDFs, ``distance`` is the area between them, and
    ``wasserstein`` is that area normalized by the baseline's population standard deviation.
    Low-cardinality columns also get ``jensen_shannon``, ``chi_square`` and ``z``, which compares
    the proportions of the largest value.
    """
    slices_df = slice_comparisons(
        baseline,
        current_df,
        columns,
        group_columns,
        strata,
        LOW_CARDINALITY_LIMIT,
        weight,
        slice_rows,
    )
    categorical_exprs = _share_statistics() | {
        "z": _pooled_z("max_by(in_baseline, value)", "max_by(in_current, value)")
    }
    return slices_df.groupBy(
        *strata, *group_columns, "column_name", *_SIZE_COLUMNS
    ).agg(
        *aliased_columns(
            n_values="sum(slice_values)",
            ks="max(gap)",
            distance="sum(area)",
            wasserstein=f"sum(area) / greatest(sqrt(sum(squares) / n_baseline), {MIN_SCALE}D)",
            **{
                test: f"CASE WHEN sum(slice_values) <= {LOW_CARDINALITY_LIMIT} THEN {sql} END"
                for test, sql in categorical_exprs.items()
            },
        )
    )


def drift_report(stats_df: DataFrame, threshold: float | None = THRESHOLD) -> DataFrame:
    """Select a test for each :func:`compare_numeric_columns` row, score it and flag drift."""
    keys = stats_df.columns[: stats_df.columns.index("column_name")]
    test_name_expr = f"""CASE
        WHEN n_baseline > {LARGE_BASELINE_ROWS}
            THEN if(n_values > {LOW_CARDINALITY_LIMIT}, 'wasserstein', 'jensen_shannon')
        WHEN n_values > {LOW_CARDINALITY_LIMIT} THEN 'ks'
        ELSE if(n_values > 2, 'chi_square', 'z')
    END"""
    statistic_cases = " ".join(f"WHEN '{test}' THEN {test}" for test in DRIFT_RULES)
    drift_cases = " ".join(
        f"WHEN '{test}' THEN {has_drifted(test, 'drift_score', threshold)}"
        for test in DRIFT_RULES
    )
    return (
        stats_df.selectExpr("*", f"{test_name_expr} AS test_name")
        .selectExpr("*", f"CASE test_name {statistic_cases} END AS statistic")
        .withColumn(
            "drift_score", coalesce(p_value("test_name", "statistic"), "statistic")
        )
        .selectExpr("*", f"CASE test_name {drift_cases} END AS drifted")
        .select(*keys, *REPORT_TYPES)
    )


def count_drifted_columns(
    report_df: DataFrame, groups_df: DataFrame, join_key: str
) -> DataFrame:
    """Add tested and drifted column counts and drifted column names to each group (e.g. a file)."""
    drifted_names_expr = "sort_array(collect_list(if(drifted, column_name, NULL)))"
    counts_df = report_df.groupBy(join_key).agg(
        *aliased_columns(
            tested_columns="int(count(*))",
            drifted_columns="int(count_if(drifted))",
            drifted_names=f"array_join({drifted_names_expr}, ',')",
        )
    )
    return groups_df.join(counts_df, join_key, "left").fillna(
        {"tested_columns": 0, "drifted_columns": 0, "drifted_names": ""}
    )


def with_verdict(counts_df: DataFrame, column_count: int) -> DataFrame:
    """Add ``drift_share`` and ``verdict``, which is ``FAILED`` unless all columns were tested."""
    verdict_expr = f"if({has_dataset_drift('drifted_columns', 'tested_columns')}, '{DRIFT}', '{NO_DRIFT}')"
    return counts_df.selectExpr(
        "*",
        "try_divide(drifted_columns, tested_columns) AS drift_share",
        f"if(tested_columns < {column_count}, '{FAILED}', {verdict_expr}) AS verdict",
    )


def fraud_share_test(
    baseline_df: DataFrame,
    current_df: DataFrame,
    group_column: str,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Run a pooled two-proportion z-test of each group's fraud rate against the baseline."""
    class_counts = class_sizes(baseline_df)
    stats_df = (
        filter_labelled(current_df)
        .groupBy(group_column)
        .agg(*aliased_columns(n_current="count(*)", frauds=f"sum({LABEL})"))
        .selectExpr(
            "*", f"{sum(class_counts.values())}L AS n_baseline", "2L AS n_values"
        )
        .filter("n_baseline > 0")
        .selectExpr("*", f"{_pooled_z(f'{class_counts[1]}L', 'frauds')} AS z")
        .withColumn("p_value", p_value("'z'", "z"))
    )
    return stats_df.selectExpr(
        quoted(group_column),
        *_SIZE_COLUMNS,
        f"try_divide({class_counts[1]}L, n_baseline) AS baseline_share",
        "frauds / n_current AS current_share",
        "z",
        "p_value",
        f"{has_drifted('z', 'p_value', threshold)} AS drifted",
        f"{has_drifted('z', 'p_value', None)} AS drifted_at_default",
    )
