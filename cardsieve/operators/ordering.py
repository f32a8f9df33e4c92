"""Exact running totals, ranks and order statistics without sorting a group in one task.

A plain window sends each group to a single task. Here rows are first range-partitioned into
buckets of similar size. Windows run within each bucket, and a small table of bucket totals supplies
the offsets between buckets. Bucket boundaries only affect load balancing, never the results.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, from_json, lit
from pyspark.sql.types import ArrayType

from cardsieve.functions.sql_text import identifier_list, aliased_columns, quoted
from cardsieve.operators.binning import with_searchsorted
from cardsieve.operators.joins import broadcast_summary, null_safe_join
from cardsieve.session import task_count
from cardsieve.sources.scratch import materialize_summary

RANGE_BUCKET = "_slice"
MAX_BUCKETS = 2**15
_MIN_BUCKET_ROWS = 250
_MAX_BUCKET_ROWS = 1_000_000
SAMPLED_KEYS_PER_BUCKET = 32


def choose_bucket_bits(df: DataFrame, row_count: int) -> int:
    """Return log2 of a bucket count that uses the whole cluster and keeps tasks small."""
    parallelism = min(task_count(df.sparkSession), row_count / _MIN_BUCKET_ROWS)
    target_buckets = max(2, parallelism, row_count / _MAX_BUCKET_ROWS)
    return math.ceil(math.log2(min(target_buckets, MAX_BUCKETS)))


def with_range_bucket(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Add a ``RANGE_BUCKET`` column that is non-decreasing in key order.

    Boundaries are computed from a bounded sample and embedded as literals, so bucket assignment
    is deterministic across task retries. ``row_count`` may be an estimate.
    """
    row_count = df.count() if row_count is None else row_count
    num_buckets = 2 ** choose_bucket_bits(df, row_count)
    key_expr = (
        f"struct({identifier_list(keys)})" if len(keys) > 1 else identifier_list(keys)
    )
    fraction = min(1.0, num_buckets * SAMPLED_KEYS_PER_BUCKET / max(row_count, 1))
    sample = df.sample(fraction=fraction, seed=0).selectExpr(f"{key_expr} AS _key")
    quantile_lambda = (
        f"cut -> get(seen, int(bigint(cut) * size(seen) div {num_buckets}))"
    )
    (boundaries_json,) = (
        sample.selectExpr("sort_array(collect_list(_key)) AS seen")
        .selectExpr(
            f"to_json(transform(sequence(1, {num_buckets - 1}), {quantile_lambda}))"
        )
        .first()
    )
    boundaries = from_json(
        lit(boundaries_json), ArrayType(sample.schema["_key"].dataType)
    )
    return with_searchsorted(
        df, key_expr, boundaries, num_buckets - 1, f"_found AS {RANGE_BUCKET}"
    )


def _over_clause(
    partition_cols: Sequence[str], order_cols: Sequence[str] = (), frame: str = ""
) -> str:
    partition_clause = (
        f"PARTITION BY {identifier_list(partition_cols)}" if partition_cols else ""
    )
    order_clause = f"ORDER BY {identifier_list(order_cols)}" if order_cols else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def _running_sum_expr(
    column: str, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> str:
    return f"sum({quoted(column)}) {_over_clause(partition_cols, order_cols, 'ROWS UNBOUNDED PRECEDING')}"


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    lead_cols: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Add running totals within each group, in ascending order of ``order_cols``.

    Each column ``c`` in ``sum_cols`` produces ``c_upto``, which includes the current row. Each
    column in ``lead_cols`` produces ``c_next``, its value in the group's next row. These columns
    must not be null. The input is scanned more than once, and rows with equal keys share a bucket,
    so pass a materialized DataFrame with duplicate keys already aggregated.
    """
    bucketed = with_range_bucket(df, [*group_cols, *order_cols], row_count)
    partition_cols = [*group_cols, RANGE_BUCKET]
    bucket_totals = bucketed.groupBy(*partition_cols).agg(
        *aliased_columns(**{f"_sum_{c}": f"sum({c})" for c in sum_cols}),
        *aliased_columns(
            **{
                f"_first_{c}": f"min_by({c}, ({identifier_list(order_cols)}))"
                for c in lead_cols
            }
        ),
    )
    # A group has at most MAX_BUCKETS totals. Only groups that span multiple buckets need offsets,
    # so at most 2 * MAX_BUCKETS rows are broadcast, regardless of the number of groups.
    offsets = bucket_totals.selectExpr(
        *map(quoted, partition_cols),
        *[
            f"{_running_sum_expr(f'_sum_{c}', group_cols, [RANGE_BUCKET])} - _sum_{c} AS _before_{c}"
            for c in sum_cols
        ],
        *[
            f"lead(_first_{c}) {_over_clause(group_cols, [RANGE_BUCKET])} AS _after_{c}"
            for c in lead_cols
        ],
        f"count(*) {_over_clause(group_cols)} AS _slices",
    ).filter("_slices > 1")
    windowed = bucketed.selectExpr(
        "*",
        *[
            f"{_running_sum_expr(c, partition_cols, order_cols)} AS _upto_{c}"
            for c in sum_cols
        ],
        *[
            f"lead({c}) {_over_clause(partition_cols, order_cols)} AS _next_{c}"
            for c in lead_cols
        ],
    )
    return null_safe_join(
        windowed, broadcast(offsets), partition_cols, "left"
    ).selectExpr(
        *map(quoted, df.columns),
        *[f"_upto_{c} + coalesce(_before_{c}, 0) AS {c}_upto" for c in sum_cols],
        *[f"coalesce(_next_{c}, _after_{c}) AS {c}_next" for c in lead_cols],
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    start: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Number each group's rows consecutively from ``start``. The ordering must have no ties."""
    with_ones = df.selectExpr("*", "1L AS _row")
    cumulative = with_running_totals(
        with_ones, group_cols, order_cols, ["_row"], row_count=row_count
    )
    return cumulative.selectExpr(
        *map(quoted, df.columns), f"_row_upto + {start - 1} AS {quoted(output_col)}"
    )


def find_buckets_for_positions(
    bucket_sizes: DataFrame, group_cols: Sequence[str], positions: Mapping[str, str]
) -> DataFrame:
    """Return the buckets containing the given sorted positions, with row offsets in ``_before``.

    ``bucket_sizes`` holds the row count (``slice_rows``) of each group and bucket. ``positions``
    maps names to zero-based SQL position expressions in terms of the group size ``n``.
    """
    offsets = bucket_sizes.selectExpr(
        *map(quoted, [*group_cols, RANGE_BUCKET]),
        "slice_rows",
        f"{_running_sum_expr('slice_rows', group_cols, [RANGE_BUCKET])} - slice_rows AS _before",
        f"sum(slice_rows) {_over_clause(group_cols)} AS n",
    )
    contains_position = " OR ".join(
        f"({position}) - _before BETWEEN 0 AND slice_rows - 1"
        for position in positions.values()
    )
    return offsets.filter(contains_position).drop("slice_rows")


def order_statistics(
    bucketed: DataFrame, group_cols: Sequence[str], positions: Mapping[str, str]
) -> DataFrame:
    """Return each group's ``value`` at the given sorted positions, or null if out of range.

    See :func:`find_buckets_for_positions` for the format of ``positions``. Only buckets that
    contain a requested position are shuffled.
    """
    partition_cols = [*group_cols, RANGE_BUCKET]
    bucket_sizes = bucketed.groupBy(*partition_cols).agg(
        *aliased_columns(slice_rows="count(*)")
    )
    target_buckets = materialize_summary(
        find_buckets_for_positions(bucket_sizes, group_cols, positions)
    )
    ranked = null_safe_join(
        bucketed.select(*partition_cols, "value"),
        broadcast_summary(target_buckets),
        partition_cols,
    ).selectExpr(
        "*",
        f"_before + row_number() {_over_clause(partition_cols, ['value'])} - 1 AS _position",
    )
    agg_exprs = {
        name: f"max(CASE WHEN _position = ({position}) THEN value END)"
        for name, position in positions.items()
    }
    return ranked.groupBy(*group_cols).agg(*aliased_columns(**agg_exprs))
