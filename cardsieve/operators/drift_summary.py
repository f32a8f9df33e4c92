"""Approximate drift distances from a summary, so a large baseline is scanned only when it changes.

Each column is discretized into a bounded number of bins, and the values in a bin are replaced by
their mean. Two kinds of bin edge bound the approximation error:

* Baseline quantiles each get their own bin, leaving at most 0.5% of the baseline in any other
  bin. The error in the Kolmogorov-Smirnov statistic has the same bound.
* A grid whose step is 1% of a standard deviation near the mean, growing proportionally in the
  tails, limits the error in the normalized Wasserstein distance to 0.015 plus 0.5% of its value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from cardsieve.functions.sql_text import aliased_columns, quoted
from cardsieve.operators.binning import with_bin
from cardsieve.operators.columns import melt_finite_values
from cardsieve.operators.drift import MIN_SCALE, compare_numeric_columns
from cardsieve.operators.moments import column_moments, exact_mean
from cardsieve.operators.sketches import estimate_bin_edges
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import write_table

_QUANTILE_EDGES = 255
_GRID_STEP = 0.01


def _aggregate_to_grid(values_df: DataFrame, grid_df: DataFrame) -> DataFrame:
    """Compute each bin's mean ``value`` and count ``n``, with the column name in ``source``."""
    keys = values_df.drop("value").columns
    # The grid has only one row per column, so it is safe to broadcast.
    joined_df = values_df.join(broadcast(grid_df), "column_name")
    z = "((value - mean) / scale)"
    return (
        with_bin(joined_df, "value", col("edges"), _QUANTILE_EDGES)
        .groupBy(
            *keys,
            "bin",
            *aliased_columns(
                step=f"floor(sign({z}) * asinh(abs({z})) / {_GRID_STEP}D)"
            ),
        )
        .agg(*aliased_columns(centre=exact_mean("value"), n="count(*)"))
        .selectExpr(*keys, "centre AS value", "n")
        .withColumnRenamed("column_name", "source")
    )


class BaselineSummary:
    """Per-column bin edges and the baseline aggregated to one weighted value per bin."""

    def __init__(self, grid_df: DataFrame, bins_df: DataFrame) -> None:
        self._grid, self._cells = grid_df, bins_df

    @classmethod
    def write(
        cls, baseline_df: DataFrame, columns: Sequence[str], path: str
    ) -> "BaselineSummary":
        scales_df = column_moments(
            baseline_df, columns, deviation="stddev_pop"
        ).selectExpr("column_name", "mean", f"greatest(std, {MIN_SCALE}D) AS scale")
        edges_df = estimate_bin_edges(baseline_df, columns, _QUANTILE_EDGES)
        grid_df = write_table(scales_df.join(edges_df, "column_name"), f"{path}/grid")
        bins_df = _aggregate_to_grid(melt_finite_values(baseline_df, columns), grid_df)
        return cls(grid_df, write_table(bins_df, f"{path}/cells"))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "BaselineSummary":
        return cls(
            spark.read.parquet(f"{path}/grid"), spark.read.parquet(f"{path}/cells")
        )

    def compare(
        self,
        current_df: DataFrame,
        columns: Sequence[str],
        group_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Estimate ``ks`` and ``wasserstein`` per group and column in a single pass."""
        bins_df = materialize(
            _aggregate_to_grid(
                melt_finite_values(current_df, columns, group_columns), self._grid
            )
        )
        stats_df = compare_numeric_columns(
            self._cells, bins_df, ["value"], group_columns, ["source"], weight="n"
        )
        return stats_df.selectExpr(
            *map(quoted, group_columns),
            "source AS column_name",
            "n_baseline",
            "n_current",
            "ks",
            "wasserstein",
        )
