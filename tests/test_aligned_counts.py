"""Tests for aligning per-group value counts with a shared baseline."""

import math
from collections import Counter

import pytest

from cardsieve.operators.drift import align_value_counts
from cardsieve.session import changed_setting
from tests.builders import INF, NAN

BASELINE = [(0.0, None), (-0.0, None), (1.0, 1.0), (1.0, NAN), (7.5, -INF)]
CURRENT = [(f"day{n}", float(n % 3), float(n)) for n in range(9) for _ in range(n + 1)]
CURRENT += [(None, -0.0, 1.0), (None, -0.0, 1.0), (None, 4.0, None), ("", NAN, INF)]


def shuffled_rows(step):
    """Return the total shuffle records written by an executed plan node and its descendants."""
    metric = step.metrics().get("shuffleRecordsWritten")
    children = (step.children().apply(i) for i in range(step.children().size()))
    return (metric.get().value() if metric.isDefined() else 0) + sum(
        map(shuffled_rows, children)
    )


def count_finite_values(rows):
    cells = (cell for row in rows for cell in zip("ab", row))
    return Counter((name, v) for name, v in cells if v is not None and math.isfinite(v))


def test_baseline_is_not_shuffled_per_group(spark):
    baseline_df = spark.range(1000).selectExpr("id AS amt")
    current_df = spark.range(200).selectExpr("id % 20 * 64 AS file_id", "id AS amt")
    with changed_setting(spark, "spark.sql.adaptive.enabled", "false"):
        aligned_df = align_value_counts(baseline_df, current_df, ["amt"], "file_id")
        assert len(aligned_df.collect()) == 20 * 1000
    assert (
        0
        < shuffled_rows(aligned_df._jdf.queryExecution().executedPlan())
        < 20 * 1000 / 3
    )


@pytest.mark.parametrize(
    ("baseline", "current"),
    [(BASELINE, CURRENT), ([], CURRENT), (BASELINE, [])],
    ids=["both sides", "empty baseline", "no groups"],
)
def test_counts_values_per_group_with_nulls_and_duplicates(spark, baseline, current):
    baseline_counts = count_finite_values(baseline)
    expected = Counter()
    for day in {row[0] for row in current}:
        current_counts = count_finite_values(
            row[1:] for row in current if row[0] == day
        )
        expected.update(
            (day, *key, baseline_counts[key], current_counts[key])
            for key in baseline_counts | current_counts
        )
    aligned_df = align_value_counts(
        spark.createDataFrame(baseline, "a double, b double"),
        spark.createDataFrame(current, "day string, a double, b double"),
        ["a", "b"],
        "day",
    )
    assert aligned_df.columns == [
        "day",
        "column_name",
        "value",
        "n_baseline",
        "n_current",
    ]
    assert Counter(map(tuple, aligned_df.collect())) == expected
