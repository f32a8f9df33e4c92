from collections import Counter

import numpy as np
import pandas as pd
import pytest
from cardsieve.operators.joins import lookup_join
from cardsieve.operators.ordering import (
    RANGE_BUCKET,
    with_running_totals,
    with_row_number,
    with_range_bucket,
)
from tests.builders import INF, NAN, columns
from tests.compare import assert_rows_equal, get_physical_plan, records


@pytest.fixture(scope="module")
def skewed(spark):
    """Return rows spanning many range buckets, with a null key and a hot key on a third of them."""
    group_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 > 0 THEN 'g\"é' || id % 50 END AS g"
    return spark.range(200_000).selectExpr(
        "id", group_expr, "double(hash(id)) + id / 1e6 AS x", "id % 5 AS w"
    )


def test_range_buckets_are_balanced_and_follow_sort_order(skewed):
    bucketed_pdf = (
        with_range_bucket(skewed, ["g", "x"])
        .toArrow()
        .to_pandas()
        .sort_values(["g", "x"], na_position="first")
    )
    assert bucketed_pdf[RANGE_BUCKET].is_monotonic_increasing
    bucket_sizes = bucketed_pdf[RANGE_BUCKET].value_counts()
    assert len(bucket_sizes) >= 4
    assert bucket_sizes.max() < 2 * bucket_sizes.mean()


def test_running_totals_accumulate_across_range_buckets(skewed):
    totals_pdf = (
        with_running_totals(skewed, ["g"], ["x"], ["w"], ["x"])
        .toArrow()
        .to_pandas()
        .sort_values("x")
    )
    groups = totals_pdf.groupby("g", dropna=False)
    assert len(totals_pdf) == 200_000
    assert totals_pdf.w_upto.equals(groups.w.cumsum())
    assert totals_pdf.x_next.equals(groups.x.shift(-1))


def test_row_number_orders_null_first_and_nan_last(spark):
    values = [None, -INF, -1.0, 0.0, INF, NAN]
    numbered_df = with_row_number(columns(spark, x=values[::-1]), "at", ["x"], start=1)
    assert_rows_equal(numbered_df, [{"x": x, "at": i} for i, x in enumerate(values, 1)])


def test_row_number_handles_empty_input(skewed):
    assert with_row_number(skewed.where("id < 0"), "at", ["x"]).count() == 0


def test_lookup_join_salts_hot_and_null_keys(spark, skewed):
    lookup_df = columns(spark, g=["hot", 'g"é1', "absent"], found=[1, 2, 3]).hint(
        "merge"
    )
    joined_df = lookup_join(skewed, lookup_df, "g", "id", lookup_rows=10**9, how="left")
    assert "_salt" in get_physical_plan(joined_df)
    expected = pd.merge(
        skewed.toArrow().to_pandas(), lookup_df.toArrow().to_pandas(), "left", "g"
    )
    assert Counter(joined_df.fillna(0).toArrow()["found"].to_pylist()) == Counter(
        expected.found.fillna(0)
    )
