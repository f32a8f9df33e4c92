from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest

from cardsieve.operators.class_balance import class_members, class_shares, fraud_share
from cardsieve.operators.columns import feature_columns, first_rows
from cardsieve.operators.profiling import profile
from cardsieve.operators.sketches import find_frequent_values, estimate_quartiles
from cardsieve.plans.profiling import write_profile
from cardsieve.queries import profile as queries
from cardsieve.schema import FEATURES, NUMERIC_COLUMNS
from tests.brute_force import finite, group_by_column
from tests.builders import INF, NAN, columns, payments
from tests.compare import read_table_records


def test_profiling_job_matches_hand_computed_statistics(spark, folder):
    df = columns(
        spark,
        Value=[1.0, 2.0, 3.0, 4.0, NAN, INF, None, None],
        TEXT=["b", "b", "B", "B", "", None, None, None],
        is_fraud=[1, 0, 0, 2, -1, None, None, None],
    )
    reports = write_profile(df, folder)
    stats_by_column = {row.column_name: row for row in reports["profile"].collect()}
    assert stats_by_column["value"][1:] == pytest.approx(
        (8, 37.5, 4, 2.5, 1.290994, 1, 1.75, 2.5, 3.25, 4, None, None, None)
    )
    assert stats_by_column["text"][1:] == (8, 37.5, 5, *[None] * 7, 3, "B", 2)
    assert reports["shape"].collect() == [(8, 3)]
    assert reports["class_balance"].collect() == [(1, 2, 5, 33.33)]


def test_profile_handles_empty_input(spark):
    empty_df = payments(spark, []).select("amt", "job", "is_fraud")
    profile_df = profile(empty_df).select(
        "column_name", "n_rows", "null_pct", "n", "p50", "n_unique"
    )
    assert sorted(profile_df.collect()) == [
        ("amt", 0, None, 0, None, None),
        ("is_fraud", 0, None, 0, None, None),
        ("job", 0, None, 0, None, 0),
    ]
    assert fraud_share(empty_df).collect() == [(0, 0, 0, None)]


def test_class_shares_count_distinct_ids_and_rank_fraud_first_on_tie(spark):
    df = columns(spark, row_id=[1, 1, 2, 3], is_fraud=[0, 0, 1, 2])
    assert sorted(class_shares(class_members(df)).collect()) == [
        ("Fraud", 1, 50.0, 1),
        ("Not Fraud", 1, 50.0, 2),
    ]


def test_first_rows_drop_index_and_features_exclude_label(spark):
    df = columns(spark, row_id=[30, 10, 20], col2=[6, 4, 5], is_fraud=[0, 0, 1])
    assert first_rows(df, 2).collect() == [(1, 4, 0), (2, 5, 1)]
    assert feature_columns(payments(spark, [])) == list(FEATURES)


def test_approx_quartiles_stay_within_rank_error_bound(spark, awkward_data):
    rows = read_table_records(awkward_data, "card_transactions")
    actual = queries.approx_numeric_quartiles(spark, awkward_data).collect()
    assert sorted(row.column_name for row in actual) == sorted(NUMERIC_COLUMNS)
    for name, n, min_value, *quartiles, max_value in actual:
        values = finite(rows, name)
        assert (n, min_value, max_value) == (len(values), values[0], values[-1])
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                abs(np.flatnonzero(values == value) + 1 - quantile * n).min()
                <= 0.001 * n + 1
            )


def test_approx_quartiles_handle_input_exceeding_sketch_capacity(spark):
    df = spark.range(2_000_000).selectExpr("id", "double('nan') AS void")
    id_stats, nan_stats = sorted(estimate_quartiles(df, df.columns).collect())
    assert id_stats[1:] == pytest.approx((2e6, 0, 0.5e6, 1e6, 1.5e6, 2e6), abs=1000)
    assert nan_stats[1:] == (0, *[None] * 5)


def test_approx_distinct_counts_merge_across_months(spark, awkward_data):
    rows = read_table_records(awkward_data, "card_transactions")
    for row in rows:
        row["period"] = (
            f"{datetime.fromtimestamp(row['unix_time'], UTC):%Y-%m}"
            if row["unix_time"]
            else "unknown"
        )
    rows_by_period = group_by_column(rows, "period") | {"all": rows}
    actual = queries.approx_distinct_counts(spark, awkward_data).collect()
    assert len(actual) == len(rows_by_period) * len(queries.DISTINCT_COLUMNS)
    for period, name, n, estimate in actual:
        values = [row[name] for row in rows_by_period[period] if row[name] is not None]
        assert n == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_approx_frequent_values_include_frequent_and_exclude_rare(spark, awkward_data):
    rows = read_table_records(awkward_data, "card_transactions")
    actual = group_by_column(
        queries.approx_frequent_values(spark, awkward_data).collect(), "column_name"
    )
    for name in queries.FREQUENT_COLUMNS:
        counts = Counter(str(row[name]) for row in rows if row[name] is not None)
        assert {
            value for value, count in counts.items() if count > 0.01 * counts.total()
        } <= {row.value for row in actual[name]}
        for _, value, n, estimate in actual[name]:
            assert n == counts.total()
            assert abs(estimate - counts[value]) <= 0.005 * n <= counts[value]


def test_frequency_is_relative_to_non_null_count(spark):
    sparse_expr = "CASE WHEN id % 1800 = 0 THEN 'often' WHEN id % 20 = 0 THEN string(id) END AS sparse"
    df = spark.range(400_000).selectExpr(sparse_expr, "string(NULL) AS void")
    assert [row.value for row in find_frequent_values(df, df.columns).collect()] == [
        "often"
    ]
