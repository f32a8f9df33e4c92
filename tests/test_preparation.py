import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardsieve.models.scaler import Scaler
from cardsieve.operators.balancing import synthetic_rows, with_class_weights
from cardsieve.operators.class_balance import class_sizes
from cardsieve.operators.neighbours import find_nearest_neighbours
from cardsieve.operators.sampling import (
    allocate_class_quotas,
    cross_validation_splits,
    split_train_test,
    ensure_unique_row_ids,
)
from cardsieve.plans.training import write_training_set
from cardsieve.queries import preparation, preparation_sql
from cardsieve.schema import FEATURES, NUMERIC_COLUMNS
from tests import brute_force
from tests.builders import columns
from tests.compare import (
    assert_rows_equal,
    records,
    run_duckdb_query,
    read_table_records,
)


@given(st.integers(0, 10**13), st.integers(0, 10**13))
def test_quotas_sum_to_target_and_are_proportional_to_class_sizes(n_non_fraud, n_fraud):
    quotas = allocate_class_quotas({0: n_non_fraud, 1: n_fraud}, Fraction(1, 5))
    assert sum(quotas.values()) == -(-(n_non_fraud + n_fraud) // 5)
    assert abs(
        quotas[1] - Fraction(sum(quotas.values()) * n_fraud, n_non_fraud + n_fraud or 1)
    ) <= Fraction(1, 2)


def test_quota_remainder_tie_favours_fraud_class():
    assert allocate_class_quotas({0: 2, 1: 2}, Fraction(1, 5)) == {0: 0, 1: 1}


def test_split_is_exact_random_and_independent_of_partitioning(spark):
    df = spark.range(100_003).selectExpr(
        "id AS row_id", "bigint(id % 50 = 0) AS is_fraud"
    )
    split = split_train_test(df)
    assert class_sizes(split.test) == split.test_sizes == {0: 19_601, 1: 400}
    assert class_sizes(split.train) == split.train_sizes

    def get_test_ids(data_split):
        return set(data_split.test.toArrow()["row_id"].to_pylist())

    assert np.mean(list(get_test_ids(split))) == pytest.approx(50_000, rel=0.02)
    assert get_test_ids(split_train_test(df.repartition(5))) == get_test_ids(split)
    assert len(
        get_test_ids(split_train_test(df, seed=1)) & get_test_ids(split)
    ) == pytest.approx(4000, rel=0.1)


def test_stratified_split_matches_class_quotas(spark, awkward_data):
    valid_rows = run_duckdb_query(awkward_data, preparation_sql.BALANCED_CLASS_WEIGHTS)
    actual = preparation.stratified_split(spark, awkward_data).collect()
    assert sorted(row.row_id for row in actual) == sorted(
        row["row_id"] for row in valid_rows
    )
    test_counts = Counter(row.is_fraud for row in actual if row.subset == "test")
    assert test_counts.total() == math.ceil(len(valid_rows) / 5)
    assert all(row.class_test_rows == test_counts[row.is_fraud] for row in actual)


def test_folds_are_balanced_with_remainder_in_first_folds(spark):
    df = columns(spark, row_id=range(12), is_fraud=[1, 1] + [0] * 10)
    splits = cross_validation_splits(df, 3)
    expected = [{0: 4, 1: 1}, {0: 3, 1: 1}, {0: 3, 1: 0}]
    assert (
        [class_sizes(split.test) for split in splits]
        == [split.test_sizes for split in splits]
        == expected
    )
    assert sorted(
        row.row_id for split in splits for row in split.test.collect()
    ) == list(range(12))


def test_duplicate_row_ids_are_replaced(spark):
    rows = ensure_unique_row_ids(
        columns(spark, row_id=[0, 0, None], x=[1, 2, 3])
    ).collect()
    assert (len({row.row_id for row in rows}), sorted(row.x for row in rows)) == (
        3,
        [1, 2, 3],
    )


def test_baseline_sample_preserves_strata_and_distributions(spark, awkward_data):
    rows = read_table_records(awkward_data, "card_transactions")
    sample = records(preparation.sample_drift_baseline(spark, awkward_data))
    sampled_ids = {row["row_id"] for row in sample}
    assert_rows_equal(
        sample, [row for row in rows if row["row_id"] in sampled_ids], tolerance=0
    )
    strata = Counter(row["is_fraud"] for row in rows)
    assert Counter(row["is_fraud"] for row in sample) == {
        label: math.ceil(n / 10) for label, n in strata.items()
    }
    for name in NUMERIC_COLUMNS:
        values = brute_force.finite(sample, name)
        assert brute_force.compute_drift_metrics(
            brute_force.finite(rows, name), values
        )["ks"] <= 3 / math.sqrt(len(values))


def test_scaler_uses_population_stddev_and_handles_constant_columns(spark, folder):
    df = columns(
        spark,
        x=[1, 2, 3, 4] * 3,
        card=[8_999_999_999_999_999_123] * 12,
        tenth=[0.1] * 12,
    )
    scaler = Scaler.fit(df, df.columns)
    assert (scaler.inputs[0].mean, scaler.inputs[0].std) == pytest.approx(
        (2.5, 1.118034)
    )
    assert scaler.transform(df).select("z_card", "z_tenth").distinct().collect() == [
        (0, 0)
    ]
    scaler.save(spark, f"{folder}/scaler.json")
    assert Scaler.load(spark, f"{folder}/scaler.json") == scaler


@pytest.mark.parametrize(
    ("labels", "weights"), [([0] * 8 + [1] * 2, {0: 0.625, 1: 2.5}), ([0, 0], {0: 1})]
)
def test_class_weights(spark, labels, weights):
    df = columns(spark, is_fraud=labels)
    assert (
        dict(
            with_class_weights(df, class_sizes(df))
            .select("is_fraud", "weight")
            .collect()
        )
        == weights
    )


def point_cloud_cases():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1500, 9))
    yield pytest.param(points, id="spread")
    yield pytest.param(
        np.vstack([points[:600], np.repeat(points[:4], [300, 6, 5, 4], axis=0)]),
        id="copies",
    )
    yield pytest.param(rng.integers(0, 5, (900, 4)).astype(float), id="lattice")
    yield pytest.param(
        np.vstack([points[:200] * 1e-12, points[200:700] + 50, points[700:703] * 1e6]),
        id="scales",
    )
    yield from (pytest.param(points[:size], id=f"{size} points") for size in (0, 1, 4))


def run_knn_and_brute_force(spark, points, **options):
    ids = np.random.default_rng(5).permutation(len(points)) * 3 - 100
    df = columns(
        spark,
        row_id=ids,
        **{f"x{axis}": values for axis, values in enumerate(points.T)},
    )
    return records(
        find_nearest_neighbours(df, df.columns[1:], cell_points=60, **options)
    ), brute_force.neighbours(ids, points)


@pytest.mark.parametrize("points", list(point_cloud_cases()))
def test_knn_matches_brute_force_across_many_cells(spark, points):
    assert_rows_equal(*run_knn_and_brute_force(spark, points, visits_per_task=300))


def test_knn_pairs_include_both_points_even_with_many_duplicates(spark):
    values = [0.0] * 9 + [1.0, 3.0, 7.0]
    df = columns(spark, row_id=range(len(values)), x=values)
    pairs = find_nearest_neighbours(df, ["x"], with_points=True).collect()
    assert len(pairs) == 5 * len(values)
    for pair in pairs:
        assert pair.point == [values[pair.row_id]]
        assert pair.neighbour_point == [values[pair.neighbour_id]]


@pytest.mark.parametrize("points", list(point_cloud_cases())[:4])
def test_approx_knn_meets_recall_target(spark, points):
    actual, exact = run_knn_and_brute_force(spark, points, recall=0.9)
    kth_distance = {row["row_id"]: row["distance"] for row in exact}
    assert (
        len({(row["row_id"], row["neighbour_id"]) for row in actual})
        == len(actual)
        == len(exact)
    )
    assert (
        np.mean(
            [row["distance"] <= kth_distance[row["row_id"]] + 1e-9 for row in actual]
        )
        >= 0.9
    )


def test_approx_knn_meets_recall_target_on_training_data(spark, data):
    exact_pairs = {
        (row["row_id"], row["neighbour_id"])
        for row in run_duckdb_query(data, preparation_sql.MINORITY_NEIGHBOURS)
    }
    approx_pairs = set(
        preparation.approx_minority_neighbours(spark, data)
        .select("row_id", "neighbour_id")
        .collect()
    )
    assert len(approx_pairs) == len(exact_pairs)
    assert len(approx_pairs & exact_pairs) >= 0.9 * len(exact_pairs)


def test_oversampling_balances_classes_by_interpolating_exact_neighbours(spark, data):
    rows_by_id = {
        row["row_id"]: row
        for row in run_duckdb_query(data, preparation_sql.STANDARDIZE_FEATURES)
    }
    pairs = {
        (row["row_id"], row["neighbour_id"])
        for row in run_duckdb_query(data, preparation_sql.MINORITY_NEIGHBOURS)
    }
    synthetic = records(preparation.oversample_minority(spark, data))
    class_counts = Counter(
        row["is_fraud"] for row in [*rows_by_id.values(), *synthetic]
    )
    assert class_counts[0] == class_counts[1]
    assert sorted(row["synthetic_no"] for row in synthetic) == list(
        range(len(synthetic))
    )
    assert {(row["parent_id"], row["neighbour_id"]) for row in synthetic} == pairs
    assert (
        brute_force.compute_drift_metrics(
            brute_force.finite(synthetic, "gap"), np.linspace(0, 1, 1000)
        )["ks"]
        < 0.03
    )
    for row in synthetic:
        start, end, actual = (
            np.array([point[f"z_{name}"] for name in FEATURES])
            for point in (
                rows_by_id[row["parent_id"]],
                rows_by_id[row["neighbour_id"]],
                row,
            )
        )
        assert np.allclose(
            actual, start + row["gap"] * (end - start), rtol=0, atol=1e-9
        )


@pytest.mark.parametrize(
    ("labels", "made"),
    [([0, 1] * 3, []), ([0, 0, 0, 1], []), ([0] * 3, []), ([1] * 5 + [0] * 2, [0] * 3)],
)
def test_oversampling_handles_tiny_classes(spark, labels, made):
    df = columns(
        spark,
        row_id=range(len(labels)),
        is_fraud=labels,
        x=np.arange(len(labels), dtype=float),
    )
    assert [
        row.is_fraud for row in synthetic_rows(df, ["x"], class_sizes(df)).collect()
    ] == made


def test_training_set_is_independent_of_test_rows_and_partitioning(spark, folder):
    df = spark.range(300).selectExpr(
        "id AS row_id",
        "bigint(id % 10 = 0) AS is_fraud",
        "sin(id) AS x",
        "cos(3 * id) AS y",
    )
    tampered_df = split_train_test(df).rows.selectExpr(
        "row_id", "is_fraud", "if(subset = 'test', 1e6, x) AS x", "y"
    )
    train_df, test_df = write_training_set(df, f"{folder}/plain")
    assert_rows_equal(
        write_training_set(tampered_df.repartition(3), f"{folder}/tampered")[0],
        records(train_df),
    )
    assert (class_sizes(train_df), class_sizes(test_df)) == (
        {0: 216, 1: 216},
        {0: 54, 1: 6},
    )


def test_prepare_training_set_reports_statistics_per_subset(spark, tiny_data):
    stats_by_subset = brute_force.group_by_column(
        preparation.prepare_training_set(spark, tiny_data).collect(), "subset"
    )
    assert {
        subset: len(rows) for subset, rows in stats_by_subset.items()
    } == dict.fromkeys(["train", "synthetic", "test"], 9)
    assert all(
        (row.z_mean, row.z_std) == pytest.approx((0, 1), abs=1e-9)
        for row in stats_by_subset["train"]
    )
    train = stats_by_subset["train"][0]
    synthetic = stats_by_subset["synthetic"][0]
    assert synthetic.n_rows == synthetic.n_frauds == train.n_rows - 2 * train.n_frauds
