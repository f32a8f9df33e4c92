import os
from datetime import UTC, datetime

import numpy as np
import pytest

from cardsieve.operators import drift
from cardsieve.operators.drift_charts import compute_correlations, histograms
from cardsieve.operators.drift_summary import BaselineSummary
from cardsieve.operators.stability import check_stability
from cardsieve.queries import drift as queries
from cardsieve.queries import transport_sql
from cardsieve.schema import NUMERIC_COLUMNS, STATIONARY_COLUMNS
from tests import brute_force
from tests.brute_force import finite, group_by_column
from tests.builders import INF, NAN, columns, payments
from tests.compare import (
    assert_rows_equal,
    records,
    run_duckdb_query,
    read_table_records,
)


def load_baseline_and_current(data_dir):
    return read_table_records(data_dir, "drift_baseline"), group_by_column(
        read_table_records(data_dir, "drift_rows"), "file_id"
    )


def iter_column_pairs(data_dir, column_names, extract_values=finite):
    """Yield (key with sample sizes, baseline values, current values) per file and column, if both are non-empty."""
    baseline, rows_by_file = load_baseline_and_current(data_dir)
    for file_id, rows in rows_by_file.items():
        for name in column_names:
            baseline_values = extract_values(baseline, name)
            current_values = extract_values(rows, name)
            if len(baseline_values) and len(current_values):
                yield {
                    "file_id": file_id,
                    "column_name": name,
                    "n_baseline": len(baseline_values),
                    "n_current": len(current_values),
                }, baseline_values, current_values


def expected_drift_verdict(report):
    if len(report) < len(NUMERIC_COLUMNS):
        return "failed"
    return (
        "data_drift_detected"
        if 2 * sum(row["drifted"] for row in report) >= len(report)
        else "no_data_drift_detected"
    )


def test_drift_report_selects_statistical_test_and_matches_known_scores(spark):
    ternary = [0] * 50 + [1] * 30 + [2] * 20
    binary = [1] * 10 + [0] * 90
    shifted_ternary = [0] * 40 + [1] * 30 + [2] * 30
    cases = [
        (range(1, 9), range(5, 13), "ks", 0.282673, False),
        (ternary, shifted_ternary, "chi_square", 0.030197, True),
        (ternary * 10, [*ternary, 3, 4], "chi_square", 1e-6, True),
        (binary, [1] * 19 + [0] * 81, "z", 0.070696, True),
        ([7] * 3, [7] * 2, "z", 1, False),
        (ternary * 11, shifted_ternary, "jensen_shannon", 0.088416, False),
        ([1] * 1001, [2, 3, 4, 5], "jensen_shannon", 0.832555, True),
        ([*range(1, 9)] * 126, range(5, 13), "wasserstein", 1.745743, True),
        ([1] * 1001, [2, 3, 4, 5, 6], "wasserstein", 3000, True),
    ]
    baseline_df, current_df = (
        spark.createDataFrame(
            [(i, x) for i, case in enumerate(cases) for x in case[side]],
            "case int, x int",
        )
        for side in (0, 1)
    )
    metrics_df = drift.compare_numeric_columns(
        baseline_df, current_df, ["x"], strata=["case"]
    )
    for row, (*_, test_name, score, drifted) in zip(
        sorted(drift.drift_report(metrics_df).collect()), cases, strict=True
    ):
        assert (row.test_name, row.drift_score, row.drifted) == (
            test_name,
            pytest.approx(score, abs=1e-6),
            drifted,
        )
    assert (
        not drift.drift_report(metrics_df, threshold=None)
        .filter("case = 3")
        .first()
        .drifted
    )


def make_edge_case_distributions(spark, seed, size, shift):
    rng = np.random.default_rng(seed)
    return columns(
        spark,
        file=rng.choice(["a", "b", None], size),
        tail=rng.pareto(0.9, size) * (1 + shift),
        spike=np.where(rng.random(size) < 0.4 + shift, 0.1, rng.normal(size=size)),
        two_camps=rng.choice([shift, 1 - shift, NAN, INF], size),
        constant=np.full(size, 4e18),
        apart=rng.normal(1000 * shift, size=size),
    )


def expected_drift_metrics(baseline_df, current_df):
    baseline_rows = records(baseline_df)
    return {
        (file, name): brute_force.compute_drift_metrics(
            finite(baseline_rows, name), finite(rows, name)
        )
        for file, rows in group_by_column(records(current_df), "file").items()
        for name in baseline_df.columns[1:]
    }


def test_distances_are_exact_across_many_slices(spark):
    baseline_df = make_edge_case_distributions(spark, 1, 900, 0)
    current_df = make_edge_case_distributions(spark, 2, 600, 0.1)
    actual_df = drift.compare_numeric_columns(
        baseline_df, current_df, baseline_df.columns[1:], ["file"], slice_rows=50
    )
    expected = [
        {"file": file, "column_name": name, **metrics}
        for (file, name), metrics in expected_drift_metrics(
            baseline_df, current_df
        ).items()
    ]
    assert_rows_equal(actual_df.select(*expected[0]), expected)


def test_identical_distributions_have_zero_distance(spark):
    df = make_edge_case_distributions(spark, 1, 900, 0)
    actual_df = drift.compare_numeric_columns(
        df, df.union(df).union(df), df.columns[1:], slice_rows=100
    )
    assert actual_df.select("ks", "distance", "wasserstein").distinct().collect() == [
        (0, 0, 0)
    ]


@pytest.mark.parametrize("shift", [0, 0.1])
def test_stored_summary_estimates_are_within_error_bounds(spark, folder, shift):
    baseline_df = make_edge_case_distributions(spark, 1, 20_000, 0)
    current_df = make_edge_case_distributions(spark, 2, 9000, shift)
    BaselineSummary.write(baseline_df, baseline_df.columns[1:], folder)
    assert spark.read.parquet(f"{folder}/cells").count() < 3000
    expected = expected_drift_metrics(baseline_df, current_df)
    actual = (
        BaselineSummary.read(spark, folder)
        .compare(current_df, baseline_df.columns[1:], ["file"])
        .collect()
    )
    assert len(actual) == len(expected)
    for row in actual:
        exact = expected[row.file, row.column_name]
        assert abs(row.ks - exact["ks"]) <= 0.005
        assert (
            abs(row.wasserstein - exact["wasserstein"])
            <= 0.015 + 0.005 * exact["wasserstein"]
        )


def test_approx_drift_distances_are_within_error_bounds(spark, awkward_data):
    actual = {
        row[:4]: row
        for row in queries.approx_drift_distances(spark, awkward_data).collect()
    }
    for key, baseline, current in iter_column_pairs(awkward_data, NUMERIC_COLUMNS):
        row, exact = actual.pop(tuple(key.values())), brute_force.compute_drift_metrics(
            baseline, current
        )
        assert abs(row.ks_statistic - exact["ks"]) <= 0.005
        assert (
            abs(row.drift_score - exact["wasserstein"])
            <= 0.015 + 0.005 * exact["wasserstein"]
        )
    assert not actual


@pytest.mark.parametrize("tables", ["tiny_data", "awkward_data"])
def test_drift_by_column_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    baseline, rows_by_file = load_baseline_and_current(data_dir)
    expected = [
        {"file_id": file_id, **row}
        for file_id, rows in rows_by_file.items()
        for row in brute_force.drift_report(baseline, rows, NUMERIC_COLUMNS)
    ]
    assert_rows_equal(queries.drift_by_column(spark, data_dir), expected)


def test_dataset_drift_returns_one_verdict_per_file(spark, data):
    baseline, rows_by_file = load_baseline_and_current(data)
    reports = {
        file_id: brute_force.drift_report(baseline, rows, NUMERIC_COLUMNS)
        for file_id, rows in rows_by_file.items()
    }
    actual = dict(
        queries.dataset_drift(spark, data).select("file_id", "verdict").collect()
    )
    assert actual == {
        file_id: expected_drift_verdict(report) for file_id, report in reports.items()
    }
    assert set(actual.values()) == {drift.DRIFT, drift.NO_DRIFT, drift.FAILED}


def test_ks_test_matches_brute_force(spark, tiny_data):
    expected = []
    for key, baseline, current in iter_column_pairs(tiny_data, NUMERIC_COLUMNS):
        statistic = brute_force.compute_drift_metrics(baseline, current)["ks"]
        p_value = brute_force.ks_p_value(statistic, len(baseline), len(current))
        expected.append(
            {
                **key,
                "statistic": statistic,
                "p_value": p_value,
                "drifted": p_value <= 0.1,
            }
        )
    assert_rows_equal(queries.drift_ks_test(spark, tiny_data), expected)


def test_chi_square_test_matches_brute_force(spark, awkward_data):
    def get_non_null_values(rows, name):
        return [row[name] for row in rows if row[name] is not None]

    expected = []
    for key, baseline, current in iter_column_pairs(
        awkward_data, queries.CATEGORICAL_COLUMNS, get_non_null_values
    ):
        statistic, p_value = brute_force.chi_square(baseline, current)
        distinct_counts = {
            "n_values": len({*baseline, *current}),
            "new_values": len({*current} - {*baseline}),
        }
        expected.append(
            {
                **key,
                **distinct_counts,
                "statistic": statistic,
                "p_value": p_value,
                "drifted": p_value < 0.1,
            }
        )
    assert_rows_equal(queries.drift_chi_square(spark, awkward_data), expected)


def test_z_test_matches_brute_force(spark, awkward_data):
    def get_binary_labels(rows, name):
        return np.array([row[name] for row in rows if row[name] in (0, 1)])

    expected = []
    for key, baseline, current in iter_column_pairs(
        awkward_data, ["is_fraud"], get_binary_labels
    ):
        del key["column_name"]
        z, p_value = brute_force.z_test(baseline, current, 1)
        proportions = {
            "baseline_share": float(baseline.mean()),
            "current_share": float(current.mean()),
        }
        drift_flags = {"drifted": p_value < 0.1, "drifted_at_default": p_value < 0.05}
        expected.append(
            {**key, **proportions, "z": z, "p_value": p_value, **drift_flags}
        )
    assert_rows_equal(queries.drift_z_test(spark, awkward_data), expected)


def test_drift_is_computed_independently_per_state(spark, awkward_data):
    baseline_by_state, current_by_state = (
        group_by_column(read_table_records(awkward_data, name), "state")
        for name in ("drift_baseline", "drift_rows")
    )
    expected = []
    for state in (baseline_by_state.keys() & current_by_state.keys()) - {None}:
        report = brute_force.drift_report(
            baseline_by_state[state], current_by_state[state], STATIONARY_COLUMNS
        )
        drifted_columns = sorted(row["column_name"] for row in report if row["drifted"])
        has_drift = bool(report) and 2 * len(drifted_columns) >= len(report)
        expected.append(
            (
                state,
                len(baseline_by_state[state]),
                len(current_by_state[state]),
                len(report),
                len(drifted_columns),
                ",".join(drifted_columns),
                has_drift,
            )
        )
    assert sorted(queries.drift_by_state(spark, awkward_data).collect()) == sorted(
        expected
    )


def test_stream_daily_drift_matches_brute_force(spark, data):
    transactions = [
        row
        for row in run_duckdb_query(data, transport_sql.DECODE_TRANSACTION_MESSAGES)
        if row["unix_time"]
    ]
    rows_by_day = group_by_column(
        [
            row | {"day": datetime.fromtimestamp(row["unix_time"], UTC).date()}
            for row in transactions
        ],
        "day",
    )
    expected = []
    for day, rows in rows_by_day.items():
        report = brute_force.drift_report(
            read_table_records(data, "drift_baseline"), rows, STATIONARY_COLUMNS
        )
        has_drift = 2 * sum(row["drifted"] for row in report) >= len(report)
        expected += [
            row | {"pay_date": day, "dataset_drift": has_drift} for row in report
        ]
    actual_df = queries.stream_daily_drift(spark, data)
    assert_rows_equal(
        actual_df, [{name: row[name] for name in actual_df.columns} for row in expected]
    )


def test_folder_monitoring_and_newest_file_check_match_brute_force(spark, awkward_data):
    baseline, rows_by_file = load_baseline_and_current(awkward_data)
    csv_files = [
        row
        for row in read_table_records(awkward_data, "drift_files")
        if row["file_name"].endswith(".csv")
    ]
    expected_verdicts = []
    for entry in sorted(
        csv_files, key=lambda row: (row["created_at"], row["file_name"])
    ):
        file_info = {"file_id": entry["file_id"], "file_name": entry["file_name"]}
        rows = rows_by_file[entry["file_id"]]
        report = brute_force.drift_report(baseline, rows, NUMERIC_COLUMNS)
        n_drifted = sum(row["drifted"] for row in report)
        drift_share = n_drifted / len(report) if report else None
        expected_verdicts.append(
            (
                *file_info.values(),
                len(rows),
                len(report),
                n_drifted,
                drift_share,
                expected_drift_verdict(report),
            )
        )
        latest_report = [
            row | file_info | {"verdict": expected_drift_verdict(report)}
            for row in report
        ]
    assert sorted(
        queries.monitor_drift_folder(spark, awkward_data).collect()
    ) == sorted(expected_verdicts)
    actual_df = queries.check_newest_file_drift(spark, awkward_data)
    assert_rows_equal(
        actual_df,
        [{name: row[name] for name in actual_df.columns} for row in latest_report],
    )


def test_stability_checks_at_boundary_values(spark):
    baseline_df = columns(
        spark, x=[0.0, 2.0, 4.0, *[None] * 3], word=["a"] * 3 + ["", None, None]
    )
    current_df = columns(
        spark,
        file=[1] * 20 + [2] * 2 + [3] * 3,
        x=[6.0] * 9 + [NAN] * 11 + [0.0, 4.0] + [6.1, INF, None],
        word=["a"] * 9 + [""] * 11 + ["A", "A"] + ["a", None, None],
    )
    assert sorted(
        check_stability(baseline_df, current_df, "file", ["x"], ["word"]).collect()
    ) == [
        (1, "word", 20, 11, 0, True, None, True),
        (1, "x", 20, 11, 9, True, True, False),
        (2, "word", 2, 0, 2, True, None, False),
        (2, "x", 2, 0, 0, True, True, True),
        (3, "word", 3, 2, 0, False, None, False),
        (3, "x", 3, 2, 1, False, False, False),
    ]
    null_baseline_checks_df = check_stability(
        baseline_df.filter("x IS NULL"), current_df, "file", ["x"], ["word"]
    )
    assert {
        row[4:] for row in null_baseline_checks_df.filter("file = 2").collect()
    } == {(2, True, None, False)}


def test_baseline_copy_passes_all_stability_checks(spark, data, folder):
    baseline_df = spark.read.parquet(f"{data}/drift_baseline.parquet")
    baseline_df.write.parquet(f"{folder}/drift_baseline.parquet")
    baseline_df.selectExpr("*", "1L AS file_id").write.parquet(
        f"{folder}/drift_rows.parquet"
    )
    assert [
        row.passed for row in queries.check_data_stability(spark, folder).collect()
    ] == [True] * 15


def test_correlation_ignores_large_offset_and_is_null_for_constants(spark):
    x = np.arange(1000) % 7
    df = columns(
        spark,
        side=["baseline"] * 1000,
        x=x,
        card=2**62 + 1024 * x,
        fixed=[0.1] * 1000,
        void=[NAN] * 1000,
    )
    actual = {
        row[1:3]: row[3:5] for row in compute_correlations(df, df.columns[1:]).collect()
    }
    assert actual["x", "card"] == (1000, pytest.approx(1, abs=1e-12))
    assert (actual["x", "fixed"], actual["x", "void"]) == ((1000, None), (0, None))


def test_histograms_put_maximum_in_last_bin_and_constants_in_first_bin(spark):
    df = columns(spark, side=["a"] * 3, x=[0.0, 5.0, 10.0], fixed=[2.0] * 3)
    actual = histograms(df, ["x", "fixed"]).collect()
    assert len(actual) == 20
    assert sorted((row.column_name, row.bin, row.n) for row in actual if row.n) == [
        ("fixed", 0, 3),
        ("x", 0, 1),
        ("x", 5, 1),
        ("x", 9, 1),
    ]
