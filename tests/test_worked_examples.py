"""Test reports on synthetic rows against hand-computed results for ties, nulls and boundaries."""

import json
from datetime import date, datetime, timedelta
from math import log, sqrt

import pytest

from cardsieve.models.forest import NODE_COLUMNS
from cardsieve.queries.catalogue import all_queries
from cardsieve.schema import REQUEST_TYPES
from cardsieve.sources.tables import create_small_dataframe, table_path
from tests.builders import (
    INF,
    NOON_DATETIME,
    NAN,
    NOON_EPOCH_SECONDS,
    make_amount_threshold_model,
    payments,
    prediction_log,
)

FRAUD = {"is_fraud": 1}
FLAGGED = {"prediction": 1}
SUNDAY_NIGHT = datetime(2024, 9, 29, 23, 59, 59, 999_999)
MONDAY = datetime(2024, 9, 30)


@pytest.fixture
def run(spark, folder):
    """Return a function that writes the given tables to Parquet and runs a named query on them."""

    def run_query(query_name, **tables):
        for table_name, df in tables.items():
            df.coalesce(1).write.parquet(table_path(folder, table_name))
        return all_queries()[query_name](spark, folder)

    return run_query


def assert_result_rows(result_df, column_names, expected):
    actual = sorted(
        map(tuple, result_df.selectExpr(*column_names.split()).collect()), key=repr
    )
    assert actual == [pytest.approx(row) for row in sorted(expected, key=repr)]


def make_rows_with_file_ids(spark, *files):
    file_ids = [file_id for file_id, rows in enumerate(files) for _ in rows]
    rows = payments(spark, [row for rows in files for row in rows])
    return rows.selectExpr("*", f"bigint(array{(*file_ids, 0)}[row_id]) AS file_id")


def each(column, *values):
    return [{column: value} for value in values]


def test_null_segment_is_distinct_from_rollup_total(spark, run):
    rows = [
        FRAUD | {"category": None, "amt": -5},
        FRAUD | {"amt": NAN},
        {},
        {"is_fraud": 2},
    ]
    result_df = run("fraud_rate_by_segment", card_transactions=payments(spark, rows))
    assert_result_rows(
        result_df.filter("rolled_up IN (3, 7)"),
        "rolled_up category payments frauds fraud_pct fraud_amt",
        [
            (3, None, 1, 1, 100, -5),
            (3, "cafés", 2, 1, 50, 0),
            (7, None, 3, 2, 200 / 3, -5),
        ],
    )


def test_map_cells_round_down_and_include_the_pole(spark, run):
    southern_fraud = FRAUD | {"merch_lat": -0.5}
    rows = [
        southern_fraud,
        southern_fraud,
        southern_fraud | {"cc_num": None},
        *each("merch_lat", -1, 90, 90.1, NAN, None),
    ]
    assert_result_rows(
        run("fraud_map_cells", card_transactions=payments(spark, rows)),
        "cell_lat cell_long payments frauds fraud_cards fraud_pct",
        [(-1, -102, 4, 3, 1, 75), (90, -102, 1, 0, 0, 0)],
    )


def test_class_statistics_exclude_null_and_non_finite_values_per_feature(spark, run):
    rows = [*each("amt", 1, 1, 4, INF), FRAUD | {"amt": 7, "zip": None}]
    result_df = run(
        "describe_features_by_class", card_transactions=payments(spark, rows)
    )
    assert_result_rows(
        result_df.filter("feature IN ('amt', 'zip')"),
        "is_fraud feature n mean std p50 p75",
        [
            (0, "amt", 3, 2, sqrt(3), 1, 2.5),
            (0, "zip", 4, 12345, 0, 12345, 12345),
            (1, "amt", 1, 7, None, 7, 7),
            (1, "zip", 0, None, None, None, None),
        ],
    )


def test_text_value_ranking_breaks_frequency_ties_by_code_point(spark, run):
    rows = each("job", "b", "b", "🙂", "ａ", "a", "B", "", None)
    result_df = run("rank_text_values", card_transactions=payments(spark, rows))
    tied_rows = [
        (value, 1 / 7, rank) for rank, value in enumerate(["", "B", "a", "ａ", "🙂"], 2)
    ]
    assert_result_rows(
        result_df.filter("column_name = 'job'"),
        "value share value_rank",
        [("b", 2 / 7, 1), *tied_rows],
    )


def test_segment_auc_gives_half_credit_to_tied_scores(spark, run):
    rows = [
        FRAUD | FLAGGED | {"score": 0.5},
        FLAGGED | {"score": 0.5},
        {},
        {"gender": None},
    ]
    rows += [{"score": NAN}, {"prediction": None}]
    result_df = run("metrics_by_segment", prediction_log=prediction_log(spark, rows))
    assert_result_rows(
        result_df.filter("column_name = 'gender'"),
        "segment tp fp fn tn precision recall roc_auc",
        [("F", 1, 1, 0, 1, 0.5, 1, 0.75), (None, 0, 0, 0, 1, 0, 0, None)],
    )


def test_model_comparison_breaks_ties_by_latest_version(spark, run):
    def make_version_row(version, threshold):
        model = make_amount_threshold_model(threshold)
        nodes = json.loads(
            model.classifier.nodes.convert_dtypes().to_json(orient="records")
        )
        return {
            "model_version": version,
            "inputs": model.scaler.records(),
            "nodes": nodes,
        }

    node_column_types = ["int", "int", "string", "double", "int", "int", "double"]
    schema = {
        "model_version": "bigint",
        "run_id": "string",
        "created_at": "timestamp_ntz",
        "inputs": "array<struct<feature string, data_type string, mean double, std double>>",
        "nodes": f"array<struct<{', '.join(map(' '.join, zip(NODE_COLUMNS, node_column_types)))}>>",
    }
    versions_df = create_small_dataframe(
        spark,
        [make_version_row(1, 100), make_version_row(2, 150), make_version_row(3, 200)],
        schema,
    )
    payments_df = payments(
        spark, [FRAUD | {"amt": 200}, {"amt": 200}, {}, FRAUD | {"lat": NAN}]
    )
    assert_result_rows(
        run(
            "compare_model_versions",
            card_transactions=payments_df,
            model_versions=versions_df,
        ),
        "model_version tp fp fn tn f1 roc_auc best",
        [
            (1, 1, 1, 0, 1, 2 / 3, 0.75, False),
            (2, 1, 1, 0, 1, 2 / 3, 0.75, True),
            (3, 0, 0, 1, 2, 0, 0.5, False),
        ],
    )


def test_value_counts_merge_signed_zeros_and_include_empty_columns(spark, run):
    result_df = run(
        "drift_value_counts",
        drift_baseline=payments(spark, each("amt", 0.0, 0.0, NAN)),
        drift_rows=make_rows_with_file_ids(
            spark, each("amt", -0.0, 3.0), each("amt", INF)
        ),
    )
    assert_result_rows(
        result_df.filter("column_name = 'amt'"),
        "file_id value n_baseline n_current",
        [(0, 0, 2, 1), (0, 3, 0, 1), (1, 0, 2, 0)],
    )


def test_jensen_shannon_distance_for_identical_and_disjoint_distributions(spark, run):
    result_df = run(
        "drift_jensen_shannon",
        drift_baseline=payments(spark, each("gender", "F", "M", None)),
        drift_rows=make_rows_with_file_ids(
            spark, *(each("gender", *genders) for genders in ("FMFM", "f", [None]))
        ),
    )
    assert_result_rows(
        result_df.filter("column_name = 'gender'"),
        "file_id n_baseline n_current n_values drift_score drifted",
        [(0, 2, 4, 2, 0, False), (1, 2, 1, 3, sqrt(log(2)), True)],
    )


def test_drift_trend_band_boundary_is_inclusive(spark, run):
    observations = [(-1, 4.0), (-3600, 4.0), (0, 4.5), (3600, NAN), (None, 9.0)]
    result_df = run(
        "drift_trend",
        drift_baseline=payments(spark, each("amt", 0, 2, 4)),
        drift_rows=make_rows_with_file_ids(
            spark,
            [
                {"unix_time": unix_time, "amt": amount}
                for unix_time, amount in observations
            ],
        ),
    )
    assert_result_rows(
        result_df.filter("column_name = 'amt'"),
        "hour_start n mean std baseline_mean baseline_std outside",
        [(-3600, 2, 4, 0, 2, 2, False), (0, 1, 4.5, None, 2, 2, True)],
    )


def test_score_drift_uses_minimum_scale_for_zero_variance_baseline(spark, run):
    rows = [
        {"stored_at": SUNDAY_NIGHT},
        {"stored_at": NOON_DATETIME - timedelta(7), "score": NAN},
    ]
    rows += [
        {"stored_at": MONDAY, "prediction": None},
        FLAGGED | {"stored_at": MONDAY, "score": 1},
    ]
    assert_result_rows(
        run("weekly_score_drift", prediction_log=prediction_log(spark, rows)),
        "week_start n mean_score flagged_share drift_score drifted",
        [
            (date(2024, 9, 23), 1, 0, 0, 0, False),
            (date(2024, 9, 30), 2, 0.5, 0.5, 500, True),
        ],
    )


def test_request_drift_excludes_duplicate_and_invalid_requests(spark, run):
    valid = {"request_id": 1, "body": json.dumps({"input": [[2] * 9, [4] * 9]})}
    invalid = {"request_id": 2, "body": json.dumps({"input": [[9] * 9, [9]]})}
    result_df = run(
        "request_feature_drift",
        drift_baseline=payments(spark, each("amt", 0, 2, None)),
        score_requests=create_small_dataframe(
            spark, [valid, valid, invalid], REQUEST_TYPES
        ),
    )
    assert_result_rows(
        result_df.filter("feature = 'amt'"),
        "n_baseline n_current baseline_mean current_mean out_of_range drift_score drifted",
        [(2, 2, 1, 3, 1, 2, True)],
    )


def test_latency_of_exactly_one_minute_does_not_exceed_threshold(spark, run):
    rows = each(
        "unix_time",
        NOON_EPOCH_SECONDS + 10,
        NOON_EPOCH_SECONDS,
        NOON_EPOCH_SECONDS - 60,
        None,
    )
    rows += [
        {
            "unix_time": NOON_EPOCH_SECONDS - 60,
            "stored_at": NOON_DATETIME + timedelta(seconds=0.5),
        }
    ]
    assert_result_rows(
        run("scoring_latency", prediction_log=prediction_log(spark, rows)),
        "stored_date n n_negative n_over_minute mean_seconds p50 p95 max_seconds",
        [(date(2024, 9, 23), 4, 1, 1, 27.625, 30, 60.425, 60.5)],
    )


def test_daily_report_deduplicates_payments_and_groups_invalid_timestamps(spark, run):
    rows = [
        FLAGGED,
        FLAGGED,
        {"trans_num": "b", "amt": -2.5, "prediction": None, "cc_num": None},
    ]
    invalid_timestamp_rows = each(
        "trans_date_trans_time", "2024-02-30 00:00:00", "2024-9-23 12:00:00"
    )
    rows += [row | {"trans_num": None, "amt": NAN} for row in invalid_timestamp_rows]
    assert_result_rows(
        run("daily_fraud_report", prediction_log=prediction_log(spark, rows)),
        "pay_date payments cards flagged unscored total_amt flagged_amt",
        [(date(2024, 9, 23), 2, 1, 1, 1, 10, 12.5), (None, 2, 1, 0, 0, 0, 0)],
    )


def test_top_ten_merchants_break_ties_by_fewest_payments_then_name(spark, run):
    rows = [row | FLAGGED for row in each("merchant", *"abcdefghijkk", None)]
    rows += [{"merchant": "a"}, {"merchant": "z", "stored_at": MONDAY}]
    log_df = prediction_log(spark, [row | {"trans_num": None} for row in rows])
    assert_result_rows(
        run("top_flagged_merchants", prediction_log=log_df),
        "merchant_rank merchant flagged_cards flagged_share",
        [(rank, name, 1, 1) for rank, name in enumerate("kbcdefghij", 1)],
    )
