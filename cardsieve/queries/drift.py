"""Drift detection queries for incoming files, the live topic, and model inputs and scores."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.p_values import p_value
from cardsieve.functions.sql_text import aliased_columns
from cardsieve.operators import drift, drift_charts, model_watch
from cardsieve.operators.drift_summary import BaselineSummary
from cardsieve.operators.score_requests import validate_requests, explode_request_rows
from cardsieve.operators.stability import check_stability
from cardsieve.plans.drift_checks import ExportInspector, write_drift_report
from cardsieve.queries.inputs import transaction_stream
from cardsieve.schema import LABEL, NUMERIC_COLUMNS, STATIONARY_COLUMNS
from cardsieve.session import use_all_cores
from cardsieve.sources.replay import replay_exports
from cardsieve.sources.scratch import new_folder
from cardsieve.sources.tables import read_table
from cardsieve.streaming.monitoring import DailyDrift, DropFolderMonitor, RunningProfile

CATEGORICAL_COLUMNS = (LABEL, "gender", "category")
_STABLE_TEXTS = ("merchant", "category", "gender", "city", "state", "job")
_PAIR = ("file_id", "column_name", "n_baseline", "n_current")


def _read_baseline_and_current(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "drift_baseline"), read_table(
        spark, data_dir, "drift_rows"
    )


def _numeric_drift_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.compare_numeric_columns(
        *_read_baseline_and_current(spark, data_dir), NUMERIC_COLUMNS, ["file_id"]
    )


def _categorical_drift_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.compare_categories(
        *_read_baseline_and_current(spark, data_dir), CATEGORICAL_COLUMNS, "file_id"
    )


def _run_significance_test(
    stats_df: DataFrame, test_name: str, *extra_columns: str
) -> DataFrame:
    p_values_df = stats_df.withColumn("p_value", p_value(f"'{test_name}'", test_name))
    drift_expr = f"{drift.has_drifted(test_name, 'p_value')} AS drifted"
    return p_values_df.selectExpr(
        *_PAIR, *extra_columns, f"{test_name} AS statistic", "p_value", drift_expr
    )


def drift_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each file's value counts with the baseline's. All drift tests use these counts."""
    return drift.align_value_counts(
        *_read_baseline_and_current(spark, data_dir), NUMERIC_COLUMNS, "file_id"
    )


def drift_ks_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test per file and numeric column."""
    return _run_significance_test(_numeric_drift_by_file(spark, data_dir), "ks")


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Wasserstein distance, raw and normalized, per file and numeric column."""
    distances_df = _numeric_drift_by_file(spark, data_dir)
    return distances_df.selectExpr(
        *_PAIR, "distance", *drift.distance_verdict("wasserstein")
    )


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Jensen-Shannon distances for each file's label, gender and category distributions."""
    stats_df = _categorical_drift_by_file(spark, data_dir)
    return stats_df.selectExpr(
        *_PAIR, "n_values", *drift.distance_verdict("jensen_shannon")
    )


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square goodness-of-fit test on each file's label, gender and category counts."""
    stats_df = _categorical_drift_by_file(spark, data_dir)
    return _run_significance_test(stats_df, "chi_square", "n_values", "new_values")


def drift_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a z-test comparing each file's fraud rate with the baseline's."""
    return drift.fraud_share_test(
        *_read_baseline_and_current(spark, data_dir), "file_id"
    )


def drift_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the drift report for all files, using the appropriate test for each numeric column."""
    return write_drift_report(
        *_read_baseline_and_current(spark, data_dir),
        "file_id",
        new_folder(spark, "drift-report"),
    )


def dataset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's drift status and drifted column names, without using a drop folder."""
    baseline_df, current_df = _read_baseline_and_current(spark, data_dir)
    report_df = drift.drift_report(
        drift.compare_numeric_columns(
            baseline_df, current_df, NUMERIC_COLUMNS, ["file_id"]
        )
    )
    counts_df = drift.count_drifted_columns(
        report_df, current_df.select("file_id").distinct(), "file_id"
    )
    return drift.with_verdict(counts_df, len(NUMERIC_COLUMNS))


def drift_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift per state by comparing its rows across all files with its baseline rows."""
    input_dfs = [
        df.filter("state IS NOT NULL")
        for df in _read_baseline_and_current(spark, data_dir)
    ]
    stats_df = drift.compare_numeric_columns(
        *input_dfs, STATIONARY_COLUMNS, strata=["state"]
    )
    baseline_counts_df, current_counts_df = (
        df.groupBy("state").agg(*aliased_columns(**{name: "count(*)"}))
        for df, name in zip(input_dfs, ["baseline_rows", "current_rows"])
    )
    states_df = baseline_counts_df.join(current_counts_df, "state")
    counts_df = drift.count_drifted_columns(
        drift.drift_report(stats_df), states_df, "state"
    )
    drift_expr = drift.has_dataset_drift("drifted_columns", "tested_columns")
    return counts_df.selectExpr("*", f"{drift_expr} AS dataset_drift")


def approx_drift_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compact baseline summary and use it to approximate each file's drift distances."""
    baseline_df, current_df = _read_baseline_and_current(spark, data_dir)
    summary = BaselineSummary.write(
        baseline_df, NUMERIC_COLUMNS, new_folder(spark, "summary")
    )
    distances_df = summary.compare(
        use_all_cores(current_df), NUMERIC_COLUMNS, ["file_id"]
    )
    return distances_df.selectExpr(
        *_PAIR, "ks AS ks_statistic", *drift.distance_verdict("wasserstein")
    )


def drift_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-bin histograms of the numeric columns for the baseline and each file."""
    combined_df = drift_charts.union_sides(
        *_read_baseline_and_current(spark, data_dir), "file_id", NUMERIC_COLUMNS
    )
    return drift_charts.histograms(combined_df, NUMERIC_COLUMNS)


def drift_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the numeric columns for the baseline and each file."""
    baseline_df, current_df = map(
        use_all_cores, _read_baseline_and_current(spark, data_dir)
    )
    combined_df = drift_charts.union_sides(
        baseline_df, current_df, "file_id", NUMERIC_COLUMNS
    )
    return drift_charts.compute_correlations(combined_df, NUMERIC_COLUMNS)


def drift_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hourly mean and spread of each file's numeric columns with the baseline band."""
    return drift_charts.hourly_trend(
        *_read_baseline_and_current(spark, data_dir), "file_id", NUMERIC_COLUMNS
    )


def check_data_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file for increased nulls, out-of-range values, new categories and mean shifts."""
    return check_stability(
        *_read_baseline_and_current(spark, data_dir),
        "file_id",
        STATIONARY_COLUMNS,
        _STABLE_TEXTS,
    )


def check_newest_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily drift check on the latest CSV file in the drop folder."""
    baseline_df, current_df = _read_baseline_and_current(spark, data_dir)
    drop_folder, file_ids_df = replay_exports(
        read_table(spark, data_dir, "drift_files"), current_df
    )
    inspector = ExportInspector(baseline_df, new_folder(spark, "drift-check"))
    report_df = inspector.inspect_newest(drop_folder).join(file_ids_df, "file_path")
    return report_df.select(
        "column_name",
        "file_id",
        "file_name",
        "test_name",
        "drift_score",
        "drifted",
        "verdict",
    )


def monitor_drift_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the drop folder until every CSV file is checked, then return the stored results."""
    baseline_df, current_df = _read_baseline_and_current(spark, data_dir)
    drop_folder, file_ids_df = replay_exports(
        read_table(spark, data_dir, "drift_files"), current_df
    )
    inspector = ExportInspector(baseline_df, new_folder(spark, "drift-monitor"))
    DropFolderMonitor(drop_folder, inspector).run()
    return file_ids_df.join(inspector.verdicts.read(), "file_path").drop(
        "file_path", "arrived_ms"
    )


def weekly_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in model scores. No labels are required."""
    return model_watch.score_drift_by_week(
        read_table(spark, data_dir, "prediction_log")
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feature drift between scoring requests and the baseline."""
    features_df = explode_request_rows(
        validate_requests(read_table(spark, data_dir, "score_requests"))
    )
    return model_watch.input_drift(
        read_table(spark, data_dir, "drift_baseline"), features_df
    )


def stream_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily drift tests on the transaction stream and return the stored reports."""
    baseline_df = read_table(spark, data_dir, "drift_baseline")
    job = DailyDrift(
        transaction_stream(spark, data_dir),
        baseline_df,
        new_folder(spark, "daily-drift"),
    )
    return job.run().reports.read().drop("n_baseline", "n_values")


def stream_running_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running profile of incoming payments to catch missing values and outliers early."""
    job = RunningProfile(
        transaction_stream(spark, data_dir), new_folder(spark, "running-profile")
    )
    return job.run().table.read()
