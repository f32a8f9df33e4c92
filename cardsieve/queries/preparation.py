"""Training data preprocessing steps, each exposed as a standalone query."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.sql_text import aliased_columns
from cardsieve.models.scaler import Scaler, scaled_column_name
from cardsieve.operators.balancing import (
    filter_minority_class,
    synthetic_rows,
    with_class_weights,
)
from cardsieve.operators.class_balance import class_sizes
from cardsieve.operators.columns import union_all, select_usable_rows
from cardsieve.operators.moments import column_moments
from cardsieve.operators.neighbours import find_nearest_neighbours
from cardsieve.operators.sampling import class_lookup_expr, split_train_test
from cardsieve.plans.drift_checks import draw_baseline
from cardsieve.plans.training import write_training_set
from cardsieve.schema import FEATURES, LABEL, ROW_ID
from cardsieve.sources.scratch import new_folder
from cardsieve.sources.tables import read_table, create_small_dataframe

_Z_COLUMNS = [scaled_column_name(feature) for feature in FEATURES]
_SCALER_TYPES = {
    "feature": "string",
    "input_pos": "int",
    "n": "bigint",
    "mean": "double",
    "std": "double",
    "scale": "double",
}


def _read_usable_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_usable_rows(read_table(spark, data_dir, "card_transactions"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80:20 split of the usable payments with exact per-class sizes."""
    split = split_train_test(_read_usable_payments(spark, data_dir))
    test_size_expr = f"{class_lookup_expr(split.test_sizes)} AS class_test_rows"
    return split.rows.selectExpr(ROW_ID, LABEL, test_size_expr, "subset")


def fit_feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on all usable payments, save it and return its per-feature statistics."""
    payments = _read_usable_payments(spark, data_dir)
    scaler = Scaler.fit(payments, FEATURES)
    row_count = payments.count()
    scaler.save(spark, f"{new_folder(spark, 'scaler')}/scaler.json")
    records = [
        {**asdict(stats), "input_pos": position, "n": row_count, "scale": stats.scale}
        for position, stats in enumerate(scaler.inputs)
    ]
    return create_small_dataframe(spark, records if row_count else [], _SCALER_TYPES)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features of every usable payment to z-scores."""
    payments = _read_usable_payments(spark, data_dir)
    return Scaler.fit(payments, FEATURES).transform(payments)


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact five nearest same-class neighbours of each minority-class payment."""
    standardized = standardize_features(spark, data_dir)
    return find_nearest_neighbours(
        filter_minority_class(standardized, class_sizes(standardized)), _Z_COLUMNS
    )


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per minority-class payment, with recall >= 90%."""
    standardized = standardize_features(spark, data_dir)
    minority = filter_minority_class(standardized, class_sizes(standardized))
    return find_nearest_neighbours(minority, _Z_COLUMNS, recall=0.9)


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate SMOTE rows to balance the classes, each with the two payments it interpolates."""
    standardized = standardize_features(spark, data_dir)
    return synthetic_rows(standardized, _Z_COLUMNS, class_sizes(standardized))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each usable payment so that both classes have the same total weight."""
    payments = _read_usable_payments(spark, data_dir)
    return with_class_weights(payments.select(ROW_ID, LABEL), class_sizes(payments))


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the preprocessed training and test tables and return their summary statistics."""
    payments = read_table(spark, data_dir, "card_transactions")
    train, test = write_training_set(payments, new_folder(spark, "training-set"))
    combined = union_all(
        [
            train.selectExpr("*", "if(synthetic, 'synthetic', 'train') AS subset"),
            test.selectExpr("*", "'test' AS subset"),
        ]
    ).withColumnsRenamed(dict(zip(_Z_COLUMNS, FEATURES)))
    fraud_counts = combined.groupBy("subset").agg(
        *aliased_columns(n_frauds=f"count_if({LABEL} = 1)")
    )
    summary = column_moments(combined, FEATURES, ["subset"], "stddev_pop").join(
        fraud_counts, "subset"
    )
    return summary.selectExpr(
        "subset",
        "column_name AS feature",
        "n AS n_rows",
        "n_frauds",
        "mean AS z_mean",
        "std AS z_std",
    )


def sample_drift_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a 10% stratified sample as a new drift baseline and write it as CSV."""
    payments = read_table(spark, data_dir, "card_transactions")
    return draw_baseline(payments, new_folder(spark, "baseline"))
