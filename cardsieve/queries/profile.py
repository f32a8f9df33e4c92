"""Data profiling queries for the training set."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import class_balance, profiling, sketches
from cardsieve.operators.columns import first_rows, numeric_columns
from cardsieve.plans.profiling import write_profile
from cardsieve.sources.scratch import new_folder
from cardsieve.sources.tables import read_table, write_table

TRIAL_ROWS = 5000
SEGMENT_COLUMNS = ("category", "state", "gender")
DESCRIPTIVE_COLUMNS = ("merchant", "category", "gender", "city", "state", "job")
DISTINCT_COLUMNS = ("cc_num", "trans_num", "merchant", "street", "city", "job")
FREQUENT_COLUMNS = (
    "cc_num",
    "merchant",
    "category",
    "city",
    "state",
    "job",
    "trans_num",
)


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profiling job to compute null rates and exact summary statistics per column."""
    payments = read_table(spark, data_dir, "card_transactions")
    return write_profile(payments, new_folder(spark, "profile"))["profile"]


def fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate among labelled payments."""
    return class_balance.fraud_share(read_table(spark, data_dir, "card_transactions"))


def distinct_ids_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row ID and class name of every labelled payment."""
    payments = read_table(spark, data_dir, "card_transactions")
    return class_balance.class_members(payments, unique_index=True)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, row count, percentage and rank of each class."""
    return class_balance.class_shares(distinct_ids_by_class(spark, data_dir))


def first_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and label of the first 5,000 rows, for a preview or trial run."""
    payments = read_table(spark, data_dir, "card_transactions")
    return first_rows(payments.select(*numeric_columns(payments)), TRIAL_ROWS)


def describe_features_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feature by class to show which separate fraud from legitimate payments."""
    return profiling.describe_by_class(read_table(spark, data_dir, "card_transactions"))


def rank_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build complete frequency tables for the descriptive text columns."""
    payments = read_table(spark, data_dir, "card_transactions")
    return profiling.frequency_tables(payments, DESCRIPTIVE_COLUMNS)


def fraud_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud rate and amount by category, state and gender, with all subtotals."""
    payments = read_table(spark, data_dir, "card_transactions")
    return class_balance.fraud_by_segment(payments, SEGMENT_COLUMNS)


def fraud_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments and frauds per one-degree grid cell for mapping fraud hotspots."""
    return class_balance.fraud_by_location(
        read_table(spark, data_dir, "card_transactions")
    )


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of every numeric column in one pass, with 0.001 relative rank error."""
    payments = read_table(spark, data_dir, "card_transactions")
    return sketches.estimate_quartiles(payments, numeric_columns(payments))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall distinct counts per column from stored monthly sketches."""
    payments = read_table(spark, data_dir, "card_transactions")
    monthly_sketches = sketches.build_monthly_distinct_sketches(
        payments, DISTINCT_COLUMNS
    )
    return sketches.estimate_distinct_counts(
        write_table(monthly_sketches, new_folder(spark, "sketches"))
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards, merchants and other values with a frequency above 1% in their column."""
    payments = read_table(spark, data_dir, "card_transactions")
    return sketches.find_frequent_values(payments, FREQUENT_COLUMNS)
