"""Queries on the prediction table: verified outcomes, training data and analyst reports."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import feedback, model_watch, prediction_table
from cardsieve.plans.retraining import request_retraining, monitor_accuracy
from cardsieve.plans.training_versions import TrainingSetVersions
from cardsieve.sources.replay import Instalments
from cardsieve.sources.scratch import new_folder
from cardsieve.sources.tables import PartitionedTable, read_table, write_table
from cardsieve.streaming.storing import VerificationMerger

_VERIFICATION_BATCHES = 3


def _read_log_and_verifications(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "prediction_log"), read_table(
        spark, data_dir, "verifications"
    )


def attach_true_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prediction table with each row's verified outcome."""
    verified = feedback.with_true_values(*_read_log_and_verifications(spark, data_dir))
    stored = write_table(verified, new_folder(spark, "verified-predictions"))
    return stored.select(
        "log_id", "trans_num", "prediction", "true_value", "confirmed_at"
    )


def merge_verification_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the verifications into a copy of the prediction table in micro-batches."""
    prediction_log, verifications = _read_log_and_verifications(spark, data_dir)
    source = Instalments(verifications, "verification_id", _VERIFICATION_BATCHES)
    merger = VerificationMerger(
        source.stream(), new_folder(spark, "verification-merger")
    )
    merger.start_from(prediction_log)
    for _ in source.deliveries():
        merger.run()
    return merger.verified().select(
        "log_id",
        "trans_num",
        "verification_id",
        "true_value",
        "confirmed_at",
        "correct",
    )


def accuracy_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly metrics against verified outcomes, alerting on weeks below 90% accuracy."""
    alerts_dir = new_folder(spark, "accuracy-alerts")
    return monitor_accuracy(*_read_log_and_verifications(spark, data_dir), alerts_dir)


def retraining_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the weeks in which low accuracy or newly verified payments trigger retraining."""
    training_set = read_table(spark, data_dir, "card_transactions")
    requests_dir = new_folder(spark, "retraining-requests")
    return request_retraining(
        *_read_log_and_verifications(spark, data_dir), training_set, requests_dir
    )


def extend_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the training set extended with verified payments not already in it."""
    training_set = read_table(spark, data_dir, "card_transactions")
    new_rows = feedback.get_new_training_rows(
        training_set, *_read_log_and_verifications(spark, data_dir)
    )
    extended = feedback.append_training_rows(training_set, new_rows)
    return write_table(extended, new_folder(spark, "extended-training-set"))


def version_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly versions of the training set and summarize the changes in each."""
    versions = TrainingSetVersions(spark, new_folder(spark, "training-versions"))
    training_set = read_table(spark, data_dir, "card_transactions")
    versions.update(training_set, *_read_log_and_verifications(spark, data_dir))
    return versions.changes()


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged payments awaiting verification, ranked by descending fraud score."""
    return feedback.build_review_queue(*_read_log_and_verifications(spark, data_dir))


def scoring_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily latency from payment to stored prediction, including tail percentiles."""
    return model_watch.daily_latency(read_table(spark, data_dir, "prediction_log"))


def daily_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write totals of logged and flagged payments per category, partitioned by payment date."""
    totals = prediction_table.daily_totals(
        read_table(spark, data_dir, "prediction_log")
    )
    report = PartitionedTable(
        spark, new_folder(spark, "daily-report"), dict(totals.dtypes), "pay_date"
    )
    report.write(totals)
    return report.read()


def top_flagged_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by flagged payment count for each week."""
    return prediction_table.most_flagged_merchants(
        read_table(spark, data_dir, "prediction_log")
    )
