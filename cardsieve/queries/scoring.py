"""Queries that score tables, requests and the transaction stream with the registered models."""

from collections.abc import Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.sql_text import aliased_columns, quoted
from cardsieve.operators.columns import union_all
from cardsieve.operators.prediction_table import category_totals
from cardsieve.operators.score_requests import (
    validate_requests,
    select_invalid_requests,
)
from cardsieve.operators.transaction_messages import DECODED_TYPES
from cardsieve.plans.model_selection import compare_versions
from cardsieve.plans.scoring import (
    SCORE_TYPES,
    ScoreRequestHandler,
    ServingScoreTable,
    write_scores,
)
from cardsieve.queries.inputs import (
    load_current_model,
    feed_stream,
    load_published_models,
    create_seeded_registry,
    request_stream,
    transaction_stream,
)
from cardsieve.sources.replay import Instalments
from cardsieve.sources.scratch import new_folder
from cardsieve.sources.tables import read_table
from cardsieve.sources.topics import FolderTopic
from cardsieve.streaming.alerting import AlertFeed, EpisodeTracker
from cardsieve.streaming.application import FeedToStore
from cardsieve.streaming.monitoring import HourlyMetrics
from cardsieve.streaming.scoring import (
    ModelInForce,
    RequestResponder,
    RowSink,
    TransactionScorer,
)

SCORABLE_TABLES = ("card_transactions", "prediction_log", "drift_rows")
_DRILL_BATCHES = 3


def check_model_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each payment table for missing, mistyped or null inputs to the current model."""
    scaler = load_current_model(spark, data_dir).scaler
    reports = {
        name: scaler.signature_report(read_table(spark, data_dir, name))
        for name in SCORABLE_TABLES
    }
    return union_all(
        report.selectExpr(f"'{name}' AS table_name", "*")
        for name, report in reports.items()
    )


def score_transaction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full training set with the current model and write the results."""
    payments = read_table(spark, data_dir, "card_transactions")
    return write_scores(
        payments, load_current_model(spark, data_dir), new_folder(spark, "scores")
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every registered model on the training set and identify the best version."""
    payments = read_table(spark, data_dir, "card_transactions")
    return compare_versions(payments, load_published_models(spark, data_dir))


def roll_back_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the logged payments, roll back the model and rescore with the previous version."""
    payments = read_table(spark, data_dir, "prediction_log")
    score_table = ServingScoreTable(
        create_seeded_registry(spark, data_dir), new_folder(spark, "served-scores")
    )
    score_table.fill(payments)
    score_table.roll_back(payments)
    return score_table.read().selectExpr(
        "*", "NOT prediction <=> withdrawn_prediction AS changed"
    )


def answer_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row of each valid scoring request and return the stored responses."""
    handler = ScoreRequestHandler(
        spark, load_current_model(spark, data_dir), new_folder(spark, "requests")
    )
    handler.answer(read_table(spark, data_dir, "score_requests"))
    return handler.responses.read()


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the scoring requests as a stream and return the stored responses."""
    requests = request_stream(spark, data_dir)
    model = load_current_model(spark, data_dir)
    responder = RequestResponder(requests, model, new_folder(spark, "requests"))
    return responder.run().desk.responses.read()


def reject_bad_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring requests that do not match the feature schema, with the rejection reason."""
    return select_invalid_requests(
        validate_requests(read_table(spark, data_dir, "score_requests"))
    )


def _run_consumer(
    spark: SparkSession, data_dir: str, tables: Sequence[RowSink] | None = None
) -> tuple[TransactionScorer, FolderTopic]:
    output_dir = new_folder(spark, "scorer")
    topic = FolderTopic(spark, f"{output_dir}/topic")
    messages = transaction_stream(spark, data_dir)
    model = load_current_model(spark, data_dir)
    return TransactionScorer(messages, model, output_dir, topic, tables).run(), topic


def score_transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer on the transaction topic and return its prediction table."""
    scorer, _ = _run_consumer(spark, data_dir)
    return scorer.predictions.read().selectExpr(
        *map(quoted, DECODED_TYPES), "prediction"
    )


def publish_prediction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer on the transaction topic and return the published prediction messages."""
    _, topic = _run_consumer(spark, data_dir, tables=[])
    count_exprs = [
        f"int(headers['{name}']) AS {name}" for name in ("n_rows", "n_flagged")
    ]
    return topic.read().selectExpr("msg_offset", "msg_key", *count_exprs, "msg_value")


class _FaultInjectingTopic(FolderTopic):
    """A prediction topic that raises once, right after publishing, when ``stop_next`` is set."""

    stop_next = False

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        super().publish(messages, label)
        if self.stop_next:
            self.stop_next = False
            raise InterruptedError("recovery drill: stopped between topic and table")


def resume_scoring_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: fail the consumer between sink writes, restart it and count rows per sink."""
    messages = read_table(spark, data_dir, "transaction_messages")
    source = Instalments(messages, "msg_offset", _DRILL_BATCHES)
    output_dir = new_folder(spark, "recovery-drill")
    topic = _FaultInjectingTopic(spark, f"{output_dir}/topic")
    scorer = TransactionScorer(
        source.stream(), load_current_model(spark, data_dir), output_dir, topic
    )
    for batch_id in source.deliveries():
        topic.stop_next = failure_expected = batch_id == _DRILL_BATCHES // 2
        try:
            scorer.run()
        except StreamingQueryException:
            if topic.stop_next or not failure_expected:
                raise
            scorer.run()
    scorer.run()

    sinks = {
        "stored_rows": scorer.predictions.read(),
        "alert_rows": scorer.alerts.read(),
        "rejected_rows": scorer.quarantine.read(),
    }
    datasets = {**sinks, "published": topic.read(), "received": messages}
    tagged_offsets = union_all(
        df.selectExpr("msg_offset", f"'{name}' AS place")
        for name, df in datasets.items()
    )
    count_exprs = {name: f"count_if(place = '{name}')" for name in sinks}
    return tagged_offsets.groupBy("msg_offset").agg(
        *aliased_columns(**count_exprs, published="bool_or(place = 'published')")
    )


def run_feed_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from feed to prediction table and return totals by category."""
    output_dir = new_folder(spark, "application")
    application = FeedToStore(
        feed_stream(spark, data_dir), load_current_model(spark, data_dir), output_dir
    )
    return category_totals(application.run().archiver.predictions.read())


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the transaction topic, switching to each model version at its registration time."""
    model_scorer = ModelInForce(load_published_models(spark, data_dir))
    scorer = TransactionScorer(
        transaction_stream(spark, data_dir), model_scorer, new_folder(spark, "scorer")
    )
    return (
        scorer.run()
        .predictions.read()
        .select("msg_offset", "row_pos", "trans_num", *SCORE_TYPES)
    )


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per flagged payment on the topic, deduplicating redeliveries."""
    messages = transaction_stream(spark, data_dir)
    model = load_current_model(spark, data_dir)
    alerts = AlertFeed(messages, model, new_folder(spark, "alerts")).run().alerts.read()
    return alerts.drop("unix_time", "alert_key", "subject", "body")


def stream_card_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's alerts into episodes using a one-hour inactivity gap."""
    messages = transaction_stream(spark, data_dir)
    model = load_current_model(spark, data_dir)
    return (
        EpisodeTracker(messages, model, new_folder(spark, "episodes")).run().episodes()
    )


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed payments, flagged payments and true positives per event-time hour."""
    messages = transaction_stream(spark, data_dir)
    model = load_current_model(spark, data_dir)
    return (
        HourlyMetrics(messages, model, new_folder(spark, "hourly-metrics"))
        .run()
        .table.read()
    )
