"""Streaming jobs that score payments from the transaction topic and the request log."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from cardsieve.functions.sql_text import quoted
from cardsieve.models.model import FraudModel, version_as_of
from cardsieve.models.registry import ModelSource
from cardsieve.operators.alerts import ALERT_TYPES, build_fraud_alerts
from cardsieve.operators.columns import collect_distinct_values, union_all
from cardsieve.operators.prediction_messages import encode_predictions
from cardsieve.operators.transaction_messages import (
    DECODED_TYPES,
    REJECTED_TYPES,
    select_accepted_payments,
    select_rejected_messages,
    parse_transaction_messages,
)
from cardsieve.plans.scoring import SCORE_TYPES, ScoreRequestHandler
from cardsieve.session import map_concurrently, use_all_cores
from cardsieve.sources.scratch import cached, materialize
from cardsieve.sources.tables import AppendTable, create_small_dataframe
from cardsieve.sources.topics import Topic
from cardsieve.streaming.job import StreamJob

SCORED_TYPES = {**DECODED_TYPES, **SCORE_TYPES}
SCORED_KEY = ("msg_offset", "row_pos")


class RowSink(Protocol):
    """A file or database table that supports idempotent batch writes."""

    def write(self, df: DataFrame, label: str | None = None) -> None: ...


class ModelInForce:
    """Scores each message with the latest model version as of its append time.

    The source is polled on every batch, so new versions are picked up without a restart, while
    replayed messages get the same version as before. Each version is loaded once and cached.
    """

    def __init__(self, source: ModelSource) -> None:
        self._source = source
        self._loaded: dict[int, FraudModel] = {}

    def score(self, payments: DataFrame) -> DataFrame:
        version_expr = version_as_of(self._source.created(), "appended_at")
        versioned = materialize(
            payments.selectExpr("*", f"{version_expr} AS model_version")
        )
        versions = collect_distinct_values(versioned, "model_version")
        new_versions = [version for version in versions if version not in self._loaded]
        self._loaded.update(
            zip(
                new_versions,
                map_concurrently(
                    payments.sparkSession, self._source.load, new_versions
                ),
            )
        )
        unscored = versioned.filter("model_version IS NULL").selectExpr(
            "*", "double(NULL) AS score", "bigint(NULL) AS prediction"
        )
        scored = [
            self._loaded[version].score(versioned.filter(f"model_version = {version}"))
            for version in versions
        ]
        return union_all([unscored, *scored])


class MessageValidator(StreamJob):
    """Writes messages that cannot be decoded to ``quarantine`` for repair and replay."""

    def __init__(self, messages: DataFrame, job_dir: str) -> None:
        super().__init__(messages, job_dir)
        self.quarantine = AppendTable(
            self.spark, f"{job_dir}/quarantine", REJECTED_TYPES
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        self.quarantine.write(
            select_rejected_messages(
                parse_transaction_messages(use_all_cores(batch_df))
            ),
            label,
        )


class TransactionScorer(MessageValidator):
    """Decodes and scores every payment, then publishes and stores predictions and writes alerts.

    Scored rows are published to ``topic``, if set, and then written to ``tables`` (by default the
    job's own ``predictions``). Late and redelivered messages are scored like any other.
    """

    stored_types = SCORED_TYPES

    def __init__(
        self,
        messages: DataFrame,
        model: FraudModel | ModelInForce,
        job_dir: str,
        topic: Topic | None = None,
        tables: Sequence[RowSink] | None = None,
    ) -> None:
        super().__init__(messages, job_dir)
        if isinstance(model, FraudModel):
            model.scaler.require_inputs(
                create_small_dataframe(self.spark, [], DECODED_TYPES)
            )
        self.predictions = AppendTable(
            self.spark, f"{job_dir}/predictions", self.stored_types
        )
        self.alerts = AppendTable(self.spark, f"{job_dir}/alerts", ALERT_TYPES)
        self._model, self._topic = model, topic
        self._tables = [self.predictions] if tables is None else tables

    def process(self, batch_df: DataFrame, label: str) -> None:
        messages = use_all_cores(batch_df, "msg_offset")
        with cached(self._model.score(parse_transaction_messages(messages))) as parsed:
            self.quarantine.write(select_rejected_messages(parsed), label)
            scored = select_accepted_payments(parsed)
            if self._topic is not None:
                self._topic.publish(encode_predictions(scored), label)
            for table in self._tables:
                table.write(scored.selectExpr(*map(quoted, self.stored_types)), label)
            self.alerts.write(build_fraud_alerts(scored), label)


class RequestResponder(StreamJob):
    """Processes a stream of scoring requests with a :class:`ScoreRequestHandler`."""

    def __init__(self, requests: DataFrame, model: FraudModel, job_dir: str) -> None:
        super().__init__(requests, job_dir)
        self.desk = ScoreRequestHandler(self.spark, model, job_dir)

    def process(self, batch_df: DataFrame, label: str) -> None:
        self.desk.answer(batch_df, label)
