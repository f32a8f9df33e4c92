"""Ingestion jobs that load CSV exports into a typed table and publish feed responses to a topic."""

from pyspark.sql import DataFrame

from cardsieve.operators.transaction_messages import responses_to_messages
from cardsieve.schema import FEED_RESPONSE_TYPES
from cardsieve.session import use_all_cores
from cardsieve.sources.csv_exports import (
    LOADED_LINE_TYPES,
    REJECTED_LINE_TYPES,
    validate_lines,
    select_valid_lines,
    select_rejected_lines,
)
from cardsieve.sources.drop_folder import DropFolder
from cardsieve.sources.scratch import cached
from cardsieve.sources.tables import AppendTable
from cardsieve.sources.topics import Topic
from cardsieve.streaming.job import StreamJob


class ExportLoader(StreamJob):
    """Loads each export once into ``payments``, routing invalid lines to ``quarantine``."""

    def __init__(self, exports: DropFolder, job_dir: str) -> None:
        super().__init__(exports.stream_lines(), job_dir)
        self.payments = AppendTable(
            self.spark, f"{job_dir}/payments", LOADED_LINE_TYPES
        )
        self.quarantine = AppendTable(
            self.spark, f"{job_dir}/quarantine", REJECTED_LINE_TYPES
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        with cached(validate_lines(batch_df)) as validated:
            self.payments.write(select_valid_lines(validated), label)
            self.quarantine.write(select_rejected_lines(validated), label)


class FeedPublisher(StreamJob):
    """Publishes landed feed responses to a topic, routing malformed JSON to ``quarantine``."""

    def __init__(self, responses: DataFrame, topic: Topic, job_dir: str) -> None:
        super().__init__(responses, job_dir)
        self._topic = topic
        self.quarantine = AppendTable(
            self.spark,
            f"{job_dir}/quarantine",
            {**FEED_RESPONSE_TYPES, "reason": "string"},
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        with cached(responses_to_messages(use_all_cores(batch_df))) as messages:
            self._topic.publish(messages.filter("msg_value IS NOT NULL"), label)
            malformed = messages.filter("msg_value IS NULL").selectExpr(
                "msg_offset AS response_id",
                "appended_at AS fetched_at",
                "body",
                "'malformed' AS reason",
            )
            self.quarantine.write(malformed, label)
