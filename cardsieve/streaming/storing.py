"""Streaming jobs that update the prediction table from the prediction topic and verifications."""

from pyspark.sql import DataFrame

from cardsieve.functions.times import UTC_NOW
from cardsieve.operators.feedback import get_latest_verdicts
from cardsieve.operators.joins import (
    lookup_join,
    filter_new_records,
    filter_by_batch_keys,
)
from cardsieve.operators.prediction_messages import (
    select_prediction_records,
    parse_prediction_messages,
)
from cardsieve.operators.prediction_table import first_per_key
from cardsieve.operators.transaction_messages import (
    REJECTED_TYPES,
    select_rejected_messages,
)
from cardsieve.schema import LOG_TYPES, VERIFICATION_TYPES
from cardsieve.session import use_all_cores
from cardsieve.sources.scratch import cached, materialize
from cardsieve.sources.tables import AppendTable, UpsertTable
from cardsieve.streaming.job import StreamJob

_STORED_TYPES = {**LOG_TYPES, "msg_offset": "bigint"}
_VERIFICATION_COLUMNS = ("confirmed_at", "verification_id", "true_value")


class PredictionArchiver(StreamJob):
    """Appends every row from the prediction topic to ``predictions``.

    These rows carry their message's ``msg_offset``, whereas prediction log rows have a ``log_id``.
    """

    def __init__(self, messages: DataFrame, job_dir: str) -> None:
        super().__init__(messages, job_dir)
        self.predictions = AppendTable(
            self.spark, f"{job_dir}/predictions", _STORED_TYPES
        )
        self.quarantine = AppendTable(
            self.spark, f"{job_dir}/quarantine", REJECTED_TYPES
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        with cached(parse_prediction_messages(use_all_cores(batch_df))) as parsed:
            self.quarantine.write(select_rejected_messages(parsed), label)
            extra_cols = ["NULL AS log_id", "NULL AS score", f"{UTC_NOW} AS stored_at"]
            self.predictions.write(
                self._rows_to_store(parsed).selectExpr("*", *extra_cols), label
            )

    def _rows_to_store(self, parsed: DataFrame) -> DataFrame:
        return parsed.filter("row_key IS NOT NULL")


class PredictionMerger(PredictionArchiver):
    """Inserts payments not already in the table, keeping the earliest message for each.

    Prediction log rows are never updated. A row inserted from the topic is replaced if a message
    with a lower offset arrives later.
    """

    def __init__(self, messages: DataFrame, job_dir: str) -> None:
        super().__init__(messages, job_dir)
        key = ["log_id", "trans_num"]
        self.predictions = UpsertTable(
            self.spark, self.predictions.path, _STORED_TYPES, key, sorted_by="trans_num"
        )

    def start_from(self, prediction_log: DataFrame) -> None:
        """Bootstrap the table from an existing prediction log. Subsequent calls are no-ops."""
        self.predictions.load(
            prediction_log.selectExpr("*", "NULL AS msg_offset"), "log"
        )

    def inserted(self) -> DataFrame:
        """Return the rows inserted from the topic."""
        return self.predictions.newest(
            self.predictions.history().filter("log_id IS NULL")
        )

    def _rows_to_store(self, parsed: DataFrame) -> DataFrame:
        numeric_row_key = "try_cast(row_key AS decimal(38, 0))"
        order_by = [
            "msg_offset",
            f"{numeric_row_key} IS NULL",
            numeric_row_key,
            "row_key",
        ]
        deduplicated = materialize(
            first_per_key(select_prediction_records(parsed), ["trans_num"], order_by)
        )
        logged_rows_first = f"coalesce(msg_offset, {-(2**63)}L)"
        return filter_new_records(
            deduplicated, self.predictions.history(), "trans_num", logged_rows_first
        )


class VerificationMerger(StreamJob):
    """Upserts verdicts into ``predictions``, keeping the latest regardless of arrival order."""

    def __init__(self, verifications: DataFrame, job_dir: str) -> None:
        super().__init__(verifications, job_dir)
        types = LOG_TYPES | VERIFICATION_TYPES
        self.predictions = UpsertTable(
            self.spark,
            f"{job_dir}/predictions",
            types,
            ["log_id"],
            sorted_by="trans_num",
        )

    def start_from(self, prediction_log: DataFrame) -> None:
        """Bootstrap the table with unverified rows. Subsequent calls are no-ops."""
        null_verdict_cols = [f"NULL AS {name}" for name in _VERIFICATION_COLUMNS]
        self.predictions.load(prediction_log.selectExpr("*", *null_verdict_cols), "log")

    def process(self, batch_df: DataFrame, label: str) -> None:
        verdict = f"struct({', '.join(_VERIFICATION_COLUMNS)})"
        incoming = get_latest_verdicts(batch_df).selectExpr(
            "trans_num", f"{verdict} AS arrived"
        )
        history = filter_by_batch_keys(
            self.predictions.history(), batch_df, "trans_num"
        )
        matched = lookup_join(
            history, incoming, "trans_num", "log_id", batch_df.count()
        )
        # Nulls sort first in struct comparisons, so any verdict supersedes a missing one.
        outdated = self.predictions.newest(matched).filter(f"arrived > {verdict}")
        self.predictions.write(
            outdated.drop(*_VERIFICATION_COLUMNS).select("*", "arrived.*"), label
        )

    def verified(self) -> DataFrame:
        """Return verified rows, with ``correct`` marking predictions that match the verdict."""
        df = self.predictions.newest(
            self.predictions.history().filter("true_value IS NOT NULL")
        )
        return df.selectExpr("*", "prediction = true_value AS correct")
