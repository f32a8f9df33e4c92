"""Batch scoring of tables and logged requests, and rescoring after a model rollback."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardsieve.models.model import FraudModel
from cardsieve.models.registry import ModelRegistry
from cardsieve.operators.joins import filter_new_records
from cardsieve.operators.score_requests import (
    INVALID_REQUEST_TYPES,
    RESPONSE_TYPES,
    validate_requests,
    select_invalid_requests,
    explode_request_rows,
    responses,
)
from cardsieve.schema import ROW_ID
from cardsieve.sources.scratch import materialize, scratch_scope
from cardsieve.sources.tables import AppendTable, UpsertTable, write_table

SCORE_TYPES = {"model_version": "bigint", "score": "double", "prediction": "bigint"}


def write_scores(
    payments: DataFrame, model: FraudModel, path: str, key_column: str = ROW_ID
) -> DataFrame:
    """Score a table and write each row's key, payment ID, model version, score and prediction."""
    return write_table(
        model.score(payments).select(key_column, "trans_num", *SCORE_TYPES), path
    )


class ScoreRequestHandler:
    """Scores requests into a ``responses`` table and quarantines invalid requests."""

    def __init__(self, spark: SparkSession, model: FraudModel, output_dir: str) -> None:
        self._model = model
        create_table = partial(AppendTable, spark, sorted_by="request_id")
        self.responses = create_table(f"{output_dir}/responses", RESPONSE_TYPES)
        self.quarantine = create_table(
            f"{output_dir}/quarantine", INVALID_REQUEST_TYPES
        )

    def answer(self, requests: DataFrame, batch_label: str | None = None) -> None:
        """Process requests idempotently, skipping those handled by an earlier call."""
        with scratch_scope():
            validated_df = materialize(validate_requests(requests))
            invalid_df = filter_new_records(
                select_invalid_requests(validated_df),
                self.quarantine.read(),
                "request_id",
            )
            self.quarantine.write(invalid_df, batch_label)
            pending_df = filter_new_records(
                validated_df, self.responses.read(), "request_id"
            )
            self.responses.write(
                responses(self._model.score(explode_request_rows(pending_df))),
                batch_label,
            )


class ServingScoreTable(UpsertTable):
    """The serving model's score for each stored payment, recomputed on rollback."""

    def __init__(self, registry: ModelRegistry, path: str) -> None:
        column_types = {
            "log_id": "bigint",
            "trans_num": "string",
            **SCORE_TYPES,
            "withdrawn_prediction": "bigint",
        }
        super().__init__(registry.spark, path, column_types, ["log_id"])
        self._registry = registry

    def fill(self, payments: DataFrame) -> None:
        """Score all payments with the serving model and upsert the results."""
        self.write(
            self._scored(payments).selectExpr("*", "NULL AS withdrawn_prediction")
        )

    def roll_back(self, payments: DataFrame) -> None:
        """Roll back the serving version, leaving it registered, and rescore the existing rows."""
        rolled_back_version = self._registry.serving_version()
        self._registry.serve(
            self._registry.fallback_version(),
            f"rollback from version {rolled_back_version}",
        )
        self.correct(payments)

    def correct(self, payments: DataFrame) -> None:
        """Rescore existing rows with the serving model. Idempotent; never inserts rows."""
        existing_df = self.read().selectExpr(
            "log_id", "struct(model_version, prediction, withdrawn_prediction) AS old"
        )
        previous_prediction_expr = """if(old.model_version = model_version,
            coalesce(old.withdrawn_prediction, old.prediction), old.prediction)"""
        self.write(
            self._scored(payments)
            .join(existing_df, "log_id")
            .selectExpr("*", f"{previous_prediction_expr} AS withdrawn_prediction")
        )

    def _scored(self, payments: DataFrame) -> DataFrame:
        return (
            self._registry.serving_model()
            .score(payments)
            .select("log_id", "trans_num", *SCORE_TYPES)
        )
