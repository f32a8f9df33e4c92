"""A fraud model that bundles a feature scaler with its classifier."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cardsieve.functions.numbers import is_finite
from cardsieve.functions.sql_text import quoted
from cardsieve.models.scaler import Scaler

# A payment is flagged only when its score is strictly greater than this threshold.
DECISION_THRESHOLD = 0.5


class Classifier(Protocol):
    """Interface for a fraud model's classifier. The registry looks up the loader by ``kind``."""

    kind: str

    def with_score(self, df: DataFrame, input_exprs: Sequence[str]) -> DataFrame:
        """Add the fraud probability ``score`` from standardized inputs; null if any is null."""

    def save(self, spark: SparkSession, path: str) -> None: ...


class MLlibClassifier:
    """Wraps any fitted MLlib stage that maps a ``features`` vector to a ``probability`` vector."""

    kind = "mllib"

    def __init__(self, stage: Transformer) -> None:
        self.stage = stage

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MLlibClassifier":
        return cls(PipelineModel.read().session(spark).load(path).stages[0])

    def save(self, spark: SparkSession, path: str) -> None:
        PipelineModel([self.stage]).write().session(spark).save(path)

    def with_score(self, df: DataFrame, input_exprs: Sequence[str]) -> DataFrame:
        imputed = F.expr(
            f"array({', '.join(f'coalesce({expr}, 0D)' for expr in input_exprs)})"
        )
        has_all_inputs = F.expr(
            " AND ".join(f"({expr}) IS NOT NULL" for expr in input_exprs)
        )
        scored = self.stage.transform(
            df.withColumn("features", array_to_vector(imputed))
        )
        score = when(has_all_inputs, vector_to_array(col("probability"))[1])
        return scored.withColumn("score", score).selectExpr(
            *map(quoted, df.columns), "score"
        )


@dataclass(frozen=True)
class FraudModel:
    """Scores raw batch or streaming payments. The registry sets ``version`` and ``created_at``."""

    scaler: Scaler
    classifier: Classifier
    run_id: str | None = None
    version: int | None = None
    created_at: datetime | None = None

    def score(self, payments: DataFrame) -> DataFrame:
        """Add or replace ``model_version``, ``score`` and ``prediction``, without a shuffle.

        Inputs are resolved by name. Rows with a null, NaN or infinite input get a null score.
        """
        self.scaler.require_inputs(payments)
        input_exprs = [
            f"CASE WHEN {is_finite(quoted(spec.feature))} THEN {spec.standardized} END"
            for spec in self.scaler.inputs
        ]
        scored = self.classifier.with_score(
            payments.drop("model_version", "score", "prediction"), input_exprs
        )
        return scored.selectExpr(
            "* EXCEPT (score)",
            f"bigint({'NULL' if self.version is None else self.version}) AS model_version",
            "score",
            f"bigint(score > {DECISION_THRESHOLD}D) AS prediction",
        )


def version_as_of(creation_times: Mapping[int, datetime], timestamp_col: str) -> str:
    """Build a SQL expression for the latest version registered at or before ``timestamp_col``.

    Ties resolve to the highest version.
    """
    newest_first = sorted(
        ((ts, version) for version, ts in creation_times.items()), reverse=True
    )
    cases = [
        f"WHEN {timestamp_col} >= TIMESTAMP_NTZ '{ts}' THEN {version}L"
        for ts, version in newest_first
    ]
    return f"CASE {' '.join(cases)} END" if cases else "bigint(NULL)"
