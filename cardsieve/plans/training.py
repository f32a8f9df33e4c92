"""Training job: split, scale, balance, fit, evaluate and register.

The scaler and synthetic rows are derived from the training split only, to prevent data leakage.
"""

import sys
from collections.abc import Mapping
from dataclasses import dataclass, replace
from fractions import Fraction
from operator import call

from pyspark.sql import DataFrame, Row

from cardsieve.models.fitting import ForestSettings, fit_forest
from cardsieve.models.model import FraudModel
from cardsieve.models.registry import ModelRegistry
from cardsieve.models.runs import Run, RunTable
from cardsieve.models.scaler import Scaler
from cardsieve.operators.balancing import (
    OVERSAMPLING_SEED,
    minority_label,
    synthetic_rows_needed,
    synthetic_rows,
    with_class_weights,
)
from cardsieve.operators.columns import feature_columns, union_all, select_usable_rows
from cardsieve.operators.evaluation import (
    METRICS,
    OUTCOMES,
    to_confusion_matrix,
    evaluate,
    roc_points,
    score_counts,
)
from cardsieve.operators.sampling import (
    SPLIT_SEED,
    TEST_FRACTION,
    Split,
    split_train_test,
)
from cardsieve.schema import LABEL
from cardsieve.session import map_concurrently
from cardsieve.sources.scratch import materialize, scratch_scope
from cardsieve.sources.tables import create_small_dataframe, write_table

# Maps each metric's name in the run table to its evaluation column.
LOGGED_METRICS = {
    "Accuracy": "accuracy",
    "Precision": "precision",
    "Recall": "recall",
    "F1 Score": "f1",
    "ROC AUC Score": "roc_auc",
}
SUMMARY_TYPES = {
    **dict.fromkeys(
        ["train_rows", "synthetic_rows", "test_rows", "test_frauds", *OUTCOMES],
        "bigint",
    ),
    **dict.fromkeys([*METRICS, "roc_auc"], "double"),
}


@dataclass(frozen=True)
class TrainingSettings:
    """Configuration that, together with the input data, fully determines a training run."""

    forest: ForestSettings = ForestSettings()
    test_share: Fraction = TEST_FRACTION
    split_seed: int = SPLIT_SEED
    oversampling_seed: int = OVERSAMPLING_SEED
    author: str = "cardsieve"

    def split(self, payments: DataFrame) -> Split:
        """Split the usable payments into training and test sets.

        Their numeric columns are materialized to a scratch table so the source is read only once.
        """
        return split_train_test(
            materialize(select_usable_rows(payments)), self.test_share, self.split_seed
        )


@dataclass(frozen=True)
class BalancedSet:
    """Standardized training rows plus ``synthetic`` rows, with their combined class counts."""

    scaler: Scaler
    rows: DataFrame
    sizes: Mapping[int, int]

    @classmethod
    def of(
        cls,
        train_df: DataFrame,
        class_counts: Mapping[int, int],
        seed: int = OVERSAMPLING_SEED,
    ) -> "BalancedSet":
        scaler = Scaler.fit(train_df, feature_columns(train_df))
        scaled_df = scaler.transform(train_df)
        synthetic_df = synthetic_rows(scaled_df, scaler.z_columns, class_counts, seed)
        synthetic_df = synthetic_df.select("synthetic_no", LABEL, *scaler.z_columns)
        balanced_df = union_all(
            [
                scaled_df.selectExpr("*", "false AS synthetic"),
                synthetic_df.selectExpr("*", "true AS synthetic"),
            ]
        )
        minority = minority_label(class_counts)
        return cls(
            scaler,
            balanced_df,
            {
                **class_counts,
                minority: class_counts[minority] + synthetic_rows_needed(class_counts),
            },
        )

    def fit(self, settings: ForestSettings) -> FraudModel:
        return fit_weighted_forest(self.scaler, self.rows, self.sizes, settings)


def fit_weighted_forest(
    scaler: Scaler,
    scaled_df: DataFrame,
    class_counts: Mapping[int, int],
    settings: ForestSettings,
) -> FraudModel:
    """Fit a random forest with balanced class weights."""
    weighted_df = with_class_weights(scaled_df, class_counts)
    return FraudModel(
        scaler, fit_forest(weighted_df, scaler.features, class_counts, settings)
    )


def fit_model(
    split: Split, settings: TrainingSettings = TrainingSettings()
) -> FraudModel:
    """Scale and balance the training split, then fit a model on it."""
    with scratch_scope():
        balanced = BalancedSet.of(
            split.train, split.train_sizes, settings.oversampling_seed
        )
        return balanced.fit(settings.forest)


def write_training_set(
    payments: DataFrame,
    output_dir: str,
    settings: TrainingSettings = TrainingSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Write and return the balanced ``train`` table and the ``test`` table; save their scaler."""
    spark = payments.sparkSession
    with scratch_scope():
        split = settings.split(payments)
        balanced = BalancedSet.of(
            split.train, split.train_sizes, settings.oversampling_seed
        )
        balanced.scaler.save(spark, f"{output_dir}/scaler.json")
        test_df = balanced.scaler.transform(split.test)
        return write_table(balanced.rows, f"{output_dir}/train"), write_table(
            test_df, f"{output_dir}/test"
        )


@dataclass(frozen=True)
class TrainingResult:
    """The registered model, its train/test split, and a one-row summary of counts and metrics.

    ``test_scores`` holds the persisted label, score and prediction for every test row.
    """

    model: FraudModel
    split: Split
    summary: DataFrame
    test_scores: DataFrame


class Trainer:
    """Trains and registers models, writing the run table and run artifacts to ``output_dir``."""

    def __init__(
        self,
        registry: ModelRegistry,
        output_dir: str,
        settings: TrainingSettings = TrainingSettings(),
    ) -> None:
        self.registry, self.settings = registry, settings
        self.runs = RunTable(registry.spark, f"{output_dir}/runs")
        self._folder = output_dir

    def artifacts(self, run_id: str) -> str:
        """Return the artifact directory for a run."""
        return f"{self._folder}/artifacts/{run_id}"

    def train(self, payments: DataFrame, run: Run | None = None) -> TrainingResult:
        """Fit, evaluate and register the next model version without deploying it."""
        run = run or Run()
        with run.timed("total_run_time"), scratch_scope():
            with run.timed("preprocess_data_time"):
                split = self.settings.split(payments)
                balanced = BalancedSet.of(
                    split.train, split.train_sizes, self.settings.oversampling_seed
                )
            with run.timed("train_model_time"):
                model = balanced.fit(self.settings.forest)
            with run.timed("evaluate_model_time"):
                artifact_dir = self.artifacts(run.run_id)
                scored_df = model.score(split.test).select(LABEL, "score", "prediction")
                test_scores = write_table(scored_df, f"{artifact_dir}/test_scores")
                metrics = self._evaluate(test_scores, artifact_dir)
            with run.timed("log_model_time"):
                model = self.registry.register(replace(model, run_id=run.run_id))

        row_counts = {
            **split.counts,
            "synthetic_rows": synthetic_rows_needed(split.train_sizes),
        }
        run.params["Train set size"] = sum(balanced.sizes.values())
        run.params["Test set size"] = row_counts["test_rows"]
        run.params["N Estimators"] = self.settings.forest.trees
        for name, metric in LOGGED_METRICS.items():
            run.metrics[name] = (
                None if metrics[metric] is None else round(metrics[metric], 2)
            )
        run.tags.update({"Author": self.settings.author, "OS": sys.platform})
        self.runs.record(run)
        summary_df = create_small_dataframe(
            payments.sparkSession, [row_counts | metrics.asDict()], SUMMARY_TYPES
        )
        # The scratch table has been deleted, so point the returned split at the source payments.
        return TrainingResult(
            model,
            replace(split, source=select_usable_rows(payments)),
            summary_df,
            test_scores,
        )

    @staticmethod
    def _evaluate(test_scores: DataFrame, artifact_dir: str) -> Row:
        counts_df = score_counts(test_scores)

        def evaluate_and_write_confusion_matrix() -> Row:
            metrics_df = evaluate(counts_df)
            metrics = metrics_df.first()
            outcomes_df = create_small_dataframe(
                test_scores.sparkSession, [metrics.asDict()], dict(metrics_df.dtypes)
            )
            write_table(
                to_confusion_matrix(outcomes_df), f"{artifact_dir}/confusion_matrix"
            )
            return metrics

        def write_roc_curve() -> None:
            write_table(roc_points(counts_df), f"{artifact_dir}/roc_curve")

        return map_concurrently(
            test_scores.sparkSession,
            call,
            [evaluate_and_write_confusion_matrix, write_roc_curve],
        )[0]
