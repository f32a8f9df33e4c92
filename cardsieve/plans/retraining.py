"""Accuracy alerts, retraining requests and champion/challenger promotion from verified labels."""

import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from cardsieve.models.model import FraudModel
from cardsieve.models.runs import Run
from cardsieve.operators.columns import select_usable_rows
from cardsieve.operators.feedback import (
    ACCURACY_FLOOR,
    get_new_training_rows,
    weekly_accuracy,
    weekly_retraining_triggers,
    append_training_rows,
)
from cardsieve.plans.model_selection import Trial, run_trials
from cardsieve.plans.training import Trainer
from cardsieve.sources.scratch import materialize_summary, scratch_scope
from cardsieve.sources.tables import AppendTable, write_table


def _append_new_weeks(weekly_df: DataFrame, path: str) -> None:
    table = AppendTable(weekly_df.sparkSession, path, dict(weekly_df.dtypes))
    table.write(weekly_df.join(table.read(), "week_start", "left_anti").coalesce(1))


def monitor_accuracy(
    predictions: DataFrame,
    verifications: DataFrame,
    alerts_path: str,
    min_accuracy: float = ACCURACY_FLOOR,
) -> DataFrame:
    """Report weekly accuracy and idempotently write one alert per week below ``min_accuracy``."""
    accuracy_df = materialize_summary(
        weekly_accuracy(predictions, verifications, min_accuracy)
    )
    body_expr = "concat('Accuracy in the week of ', week_start, ' is ', round(accuracy, 3), '.')"
    alerts_df = accuracy_df.filter("below_floor").selectExpr(
        "week_start",
        "accuracy",
        "'Model accuracy has fallen' AS subject",
        f"{body_expr} AS body",
    )
    _append_new_weeks(alerts_df, alerts_path)
    return accuracy_df


def request_retraining(
    predictions: DataFrame,
    verifications: DataFrame,
    training_df: DataFrame,
    requests_path: str,
) -> DataFrame:
    """Report weekly retraining triggers and write one request, with reasons, per triggered week."""
    triggers_df = materialize_summary(
        weekly_retraining_triggers(predictions, verifications, training_df)
    )
    reasons_expr = "array_compact(array(if(on_accuracy, 'accuracy', NULL), if(on_new_data, 'new_data', NULL)))"
    _append_new_weeks(
        triggers_df.filter("on_accuracy OR on_new_data").selectExpr(
            "week_start", f"{reasons_expr} AS reasons"
        ),
        requests_path,
    )
    return triggers_df


def compute_roc_aucs(
    test_df: DataFrame, *models: FraudModel, first_scores: DataFrame | None = None
) -> list[float | None]:
    """Return each model's ROC AUC on ``test_df``, reusing any ``first_scores`` for the first."""
    trials = [
        Trial({"place": index}, model, test_df, None if index else first_scores)
        for index, model in enumerate(models)
    ]
    metrics_df = run_trials(test_df.sparkSession, trials, place="int")
    return [auc for _, auc in sorted(metrics_df.select("place", "roc_auc").collect())]


@dataclass(frozen=True)
class PromotionDecision:
    """Result of comparing a retrained model with the serving model, and the version to serve."""

    original_rows: int
    verified_rows: int
    test_rows: int
    test_frauds: int
    current_version: int
    new_auc: float | None
    current_auc: float | None
    promoted: bool
    serving_version: int


PROMOTION_TYPES = {
    **dict.fromkeys(
        [
            "original_rows",
            "verified_rows",
            "test_rows",
            "test_frauds",
            "current_version",
        ],
        "bigint",
    ),
    "new_auc": "double",
    "current_auc": "double",
    "promoted": "boolean",
    "serving_version": "bigint",
}


def retrain_and_promote(
    trainer: Trainer,
    training_df: DataFrame,
    predictions: DataFrame,
    verifications: DataFrame,
) -> PromotionDecision:
    """Run :func:`train_and_evaluate_challenger` and deploy the challenger if it qualifies."""
    retraining_id = uuid.uuid4().hex
    with scratch_scope():
        verified_df = get_new_training_rows(training_df, predictions, verifications)
        decision = train_and_evaluate_challenger(
            trainer, training_df, verified_df, retraining_id
        )
    if decision.promoted:
        trainer.registry.serve(
            decision.serving_version, f"promoted in contest {retraining_id}"
        )
    return decision


def train_and_evaluate_challenger(
    trainer: Trainer, training_df: DataFrame, verified_df: DataFrame, retraining_id: str
) -> PromotionDecision:
    """Train the next model version on the training set plus the new rows in ``verified_df``.

    It qualifies for promotion if its test ROC AUC is at least that of the serving version, but is
    not deployed here. A rerun with the same ``retraining_id`` reuses the registered version.
    """
    registry = trainer.registry
    champion = registry.serving_model()
    if registry.serving_version() is None:
        registry.serve(champion.version, "greatest version before retraining")
    with scratch_scope():
        if version := registry.version_of_run(f"{retraining_id}-"):
            challenger = registry.load(version)
            extended_df = registry.spark.read.parquet(
                _training_set_path(trainer, challenger.run_id)
            )
            split, scores_df = trainer.settings.split(extended_df), None
        else:
            run = Run(f"{retraining_id}-{uuid.uuid4().hex[:8]}")
            combined_df = append_training_rows(training_df, verified_df)
            extended_df = write_table(
                combined_df, _training_set_path(trainer, run.run_id)
            )
            result = trainer.train(extended_df, run)
            challenger, split, scores_df = (
                result.model,
                result.split,
                result.test_scores,
            )
        new_auc, current_auc = compute_roc_aucs(
            split.test, challenger, champion, first_scores=scores_df
        )

    promoted = None not in (new_auc, current_auc) and new_auc >= current_auc
    row_counts = split.counts
    verified_count = select_usable_rows(
        extended_df.filter("origin = 'verified'")
    ).count()
    decision = PromotionDecision(
        original_rows=row_counts["train_rows"]
        + row_counts["test_rows"]
        - verified_count,
        verified_rows=verified_count,
        test_rows=row_counts["test_rows"],
        test_frauds=row_counts["test_frauds"],
        current_version=champion.version,
        new_auc=new_auc,
        current_auc=current_auc,
        promoted=promoted,
        serving_version=(challenger if promoted else champion).version,
    )
    params = {
        name: value
        for name, value in asdict(decision).items()
        if PROMOTION_TYPES[name] == "bigint"
    }
    metrics = {"new_auc": new_auc, "current_auc": current_auc}
    trainer.runs.record(
        Run(challenger.run_id, params, metrics, {"promoted": str(promoted).lower()})
    )
    return decision


def _training_set_path(trainer: Trainer, run_id: str) -> str:
    return f"{trainer.artifacts(run_id)}/training_set"
