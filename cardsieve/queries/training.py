"""Model training, selection and registration."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from cardsieve.models.registry import ModelRegistry
from cardsieve.models.runs import Run
from cardsieve.plans import linear_models, model_selection
from cardsieve.plans.retraining import PROMOTION_TYPES, retrain_and_promote
from cardsieve.plans.training import Trainer, TrainingSettings, fit_model
from cardsieve.queries.inputs import create_seeded_registry, transaction_stream
from cardsieve.schema import LABEL, ROW_ID
from cardsieve.sources.replay import Instalments
from cardsieve.sources.scratch import new_folder
from cardsieve.sources.tables import read_table, create_small_dataframe
from cardsieve.streaming.retraining_loop import History, RetrainingLoop
from cardsieve.streaming.scoring import TransactionScorer

_REVIEWS = 3


def _new_registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(spark, new_folder(spark, "models"))


def _new_trainer(registry: ModelRegistry) -> Trainer:
    return Trainer(registry, new_folder(registry.spark, "training"))


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return the split sizes and holdout metrics."""
    payments = read_table(spark, data_dir, "card_transactions")
    return _new_trainer(_new_registry(spark)).train(payments).summary


def log_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and read its records back from the run table."""
    trainer = _new_trainer(_new_registry(spark))
    model = trainer.train(read_table(spark, data_dir, "card_transactions")).model
    return trainer.runs.read().filter(f"run_id = '{model.run_id}'")


def forest_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the random forest and score every usable payment, marking the holdout rows."""
    split = TrainingSettings().split(read_table(spark, data_dir, "card_transactions"))
    return (
        fit_model(split)
        .score(split.rows)
        .select(ROW_ID, LABEL, "subset", "score", "prediction")
    )


def register_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a new model and return scores from the fitted, reloaded and previous models."""
    registry = create_seeded_registry(spark, data_dir)
    previous_version = registry.versions()[-1]
    split = TrainingSettings().split(read_table(spark, data_dir, "card_transactions"))
    fitted_model = replace(fit_model(split), run_id=Run().run_id)
    new_version = registry.register(fitted_model).version
    models = {
        "score_before": fitted_model,
        "score_after": registry.load(),
        "previous_score": registry.load(previous_version),
    }
    df = split.rows
    for score_column, model in models.items():
        df = model.score(df).withColumnRenamed("score", score_column)
    return df.selectExpr(ROW_ID, f"{new_version}L AS new_version", *models)


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate tree count and depth, and register the best forest refitted on all rows."""
    payments = read_table(spark, data_dir, "card_transactions")
    return model_selection.cross_validate_forest(payments, _new_registry(spark))


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate six classifiers on the same test set.

    Candidates range from an always-negative baseline to a random forest with oversampling.
    """
    return model_selection.compare_families(
        read_table(spark, data_dir, "card_transactions")
    )


def backtest_monthly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each month using a model trained on all earlier months."""
    return model_selection.backtest_by_month(
        read_table(spark, data_dir, "card_transactions")
    )


def fit_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a class-weighted logistic regression model and return its odds ratios."""
    payments = read_table(spark, data_dir, "card_transactions")
    registry = ModelRegistry(spark, new_folder(spark, "models"), "logistic")
    return linear_models.register_logistic_baseline(payments, registry)


def calibrate_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate stored scores against verified fraud rates and report the goodness of fit."""
    return linear_models.calibrate(
        read_table(spark, data_dir, "prediction_log"),
        read_table(spark, data_dir, "verifications"),
        f"{new_folder(spark, 'calibration')}/calibration.json",
    )


def retrain_with_verified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with verified payments; promote the model if it matches or beats the current one."""
    outcome = retrain_and_promote(
        _new_trainer(create_seeded_registry(spark, data_dir)),
        read_table(spark, data_dir, "card_transactions"),
        read_table(spark, data_dir, "prediction_log"),
        read_table(spark, data_dir, "verifications"),
    )
    return create_small_dataframe(spark, [asdict(outcome)], PROMOTION_TYPES)


def stream_score_with_new_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then load it into the consumer and score the topic."""
    registry = _new_registry(spark)
    split = TrainingSettings().split(read_table(spark, data_dir, "card_transactions"))
    registry.register(fit_model(split))
    messages = transaction_stream(spark, data_dir)
    scorer = TransactionScorer(
        messages, registry.load(), new_folder(spark, "scorer")
    ).run()
    return scorer.predictions.read().selectExpr(
        "msg_offset",
        "row_pos",
        "trans_num",
        LABEL,
        "score IS NOT NULL AS scorable",
        "score",
        "prediction",
    )


def retrain_and_redeploy_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic through the retraining loop and return one row per model review cycle."""
    messages = read_table(spark, data_dir, "transaction_messages")
    topic = Instalments(messages, "msg_offset", _REVIEWS)
    tables = ("card_transactions", "prediction_log", "verifications")
    loop = RetrainingLoop(
        topic.stream(),
        _new_trainer(create_seeded_registry(spark, data_dir)),
        new_folder(spark, "retraining-loop"),
        history=lambda: History(
            *(read_table(spark, data_dir, name) for name in tables)
        ),
        baseline=read_table(spark, data_dir, "drift_baseline"),
    )
    for _ in topic.deliveries():
        loop.run()
    return loop.reviewer.cycles.read()
