"""Command-line interface for the Spark jobs: ``python -m cardsieve COMMAND --help``.

A command's required parameters become positional arguments, and those with defaults become options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.sql_text import quoted
from cardsieve.models.fitting import ForestSettings
from cardsieve.models.model import FraudModel
from cardsieve.models.registry import ModelRegistry, ModelTable
from cardsieve.operators.balancing import OVERSAMPLING_SEED
from cardsieve.operators.columns import numeric_columns
from cardsieve.operators.drift import THRESHOLD
from cardsieve.operators.sampling import SPLIT_SEED, ensure_unique_row_ids
from cardsieve.plans import retraining
from cardsieve.plans.drift_checks import ExportInspector, draw_baseline
from cardsieve.plans.profiling import write_profile
from cardsieve.plans.scoring import write_scores
from cardsieve.plans.training import Trainer, TrainingSettings
from cardsieve.queries.catalogue import all_queries
from cardsieve.schema import (
    FEED_RESPONSE_TYPES,
    NUMERIC_COLUMNS,
    REQUEST_TYPES,
    ROW_ID,
    VERIFICATION_TYPES,
)
from cardsieve.session import start_session
from cardsieve.sources.csv_files import read_payments
from cardsieve.sources.database import DatabaseTable
from cardsieve.sources.drop_folder import DropFolder
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import stream_parquet
from cardsieve.sources.topics import open_topic
from cardsieve.streaming.alerting import EpisodeTracker
from cardsieve.streaming.application import FeedToStore
from cardsieve.streaming.ingest import ExportLoader, FeedPublisher
from cardsieve.streaming.job import StreamJob
from cardsieve.streaming.monitoring import (
    DailyDrift,
    DropFolderMonitor,
    HourlyMetrics,
    RunningProfile,
)
from cardsieve.streaming.retraining_loop import History, RetrainingLoop
from cardsieve.streaming.scoring import (
    SCORED_KEY,
    ModelInForce,
    RequestResponder,
    TransactionScorer,
)
from cardsieve.streaming.storing import PredictionMerger, VerificationMerger


def _model(spark: SparkSession, models: str, version: int | None) -> FraudModel:
    registry = ModelRegistry(spark, models)
    return registry.serving_model() if version is None else registry.load(version)


def _await_streams(spark: SparkSession, every: str | None, *jobs: StreamJob) -> None:
    for job in jobs:
        if every:
            job.start(every)
        else:
            job.run()
    if every:
        spark.streams.awaitAnyTermination()


def _load_baseline(spark: SparkSession, path: str) -> DataFrame:
    """Load a CSV baseline's numeric columns and materialize them to avoid reparsing."""
    return materialize(read_payments(spark, path, "csv").select(*NUMERIC_COLUMNS))


def _create_landing_zone(
    spark: SparkSession, path: str, file_format: str
) -> DropFolder:
    return DropFolder(spark, path, splittable=file_format == "csv-lines")


def _create_inspector(
    spark: SparkSession, baseline: str, folder: str, threshold: float, exclude: str
) -> ExportInspector:
    columns = [name for name in NUMERIC_COLUMNS if name not in exclude.split(",")]
    return ExportInspector(_load_baseline(spark, baseline), folder, threshold, columns)


def ingest(
    spark: SparkSession, exports: str, folder: str, every: str | None = None
) -> None:
    """Load new CSV exports into FOLDER/payments, and malformed records into FOLDER/quarantine."""
    _await_streams(spark, every, ExportLoader(DropFolder(spark, exports), folder))


def profile(
    spark: SparkSession, payments: str, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Write the profile, shape and class balance of a payment table."""
    return write_profile(read_payments(spark, payments, file_format), folder)["profile"]


def train(
    spark: SparkSession,
    payments: str,
    models: str,
    file_format: str = "parquet",
    first_rows: int | None = None,
    trees: int = ForestSettings.trees,
    max_rows: int = ForestSettings.max_rows,
    forest_seed: int = ForestSettings.seed,
    split_seed: int = SPLIT_SEED,
    oversampling_seed: int = OVERSAMPLING_SEED,
    author: str = TrainingSettings.author,
) -> DataFrame:
    """Train, evaluate and register the next model version."""
    payments_df = read_payments(spark, payments, file_format)
    if first_rows is not None:
        payments_df = payments_df.orderBy(ROW_ID).limit(first_rows)
    if file_format == "csv":
        payments_df = materialize(
            payments_df.select(*map(quoted, numeric_columns(payments_df)))
        )
    settings = TrainingSettings(
        ForestSettings(trees, max_rows=max_rows, seed=forest_seed),
        split_seed=split_seed,
        oversampling_seed=oversampling_seed,
        author=author,
    )
    trainer = Trainer(ModelRegistry(spark, models), models, settings)
    return trainer.train(ensure_unique_row_ids(payments_df)).summary


def retrain(
    spark: SparkSession, payments: str, log: str, verifications: str, models: str
) -> None:
    """Retrain with the confirmed payments, and promote the model if it is at least as good."""
    tables = [spark.read.parquet(path) for path in (payments, log, verifications)]
    print(
        retraining.retrain_and_promote(
            Trainer(ModelRegistry(spark, models), models), *tables
        )
    )


def import_models(spark: SparkSession, table: str, models: str) -> None:
    """Import a table of published random forests into the model registry."""
    ModelRegistry(spark, models).adopt(ModelTable(spark.read.parquet(table)))


def deploy(spark: SparkSession, models: str, version: int) -> None:
    """Set the serving model version. Pass an older version to roll back."""
    ModelRegistry(spark, models).serve(version, "deployed by hand")


def score(
    spark: SparkSession,
    payments: str,
    models: str,
    output: str,
    file_format: str = "parquet",
    version: int | None = None,
) -> None:
    """Batch-score a payment table."""
    write_scores(
        read_payments(spark, payments, file_format),
        _model(spark, models, version),
        output,
    )


def answer(
    spark: SparkSession,
    requests: str,
    models: str,
    folder: str,
    version: int | None = None,
    every: str | None = None,
) -> None:
    """Process logged scoring requests and write the responses to FOLDER/responses."""
    stream = stream_parquet(spark, requests, REQUEST_TYPES)
    _await_streams(
        spark, every, RequestResponder(stream, _model(spark, models, version), folder)
    )


def publish(
    spark: SparkSession,
    responses: str,
    topic: str,
    folder: str,
    every: str | None = None,
) -> None:
    """Publish landed feed responses to the transaction topic."""
    stream = stream_parquet(spark, responses, FEED_RESPONSE_TYPES)
    _await_streams(
        spark, every, FeedPublisher(stream, open_topic(spark, topic), folder)
    )


def consume(
    spark: SparkSession,
    topic: str,
    models: str,
    folder: str,
    prediction_topic: str | None = None,
    database: str | None = None,
    version: int | None = None,
    every: str | None = None,
) -> None:
    """Score the transaction topic and write to FOLDER/predictions, or to a JDBC URL if given."""
    scorer = TransactionScorer(
        open_topic(spark, topic).stream(),
        _model(spark, models, version),
        folder,
        open_topic(spark, prediction_topic) if prediction_topic else None,
        [DatabaseTable(spark, database, SCORED_KEY)] if database else None,
    )
    _await_streams(spark, every, scorer)


def follow(
    spark: SparkSession, topic: str, models: str, folder: str, every: str | None = None
) -> None:
    """Score the transaction topic, switching to each model version as soon as it is registered."""
    as_of_scorer = ModelInForce(ModelRegistry(spark, models))
    _await_streams(
        spark,
        every,
        TransactionScorer(open_topic(spark, topic).stream(), as_of_scorer, folder),
    )


def self_train(
    spark: SparkSession,
    topic: str,
    models: str,
    payments: str,
    log: str,
    verifications: str,
    baseline: str,
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Score the topic, while a second job retrains, promotes or rolls back the model as needed."""
    loop = RetrainingLoop(
        open_topic(spark, topic).stream(),
        Trainer(ModelRegistry(spark, models), models),
        folder,
        lambda: History(*map(spark.read.parquet, (payments, log, verifications))),
        _load_baseline(spark, baseline),
    )
    _await_streams(spark, every, *loop.stages)
    return loop.reviewer.cycles.read().orderBy("cycle", ascending=False)


def store(
    spark: SparkSession,
    topic: str,
    folder: str,
    log: str | None = None,
    every: str | None = None,
) -> None:
    """Merge the prediction topic into FOLDER/predictions, optionally seeded from a prior log."""
    merger = PredictionMerger(open_topic(spark, topic).stream(), folder)
    if log:
        merger.start_from(spark.read.parquet(log))
    _await_streams(spark, every, merger)


def run_all(
    spark: SparkSession,
    responses: str,
    models: str,
    folder: str,
    version: int | None = None,
    every: str | None = None,
) -> None:
    """Run the publish, score and store jobs together, connected by two topics in FOLDER."""
    stream = stream_parquet(spark, responses, FEED_RESPONSE_TYPES)
    _await_streams(
        spark,
        every,
        *FeedToStore(stream, _model(spark, models, version), folder).stages,
    )


def verify(
    spark: SparkSession,
    verifications: str,
    log: str,
    folder: str,
    every: str | None = None,
) -> None:
    """Upsert verifications into a copy of the prediction log in FOLDER/predictions."""
    merger = VerificationMerger(
        stream_parquet(spark, verifications, VERIFICATION_TYPES), folder
    )
    merger.start_from(spark.read.parquet(log))
    _await_streams(spark, every, merger)


def watch_topic(
    spark: SparkSession,
    topic: str,
    models: str,
    baseline: str,
    folder: str,
    every: str | None = None,
) -> None:
    """Maintain the topic's alerts, episodes, hourly metrics, profile and daily drift reports."""
    source = open_topic(spark, topic)
    model = _model(spark, models, None)
    _await_streams(
        spark,
        every,
        EpisodeTracker(source.stream(), model, f"{folder}/alerting"),
        HourlyMetrics(source.stream(), model, f"{folder}/hourly_metrics"),
        RunningProfile(source.stream(), f"{folder}/profile"),
        DailyDrift(source.stream(), _load_baseline(spark, baseline), f"{folder}/drift"),
    )


def sample_baseline(
    spark: SparkSession, payments: str, output: str, file_format: str = "parquet"
) -> None:
    """Write a 10 percent stratified sample of a payment table as the CSV drift baseline."""
    draw_baseline(
        ensure_unique_row_ids(read_payments(spark, payments, file_format)), output
    )


def check_drift(
    spark: SparkSession,
    exports: str,
    baseline: str,
    folder: str,
    threshold: float = THRESHOLD,
    exclude: str = "",
    file_format: str = "csv",
) -> DataFrame:
    """Check the latest unchecked export for drift from the baseline, skipping excluded columns."""
    inspector = _create_inspector(spark, baseline, folder, threshold, exclude)
    return inspector.inspect_newest(_create_landing_zone(spark, exports, file_format))


def watch_drift(
    spark: SparkSession,
    exports: str,
    baseline: str,
    folder: str,
    threshold: float = THRESHOLD,
    exclude: str = "",
    file_format: str = "csv",
    every: str | None = None,
) -> None:
    """Check every new export for drift from the baseline, skipping excluded columns."""
    inspector = _create_inspector(spark, baseline, folder, threshold, exclude)
    monitor = DropFolderMonitor(
        _create_landing_zone(spark, exports, file_format), inspector
    )
    _await_streams(spark, every, monitor)


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame | None:
    """Run a predefined query against a data directory, and show or write its result."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(f"unknown query; choose from: {', '.join(queries)}")
    result = queries[name](spark, data_dir)
    return result.write.parquet(output) if output else result


COMMANDS: tuple[Callable, ...] = (
    ingest,
    profile,
    train,
    retrain,
    import_models,
    deploy,
    score,
    answer,
    publish,
    consume,
    follow,
    self_train,
    store,
    run_all,
    verify,
    watch_topic,
    sample_baseline,
    check_drift,
    watch_drift,
    query,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cardsieve", description="Card-fraud analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler in COMMANDS:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(function=handler)
        for name, parameter in list(inspect.signature(handler).parameters.items())[1:]:
            arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
            if parameter.default is parameter.empty:
                subparser.add_argument(name, type=arg_type)
            else:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    type=arg_type,
                    default=parameter.default,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and show its result, if any."""
    options = vars(_build_parser().parse_args(argv))
    handler = options.pop("function")
    result = handler(start_session(), **options)
    if result is not None:
        result.show(50, truncate=60)
