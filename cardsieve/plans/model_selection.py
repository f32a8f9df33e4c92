"""Model selection: cross-validation, holdout evaluation, backtesting and version comparison."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import product
from operator import call

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.sql_text import aliased_columns
from cardsieve.functions.times import utc_month
from cardsieve.models.fitting import ForestSettings, fit_boosted_trees, fit_forest
from cardsieve.models.forest import Forest
from cardsieve.models.model import FraudModel
from cardsieve.models.registry import ModelRegistry, ModelSource
from cardsieve.models.scaler import Scaler
from cardsieve.operators.balancing import with_class_weights
from cardsieve.operators.class_balance import class_sizes
from cardsieve.operators.columns import feature_columns, union_all, select_usable_rows
from cardsieve.operators.evaluation import OUTCOMES, evaluate, mark_best, score_counts
from cardsieve.operators.sampling import Split, cross_validation_splits
from cardsieve.plans.linear_models import fit_weighted_logistic
from cardsieve.plans.training import TrainingSettings, fit_model, fit_weighted_forest
from cardsieve.schema import LABEL
from cardsieve.session import map_concurrently
from cardsieve.sources.scratch import materialize, materialize_summary
from cardsieve.sources.tables import create_small_dataframe

# Sums of leaf values that differ only by floating-point error must tie when computing ROC AUC.
_SCORE_DECIMAL_PLACES = 12
_SCORED_TYPES = {
    "trial": "int",
    LABEL: "bigint",
    "score": "double",
    "prediction": "bigint",
}
_TEST_SIZE_TYPES = {"test_rows": "bigint", "test_frauds": "bigint"}
COMPARISON_SETTINGS = TrainingSettings(ForestSettings(trees=50, max_depth=10))


@dataclass(frozen=True)
class Trial:
    """A model, its labelled test data, and the metadata (``facts``) to report with its metrics.

    Pass precomputed ``scores`` to avoid scoring the same rows again.
    """

    facts: Mapping[str, object]
    model: FraudModel | None
    rows: DataFrame
    scores: DataFrame | None = None

    def scored(self) -> DataFrame:
        return self.model.score(self.rows) if self.scores is None else self.scores


def run_trials(
    spark: SparkSession, trials: Sequence[Trial], **metadata_types: str
) -> DataFrame:
    """Evaluate all trials in one pass. Metrics are null for a trial with no model or no rows."""
    metadata = [
        {"trial": trial_id, **trial.facts} for trial_id, trial in enumerate(trials)
    ]
    score_expr = (
        f"rint(score * 1e{_SCORE_DECIMAL_PLACES}) / 1e{_SCORE_DECIMAL_PLACES} AS score"
    )
    scored_dfs = [
        trial.scored().selectExpr(
            f"{trial_id} AS trial", LABEL, score_expr, "prediction"
        )
        for trial_id, trial in enumerate(trials)
        if trial.model
    ]
    all_scores_df = union_all(
        [create_small_dataframe(spark, [], _SCORED_TYPES), *scored_dfs]
    )
    metrics_df = evaluate(score_counts(all_scores_df, ["trial"]), ["trial"])
    trials_df = create_small_dataframe(
        spark, metadata, {"trial": "int", **metadata_types}
    )
    return trials_df.join(metrics_df, "trial", "left").select(
        *metadata_types, *OUTCOMES, "f1", "roc_auc"
    )


def _scale_and_fit_forest(
    df: DataFrame, class_counts: Mapping[int, int], settings: ForestSettings
) -> FraudModel:
    scaler = Scaler.fit(df, feature_columns(df))
    return fit_weighted_forest(scaler, scaler.transform(df), class_counts, settings)


def cross_validate_forest(
    payments: DataFrame,
    registry: ModelRegistry,
    tree_counts: Sequence[int] = (15, 150),
    depths: Sequence[int] = (5, 10),
    num_folds: int = 3,
) -> DataFrame:
    """Tune tree count and depth by stratified cross-validation, then refit and register the model.

    Trees are independent and grown top-down, so the largest candidate contains all the others.
    Each fold therefore fits one forest and prunes it.
    """
    spark = payments.sparkSession
    usable_df = select_usable_rows(payments)
    splits = cross_validation_splits(usable_df, num_folds)
    max_settings = ForestSettings(max(tree_counts), max(depths))
    models = map_concurrently(
        spark,
        lambda split: _scale_and_fit_forest(
            split.train, split.train_sizes, max_settings
        ),
        splits,
    )

    trials = []
    for n_trees, depth, fold in product(tree_counts, depths, range(num_folds)):
        candidate = replace(
            models[fold], classifier=models[fold].classifier.pruned(n_trees, depth)
        )
        metadata = {
            "n_trees": n_trees,
            "max_depth": depth,
            "fold": fold,
            **splits[fold].counts,
        }
        trials.append(Trial(metadata, candidate, splits[fold].test))
    grid_types = dict.fromkeys(["n_trees", "max_depth", "fold"], "int")
    metrics_df = run_trials(spark, trials, **grid_types, **_TEST_SIZE_TYPES).selectExpr(
        *grid_types,
        "test_rows AS fold_rows",
        "test_frauds AS fold_frauds",
        "roc_auc",
        "avg(roc_auc) OVER (PARTITION BY n_trees, max_depth) AS mean_auc",
    )
    report_df = materialize_summary(
        mark_best(metrics_df, "chosen", "mean_auc DESC, n_trees, max_depth")
    )

    best_settings = ForestSettings(
        *report_df.filter("chosen").select("n_trees", "max_depth").first()
    )
    registry.register(
        _scale_and_fit_forest(usable_df, class_sizes(usable_df), best_settings)
    )
    return report_df


def compare_families(
    payments: DataFrame, settings: TrainingSettings = COMPARISON_SETTINGS
) -> DataFrame:
    """Compare model families, balancing strategies and a never-fraud baseline on one test set."""
    spark = payments.sparkSession
    split = settings.split(payments)
    class_counts = split.train_sizes
    scaler = Scaler.fit(split.train, feature_columns(split.train))
    scaled_df = scaler.transform(split.train)

    def fit_weighted_boosted_trees() -> FraudModel:
        train_df = with_class_weights(scaled_df, class_counts)
        return FraudModel(
            scaler,
            fit_boosted_trees(train_df, scaler.z_columns, sum(class_counts.values())),
        )

    def fit_unweighted_forest() -> FraudModel:
        train_df = scaled_df.selectExpr("*", "1D AS weight")
        return FraudModel(
            scaler, fit_forest(train_df, scaler.features, class_counts, settings.forest)
        )

    candidates = {
        "never_fraud": lambda: FraudModel(
            scaler, Forest.constant(scaler.features, 0.0)
        ),
        "logistic": lambda: fit_weighted_logistic(scaler, split.train, class_counts),
        "boosted_trees": fit_weighted_boosted_trees,
        "forest_plain": fit_unweighted_forest,
        "forest_weighted": lambda: fit_weighted_forest(
            scaler, scaled_df, class_counts, settings.forest
        ),
        "forest_oversampled": lambda: fit_model(split, settings),
    }
    trials = [
        Trial({"candidate": name, **split.counts}, model, split.test)
        for name, model in zip(
            candidates, map_concurrently(spark, call, candidates.values())
        )
    ]
    return run_trials(spark, trials, candidate="string", **_TEST_SIZE_TYPES)


def _monthly_splits(df: DataFrame) -> dict[date, Split]:
    """Build an expanding-window train/test split for each month after the first."""
    dated_df = df.selectExpr("*", f"{utc_month('unix_time')} AS month").filter(
        "month IS NOT NULL"
    )
    count_exprs = aliased_columns(
        sound=f"count_if({LABEL} = 0)", fraud=f"count_if({LABEL} = 1)"
    )
    splits, train_counts = {}, {0: 0, 1: 0}
    for month, n_legit, n_fraud in sorted(
        dated_df.groupBy("month").agg(*count_exprs).collect()
    ):
        if any(train_counts.values()):
            cumulative_df = dated_df.filter(f"month <= DATE '{month}'").drop("month")
            test_filter = f"{utc_month('unix_time')} = DATE '{month}'"
            splits[month] = Split(
                cumulative_df, test_filter, train_counts, {0: n_legit, 1: n_fraud}
            )
        train_counts = {0: train_counts[0] + n_legit, 1: train_counts[1] + n_fraud}
    return splits


def backtest_by_month(
    payments: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """For each month after the first, train on all earlier months and test on that month.

    Metrics are null if a class is missing from the month's training or test data. Usable rows
    are materialized to a scratch table so the source is read only once.
    """
    spark = payments.sparkSession
    splits = _monthly_splits(materialize(select_usable_rows(payments)))

    def build_trial(month: date) -> Trial:
        split = splits[month]
        has_both_classes = all(
            [*split.train_sizes.values(), *split.test_sizes.values()]
        )
        model = fit_model(split, settings) if has_both_classes else None
        return Trial({"test_month": month, **split.counts}, model, split.test)

    # Submit the latest months first because they have the largest training sets.
    trials = map_concurrently(spark, build_trial, reversed(splits), at_once=4)
    metadata_types = {
        "test_month": "date",
        "train_rows": "bigint",
        "train_frauds": "bigint",
        **_TEST_SIZE_TYPES,
    }
    return run_trials(spark, trials, **metadata_types).select(
        *metadata_types, "tp", "fp", "roc_auc"
    )


def compare_versions(payments: DataFrame, source: ModelSource) -> DataFrame:
    """Evaluate every registered version on the same labelled payments and flag the best F1."""
    spark = payments.sparkSession
    usable_df = select_usable_rows(payments)

    def build_trial(version: int) -> Trial:
        model = source.load(version)
        n_trees = (
            model.classifier.tree_count
            if isinstance(model.classifier, Forest)
            else None
        )
        return Trial({"model_version": version, "n_trees": n_trees}, model, usable_df)

    trials = map_concurrently(spark, build_trial, source.created())
    report_df = run_trials(spark, trials, model_version="bigint", n_trees="int")
    return mark_best(
        report_df.fillna(0, [*OUTCOMES, "f1"]), "best", "f1 DESC, model_version DESC"
    )
