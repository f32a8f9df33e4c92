"""Logistic regression as an interpretable baseline for the forest and for score calibration."""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.sql_text import double_literal, aliased_columns
from cardsieve.models.fitting import fit_logistic
from cardsieve.models.model import FraudModel, MLlibClassifier
from cardsieve.models.registry import ModelRegistry
from cardsieve.models.scaler import Scaler
from cardsieve.operators.balancing import with_class_weights
from cardsieve.operators.class_balance import class_sizes
from cardsieve.operators.columns import feature_columns, select_usable_rows
from cardsieve.operators.feedback import with_true_values
from cardsieve.schema import LABEL, ROW_ID
from cardsieve.sources.files import FileSystem
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import create_small_dataframe

BASELINE_REG_PARAM = 0.005
CALIBRATION_REG_PARAM = 0.00005
_ODDS_TYPES = {"term": "string", "odds_ratio": "double", "n_rows": "bigint"}
_RELIABILITY_TYPES = {
    "score_bin": "int",
    "n": "bigint",
    **dict.fromkeys(["mean_score", "fraud_share", "mean_calibrated"], "double"),
}


def fit_weighted_logistic(
    scaler: Scaler, df: DataFrame, sizes: Mapping[int, int]
) -> FraudModel:
    """Fit a logistic regression on standardized features with balanced class weights."""
    weighted_df = with_class_weights(scaler.transform(df), sizes)
    lr_model = fit_logistic(
        weighted_df, scaler.z_columns, sum(sizes.values()), BASELINE_REG_PARAM
    )
    return FraudModel(scaler, MLlibClassifier(lr_model))


def register_logistic_baseline(
    payments: DataFrame, registry: ModelRegistry
) -> DataFrame:
    """Fit and register a logistic regression on all usable payments, if both classes are present.

    Returns the fraud odds ratio for an increase of one standard deviation in each feature.
    """
    train_df = select_usable_rows(payments)
    sizes, coefficients = class_sizes(train_df), {}
    if all(sizes.values()):
        model = registry.register(
            fit_weighted_logistic(
                Scaler.fit(train_df, feature_columns(train_df)), train_df, sizes
            )
        )
        lr_model = model.classifier.stage
        coefficients = {
            "intercept": lr_model.intercept,
            **dict(zip(model.scaler.features, lr_model.coefficients)),
        }
    odds_ratios = [
        {"term": term, "odds_ratio": math.exp(value), "n_rows": sum(sizes.values())}
        for term, value in coefficients.items()
    ]
    return create_small_dataframe(payments.sparkSession, odds_ratios, _ODDS_TYPES)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling parameters that map a model score to a fraud probability (Platt, 1999)."""

    intercept: float
    slope: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Calibration":
        return cls(**FileSystem(spark, path).read_json(path))

    def save(self, spark: SparkSession, path: str) -> None:
        FileSystem(spark, path).create_json(path, asdict(self))

    def probability(self, score: str = "score") -> str:
        log_odds = (
            f"{double_literal(self.intercept)} + {double_literal(self.slope)} * {score}"
        )
        return f"1 / (1 + exp(-({log_odds})))"


def calibrate(predictions: DataFrame, verifications: DataFrame, path: str) -> DataFrame:
    """Fit and save a :class:`Calibration` from verified labels, if both classes are present.

    Returns observed and calibrated fraud rates, grouped into ten equal-width score bins.
    """
    spark = predictions.sparkSession
    verified_df = with_true_values(
        predictions.filter("score BETWEEN 0 AND 1"), verifications
    )
    labelled_df = verified_df.filter("true_value IS NOT NULL").selectExpr(
        "score", f"true_value AS {LABEL}"
    )
    counts_df = materialize(
        labelled_df.groupBy("score", LABEL).agg(*aliased_columns(weight="count(*)"))
    )
    row_count, has_both_classes = counts_df.selectExpr(
        "count(*)", f"min({LABEL}) < max({LABEL})"
    ).first()
    if not has_both_classes:
        return create_small_dataframe(spark, [], _RELIABILITY_TYPES)
    train_df = counts_df.selectExpr("*", f"xxhash64(score, {LABEL}) AS {ROW_ID}")
    lr_model = fit_logistic(train_df, ["score"], row_count, CALIBRATION_REG_PARAM)
    calibration = Calibration(lr_model.intercept, float(lr_model.coefficients[0]))
    calibration.save(spark, path)
    metric_exprs = {
        "mean_score": "score",
        "fraud_share": LABEL,
        "mean_calibrated": calibration.probability(),
    }
    mean_exprs = {
        name: f"sum(weight * ({expr})) / sum(weight)"
        for name, expr in metric_exprs.items()
    }
    return counts_df.groupBy(
        *aliased_columns(score_bin="int(least(floor(10 * score), 9))")
    ).agg(*aliased_columns(n="sum(weight)", **mean_exprs))
