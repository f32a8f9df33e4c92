"""Join verified labels to predictions to drive manual review and retraining."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from cardsieve.functions.numbers import finite_or_null
from cardsieve.functions.sql_text import aliased_columns, quoted
from cardsieve.functions.times import week_start
from cardsieve.operators.columns import union_all
from cardsieve.operators.evaluation import OUTCOMES, metrics, outcome_counts
from cardsieve.operators.joins import lookup_join
from cardsieve.operators.ordering import with_running_totals, with_row_number
from cardsieve.operators.prediction_table import deduplicate_payments
from cardsieve.schema import EXPORT_COLUMNS, LABEL, ROW_ID
from cardsieve.sources.scratch import materialize

ACCURACY_FLOOR = 0.9
# Retraining is triggered each time confirmed payments grow the training set by this fraction.
GROWTH_STEP = Fraction(1, 20)


def _select_verdicts(
    verifications: DataFrame, agg_func: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    valid = verifications.filter("trans_num IS NOT NULL AND true_value IN (0, 1)")
    agg_exprs = aliased_columns(
        verdict=f"{agg_func}(struct(confirmed_at, verification_id, true_value))"
    )
    return (
        valid.groupBy(*group_cols, "trans_num")
        .agg(*agg_exprs)
        .select(*group_cols, "trans_num", "verdict.*")
    )


def get_latest_verdicts(
    verifications: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each payment's latest verification labelled 0 or 1, breaking ties by highest id."""
    return _select_verdicts(verifications, "max", group_cols)


def with_true_values(predictions: DataFrame, verifications: DataFrame) -> DataFrame:
    """Add the latest verdict's ``true_value``, ``confirmed_at`` and id to every prediction."""
    joined = lookup_join(
        predictions,
        get_latest_verdicts(verifications),
        "trans_num",
        "log_id",
        verifications.count(),
        "left",
    )
    return joined.selectExpr(
        *map(quoted, predictions.columns),
        "true_value",
        "confirmed_at",
        "verification_id",
    )


def weekly_accuracy(
    predictions: DataFrame,
    verifications: DataFrame,
    min_accuracy: float = ACCURACY_FLOOR,
) -> DataFrame:
    """Compute metrics for each week's stored predictions, using those verified so far."""
    labelled = with_true_values(predictions, verifications)
    counts = labelled.groupBy(*aliased_columns(week_start=week_start("stored_at"))).agg(
        *aliased_columns(stored_rows="count(*)", **outcome_counts("true_value"))
    )
    verified_count = " + ".join(OUTCOMES)
    weekly_metrics = counts.selectExpr(
        "week_start",
        "stored_rows",
        f"{verified_count} AS verified_rows",
        *OUTCOMES,
        f"try_divide(tp + tn, {verified_count}) AS accuracy",
        *metrics("precision", "recall", "f1"),
    )
    return weekly_metrics.selectExpr(
        "*", f"coalesce(accuracy < {min_accuracy!r}D, false) AS below_floor"
    )


def _distinct_payment_ids(training: DataFrame) -> DataFrame:
    return training.select("trans_num").filter("trans_num IS NOT NULL").distinct()


def weekly_retraining_triggers(
    predictions: DataFrame,
    verifications: DataFrame,
    training: DataFrame,
    min_accuracy: float = ACCURACY_FLOOR,
    growth_step: Fraction = GROWTH_STEP,
) -> DataFrame:
    """Report, per confirmation week, whether low accuracy or new data triggers retraining.

    Only each payment's first verdict is used, so each week's row is point-in-time correct.
    """
    first_predictions = predictions.groupBy("trans_num").agg(
        *aliased_columns(prediction="min_by(prediction, log_id)")
    )
    training_ids = _distinct_payment_ids(training).selectExpr(
        "trans_num", "true AS known"
    )
    joined = (
        _select_verdicts(verifications, "min")
        .join(first_predictions, "trans_num")
        .join(training_ids, "trans_num", "left")
    )
    weekly_stats = joined.groupBy(
        *aliased_columns(week_start=week_start("confirmed_at"))
    ).agg(
        *aliased_columns(
            confirmed="count(*)",
            accuracy="avg(int(prediction = true_value)) FILTER (WHERE prediction IN (0, 1))",
            new_rows="count_if(known IS NULL)",
        )
    )
    rows_per_step = growth_step * training.count() or Fraction(1)

    def count_steps(count_expr: str) -> str:
        return f"({count_expr}) * {rows_per_step.denominator} div {rows_per_step.numerator}"

    cumulative = weekly_stats.selectExpr(
        "*", "sum(new_rows) OVER (ORDER BY week_start) AS new_rows_total"
    )
    return cumulative.selectExpr(
        "*",
        f"coalesce(accuracy < {min_accuracy!r}D, false) AS on_accuracy",
        f"{count_steps('new_rows_total')} > {count_steps('new_rows_total - new_rows')} AS on_new_data",
    )


def get_new_verdicts(
    training: DataFrame,
    predictions: DataFrame,
    verifications: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the latest verdict per group for each stored payment missing from the training set.

    Each row has the ``log_id`` of the payment's first stored prediction and the true label.
    """
    first_log_ids = predictions.groupBy("trans_num").agg(
        *aliased_columns(log_id="min(log_id)")
    )
    confirmed = get_latest_verdicts(verifications, group_cols).join(
        first_log_ids, "trans_num"
    )
    new_verdicts = confirmed.join(
        _distinct_payment_ids(training), "trans_num", "left_anti"
    )
    return new_verdicts.selectExpr(*group_cols, "log_id", f"true_value AS {LABEL}")


def assign_next_indices(training: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Assign sequential row ids in ``log_id`` order, starting after the training set's highest."""
    (next_id,) = training.selectExpr(f"coalesce(max({ROW_ID}) + 1, 0)").first()
    return with_row_number(materialize(verdicts), ROW_ID, ["log_id"], start=next_id)


def get_new_training_rows(
    training: DataFrame, predictions: DataFrame, verifications: DataFrame
) -> DataFrame:
    """Return verified payments missing from the training set, in its schema with true labels.

    Only ids are shuffled until the final join.
    """
    indexed_verdicts = assign_next_indices(
        training, get_new_verdicts(training, predictions, verifications)
    )
    unlabelled = predictions.drop(LABEL, ROW_ID)
    return unlabelled.join(indexed_verdicts, "log_id").selectExpr(
        *map(quoted, EXPORT_COLUMNS)
    )


def append_training_rows(training: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Union the training set with new rows, recording each row's source in ``origin``."""
    return union_all(
        df.selectExpr(*map(quoted, EXPORT_COLUMNS), f"'{origin}' AS origin")
        for origin, df in (("original", training), ("verified", new_rows))
    )


def build_review_queue(predictions: DataFrame, verifications: DataFrame) -> DataFrame:
    """Rank flagged, unverified payments by descending score and add each card's prior history."""
    detail_cols = ["trans_num", "cc_num", "amt", "score"]
    labelled = with_true_values(predictions, verifications)
    payments = materialize(
        deduplicate_payments(labelled, [*detail_cols, "prediction", "true_value"])
    )

    # Add each pending payment to its card's timeline as a zero-count marker row, which sorts
    # before history rows with the same timestamp.
    markers = payments.filter("prediction = 1 AND true_value IS NULL").selectExpr(
        "log_id", "stored_at", *detail_cols, "0L AS payments", "0L AS frauds"
    )
    history = payments.filter("cc_num IS NOT NULL").selectExpr(
        "log_id",
        "stored_at",
        "cc_num",
        "1L AS payments",
        "bigint(true_value <=> 1) AS frauds",
    )
    timeline = with_running_totals(
        union_all([markers, history]),
        ["cc_num"],
        ["stored_at", "payments", "log_id"],
        ["payments", "frauds"],
    )
    pending = timeline.filter("payments = 0").selectExpr(
        "log_id",
        *detail_cols,
        "payments_upto AS earlier_payments",
        "frauds_upto AS earlier_frauds",
        f"coalesce(-{finite_or_null('score')}, double('inf')) AS falling_score",
    )
    ranked = with_row_number(
        materialize(pending), "queue_rank", ["falling_score", "log_id"], start=1
    )
    return ranked.select(
        "log_id", "queue_rank", *detail_cols, "earlier_payments", "earlier_frauds"
    )
