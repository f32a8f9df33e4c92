"""Deduplication, reconciliation and analyst reports for the append-only prediction table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardsieve.functions.numbers import finite_sum
from cardsieve.functions.sql_text import identifier_list, aliased_columns
from cardsieve.functions.times import parse_timestamp_date, week_start
from cardsieve.schema import LABEL

FLAG_AGGREGATES = {
    "payments": "count(*)",
    "unscored": "count_if(prediction IS NULL)",
    "flagged": "count_if(prediction = 1)",
    "flagged_amt": finite_sum("amt", "prediction = 1"),
}


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, with the key's row count in ``copies``.

    ``keys`` and ``order_by`` are SQL expressions. Map-side aggregation avoids skew from hot keys.
    """
    first_row_expr = (
        f"min_by(struct({identifier_list(df.columns)}), struct({', '.join(order_by)}))"
    )
    grouped = df.groupBy(
        *aliased_columns(**{f"_key_{i}": key for i, key in enumerate(keys)})
    )
    return grouped.agg(*aliased_columns(kept=first_row_expr, copies="count(*)")).select(
        "kept.*", "copies"
    )


def deduplicate_payments(
    predictions: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep the earliest stored row for each ``trans_num``, and all rows where it is null.

    Pass ``columns`` to prune unneeded columns before the shuffle.
    """
    if columns is not None:
        predictions = predictions.select(
            *dict.fromkeys(["log_id", "trans_num", "stored_at", *columns])
        )
    return first_per_key(
        predictions,
        ["trans_num", "if(trans_num IS NULL, log_id, 0)"],
        ["stored_at", "log_id"],
    )


def reconcile(topic_df: DataFrame, table_df: DataFrame) -> DataFrame:
    """Return each payment's topic and table row counts, predictions and match status."""
    combined_df = topic_df.selectExpr(
        "trans_num", "prediction", "true AS on_topic"
    ).unionByName(table_df.selectExpr("trans_num", "prediction", "false AS on_topic"))
    comparison_df = (
        combined_df.filter("trans_num IS NOT NULL")
        .groupBy("trans_num")
        .agg(
            *aliased_columns(
                topic_rows="count_if(on_topic)",
                table_rows="count_if(NOT on_topic)",
                topic_prediction="max(if(on_topic, prediction, NULL))",
                table_prediction="max(if(on_topic, NULL, prediction))",
            )
        )
    )
    status_expr = """CASE
        WHEN table_rows = 0 THEN 'topic_only'
        WHEN topic_rows = 0 THEN 'table_only'
        ELSE if(topic_prediction <=> table_prediction, 'same', 'different')
    END"""
    return comparison_df.selectExpr("*", f"{status_expr} AS status")


def daily_totals(predictions: DataFrame) -> DataFrame:
    """Aggregate counts and amounts of deduplicated payments by payment date and category."""
    dated_df = predictions.selectExpr(
        "*", f"{parse_timestamp_date('trans_date_trans_time')} AS pay_date"
    )
    payments = deduplicate_payments(
        dated_df, ["pay_date", "category", "cc_num", "amt", "prediction"]
    )
    agg_exprs = aliased_columns(
        **FLAG_AGGREGATES, cards="count(DISTINCT cc_num)", total_amt=finite_sum("amt")
    )
    return (
        payments.groupBy("pay_date", "category")
        .agg(*agg_exprs)
        .select(
            "pay_date",
            "category",
            "payments",
            "cards",
            "flagged",
            "unscored",
            "total_amt",
            "flagged_amt",
        )
    )


def category_totals(predictions: DataFrame) -> DataFrame:
    """Aggregate stored rows, distinct payments, flags and true positives by category."""
    agg_exprs = aliased_columns(
        **FLAG_AGGREGATES,
        distinct_payments="count(DISTINCT trans_num)",
        caught=f"count_if(prediction = 1 AND {LABEL} = 1)",
    )
    return (
        predictions.groupBy("category")
        .agg(*agg_exprs)
        .select(
            "category",
            "payments",
            "distinct_payments",
            "unscored",
            "flagged",
            "flagged_amt",
            "caught",
        )
    )


def most_flagged_merchants(predictions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's top merchants by flagged payments, breaking ties by fewest payments."""
    payments = deduplicate_payments(
        predictions, ["merchant", "cc_num", "prediction"]
    ).filter("merchant IS NOT NULL")
    weekly_df = payments.groupBy(
        *aliased_columns(week_start=week_start("stored_at")), "merchant"
    ).agg(
        *aliased_columns(
            payments="count(*)",
            flagged="count_if(prediction = 1)",
            flagged_cards="count(DISTINCT if(prediction = 1, cc_num, NULL))",
        )
    )
    rank_expr = "row_number() OVER (PARTITION BY week_start ORDER BY flagged DESC, payments, merchant)"
    ranked_df = weekly_df.filter("flagged > 0").selectExpr(
        "week_start",
        f"{rank_expr} AS merchant_rank",
        *weekly_df.columns[1:],
        "flagged / payments AS flagged_share",
    )
    return ranked_df.filter(f"merchant_rank <= {top_n}")
