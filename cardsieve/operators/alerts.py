"""Build fraud alerts for a notification centre and sessionize them into episodes."""

from pyspark.sql import DataFrame

from cardsieve.functions.numbers import floor_div
from cardsieve.functions.sql_text import aliased_columns
from cardsieve.functions.times import HOUR_SECONDS

ALERT_TYPES = {
    "msg_offset": "bigint",
    "row_pos": "int",
    "trans_num": "string",
    "cc_num": "bigint",
    "merchant": "string",
    "amt": "double",
    "trans_date_trans_time": "string",
    "unix_time": "bigint",
    "alert_key": "string",
    "subject": "string",
    "body": "string",
}
EPISODE_TYPES = {
    "cc_num": "bigint",
    "first_time": "bigint",
    "last_time": "bigint",
    "alerts": "bigint",
    "total_amt": "double",
}


def build_fraud_alerts(scored_df: DataFrame) -> DataFrame:
    """Build one alert per flagged row. Duplicate deliveries of a payment share an ``alert_key``.

    The message body includes only the last four digits of the card number.
    """
    key_expr = (
        "coalesce('payment ' || trans_num, concat_ws(' ', 'row', msg_offset, row_pos))"
    )
    body_expr = """concat_ws(' ', 'A payment of', amt, 'at ' || merchant, 'with the card ending in',
        right(string(cc_num), 4), 'looks fraudulent.')"""
    return (
        scored_df.filter("prediction = 1")
        .selectExpr(
            "*",
            f"{key_expr} AS alert_key",
            "'Suspected card fraud' AS subject",
            f"{body_expr} AS body",
        )
        .selectExpr(*ALERT_TYPES)
    )


def sessionize_alerts(
    alerts_df: DataFrame, gap_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Group each card's alerts into sessions, splitting on gaps longer than ``gap_seconds``.

    Alerts in the same time bucket of that length always share a session, so they are
    pre-aggregated. The window then processes at most one row per bucket, even for hot keys.
    """
    buckets_df = alerts_df.groupBy(
        "cc_num", *aliased_columns(span=floor_div("unix_time", gap_seconds))
    ).agg(
        *aliased_columns(
            first_time="min(unix_time)",
            last_time="max(unix_time)",
            alerts="count(*)",
            total_amt="sum(amt)",
        )
    )
    card_window = "OVER (PARTITION BY cc_num ORDER BY span)"
    gap_flags_df = buckets_df.selectExpr(
        "*", f"first_time - lag(last_time) {card_window} > {gap_seconds} AS after_pause"
    )
    sessionized_df = gap_flags_df.selectExpr(
        "*", f"count_if(after_pause) {card_window} AS episode"
    )
    return (
        sessionized_df.groupBy("cc_num", "episode")
        .agg(
            *aliased_columns(
                first_time="min(first_time)",
                last_time="max(last_time)",
                alerts="sum(alerts)",
                total_amt="sum(total_amt)",
            )
        )
        .drop("episode")
    )
