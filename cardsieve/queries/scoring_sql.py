"""DuckDB reference SQL that exactly reproduces :mod:`cardsieve.queries.scoring`."""

from cardsieve.queries.scoring import SCORABLE_TABLES
from cardsieve.queries.shared_sql import (
    ALL_FINITE,
    VALIDATED_REQUESTS,
    CURRENT_VERSION,
    F1,
    RANK_BASED_AUC,
    REQUEST_ROWS,
    USABLE_PAYMENTS,
    validated_messages,
    decoded_payments,
    try_parse_json,
    mid_rank,
    confusion_counts,
    scored,
)
from cardsieve.schema import FEATURES

_SCORED_TOPIC = scored(decoded_payments())
_FLAG_AGGREGATES = """count(*) - count(prediction) AS unscored,
    count(*) FILTER (prediction = 1) AS flagged,
    coalesce(sum(amt) FILTER (prediction = 1), 0) AS flagged_amt"""

_COLUMN_CHECKS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS feature, typeof(min("{name}")) AS found,
        count(*) AS n_rows, n_rows - count(*) FILTER (isfinite("{name}"::DOUBLE)) AS missing_rows,
        n_rows - count(*) FILTER ({ALL_FINITE}) AS unscorable_rows
    FROM {table}"""
    for table in SCORABLE_TABLES
    for name in FEATURES
)
CHECK_MODEL_SIGNATURE = f"""
SELECT table_name, feature, input_pos, data_type,
    found = if(data_type = 'long', 'BIGINT', 'DOUBLE') AS type_ok, n_rows, missing_rows,
    unscorable_rows, type_ok AND missing_rows = 0 AS passed
FROM (
    SELECT (generate_subscripts(inputs, 1) - 1)::INT AS input_pos, unnest(inputs, recursive := true)
    FROM model_versions WHERE model_version = {CURRENT_VERSION})
JOIN ({_COLUMN_CHECKS}) USING (feature)
"""

SCORE_TRANSACTION_TABLE = f"""
SELECT row_id, trans_num, model_version, score, prediction FROM {scored("card_transactions")}
"""

_PAYMENTS_PER_VERSION = (
    f"(FROM {USABLE_PAYMENTS}, (SELECT model_version AS tried FROM model_versions))"
)
COMPARE_MODEL_VERSIONS = f"""
WITH results AS (
    SELECT model_version, {confusion_counts()}, {F1}, {RANK_BASED_AUC}
    FROM (SELECT *, {mid_rank("round(score, 12)", "model_version")}
        FROM {scored(_PAYMENTS_PER_VERSION, "tried")})
    GROUP BY model_version)
SELECT model_version, list_unique([node.tree FOR node IN nodes])::INT AS n_trees,
    results.* EXCLUDE (model_version),
    row_number() OVER (ORDER BY f1 DESC, model_version DESC) = 1 AS best
FROM results JOIN model_versions USING (model_version)
"""

_LOGGED_PAYMENTS = "(SELECT * EXCLUDE (score, prediction) FROM prediction_log)"
_PREVIOUS_VERSION = "(SELECT list_min(max(model_version, 2)) FROM model_versions)"
ROLL_BACK_MODEL = f"""
SELECT log_id, restored.trans_num, restored.model_version, restored.score, restored.prediction,
    withdrawn.prediction AS withdrawn_prediction,
    restored.prediction IS DISTINCT FROM withdrawn.prediction AS changed
FROM {scored(_LOGGED_PAYMENTS, _PREVIOUS_VERSION)} AS restored
JOIN {scored(_LOGGED_PAYMENTS)} AS withdrawn USING (log_id)
"""

ANSWER_SCORE_REQUESTS = f"""
SELECT request_id, row_pos, prediction, '{{"is_a_fraud":"' || prediction || '"}}' AS response
FROM {scored(REQUEST_ROWS)}
"""

STREAM_SCORE_REQUESTS = ANSWER_SCORE_REQUESTS

REJECT_BAD_REQUESTS = f"""
SELECT request_id, received_at, reason, coalesce(bad_width, bad_value)::INT AS first_bad_row
FROM {VALIDATED_REQUESTS} WHERE reason IS NOT NULL
"""

SCORE_TRANSACTION_STREAM = (
    f"SELECT * EXCLUDE (appended_at, model_version, score) FROM {_SCORED_TOPIC}"
)

RESUME_SCORING_AFTER_STOP = f"""
SELECT msg_offset, count(row_pos) AS stored_rows, count(*) FILTER (prediction = 1) AS alert_rows,
    count(reason) AS rejected_rows, stored_rows > 0 AS published
FROM {validated_messages("transaction_messages")} LEFT JOIN {_SCORED_TOPIC} USING (msg_offset)
GROUP BY msg_offset
"""

_PUBLISHED_FEED = f"""(
    SELECT response_id AS msg_offset, fetched_at AS appended_at,
        '{{"data":' || if(json_type(answer) = 'VARCHAR', answer ->> '$', answer::VARCHAR) || '}}'
            AS msg_value
    FROM (SELECT *, {try_parse_json("body")} AS answer FROM feed_responses))"""
RUN_FEED_TO_STORE = f"""
SELECT category, count(*) AS payments, count(DISTINCT trans_num) AS distinct_payments,
    {_FLAG_AGGREGATES},
    count(*) FILTER (prediction = 1 AND is_fraud = 1) AS caught
FROM {scored(decoded_payments(_PUBLISHED_FEED))} GROUP BY category
"""

_AS_OF_VERSION = """(SELECT arg_max(model_version, (created_at, model_version)) FROM model_versions
    WHERE created_at <= payment.appended_at)"""
STREAM_MODEL_SWAP = f"""
SELECT msg_offset, row_pos, trans_num, model_version, score, prediction
    FROM {scored(decoded_payments(), _AS_OF_VERSION)}
"""

_ALERTS = f"""(FROM {_SCORED_TOPIC} WHERE prediction = 1 QUALIFY trans_num IS NULL
    OR 1 = row_number() OVER (PARTITION BY trans_num ORDER BY msg_offset, row_pos))"""
STREAM_FRAUD_ALERTS = f"""
SELECT msg_offset, row_pos, trans_num, cc_num, merchant, amt, trans_date_trans_time FROM {_ALERTS}
"""

STREAM_CARD_ALERT_EPISODES = f"""
WITH pauses AS (
    SELECT *, unix_time - lag(unix_time) OVER (PARTITION BY cc_num ORDER BY unix_time) AS pause
    FROM {_ALERTS}),
numbered_alerts AS (
    SELECT *, count(*) FILTER (pause > 3600) OVER (PARTITION BY cc_num ORDER BY unix_time)
        AS episode
    FROM pauses)
SELECT cc_num, min(unix_time) AS first_time, max(unix_time) AS last_time, count(*) AS alerts,
    sum(amt) AS total_amt
FROM numbered_alerts GROUP BY cc_num, episode
"""

STREAM_HOURLY_METRICS = f"""
SELECT floor(unix_time / 3600)::BIGINT * 3600 AS hour_start, count(*) AS payments, {_FLAG_AGGREGATES},
    {confusion_counts()}, (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy
FROM {_SCORED_TOPIC} WHERE unix_time IS NOT NULL GROUP BY hour_start
"""
