"""DuckDB SQL equivalents of the exact queries in :mod:`cardsieve.queries.feedback`."""

from cardsieve.queries.shared_sql import (
    DEDUPLICATED_LOG,
    F1,
    LATEST_VERIFICATIONS,
    PRECISION_RECALL,
    VALID_VERIFICATIONS,
    column_list,
    confusion_counts,
)
from cardsieve.schema import PAYMENT_COLUMNS

_VERIFIED_LOG = (
    f"(FROM prediction_log LEFT JOIN {LATEST_VERIFICATIONS} USING (trans_num))"
)
_FIRST_LOGGED = (
    "(FROM prediction_log QUALIFY log_id = min(log_id) OVER (PARTITION BY trans_num))"
)

ATTACH_TRUE_VALUES = f"SELECT log_id, trans_num, prediction, true_value, confirmed_at FROM {_VERIFIED_LOG}"

MERGE_VERIFICATION_STREAM = f"""
SELECT log_id, trans_num, verification_id, true_value, confirmed_at,
    prediction = true_value AS correct
FROM {_VERIFIED_LOG} WHERE true_value IS NOT NULL
"""

ACCURACY_OVER_TIME = f"""
SELECT date_trunc('week', stored_at)::DATE AS week_start, count(*) AS stored_rows,
    count(true_value) FILTER (prediction IN (0, 1)) AS verified_rows, {confusion_counts("true_value")},
    (tp + tn) / nullif(verified_rows, 0) AS accuracy, {PRECISION_RECALL}, {F1},
    coalesce(accuracy < 0.9, false) AS below_floor
FROM {_VERIFIED_LOG} GROUP BY week_start
"""

RETRAINING_TRIGGERS = f"""
WITH first_verdicts AS (
    FROM {VALID_VERIFICATIONS}
    QUALIFY 1 = row_number() OVER (PARTITION BY trans_num ORDER BY confirmed_at, verification_id)),
weeks AS (
    SELECT date_trunc('week', confirmed_at)::DATE AS week_start, count(*) AS confirmed,
        avg((prediction = true_value)::INT) FILTER (prediction IN (0, 1)) AS accuracy,
        count(*) FILTER (trans_num NOT IN (
            SELECT trans_num FROM card_transactions WHERE trans_num IS NOT NULL)) AS new_rows
    FROM first_verdicts JOIN {_FIRST_LOGGED} USING (trans_num) GROUP BY week_start)
SELECT weeks.*, (sum(new_rows) OVER (ORDER BY week_start))::BIGINT AS new_rows_total,
    coalesce(accuracy < 0.9, false) AS on_accuracy,
    20 * new_rows_total // size > 20 * (new_rows_total - new_rows) // size AS on_new_data
FROM weeks, (SELECT count(*) AS size FROM card_transactions)
"""

EXTEND_TRAINING_SET = f"""
SELECT *, 'original' AS origin FROM card_transactions
UNION ALL
SELECT (SELECT coalesce(max(row_id), -1)
    FROM card_transactions) + row_number() OVER (ORDER BY log_id),
    {column_list(PAYMENT_COLUMNS[:-1])}, true_value, 'verified'
FROM {_FIRST_LOGGED} JOIN {LATEST_VERIFICATIONS} USING (trans_num)
    ANTI JOIN card_transactions USING (trans_num)
"""

VERSION_TRAINING_SET = f"""
WITH versions AS (
    SELECT (row_number() OVER (ORDER BY cutoff NULLS FIRST) - 1)::INT AS data_version, cutoff
    FROM (SELECT last_day(confirmed_at) + 1 AS cutoff FROM verifications UNION SELECT NULL)),
additions AS (
    SELECT data_version, trans_num, arg_max(true_value, (confirmed_at, verification_id)) AS label
    FROM versions JOIN {VALID_VERIFICATIONS} ON confirmed_at < cutoff
    SEMI JOIN prediction_log USING (trans_num) ANTI JOIN card_transactions USING (trans_num)
    GROUP BY ALL)
SELECT versions.data_version, cutoff,
    (SELECT count(*) FROM card_transactions) + count(now.label) AS n_rows,
    (SELECT count(*) FROM card_transactions WHERE is_fraud = 1) + count(*) FILTER (now.label = 1)
        AS n_frauds,
    count(now.label) - count(before.label) AS added,
    count(*) FILTER (now.label != before.label) AS relabelled
FROM versions LEFT JOIN additions AS now USING (data_version)
LEFT JOIN additions AS before ON before.trans_num = now.trans_num
    AND before.data_version = now.data_version - 1
GROUP BY versions.data_version, cutoff
"""

REVIEW_QUEUE = f"""
WITH payments AS MATERIALIZED (FROM {DEDUPLICATED_LOG} LEFT JOIN {LATEST_VERIFICATIONS} USING (trans_num)),
queue AS (
    SELECT *, row_number() OVER (ORDER BY if(isfinite(score), score, NULL) DESC NULLS LAST, log_id)
        AS queue_rank
    FROM payments WHERE prediction = 1 AND true_value IS NULL)
SELECT queue.log_id, queue_rank, queue.trans_num, queue.cc_num, queue.amt, queue.score,
    count(earlier.log_id) AS earlier_payments,
    count(*) FILTER (earlier.true_value = 1) AS earlier_frauds
FROM queue LEFT JOIN payments AS earlier ON earlier.cc_num = queue.cc_num
    AND earlier.stored_at < queue.stored_at
GROUP BY ALL
"""

SCORING_LATENCY = """
SELECT stored_at::DATE AS stored_date, count(*) AS n, count(*) FILTER (delay < 0) AS n_negative,
    count(*) FILTER (delay > 60) AS n_over_minute, avg(delay) AS mean_seconds,
    quantile_cont(delay, 0.5) AS p50, quantile_cont(delay, 0.95) AS p95,
    quantile_cont(delay, 0.99) AS p99,
    max(delay) AS max_seconds
FROM (SELECT *, (epoch_us(stored_at) - unix_time::HUGEINT * 1000000) / 1000000 AS delay
    FROM prediction_log)
WHERE unix_time IS NOT NULL GROUP BY ALL
"""

DAILY_FRAUD_REPORT = f"""
SELECT if(strftime(paid_at, '%Y-%m-%d %H:%M:%S') = trans_date_trans_time, paid_at::DATE, NULL)
    AS pay_date,
    category, count(*) AS payments, count(DISTINCT cc_num) AS cards,
    count(*) FILTER (prediction = 1) AS flagged, count(*) - count(prediction) AS unscored,
    coalesce(sum(amt) FILTER (isfinite(amt)), 0) AS total_amt,
    coalesce(sum(amt) FILTER (isfinite(amt) AND prediction = 1), 0) AS flagged_amt
FROM (SELECT *, try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') AS paid_at
    FROM {DEDUPLICATED_LOG})
GROUP BY ALL
"""

TOP_FLAGGED_MERCHANTS = f"""
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY flagged DESC, payments, merchant))::INT
        AS merchant_rank,
    merchant, payments, flagged, flagged_cards, flagged / payments AS flagged_share
FROM (
    SELECT date_trunc('week', stored_at)::DATE AS week_start, merchant, count(*) AS payments,
        count(*) FILTER (prediction = 1) AS flagged,
        count(DISTINCT cc_num) FILTER (prediction = 1) AS flagged_cards
    FROM {DEDUPLICATED_LOG} WHERE merchant IS NOT NULL GROUP BY ALL)
WHERE flagged > 0 QUALIFY merchant_rank <= 10
"""
