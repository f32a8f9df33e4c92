"""DuckDB reference SQL that exactly reproduces :mod:`cardsieve.queries.transport`."""

from cardsieve.queries.shared_sql import (
    DEDUPLICATED_LOG,
    PREDICTION_RECORDS,
    validated_messages,
    decoded_payments,
)
from cardsieve.schema import PREDICTION_TYPES

DECODE_TRANSACTION_MESSAGES = (
    f"SELECT * EXCLUDE (appended_at) FROM {decoded_payments()}"
)

REJECT_BAD_MESSAGES = f"""
SELECT msg_offset, reason, msg_value, appended_at
FROM {validated_messages("transaction_messages")} WHERE reason IS NOT NULL
"""

STORE_PREDICTION_TOPIC = f"""
SELECT * EXCLUDE (row_key) FROM {PREDICTION_RECORDS} ANTI JOIN prediction_log USING (trans_num)
QUALIFY 1 = row_number() OVER (PARTITION BY trans_num ORDER BY msg_offset,
    try_cast(row_key AS HUGEINT))
"""

RECONCILE_TOPIC_AND_TABLE = f"""
SELECT trans_num, coalesce(topic.n, 0) AS topic_rows, coalesce(stored.n, 0) AS table_rows,
    topic.highest AS topic_prediction, stored.highest AS table_prediction,
    CASE
        WHEN stored.n IS NULL THEN 'topic_only'
        WHEN topic.n IS NULL THEN 'table_only'
        WHEN topic.highest IS DISTINCT FROM stored.highest THEN 'different'
        ELSE 'same'
    END AS status
FROM (SELECT trans_num, count(*) AS n, max(prediction) AS highest FROM {PREDICTION_RECORDS}
    GROUP BY ALL)
    AS topic
FULL JOIN (SELECT trans_num, count(*) AS n, max(prediction) AS highest FROM prediction_log
    GROUP BY ALL)
    AS stored USING (trans_num)
WHERE trans_num IS NOT NULL
"""

COMPACT_PREDICTION_TABLE = f"SELECT * FROM {DEDUPLICATED_LOG}"

_SANITIZED_COLUMNS = ", ".join(
    (
        f'if(isfinite("{name}"), "{name}", NULL) AS "{name}"'
        if data_type == "double"
        else f'"{name}"'
    )
    for name, data_type in PREDICTION_TYPES.items()
)
APPEND_PREDICTIONS_TO_DATABASE = (
    f"SELECT log_id, {_SANITIZED_COLUMNS} FROM prediction_log"
)
