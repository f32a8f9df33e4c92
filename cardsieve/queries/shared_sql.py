"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from collections.abc import Iterable

from cardsieve.schema import FEATURES, FEED_TYPES, PAYMENT_TYPES, PREDICTION_TYPES


def column_list(columns: Iterable[str]) -> str:
    return ", ".join(f'"{column}"' for column in columns)


def cells(
    table: str, columns: Iterable[str], data_type: str, id_columns: str = ""
) -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and ``value`` rows."""
    id_prefix = f"{id_columns}, " if id_columns else ""
    selects = (
        f"""SELECT {id_prefix}'{column}' AS column_name, "{column}"::{data_type} AS value FROM {table}"""
        for column in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def unpivot_finite(table: str, columns: Iterable[str], id_columns: str = "") -> str:
    """Unpivot ``columns`` with :func:`cells`, keeping only finite numeric values."""
    return f"(FROM {cells(table, columns, 'DOUBLE', id_columns)} WHERE isfinite(value))"


def divide_half_even(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL that divides two integers, rounding half to even at ``scale`` decimal places."""
    dividend = f"(({numerator}) * {10**scale})"
    divisor = f"nullif({denominator}, 0)"
    twice_remainder = f"2 * ({dividend} % {divisor})"
    round_up = f"({twice_remainder} > {divisor} OR ({twice_remainder} = {divisor} AND {dividend} // {divisor} % 2 = 1))"
    return f"({dividend} // {divisor} + {round_up}::INT) / {10**scale}"


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a division expression that returns 0 when the denominator is zero."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def confusion_counts(label: str = "is_fraud", predicted: str = "prediction") -> str:
    """Build the confusion matrix aggregates ``tp``, ``fp``, ``fn`` and ``tn``."""
    cases = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return ", ".join(
        f"count(*) FILTER ({label} = {actual_class} AND {predicted} = {predicted_class}) AS {name}"
        for name, (actual_class, predicted_class) in cases.items()
    )


PRECISION_RECALL = f"""{safe_divide("tp", "tp + fp")} AS precision, {safe_divide("tp", "tp + fn")} AS recall"""
F1 = f"""{safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1"""


def mid_rank(score: str, partition_by: str) -> str:
    """Build a window expression that ranks rows by score, giving ties their average rank."""
    tie_count = f"count(*) OVER (PARTITION BY {partition_by}, {score})"
    return f"rank() OVER (PARTITION BY {partition_by} ORDER BY {score}) + ({tie_count} - 1) / 2 AS mid_rank"


# ROC AUC from the Mann-Whitney U statistic. Requires a mid_rank column.
RANK_BASED_AUC = """(sum(mid_rank * is_fraud) - sum(is_fraud) * (sum(is_fraud) + 1) / 2)
    / nullif(sum(is_fraud) * sum(1 - is_fraud), 0) AS roc_auc"""

ALL_FINITE = " AND ".join(f'isfinite("{feature}"::DOUBLE)' for feature in FEATURES)
USABLE_PAYMENTS = f"(FROM card_transactions WHERE is_fraud IN (0, 1) AND {ALL_FINITE})"
CURRENT_VERSION = "(SELECT max(model_version) FROM model_versions)"
VALID_VERIFICATIONS = (
    "(FROM verifications WHERE trans_num IS NOT NULL AND true_value IN (0, 1))"
)
LATEST_VERIFICATIONS = f"""(FROM {VALID_VERIFICATIONS} QUALIFY 1 = row_number() OVER (
    PARTITION BY trans_num ORDER BY confirmed_at DESC, verification_id DESC))"""
DEDUPLICATED_LOG = """(
    SELECT *, count(*) OVER same AS copies FROM prediction_log
    WINDOW same AS (PARTITION BY trans_num, if(trans_num IS NULL, log_id, 0))
    QUALIFY 1 = row_number() OVER (same ORDER BY stored_at, log_id))"""


def scored(source: str, version: str = CURRENT_VERSION) -> str:
    """Build a scoring subquery that traverses every tree in the model.

    Adds ``model_version``, ``score`` and ``prediction`` to each row of ``source``.
    """
    feature_values = ", ".join(f'"{feature}"::DOUBLE' for feature in FEATURES)
    return f"""(
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, {version} AS model_version, row_number() OVER () AS row_no FROM {source} AS payment
    ), nodes AS MATERIALIZED (
        SELECT *, list_position({list(FEATURES)}, feature) AS feature_no
        FROM (SELECT model_version, unnest(nodes, recursive := true) FROM model_versions)
        LEFT JOIN (SELECT model_version, unnest(inputs, recursive := true) FROM model_versions)
            USING (model_version, feature)
    ), walk AS (
        SELECT row_no, model_version, tree, node, [{feature_values}] AS inputs
        FROM numbered JOIN nodes USING (model_version) WHERE node = 0 AND {ALL_FINITE}
        UNION ALL
        SELECT row_no, model_version, tree,
            if((inputs[feature_no] - mean) / std <= threshold, left_node, right_node), inputs
        FROM walk JOIN nodes USING (model_version, tree, node) WHERE feature IS NOT NULL
    ), scores AS (
        SELECT row_no, avg(fraud_share) AS score
        FROM walk JOIN nodes USING (model_version, tree, node) WHERE feature IS NULL GROUP BY ALL
    )
    SELECT * EXCLUDE (row_no), (score > 0.5)::BIGINT AS prediction
    FROM numbered LEFT JOIN scores USING (row_no))"""


def try_parse_json(text: str) -> str:
    """Build SQL that parses ``text`` as JSON, returning null if it is invalid."""
    return f"CASE WHEN json_valid({text}) THEN ({text})::JSON END"


def try_cast_json(json_value: str, data_type: str) -> str:
    """Build SQL that casts a JSON value to string, bigint or double, returning null on failure."""
    text = f"(({json_value}) ->> '$')"
    if data_type == "string":
        return f"if(json_type({json_value}) IN ('BOOLEAN', 'ARRAY', 'OBJECT'), NULL, {text})"
    if data_type == "bigint":
        return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), try_cast({text} AS BIGINT), NULL)"
    return f"if(isfinite(try_cast({text} AS DOUBLE)), try_cast({text} AS DOUBLE), NULL)"


def validated_messages(messages: str) -> str:
    """Build a subquery that adds each message's parsed payload and rejection ``reason``, if any."""
    return f"""(
    SELECT *, {try_parse_json("msg_value")} AS doc,
        doc ->> '$.data.columns[*]' AS names, (doc -> '$.data.data[*]') AS frame_rows,
        CASE
            WHEN json_type(doc, ['$.data.columns', '$.data.index', '$.data.data'])
                IS DISTINCT FROM ['ARRAY', 'ARRAY', 'ARRAY'] THEN 'malformed'
            WHEN list_unique(names) < list_count(names)
                OR NOT list_has_all(names, {list(FEED_TYPES)}) THEN 'columns'
            WHEN json_array_length(doc, '$.data.index') != len(frame_rows)
                OR len([r FOR r IN frame_rows
                    IF json_array_length(r) IS DISTINCT FROM len(names)]) > 0
                THEN 'shape'
        END AS reason
    FROM {messages})"""


def decoded_payments(messages: str = "transaction_messages") -> str:
    """Build a subquery that decodes valid messages into payment rows with ``appended_at``."""
    column_exprs = {
        name: try_cast_json(f"cells[list_position(names, '{name}')]", data_type)
        for name, data_type in FEED_TYPES.items()
    }
    epoch_seconds = f"floor({column_exprs['current_time']} / 1000)::BIGINT"
    column_exprs["unix_time"] = epoch_seconds
    column_exprs["trans_date_trans_time"] = (
        f"strftime(make_timestamp({epoch_seconds} * 1000000), '%Y-%m-%d %H:%M:%S')"
    )
    columns = ", ".join(f'{column_exprs[name]} AS "{name}"' for name in PAYMENT_TYPES)
    return f"""(
    SELECT msg_offset, row_pos, {try_cast_json("index_cell", "bigint")} AS row_id, {columns}, appended_at
    FROM (
        SELECT msg_offset, appended_at, names,
            (generate_subscripts(frame_rows, 1) - 1)::INT AS row_pos,
            unnest(doc -> '$.data.index[*]') AS index_cell, (unnest(frame_rows) -> '$[*]') AS cells
        FROM {validated_messages(messages)} WHERE reason IS NULL))"""


_RECORD_FIELDS = ", ".join(
    f"""{try_cast_json(f"doc -> '{name}' -> row_key", data_type)} AS "{name}" """
    for name, data_type in PREDICTION_TYPES.items()
)
PREDICTION_RECORDS = f"""(
    FROM (
        SELECT msg_offset, row_key, {_RECORD_FIELDS}
        FROM (
            SELECT msg_offset, doc, unnest(json_keys(doc, '$.trans_num')) AS row_key
            FROM (SELECT msg_offset, {try_parse_json("msg_value")} AS doc FROM prediction_messages)
            WHERE list_distinct(json_type(doc, '$.*')) = ['OBJECT']))
    WHERE trans_num IS NOT NULL)"""

VALIDATED_REQUESTS = f"""(
    SELECT request_id, received_at, {try_parse_json("body")} AS doc,
        [[{try_cast_json("c", "double")} FOR c IN json_extract(r, '$[*]')]
            FOR r IN json_extract(doc, '$.input[*]')] AS numbers,
        list_position([len(r) IS DISTINCT FROM 9 FOR r IN numbers], true) - 1 AS bad_width,
        list_position([list_count(r) < len(r) FOR r IN numbers], true) - 1 AS bad_value,
        CASE
            WHEN json_type(doc, '$.input') IS DISTINCT FROM 'ARRAY' THEN 'malformed'
            WHEN len(numbers) = 0 THEN 'empty'
            WHEN bad_width IS NOT NULL THEN 'width'
            WHEN bad_value IS NOT NULL THEN 'value'
        END AS reason
    FROM (SELECT DISTINCT * FROM score_requests))"""

_FEATURES_BY_POSITION = ", ".join(
    f'cells[{pos}] AS "{name}"' for pos, name in enumerate(FEATURES, 1)
)
REQUEST_ROWS = f"""(
    SELECT request_id, row_pos, {_FEATURES_BY_POSITION}
    FROM (
        SELECT request_id, (generate_subscripts(numbers, 1) - 1)::INT AS row_pos,
            unnest(numbers) AS cells
        FROM {VALIDATED_REQUESTS} WHERE reason IS NULL))"""
