"""Encode and decode transaction messages: ``{"data": {"columns": [], "index": [], "data": [[]]}}``.

The inner object is a frame: a small table that includes its column names. Decoding needs no
shuffle or Python UDFs, and works on both batch and streaming DataFrames.
"""

import json
from itertools import groupby

from pyspark.sql import DataFrame

from cardsieve.functions.json_text import (
    is_json,
    may_be_non_string,
    may_be_reformatted_number,
    parse_strict_json,
    text_or_number_or_null,
    quote_numbers,
)
from cardsieve.functions.numbers import finite_or_null, floor_div, parse_or_null
from cardsieve.functions.sql_text import (
    identifier_list,
    aliased_columns,
    quoted,
    string_array_literal,
    text_literal,
)
from cardsieve.functions.times import UTC_NOW, format_utc
from cardsieve.operators.columns import with_pushdown_barrier
from cardsieve.operators.ordering import with_row_number
from cardsieve.schema import (
    EXPORT_TYPES,
    FEED_TIME_COLUMN,
    FEED_TYPES,
    PAYMENT_COLUMNS,
    ROW_ID,
)

TRANSACTION_KEY = "transaction"
DECODED_TYPES = {"msg_offset": "bigint", "row_pos": "int", **EXPORT_TYPES}
REJECTED_TYPES = {
    "msg_offset": "bigint",
    "reason": "string",
    "msg_value": "string",
    "appended_at": "timestamp_ntz",
}
_FEED_COLUMNS_SQL = string_array_literal(FEED_TYPES)
_TEXT_COLUMNS_SQL = ", ".join(
    text_literal(name) for name, dtype in FEED_TYPES.items() if dtype == "string"
)


def responses_to_messages(responses: DataFrame) -> DataFrame:
    """Convert feed responses to messages, accepting both plain and double-encoded JSON.

    The payload is forwarded verbatim. A response that cannot be parsed has a null
    ``msg_value`` and keeps its ``body``.
    """
    payload_expr = (
        f"""if(body RLIKE r'^\\s*"', {parse_strict_json("body", "string")}, body)"""
    )
    payload_df = with_pushdown_barrier(responses, "payload", payload_expr)
    counted_df = with_pushdown_barrier(
        payload_df,
        "n_rows",
        f"array_size({parse_strict_json('payload', 'struct<data: array<string>>')}.data)",
    )
    validated_df = with_pushdown_barrier(
        counted_df, "sound", f"n_rows IS NOT NULL OR {is_json('payload')}"
    )
    return validated_df.selectExpr(
        "response_id AS msg_offset",
        f"'{TRANSACTION_KEY}' AS msg_key",
        """CASE WHEN sound THEN concat('{"data":', payload, '}') END AS msg_value""",
        "fetched_at AS appended_at",
        "map('n_rows', n_rows) AS headers",
        "CASE WHEN NOT sound THEN body END AS body",
    )


def _parse_frame_expr(row_type: str, json_expr: str = "msg_value") -> str:
    fields_ddl = (
        f"columns: array<string>, index: array<string>, data: array<{row_type}>"
    )
    return parse_strict_json(json_expr, f"struct<data: struct<{fields_ddl}>>") + ".data"


def _rejection_reason_expr(frame: str, has_invalid_shape: str) -> str:
    columns_expr = f"{frame}.columns"
    has_duplicates = f"size(array_distinct({columns_expr})) < size({columns_expr})"
    has_missing = f"size(array_except({_FEED_COLUMNS_SQL}, {columns_expr})) > 0"
    return f"""CASE
        WHEN {columns_expr} IS NULL OR {frame}.index IS NULL OR {frame}.data IS NULL THEN 'malformed'
        WHEN {columns_expr} != {_FEED_COLUMNS_SQL} AND ({has_duplicates} OR {has_missing}) THEN 'columns'
        WHEN {has_invalid_shape} THEN 'shape'
    END"""


def _validate_frames(messages: DataFrame) -> DataFrame:
    """Add the parsed ``frame`` and a rejection ``reason``, which is null for valid messages."""
    has_invalid_shape = """size(frame.index) != size(frame.data)
        OR exists(frame.data, cells -> cells IS NULL OR size(cells) != size(frame.columns))"""
    # Non-array rows fail the first parse; the fallback parse distinguishes them from invalid JSON.
    reason_exprs = _rejection_reason_expr("outline", "true"), _rejection_reason_expr(
        "frame", has_invalid_shape
    )
    return (
        messages.selectExpr("*", f"{_parse_frame_expr('array<string>')} AS frame")
        .selectExpr(
            "*",
            f"CASE WHEN frame IS NULL THEN {_parse_frame_expr('string')} END AS outline",
        )
        .selectExpr("*", f"if(frame IS NULL, {', '.join(reason_exprs)}) AS reason")
    )


def _explode_frames(frames: DataFrame) -> DataFrame:
    """Emit one row per payment, with cells in feed order, or one row with a rejection ``reason``.

    A single generator emits both row types, so filtering on either does not parse the JSON again.
    """
    needs_reparse = f"""exists(flatten(frame.data), cell -> {may_be_non_string("cell")})
        OR exists(sequence(0, size(frame.columns) - 1), at -> frame.columns[at] IN ({_TEXT_COLUMNS_SQL})
            AND exists(frame.data, cells -> {may_be_reformatted_number("cells[at]")}))"""
    verbatim_frame_expr = _parse_frame_expr("array<string>", quote_numbers("msg_value"))
    rows_expr = f"""CASE
        WHEN reason IS NOT NULL THEN NULL
        WHEN {needs_reparse}
        THEN zip_with({verbatim_frame_expr}.data, {_parse_frame_expr("array<variant>")}.data, (cells, values)
            -> zip_with(cells, values, (cell, value) -> {text_or_number_or_null("cell", "value")}))
        ELSE frame.data
    END"""
    ordered_cells_expr = f"""if(frame.columns = {_FEED_COLUMNS_SQL}, cells,
        transform({_FEED_COLUMNS_SQL}, name -> cells[int(array_position(frame.columns, name)) - 1]))"""
    records_expr = f"""if(reason IS NULL,
        transform({rows_expr}, (cells, at) -> named_struct(
            'row_pos', at, 'index', frame.index[at], 'cells', {ordered_cells_expr}, 'reason', reason)),
        array(named_struct('row_pos', NULL, 'index', NULL, 'cells', NULL, 'reason', reason)))"""
    nested_df = frames.selectExpr(
        "msg_offset",
        "appended_at",
        "CASE WHEN reason IS NOT NULL THEN msg_value END AS msg_value",
        f"{records_expr} AS unpacked",
    )
    return nested_df.selectExpr("* EXCEPT (unpacked)", "inline_outer(unpacked)")


def parse_transaction_messages(messages: DataFrame) -> DataFrame:
    """Parse messages once for :func:`select_accepted_payments` and :func:`select_rejected_messages`.

    The rejection reasons are ``malformed`` (no frame), ``columns`` (duplicate or missing column
    names) and ``shape`` (wrong row or index length). Values are mapped by column name, and those
    that cannot be cast become null. Time columns are derived from each row's feed timestamp.
    """
    column_exprs = {
        name: parse_or_null(f"cells[{i}]", dtype)
        for i, (name, dtype) in enumerate(FEED_TYPES.items())
    }
    column_exprs |= {
        "unix_time": "seconds",
        "trans_date_trans_time": format_utc("seconds"),
    }
    return (
        _explode_frames(_validate_frames(messages))
        .selectExpr("*", f"{column_exprs[FEED_TIME_COLUMN]} AS millis")
        .selectExpr("*", f"{floor_div('millis', 1000)} AS seconds")
        .selectExpr(
            *REJECTED_TYPES,
            "row_pos",
            f"{parse_or_null('index', 'bigint')} AS {ROW_ID}",
            *[f"{column_exprs[name]} AS {quoted(name)}" for name in PAYMENT_COLUMNS],
        )
    )


def select_accepted_payments(parsed_df: DataFrame) -> DataFrame:
    """Return the payment rows parsed from valid messages."""
    return parsed_df.filter("row_pos IS NOT NULL").drop("reason", "msg_value")


def select_rejected_messages(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected messages in the quarantine schema."""
    return parsed_df.filter("reason IS NOT NULL").selectExpr(*REJECTED_TYPES)


def decode_payments(messages: DataFrame) -> DataFrame:
    """Decode valid messages into payments using the training file's schema."""
    return select_accepted_payments(parse_transaction_messages(messages)).selectExpr(
        *map(quoted, DECODED_TYPES)
    )


def _payment_json_expr() -> str:
    """Build a payment's JSON array by concatenation, since Spark arrays cannot mix types."""
    fragments = []
    for dtype, names in groupby(FEED_TYPES, FEED_TYPES.get):
        if dtype == "string":
            fragments.append(f"btrim(to_json(array({identifier_list(names)})), '[]')")
        else:
            fragments += [
                f"coalesce(string({finite_or_null(quoted(name))}), 'null')"
                for name in names
            ]
    return f"concat('[', concat_ws(',', {', '.join(fragments)}), ']')"


def encode_batches(payments: DataFrame, batch_size: int) -> DataFrame:
    """Batch payments in ``row_id`` order into messages of ``batch_size`` rows, from offset 0."""
    feed_time_expr = (
        f"CAST(unix_time AS decimal(19, 0)) * 1000 AS {quoted(FEED_TIME_COLUMN)}"
    )
    numbered_df = with_row_number(
        payments.selectExpr("*", feed_time_expr), "position", [ROW_ID]
    )
    serialized_df = numbered_df.selectExpr(
        ROW_ID, "position", f"{_payment_json_expr()} AS cells"
    )
    batches = serialized_df.groupBy(
        *aliased_columns(batch_no=f"position div {batch_size}")
    ).agg(
        *aliased_columns(members=f"sort_array(collect_list(struct({ROW_ID}, cells)))")
    )
    json_prefix = text_literal(
        f'{{"data":{{"columns":{json.dumps(list(FEED_TYPES))},"index":'
    )
    value_expr = f"""concat({json_prefix}, to_json(members.{ROW_ID}),
        ',"data":[', array_join(members.cells, ','), ']}}}}')"""
    return batches.selectExpr(
        "batch_no AS msg_offset",
        f"'{TRANSACTION_KEY}' AS msg_key",
        f"{value_expr} AS msg_value",
        f"{UTC_NOW} AS appended_at",
        f"""map('n_rows', size(members), 'first_row_id', members[0].{ROW_ID},
            'last_row_id', element_at(members, -1).{ROW_ID}) AS headers""",
    )
