"""Column-oriented JSON for the prediction topic: ``{"amt": {"0": 8.4, "1": 61.0}, ...}``."""

from pyspark.sql import DataFrame

from cardsieve.functions.json_text import (
    may_be_non_string,
    parse_strict_json,
    text_or_number_or_null,
)
from cardsieve.functions.numbers import finite_or_null, parse_or_null
from cardsieve.functions.sql_text import aliased_columns, quoted, string_array_literal
from cardsieve.operators.transaction_messages import REJECTED_TYPES
from cardsieve.schema import PREDICTION_TYPES

PREDICTION_KEY = "prediction"
_DECIMAL_PLACES = 10


def encode_predictions(scored: DataFrame) -> DataFrame:
    """Serialize scored rows into one message per input message, preserving its offset.

    Each collected group is bounded in size, since its rows came from a single message.
    """
    field_exprs = ", ".join(
        (
            f"round({finite_or_null(quoted(name))}, {_DECIMAL_PLACES}) AS {quoted(name)}"
            if dtype == "double"
            else quoted(name)
        )
        for name, dtype in PREDICTION_TYPES.items()
    )
    records = scored.selectExpr(
        "msg_offset", "appended_at", f"struct(row_pos, {field_exprs}) AS member"
    )
    grouped = records.groupBy("msg_offset", "appended_at").agg(
        *aliased_columns(members="sort_array(collect_list(member))")
    )
    column_maps = ", ".join(
        f"map_from_arrays(row_keys, members.{quoted(name)}) AS {quoted(name)}"
        for name in PREDICTION_TYPES
    )
    return grouped.selectExpr(
        "*", "CAST(members.row_pos AS array<string>) AS row_keys"
    ).selectExpr(
        "msg_offset",
        f"'{PREDICTION_KEY}' AS msg_key",
        f"to_json(struct({column_maps})) AS msg_value",
        "appended_at",
        """map('n_rows', size(members),
            'n_flagged', size(array_remove(array_compact(members.prediction), 0L))) AS headers""",
    )


def parse_prediction_messages(messages: DataFrame) -> DataFrame:
    """Parse valid messages into one row per row key; malformed ones yield a row with a ``reason``.

    A valid message is a JSON object of objects. Missing values and type mismatches become null.
    """

    def parse_payload(value_type: str) -> str:
        return parse_strict_json("msg_value", f"map<string, map<string, {value_type}>>")

    is_valid = "members IS NOT NULL AND forall(map_values(members), member -> member IS NOT NULL)"
    scalar_expr = text_or_number_or_null("members[name][key]", "values[key]")
    # Map lookups are linear scans, so use a column's values directly when its keys match row_keys.
    aligned_expr = f"""transform({string_array_literal(PREDICTION_TYPES)}, name -> CASE
        WHEN exists(map_values(members[name]), cell -> {may_be_non_string("cell")})
            THEN transform(array({parse_payload("variant")}[name]), values ->
                transform(row_keys, key -> {scalar_expr}))[0]
        WHEN map_keys(members[name]) = row_keys THEN map_values(members[name])
        ELSE transform(row_keys, key -> members[name][key])
    END)"""
    records_expr = """if(sound,
        transform(row_keys, (key, at) -> named_struct(
            'row_key', key, 'cells', transform(aligned, column -> column[at]), 'reason', NULL)),
        array(named_struct('row_key', NULL, 'cells', NULL, 'reason', 'malformed')))"""
    cast_exprs = [
        f"{parse_or_null(f'cells[{index}]', dtype)} AS {quoted(name)}"
        for index, (name, dtype) in enumerate(PREDICTION_TYPES.items())
    ]
    return (
        messages.selectExpr("*", f"{parse_payload('string')} AS members")
        .selectExpr(
            "*",
            f"{is_valid} AS sound",
            "array_distinct(map_keys(members['trans_num'])) AS row_keys",
        )
        .selectExpr("*", f"explode(array({aligned_expr})) AS aligned")
        .selectExpr(
            "msg_offset",
            "appended_at",
            "CASE WHEN NOT sound THEN msg_value END AS msg_value",
            f"{records_expr} AS unpacked",
        )
        .selectExpr("* EXCEPT (unpacked)", "inline_outer(unpacked)")
        .selectExpr(*REJECTED_TYPES, "row_key", *cast_exprs)
    )


def select_prediction_records(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows that have a non-null ``trans_num``."""
    return parsed.filter("trans_num IS NOT NULL").drop(
        "reason", "msg_value", "appended_at"
    )
