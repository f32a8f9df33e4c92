"""Scoring requests, ``{"input": [[the nine features by position], ...]}``, and their responses."""

from pyspark.sql import DataFrame

from cardsieve.functions.json_text import parse_strict_json
from cardsieve.functions.numbers import parse_or_null
from cardsieve.functions.sql_text import quoted
from cardsieve.schema import FEATURES

INVALID_REQUEST_TYPES = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "reason": "string",
    "first_bad_row": "int",
}
RESPONSE_TYPES = {
    "request_id": "bigint",
    "row_pos": "int",
    "prediction": "bigint",
    "response": "string",
}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse each distinct request into ``numbers`` and record the first error in ``reason``.

    The reasons are ``malformed`` (no array under "input"), ``empty``, ``width`` (a row is not an
    array of nine values) and ``value`` (a value is not a finite number, quoted or unquoted).
    """

    def parse_input(element_type: str) -> str:
        return (
            parse_strict_json("body", f"struct<input: array<{element_type}>>")
            + ".input"
        )

    # The fallback parse is only needed for non-array elements, which it replaces with null.
    rows_expr = f"""coalesce({parse_input("array<string>")},
        transform({parse_input("variant")}, element -> try_cast(element AS array<string>)))"""
    numbers_expr = f"transform({rows_expr}, cells -> transform(cells, cell -> {parse_or_null('cell', 'double')}))"

    def find_first_row_index(predicate: str) -> str:
        return (
            f"int(array_position(transform(numbers, cells -> {predicate}), true)) - 1"
        )

    error_expr = """CASE
        WHEN numbers IS NULL THEN struct('malformed' AS reason, NULL AS first_bad_row)
        WHEN size(numbers) = 0 THEN struct('empty' AS reason, NULL AS first_bad_row)
        WHEN bad_width >= 0 THEN struct('width' AS reason, bad_width AS first_bad_row)
        WHEN bad_value >= 0 THEN struct('value' AS reason, bad_value AS first_bad_row)
    END"""
    return (
        requests.distinct()
        .selectExpr("request_id", "received_at", f"{numbers_expr} AS numbers")
        .selectExpr(
            "*",
            f"{find_first_row_index(f'cells IS NULL OR size(cells) != {len(FEATURES)}')} AS bad_width",
            f"{find_first_row_index('exists(cells, cell -> cell IS NULL)')} AS bad_value",
        )
        .selectExpr(
            "request_id", "received_at", "numbers", f"inline(array({error_expr}))"
        )
    )


def select_invalid_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests rejected by :func:`validate_requests`."""
    return validated_df.filter("reason IS NOT NULL").selectExpr(*INVALID_REQUEST_TYPES)


def explode_request_rows(validated_df: DataFrame) -> DataFrame:
    """Explode valid requests into rows, mapping values to feature columns by position."""
    exploded_df = validated_df.filter("reason IS NULL").selectExpr(
        "request_id", "posexplode_outer(numbers) AS (row_pos, cells)"
    )
    return exploded_df.selectExpr(
        "request_id",
        "row_pos",
        *[f"cells[{i}] AS {quoted(name)}" for i, name in enumerate(FEATURES)],
    )


def responses(scored_df: DataFrame) -> DataFrame:
    """Build a JSON response for each scored row, with the predicted class as a string."""
    body_expr = "to_json(named_struct('is_a_fraud', string(prediction)))"
    return scored_df.selectExpr(
        "request_id", "row_pos", "prediction", f"{body_expr} AS response"
    )
