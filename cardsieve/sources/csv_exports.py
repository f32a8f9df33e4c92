"""Parse raw CSV export lines in the training file layout: index, then payment columns."""

from pyspark.sql import DataFrame

from cardsieve.functions.numbers import parse_or_null
from cardsieve.functions.sql_text import quoted
from cardsieve.operators.columns import with_pushdown_barrier
from cardsieve.schema import EXPORT_COLUMNS, EXPORT_TYPES, ROW_ID, to_ddl
from cardsieve.sources.csv_files import CSV_DIALECT

LOADED_LINE_TYPES = {"file_name": "string", **EXPORT_TYPES}
REJECTED_LINE_TYPES = {"file_name": "string", "reason": "string", "line_text": "string"}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_HEADER_PATTERN = rf'(?i)^{_FIELD_PATTERN},("?){EXPORT_COLUMNS[1]}\1(?:,|\z)'
_COMPLETE_RECORD_PATTERN = (
    rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(EXPORT_COLUMNS) - 1}}}+\z"
)
_ANY_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse raw ``line_text`` into a typed ``record``, with a rejection ``reason`` if invalid.

    Empty lines and headers are skipped anywhere in the input. Rejection reasons are ``quoting``,
    ``field_count``, ``row_id`` (empty) and ``number`` (a numeric field is invalid for its type).
    """
    data_lines = lines.filter(
        f"line_text != '' AND NOT line_text RLIKE r'{_HEADER_PATTERN}'"
    )
    csv_options = ", ".join(
        f"'{option}', '{value}'" for option, value in CSV_DIALECT.items()
    )
    parse_expr = f"from_csv(line_text, '{to_ddl(dict.fromkeys(EXPORT_TYPES, 'string'))}', map({csv_options}))"
    parsed_lines = with_pushdown_barrier(
        data_lines,
        "fields",
        f"if(line_text RLIKE r'{_COMPLETE_RECORD_PATTERN}', {parse_expr}, NULL)",
    )
    typed_fields = ", ".join(
        f"{parse_or_null(f'fields.{quoted(name)}', data_type)} AS {quoted(name)}"
        for name, data_type in EXPORT_TYPES.items()
    )
    has_invalid_number = " OR ".join(
        f"(fields.{quoted(name)} IS NOT NULL AND record.{quoted(name)} IS NULL)"
        for name, data_type in EXPORT_TYPES.items()
        if data_type != "string"
    )
    reason_expr = f"""CASE
        WHEN fields IS NULL THEN if(line_text RLIKE r'{_ANY_RECORD_PATTERN}', 'field_count', 'quoting')
        WHEN fields.{ROW_ID} IS NULL THEN 'row_id'
        WHEN {has_invalid_number} THEN 'number'
    END"""
    validated_lines = with_pushdown_barrier(
        parsed_lines, "record", f"struct({typed_fields})"
    ).selectExpr("*", f"{reason_expr} AS reason")
    return validated_lines.selectExpr(
        "file_name",
        "record",
        "reason",
        "if(reason IS NULL, NULL, line_text) AS line_text",
    )


def select_valid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the typed payments that passed validation, with their source file name."""
    return validated_lines.filter("reason IS NULL").select("file_name", "record.*")


def select_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their original text."""
    return validated_lines.filter("reason IS NOT NULL").selectExpr(*REJECTED_LINE_TYPES)
