"""Strict JSON parsing inside the JVM."""

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'fault')"
)
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'


def _parse_single_value(text: str, schema: str) -> str:
    """Parse one JSON value into an array; return null unless exactly one matches the schema.

    On its own ``from_json`` ignores trailing content and returns partial results on a schema
    mismatch. Wrapping the text in an array detects both cases, unless the text closes that array
    itself. It must therefore also parse as an object member: only whitespace can follow a value
    in both contexts.
    """
    in_array = f"""concat('{{"found":[', {text}, '],"closed":true}}')"""
    in_object = f"""concat('{{"skipped":', {text}, ',"closed":true}}')"""
    status_fields = "closed boolean, fault string"
    is_valid = f"""parse.closed AND parse.fault IS NULL
        AND from_json({in_object}, '{status_fields}', {_STRICT_JSON_OPTIONS})
            = named_struct('closed', true, 'fault', string(NULL))"""
    return (
        f"transform(array(from_json({in_array}, 'found array<{schema}>, {status_fields}', {_STRICT_JSON_OPTIONS})), "
        f"parse -> CASE WHEN {is_valid} THEN parse.found END)[0]"
    )


def parse_strict_json(text: str, schema: str) -> str:
    """Parse the text, returning null unless it is one JSON value that fully matches ``schema``.

    A ``string`` field accepts any JSON value as text, so integers lose no precision.
    """
    return f"{_parse_single_value(text, schema)}[0]"


def is_json(text: str) -> str:
    """Check whether the text is exactly one JSON value of any type."""
    return f"({_parse_single_value(text, 'string')} IS NOT NULL)"


def may_be_non_string(value: str) -> str:
    """Check whether a value read as a string could have been a boolean, array or object."""
    return f"({value} IN ('true', 'false') OR startswith({value}, '[') OR startswith({value}, '{{'))"


def may_be_reformatted_number(value: str) -> str:
    """Check whether a value read as a string could be a number that the parser reformatted."""
    is_decimal = f"contains({value}, '.') AND {value} RLIKE '^-?[0-9]+[.][0-9E-]+$'"
    return f"""({is_decimal} OR {value} IN ('0', '"Infinity"', '"-Infinity"'))"""


def quote_numbers(text: str) -> str:
    """Quote every number in valid JSON to preserve its original formatting."""
    return f"""regexp_replace({text}, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"')"""


def text_or_number_or_null(value: str, variant: str) -> str:
    """Return the value, or null if its variant representation is a boolean, array or object."""
    return f"if(schema_of_variant({variant}) RLIKE '^(BOOLEAN|ARRAY|OBJECT)', NULL, {value})"
