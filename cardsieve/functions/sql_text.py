"""Helpers to quote Spark SQL identifiers and literals, and to convert expressions to columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def identifier_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def text_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_literal(values: Iterable[str]) -> str:
    """Format strings as a SQL array literal."""
    return f"array({', '.join(map(text_literal, values))})"


def double_literal(number: float) -> str:
    """Format a float as a SQL double without losing precision."""
    return f"double('{float(number)!r}')"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for ``agg`` and ``select``."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]
