"""Helpers for selecting, renaming and unpivoting the columns of a payment table."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from cardsieve.functions.numbers import is_finite
from cardsieve.functions.sql_text import quoted
from cardsieve.schema import LABEL, ROW_ID


def lowercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[name.lower() for name in df.columns])


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def feature_columns(df: DataFrame) -> list[str]:
    """Return the feature names: all numeric columns except the row ID and label."""
    return [name for name in numeric_columns(df) if name not in (ROW_ID, LABEL)]


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows labelled as legitimate (0) or fraudulent (1)."""
    return df.filter(f"{LABEL} IN (0, 1)")


def all_finite(columns: Iterable[str]) -> str:
    """Build a SQL predicate checking that none of the columns is null, NaN or infinite."""
    return " AND ".join(is_finite(quoted(name)) for name in columns)


def select_usable_rows(df: DataFrame) -> DataFrame:
    """Select the row ID, label and features of labelled rows whose features are all finite."""
    features = feature_columns(df)
    valid_df = filter_labelled(df).filter(all_finite(features))
    return valid_df.selectExpr(ROW_ID, LABEL, *map(quoted, features))


def first_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` rows by row ID, with a 1-based ``row_no``."""
    head_df = df.orderBy(ROW_ID).limit(num_rows)
    return head_df.selectExpr(
        f"row_number() OVER (ORDER BY {ROW_ID}) AS row_no", "*"
    ).drop(ROW_ID)


def melt(
    df: DataFrame,
    columns: Sequence[str],
    value_type: str,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to ``id_columns``, ``column_name`` and ``value``, cast to ``value_type``."""
    cast_exprs = ", ".join(
        f"CAST({quoted(name)} AS {value_type}) AS {quoted(name)}" for name in columns
    )
    struct_df = df.selectExpr(
        *map(quoted, id_columns), f"struct({cast_exprs}) AS cells"
    )
    return struct_df.unpivot(
        list(id_columns),
        [f"cells.{quoted(name)}" for name in columns],
        "column_name",
        "value",
    )


def melt_finite_values(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns as doubles, dropping null or non-finite values individually."""
    return melt(df, columns, "double", id_columns).filter(is_finite("value"))


def melt_text_values(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns as strings, dropping null values."""
    return melt(df, columns, "string", id_columns).filter("value IS NOT NULL")


def collect_distinct_values(df: DataFrame, expression: str) -> list:
    """Collect the sorted, distinct non-null values of an expression.

    Use only for low-cardinality expressions, such as a day or a version.
    """
    return sorted(
        value for (value,) in df.selectExpr(expression).dropna().distinct().collect()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_pushdown_barrier(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column and prevent predicate pushdown from duplicating its expression.

    Spark pushes a filter below a projection by inlining the projected expression, but never
    below the generator that produces the filtered column.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {quoted(name)}")
