"""Helpers for reading test tables without Spark and comparing results regardless of row order."""

import io
import math
from collections.abc import Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def read_table_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, sql: str) -> list[dict]:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        is_close = math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 100)
        return is_close or (math.isnan(left) and math.isnan(right))
    return type(left) is type(right) and left == right


def assert_rows_equal(
    actual: DataFrame | Sequence[Mapping],
    expected: Sequence[Mapping],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows, columns and types match in any order, with a tolerance for floats."""
    actual = records(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    rows = [*actual, *expected]
    float_cols = {
        name for row in rows for name, value in row.items() if isinstance(value, float)
    }

    def sort_key(row: Mapping) -> list[tuple]:
        values = [
            row[name]
            for name in sorted(row, key=lambda name: (name in float_cols, name))
        ]
        return [
            ("", v) if isinstance(v, float) and not math.isnan(v) else (repr(v), 0)
            for v in values
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert set(actual_row) == set(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in actual_row
            if not _values_match(actual_row[c], expected_row[c], tolerance)
        }
        assert not mismatches, f"{mismatches} in {expected_row}"
