"""Placing values among sorted cuts, by a binary search that runs in generated code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit


def with_searchsorted(
    rows: DataFrame, key: str, cuts: Column, most_cuts: int, result: str
) -> DataFrame:
    """Add the projection ``result``, computed from a search for ``key`` in a rising array.

    ``result`` can use ``_found``, the number of cuts at or below the key, and ``_on_cut``,
    whether the key equals one of them.
    """
    searched = rows.withColumns({"_key": expr(key), "_cuts": cuts, "_found": lit(0)})
    for step in (2**bit for bit in reversed(range(most_cuts.bit_length()))):
        passed = f"get(_cuts, _found + {step - 1}) <= _key"
        searched = searched.withColumn(
            "_found", expr(f"_found + if({passed}, {step}, 0)")
        )
    compared = searched.selectExpr("*", "get(_cuts, _found - 1) <=> _key AS _on_cut")
    return compared.selectExpr("* EXCEPT (_key, _found, _cuts, _on_cut)", result)


def with_bin(rows: DataFrame, value: str, edges: Column, most_edges: int) -> DataFrame:
    """Add ``bin``: ``2i + 1`` for a value equal to edge ``i``, and ``2i`` for one just below it.

    Each edge has a bin of its own, so a value that fills much of a column is counted exactly.
    """
    return with_searchsorted(
        rows, value, edges, most_edges, "2 * _found - int(_on_cut) AS bin"
    )
