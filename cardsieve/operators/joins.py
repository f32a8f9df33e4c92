"""Join helpers that handle skewed keys."""

import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from cardsieve.functions.sql_text import aliased_columns, quoted, text_literal
from cardsieve.operators.sketches import find_frequent_values
from cardsieve.session import core_count

# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = 200_000
# A key is hot when it reaches both this row count and this fraction of all rows.
_HOT_KEY_ROWS = 20_000
_HOT_KEY_SHARE = 0.002
_MAX_PUSHDOWN_RANGES = 64


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the broadcast limit."""
    return broadcast(df) if row_count <= BROADCAST_ROWS else df


def broadcast_summary(summary: DataFrame) -> DataFrame:
    """Add a broadcast hint to a ``materialize_summary`` result that is small enough to be local."""
    return broadcast(summary) if summary.isLocal() else summary


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match, as they do in ``groupBy``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def _find_hot_key_hashes(df: DataFrame, key: str) -> list[int]:
    hashes = df.selectExpr(f"xxhash64({quoted(key)}) AS hash")
    frequent = find_frequent_values(hashes, ["hash"], _HOT_KEY_SHARE)
    return [
        int(row.value)
        for row in frequent.filter(f"est_count >= {_HOT_KEY_ROWS}").collect()
    ]


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_col: str,
    lookup_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a narrow ``lookup`` table with unique keys, handling key skew.

    ``lookup_rows`` is an upper bound on the lookup's row count; a small lookup is broadcast.
    Otherwise a frequency sketch detects hot keys, including null. Their rows are salted by hashing
    ``salt_col``, and only the lookup rows for hot keys are replicated once per salt.
    """
    if lookup_rows <= BROADCAST_ROWS:
        return df.join(broadcast(lookup), join_key, how)
    hot_hashes = _find_hot_key_hashes(df, join_key)
    if not hot_hashes:
        return df.join(lookup, join_key, how)
    num_salts = 4 * core_count(df.sparkSession)
    salts_for_key = f"if(xxhash64({quoted(join_key)}) IN ({', '.join(map(str, hot_hashes))}), {num_salts}, 1)"
    salted = df.selectExpr(
        "*", f"int(pmod(xxhash64({quoted(salt_col)}), {salts_for_key})) AS _salt"
    )
    replicated = lookup.selectExpr(
        "*", f"explode(sequence(0, {salts_for_key} - 1)) AS _salt"
    )
    return salted.join(replicated, [join_key, "_salt"], how).drop("_salt")


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Semi-join a large table to the keys of a materialized batch without shuffling the table.

    The keys are pushed down as a few range predicates, so Parquet can skip pages when the table
    is sorted by key. Falls back to a regular join if the batch has too many keys to broadcast.
    """
    keys = batch.select(key).dropna().distinct()
    collected_keys = keys.limit(BROADCAST_ROWS + 1).toArrow()
    if collected_keys.num_rows > BROADCAST_ROWS:
        return table.join(keys, key, "left_semi")
    sorted_keys = sorted(collected_keys[key].to_pylist())
    key_chunks = batched(
        sorted_keys, math.ceil(len(sorted_keys) / _MAX_PUSHDOWN_RANGES) or 1
    )
    range_predicates = [
        f"{quoted(key)} >= {_literal(chunk[0])} AND {quoted(key)} <= {_literal(chunk[-1])}"
        for chunk in key_chunks
    ]
    broadcast_keys = broadcast(
        batch.sparkSession.createDataFrame(collected_keys, keys.schema)
    )
    return table.filter(_any_of(range_predicates)).join(
        broadcast_keys, key, "left_semi"
    )


def _literal(value: str | int) -> str:
    return text_literal(value) if isinstance(value, str) else f"{value:d}L"


def _any_of(conditions: Sequence[str]) -> str:
    """Combine conditions into a balanced OR tree, since Spark traverses expressions recursively."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    mid = len(conditions) // 2
    return f"({_any_of(conditions[:mid])} OR {_any_of(conditions[mid:])})"


def filter_new_records(
    batch: DataFrame, table: DataFrame, key: str, position: str = "0"
) -> DataFrame:
    """Return materialized batch rows whose key is not in ``table`` at or before their position."""
    matching = filter_by_batch_keys(table, batch, key) if table.inputFiles() else table
    existing_keys = matching.groupBy(col(key).alias("_key")).agg(
        *aliased_columns(_position=f"min({position})")
    )
    already_exists = expr(f"_key = {quoted(key)} AND _position <= {position}")
    return batch.join(existing_keys, already_exists, "left_anti")
