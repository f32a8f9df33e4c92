"""Pack documents into fixed-length training sequences by solving a cutting-stock problem.

Each document is split into items: full-length sequences plus a remainder. Only the histogram of
item lengths is collected to the driver. A linear program chooses which lengths share a sequence,
and its rounded solution becomes a small lookup table of slots. Spark then ranks the items of
each length and looks up the slot for each rank.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, collect_list, expr, sort_array, struct

from cardsieve.llm import cutting_stock
from cardsieve.llm.arrays import from_binary, to_binary
from cardsieve.llm.corpus import (
    Columns,
    map_chunks,
    deduplicate_by_id,
    spread,
    store,
    select_texts,
)
from cardsieve.llm.cutting_stock import CuttingPlan
from cardsieve.llm.tokens import TokenEncoder
from cardsieve.operators.ordering import with_row_number
from cardsieve.sources.tables import create_small_dataframe

_SLOT_TYPES = dict.fromkeys(["units", "first_rank", "origin", "stride"], "bigint")
_PIECE_SCHEMA = """
    doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,
    offset bigint, ids binary
"""


def pack_documents(
    docs: DataFrame,
    encoder: TokenEncoder,
    capacity: int = 2048,
    unit: int = 8,
    max_waste: float = 0.005,
) -> DataFrame:
    """Return the :func:`place_pieces` output with token ``ids`` as little-endian 32-bit integers.

    A null or empty text yields only the EOS token. Input is deduplicated with :func:`deduplicate_by_id`.
    """

    def tokenize(batch: pa.RecordBatch) -> Columns:
        ids, sizes = encoder.encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "doc_tokens": sizes,
            "ids": to_binary(ids, sizes),
        }

    storage_dtype = encoder.dtype

    def cast_ids_to_uint32(batch: pa.RecordBatch) -> Columns:
        ids, sizes = from_binary(batch["ids"], storage_dtype)
        columns = dict(zip(batch.column_names, batch.columns))
        return columns | {"ids": to_binary(ids.astype("<u4"), sizes)}

    texts = spread(select_texts(deduplicate_by_id(docs)))
    tokens = store(
        map_chunks(texts, tokenize, "doc_id bigint, doc_tokens bigint, ids binary")
    )
    pieces = place_pieces(tokens, capacity, unit, max_waste)
    bytes_per_token = storage_dtype.itemsize
    pieces_with_ids = pieces.join(tokens.select("doc_id", "ids"), "doc_id").withColumn(
        "ids",
        expr(
            f"substring(ids, int(start * {bytes_per_token} + 1), int(length * {bytes_per_token}))"
        ),
    )
    return map_chunks(
        pieces_with_ids, cast_ids_to_uint32, _PIECE_SCHEMA, sized_by="ids"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence, with padded ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pad_literal = f"X'{pad_id.to_bytes(4, 'little').hex()}'"
    concat_expr = "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    return (
        pieces.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
        )
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            f"rpad({concat_expr}, {4 * capacity}, {pad_literal}) AS ids",
        )
    )


def place_pieces(
    doc_lengths: DataFrame,
    capacity: int = 2048,
    unit: int = 8,
    max_waste: float = 0.005,
) -> DataFrame:
    """Assign pieces to sequences, given a materialized table of ``doc_tokens`` per unique ``doc_id``.

    Each piece has its ``start`` and ``length`` in the document, and its ``sequence_id`` and
    ``offset``, both contiguous from 0. Items of equal length are ranked by ``doc_id``, so the
    result does not depend on partitioning. Documents without tokens produce no pieces.

    Lengths are rounded up to multiples of ``unit`` tokens for planning. If packing whole items
    would waste more than the fraction ``max_waste`` of these units, the items of the most wasteful
    patterns are instead concatenated and split at sequence boundaries.
    """
    if capacity % unit:
        raise ValueError("the capacity must be a multiple of the unit")
    items = (
        doc_lengths.filter("doc_tokens > 0")
        .selectExpr("doc_id", "bigint(doc_tokens)")
        .selectExpr("*", f"explode(sequence(0L, doc_tokens - 1, {capacity})) AS start")
        .selectExpr("*", f"least(doc_tokens - start, {capacity}) AS length")
        .selectExpr("*", f"(length + {unit - 1}) div {unit} AS units")
    )
    demand = np.zeros(capacity // unit, np.int64)
    for units, count in items.groupBy("units").count().collect():
        demand[units - 1] = count
    plan = _drop_wasteful_patterns(cutting_stock.solve(demand), max_waste)
    slots = _build_slots(doc_lengths.sparkSession, plan, demand)

    ranked = with_row_number(
        items, "rank", ["doc_id", "start"], ["units"], 0, int(demand.sum())
    )
    placements = (
        ranked.join(broadcast(slots), "units")
        .selectExpr(
            "*", "array_max(filter(slots, slot -> slot.first_rank <= rank)) AS slot"
        )
        .selectExpr(
            "*",
            f"(slot.origin + (rank - slot.first_rank) * slot.stride) * {unit} AS at",
        )
        .selectExpr("*", f"least(length, {capacity} - at % {capacity}) AS fits")
    )
    split_expr = """inline(array(
        struct(start, fits AS length, at),
        struct(start + fits AS start, length - fits AS length, at + fits AS at)))"""
    return (
        placements.selectExpr("doc_id", "doc_tokens", split_expr)
        .filter("length > 0")
        .selectExpr("*", f"at div {capacity} AS sequence_id")
        .selectExpr(
            *["doc_id", "start", "length", "doc_tokens", "sequence_id"],
            "sum(length) OVER (PARTITION BY sequence_id ORDER BY at) - length AS offset",
        )
    )


def _drop_wasteful_patterns(plan: CuttingPlan, max_waste: float) -> CuttingPlan:
    capacity = plan.patterns.shape[1]
    used_units = plan.patterns @ np.arange(1, capacity + 1)
    fullest_first = np.argsort(-used_units, kind="stable")
    cumulative_waste = np.cumsum(
        ((capacity - used_units) * plan.repeats)[fullest_first]
    )
    selected_idx = fullest_first[
        cumulative_waste <= max_waste * (used_units @ plan.repeats)
    ]
    return CuttingPlan(plan.patterns[selected_idx], plan.repeats[selected_idx])


def _build_slots(
    spark: SparkSession, plan: CuttingPlan, demand: np.ndarray
) -> DataFrame:
    """Build a lookup table from item length and rank to position in the concatenated sequences.

    The item with a slot's ``first_rank`` starts at unit ``origin``, and each subsequent item starts
    ``stride`` units later. The capacity bounds the number of slots, regardless of demand.
    """
    capacity = len(demand)
    slots = []
    assigned_counts = np.zeros_like(demand)
    origin = 0
    for pattern, repeats in zip(*plan):
        position = origin
        for units in np.repeat(np.arange(1, capacity + 1), pattern)[::-1]:
            slots.append((units, assigned_counts[units - 1], position, capacity))
            assigned_counts[units - 1] += repeats
            position += units
        origin += repeats * capacity
    for units, (first_rank, count) in enumerate(zip(assigned_counts, demand), start=1):
        slots.append((units, first_rank, origin, units))
        origin += (count - first_rank) * units
    return (
        create_small_dataframe(
            spark, [dict(zip(_SLOT_TYPES, slot)) for slot in slots], _SLOT_TYPES
        )
        .groupBy("units")
        .agg(collect_list(struct("first_rank", "origin", "stride")).alias("slots"))
    )
