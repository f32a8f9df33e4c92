"""A k-nearest-neighbour self-join that avoids comparing all pairs.

1. Keep only the k + 1 lowest ids among identical points, so duplicates do not cause skew.
2. Use a bounded sample to partition the space into cells with similar numbers of points.
3. Search each point's own cell for an upper bound on the distance to its k-th neighbour.
4. Probe only the cells within that radius; each returns at most k candidates.
   A cell with many probes is sharded across several tasks.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from cardsieve.functions.kd_cells import (
    TIE_SCALE,
    Cells,
    CellIndex,
    extract_ids_and_points,
)
from cardsieve.functions.sql_text import identifier_list, aliased_columns
from cardsieve.operators.joins import lookup_join
from cardsieve.schema import ROW_ID
from cardsieve.session import core_count
from cardsieve.sources.scratch import materialize

NEIGHBOURS = 5
_MIN_CELL_POINTS = 512
_MAX_CELL_POINTS = 32_768
_MAX_CELLS = 2**16
_SAMPLED_POINTS_PER_CELL = 32
_PROBES_PER_TASK = 200_000
_ENDPOINT_COLUMNS = ["point", "neighbour_point"]
_CANDIDATE_SCHEMA = f"""
    {ROW_ID} bigint, point array<double>, neighbour_id bigint, neighbour_point array<double>,
    distance double
"""


def _partition_space(
    points: DataFrame, num_points: int, dimensions: int, k: int, cell_points: int | None
) -> Cells:
    if cell_points is None:
        points_per_task = num_points / (2 * core_count(points.sparkSession))
        cell_points = min(max(points_per_task, _MIN_CELL_POINTS), _MAX_CELL_POINTS)
    samples_per_cell = max(_SAMPLED_POINTS_PER_CELL, 4 * k)
    fraction = min(1.0, samples_per_cell / max(cell_points, num_points / _MAX_CELLS))
    sample = points.sample(fraction=fraction, seed=0).select("point").toArrow()["point"]
    coordinates = sample.combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    return Cells.over(coordinates, smallest=k + 1, largest=samples_per_cell)


def _plan_cell_searches(
    points: DataFrame, cells: Cells, k: int, recall: float
) -> DataFrame:
    """Return a row per point and cell to probe, with its radius (``reach``) and ``home`` cell."""
    # The tree is built from a bounded sample, so it is small enough to broadcast.
    nodes = points.sparkSession.sparkContext.broadcast(cells.nodes)

    def assign_home_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, coordinates = extract_ids_and_points(pa.table(batch))
            yield batch.append_column(
                "home", pa.array(Cells(nodes.value).locate(coordinates))
            )

    def build_probes(members: pa.Table) -> pa.Table:
        ids, coordinates = extract_ids_and_points(members)
        radii = CellIndex(ids, coordinates, k).own_reach()
        probed_cells, queries_by_cell = zip(
            *Cells(nodes.value).within(coordinates, radii)
        )
        cell_ids = np.repeat(
            np.array(probed_cells, np.int32),
            [len(queries) for queries in queries_by_cell],
        )
        query_indices = np.concatenate(queries_by_cell)
        num_approximate = int((1 - recall) * len(ids)) if len(ids) > k else 0
        approximate_indices = np.lexsort((ids, -np.bincount(query_indices)))[
            :num_approximate
        ]
        probe_mask = (cell_ids == members["home"][0].as_py()) | ~np.isin(
            query_indices, approximate_indices
        )
        probes = members.append_column("reach", pa.array(radii)).take(
            query_indices[probe_mask]
        )
        return probes.append_column("cell", pa.array(cell_ids[probe_mask]))

    assigned_schema = f"{ROW_ID} bigint, point array<double>, home int"
    assigned = points.mapInArrow(assign_home_cells, assigned_schema).repartition(
        _search_task_count(points, cells), "home"
    )
    return assigned.groupBy("home").applyInArrow(
        build_probes, f"{assigned_schema}, reach double, cell int"
    )


def _search_task_count(points: DataFrame, cells: Cells) -> int:
    """Return an explicit task count, since the search is CPU-heavy relative to its input size."""
    return max(
        min(len(cells), 2 * core_count(points.sparkSession)), math.ceil(len(cells) / 4)
    )


def _candidates(
    probes: DataFrame, cells: Cells, k: int, visits_per_task: int
) -> DataFrame:
    def search_cell(members: pa.Table, queries: pa.Table) -> pa.Table:
        matches = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        if members.num_rows and queries.num_rows:
            cell_index = CellIndex(*extract_ids_and_points(members), k)
            matches = cell_index.nearest(
                *extract_ids_and_points(queries), queries["reach"].to_numpy()
            )
        query_indices, member_indices, distances = matches
        return pa.table(
            {
                ROW_ID: queries[ROW_ID].take(query_indices),
                "point": queries["point"].take(query_indices),
                "neighbour_id": members[ROW_ID].take(member_indices),
                "neighbour_point": members["point"].take(member_indices),
                "distance": distances,
            }
        )

    # Safe to broadcast: one row per cell, and at most a few times _MAX_CELLS cells.
    shard_counts = probes.groupBy("cell").agg(
        *aliased_columns(shards=f"int(ceil(count(*) / {visits_per_task}))")
    )
    with_shard_counts = probes.join(broadcast(shard_counts), "cell")
    members = with_shard_counts.filter("cell = home").selectExpr(
        "cell", "explode(sequence(0, shards - 1)) AS shard", ROW_ID, "point"
    )
    queries = with_shard_counts.selectExpr(
        "cell", f"pmod(hash({ROW_ID}), shards) AS shard", ROW_ID, "point", "reach"
    )
    # Re-alias each side's columns to avoid ambiguous references in the self-cogroup.
    members, queries = (
        side.toDF(*side.columns)
        .repartition(_search_task_count(probes, cells), "cell", "shard")
        .groupBy("cell", "shard")
        for side in (members, queries)
    )
    return members.cogroup(queries).applyInArrow(search_cell, _CANDIDATE_SCHEMA)


def _expand_duplicate_neighbours(
    points: DataFrame, last_retained: DataFrame, num_groups: int, neighbours: DataFrame
) -> DataFrame:
    """Assign the last retained duplicate's neighbours to the duplicates beyond the first k + 1."""
    collect_expr = f"collect_list(struct({identifier_list(neighbours.drop(ROW_ID, 'point').columns)}))"
    shared_neighbours = last_retained.join(neighbours.drop("point"), ROW_ID)
    neighbour_lists = shared_neighbours.groupBy(
        "point", col(ROW_ID).alias("kept_id")
    ).agg(*aliased_columns(found=collect_expr))
    duplicates = lookup_join(
        points, neighbour_lists, "point", ROW_ID, num_groups
    ).filter(f"{ROW_ID} > kept_id")
    return duplicates.selectExpr(ROW_ID, "point", "inline(found)").select(
        neighbours.columns
    )


def find_nearest_neighbours(
    df: DataFrame,
    columns: Sequence[str],
    k: int = NEIGHBOURS,
    recall: float = 1.0,
    cell_points: int | None = None,
    visits_per_task: int = _PROBES_PER_TASK,
    with_points: bool = False,
) -> DataFrame:
    """Find each row's ``k`` nearest other rows by Euclidean distance over finite ``columns``.

    Returns a materialized DataFrame of ``row_id``, ``neighbour_rank`` (1-based), ``neighbour_id``
    and ``distance``; ``with_points`` adds the coordinates as ``point`` and ``neighbour_point``.
    Distances equal to nine decimal places are ties, broken by lowest id.

    Results are exact for at least a ``recall`` fraction of the rows. The rest, those in each cell
    that would need the most probes, are searched within their own cell only.
    """
    points = df.selectExpr(ROW_ID, f"array({identifier_list(columns)}) AS point")
    numbered = points.selectExpr(
        "*", f"row_number() OVER (PARTITION BY point ORDER BY {ROW_ID}) AS copy"
    )
    # Spark also applies this limit before the shuffle, so no task gets every duplicate of a point.
    retained = materialize(numbered.filter(f"copy <= {k + 1}"))
    num_points, num_capped_groups = retained.selectExpr(
        "count(*)", f"count_if(copy = {k + 1})"
    ).first()

    cells = _partition_space(retained, num_points, len(columns), k, cell_points)
    probes = materialize(_plan_cell_searches(retained.drop("copy"), cells, k, recall))
    order_by = f"floor(distance * {TIE_SCALE}D + 0.5D), neighbour_id"
    ranked = _candidates(probes, cells, k, visits_per_task).selectExpr(
        ROW_ID,
        f"row_number() OVER (PARTITION BY {ROW_ID} ORDER BY {order_by}) AS neighbour_rank",
        "neighbour_id",
        "distance",
        *(_ENDPOINT_COLUMNS if with_points else []),
    )
    neighbours = materialize(ranked.filter(f"neighbour_rank <= {k}"))
    if not num_capped_groups:
        return neighbours
    duplicate_neighbours = _expand_duplicate_neighbours(
        points, retained.filter(f"copy = {k + 1}"), num_capped_groups, neighbours
    )
    return neighbours.unionByName(materialize(duplicate_neighbours))
