"""Task-local nearest-neighbour search: k-d tree partitioning and distances within a cell."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distances are compared to nine decimal places, with ties broken by the lower id.
TIE_SCALE = 1e9
_TIE_MARGIN = 2 / TIE_SCALE
_LEAF_POINTS = 256


def extract_ids_and_points(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``row_id`` column as a vector and the ``point`` column as a matrix."""
    flat = table["point"].combine_chunks().flatten().to_numpy()
    return table["row_id"].to_numpy(), flat.reshape(table.num_rows, -1)


def _find_best_split(points: np.ndarray, smallest: int) -> tuple[int, float] | None:
    """Find the axis and threshold with the greatest variance reduction.

    Returns None if no split leaves at least ``smallest`` points on each side.
    """
    n = len(points)
    ordered = np.sort(points, axis=0)
    n_left = np.arange(1, n)[:, None]
    gain = np.cumsum(ordered - ordered.mean(axis=0), axis=0)[:-1] ** 2 / (
        n_left * (n - n_left)
    )
    is_valid = (ordered[:-1] < ordered[1:]) & (
        np.minimum(n_left, n - n_left) >= smallest
    )
    if not is_valid.any():
        return None
    index, axis = np.unravel_index(np.where(is_valid, gain, -1).argmax(), gain.shape)
    left_max, right_min = ordered[index : index + 2, axis]
    midpoint = (left_max + right_min) / 2
    return axis, midpoint if midpoint < right_min else left_max


class Cells:
    """A k-d tree stored in the flat ``nodes`` array, with siblings at adjacent indices."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes = nodes

    @classmethod
    def over(
        cls, points: np.ndarray, smallest: int, largest: int, tight: bool = False
    ) -> "Cells":
        """Partition the space into cells containing ``smallest`` to ``largest`` points.

        With ``tight``, each cell is the bounding box of its points; otherwise cells tile the space.
        """
        bound = (float, points.shape[1:])
        fields = [
            ("low", bound),
            ("high", bound),
            ("axis", int),
            ("cut", float),
            ("left", int),
        ]
        nodes = np.zeros(2 * (len(points) // smallest) + 1, fields)
        low, high = nodes["low"], nodes["high"]
        low[0], high[0] = -np.inf, np.inf
        stack, n_nodes = [(0, points)], 1
        while stack:
            node, subset = stack.pop()
            if tight:
                low[node], high[node] = subset.min(axis=0), subset.max(axis=0)
            if (
                len(subset) <= largest
                or (split := _find_best_split(subset, smallest)) is None
            ):
                continue
            axis, threshold = split
            nodes[n_nodes : n_nodes + 2] = nodes[node]
            nodes["axis"][node], nodes["cut"][node], nodes["left"][node] = (
                axis,
                threshold,
                n_nodes,
            )
            high[n_nodes, axis] = low[n_nodes + 1, axis] = threshold
            goes_left = subset[:, axis] <= threshold
            stack += [(n_nodes, subset[goes_left]), (n_nodes + 1, subset[~goes_left])]
            n_nodes += 2
        return cls(nodes[:n_nodes])

    def __len__(self) -> int:
        return (len(self.nodes) + 1) // 2

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each point."""
        axis, threshold, left = (self.nodes[name] for name in ("axis", "cut", "left"))
        cell_ids = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if not left[node]:
                cell_ids[rows] = node
            elif len(rows):
                goes_left = points[rows, axis[node]] <= threshold[node]
                stack += [
                    (left[node], rows[goes_left]),
                    (left[node] + 1, rows[~goes_left]),
                ]
        return cell_ids

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the points whose search radius overlaps it."""
        low, high, left = (self.nodes[name] for name in ("low", "high", "left"))
        sq_radii = (radii + _TIE_MARGIN) ** 2
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            subset = points[rows]
            deltas = subset - np.minimum(np.maximum(subset, low[node]), high[node])
            rows = rows[np.einsum("ij,ij->i", deltas, deltas) <= sq_radii[rows]]
            if len(rows) and not left[node]:
                yield node, rows
            elif len(rows):
                stack += [(left[node], rows), (left[node] + 1, rows)]


class CellIndex:
    """A k-d tree index over one cell's points, used to prune the neighbour search."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, k: int) -> None:
        self._ids, self._points, self._k = ids, points, k
        self._leaves = Cells.over(points, k + 1, _LEAF_POINTS, tight=True)
        self._leaf_of = self._leaves.locate(points)

    def own_reach(self) -> np.ndarray:
        """Return each point's k-th neighbour distance in this cell, or inf if it has too few."""
        if len(self._ids) <= self._k:
            return np.full(len(self._ids), np.inf)
        radii = np.empty(len(self._ids))
        for leaf in np.unique(self._leaf_of):
            rows = np.flatnonzero(self._leaf_of == leaf)
            sq_distances, error = self._squared_distances(self._points[rows], rows)
            radii[rows] = np.sqrt(
                np.partition(sq_distances, self._k, axis=1)[:, self._k] + error
            )
        _, _, distance = self.nearest(self._ids, self._points, radii)
        return distance.reshape(-1, self._k).max(axis=1)

    def nearest(
        self, ids: np.ndarray, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find up to k nearest neighbours within each query point's radius, excluding itself.

        Returns the query indices, neighbour indices and distances.
        """
        pairs = [np.empty((2, 0), int)]
        for leaf, query_rows in self._leaves.within(points, radii):
            leaf_rows = np.flatnonzero(self._leaf_of == leaf)
            sq_distances, error = self._squared_distances(points[query_rows], leaf_rows)
            in_radius = (
                sq_distances
                <= ((radii[query_rows] + _TIE_MARGIN) ** 2 + error)[:, None]
            )
            query, neighbour = np.divmod(np.flatnonzero(in_radius), len(leaf_rows))
            pairs.append(np.stack([query_rows[query], leaf_rows[neighbour]]))
        query, neighbour = np.hstack(pairs)
        not_self = ids[query] != self._ids[neighbour]
        query = query[not_self]
        neighbour = neighbour[not_self]
        distance = np.sqrt(
            np.square(points[query] - self._points[neighbour]).sum(axis=1)
        )
        order = np.lexsort(
            (self._ids[neighbour], np.floor(distance * TIE_SCALE + 0.5), query)
        )
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query[order], query[order])
            < self._k
        ]
        return query[top_k], neighbour[top_k], distance[top_k]

    def _squared_distances(
        self, points: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute squared distances by matrix product, with a rounding error bound per point."""
        origin = self._points[rows[0]]
        left = points - origin
        right = self._points[rows] - origin
        left_norm = np.square(left).sum(axis=1)
        right_norm = np.square(right).sum(axis=1)
        sq_distances = left @ (-2 * right.T)
        sq_distances += right_norm
        sq_distances += left_norm[:, None]
        return sq_distances, 1e-12 * (left_norm + right_norm.max())
