"""Vectorized traversal of large trees, with a per-row cost that scales with depth, not size."""

import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STEPS_BETWEEN_CHECKS = 3
# Each node's feature index, its dictionary-encoded threshold or leaf value, and the dictionary.
# Every worker holds all trees, so pointers are omitted: split n has children 2n + 1 and 2n + 2.
FlatTree = tuple[np.ndarray, np.ndarray, np.ndarray]


def flatten_tree(
    ids: np.ndarray, feature: np.ndarray, value: np.ndarray, child_ids: np.ndarray
) -> FlatTree:
    """Flatten nodes, given in ascending id order, breadth-first. Leaves have feature -1."""
    levels = [np.flatnonzero(ids == 0)]
    target_ids = child_ids.compress(feature >= 0, axis=0)
    split_index = np.cumsum(feature >= 0) - 1
    children = np.searchsorted(ids, target_ids).clip(max=len(ids) - 1)
    refs = np.append(children, levels[0])
    has_missing = (ids[children] != target_ids).any()
    if (
        len(levels[0]) != 1
        or has_missing
        or np.bincount(refs).max() > 1
        or 0 in np.diff(ids)
    ):
        raise ValueError("the nodes do not form trees")
    while len(internal_nodes := levels[-1][feature[levels[-1]] >= 0]):
        levels.append(children.take(split_index[internal_nodes], axis=0).ravel())
    order = np.concatenate(levels)
    encoded = pa.array(value[order]).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    ordered_features = feature[order].astype(
        np.min_scalar_type(-int(feature.max()) - 2)
    )
    return ordered_features, codes, encoded.dictionary.to_numpy()


def _to_traversal_arrays(tree: FlatTree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's feature index, value and left child. Leaves point to themselves."""
    feature, codes, dictionary = tree
    splits = np.flatnonzero(feature >= 0)
    left_child = np.arange(len(feature))
    left_child[splits] = np.arange(1, 2 * len(splits), 2)
    return feature.astype(np.intp), dictionary.take(codes), left_child


def sum_leaf_values(trees: Iterable[FlatTree], columns: np.ndarray) -> np.ndarray:
    """Sum the values of the leaves that each row reaches across all trees."""
    n_rows = columns.shape[1]
    # Feature -1 reads a sentinel column of -inf, which exceeds no value, so rows stay in a leaf.
    flat_inputs = np.vstack([np.full(n_rows, -np.inf), columns]).T.ravel()
    all_rows = np.arange(n_rows)
    totals = np.zeros(n_rows)
    leaves = np.empty(n_rows, np.intp)
    for feature, value, left_child in map(_to_traversal_arrays, trees):
        rows, nodes = all_rows, np.zeros(n_rows, np.intp)
        while len(rows):
            offsets = rows * (len(columns) + 1) + 1
            for _ in range(_STEPS_BETWEEN_CHECKS):
                goes_right = flat_inputs.take(
                    offsets + feature.take(nodes)
                ) > value.take(nodes)
                nodes = left_child.take(nodes) + goes_right
            leaves[rows] = nodes
            active = np.flatnonzero(feature.take(nodes) >= 0)
            rows = rows.take(active)
            nodes = nodes.take(active)
        totals += value.take(leaves)
    return totals
