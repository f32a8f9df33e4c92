"""Task-local random forest training: class histograms over binned rows, and Gini splits."""

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows with bin <= ``cut`` go to node ``left``, the rest to ``left + 1``. Leaves have axis -1.
NODE_DTYPE = np.dtype(
    [("axis", "i2"), ("cut", "u2"), ("left", "i4"), ("fraud_share", "f8")]
)
_EPSILON = 1e-12
# Inverse CDF of Poisson(1): maps a random 16-bit integer to a row's bootstrap sample count.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.float32)


class Rows(NamedTuple):
    """A batch of training rows: binned features, class labels and sample weights."""

    bins: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def unpack(cls, chunks: Sequence[list]) -> "Rows":
        """Decompress the packed chunks and concatenate them in order."""

        def decode(data: bytes, dtype: np.dtype, shape: tuple[int, ...]) -> np.ndarray:
            buffer = pa.decompress(data, math.prod(shape) * dtype.itemsize, "zstd")
            return np.frombuffer(buffer, dtype).reshape(shape, order="F")

        return cls(
            *(
                np.concatenate([decode(*part) for part in field])
                for field in zip(*chunks)
            )
        )

    def pack(self) -> list:
        """Serialize the rows in column-major order and compress them for a shuffle."""
        return [
            (
                pa.compress(field.tobytes("F"), "zstd", asbytes=True),
                field.dtype,
                field.shape,
            )
            for field in self
        ]

    def take(self, indices: np.ndarray) -> "Rows":
        bins = np.stack([column.take(indices) for column in self.bins.T]).T
        return Rows(bins, self.labels.take(indices), self.weights.take(indices))

    def merged(self) -> "Rows":
        """Deduplicate by bins and label, summing weights, as no split can separate such rows."""
        rows = self.take(np.lexsort([self.labels, *self.bins.T]))
        changed = [column[1:] != column[:-1] for column in (rows.labels, *rows.bins.T)]
        group_starts = np.flatnonzero(np.append(True, np.any(changed, axis=0)))
        weights = np.add.reduceat(rows.weights.astype(float), group_starts)
        return rows.take(group_starts)._replace(weights=weights)

    def bootstrap(self, rng: np.random.Generator) -> "Rows":
        """Apply a Poisson bootstrap by multiplying each row's weight by its sample count."""
        n_rows = len(self.labels)
        counts = _POISSON_LOOKUP.take(
            rng.bit_generator.random_raw(n_rows // 4 + 1).view("u2")[:n_rows]
        )
        return self._replace(weights=self.weights * counts)

    def reaching(
        self, paths: Mapping[int, Sequence[int]]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each reached leaf of :func:`get_paths_to_leaves` with its positive-weight rows."""
        stack = [(0, np.flatnonzero(self.weights > 0))]
        while stack:
            node, rows = stack.pop()
            feature, threshold, left = paths[node]
            if len(rows) and feature < 0:
                yield node, rows
            elif len(rows):
                goes_right = self.bins[:, feature].take(rows) > threshold
                masks = {left: ~goes_right, left + 1: goes_right}
                stack += [
                    (i, rows.compress(mask)) for i, mask in masks.items() if i in paths
                ]

    def histograms(
        self, indices: np.ndarray, features: np.ndarray, n_bins: int
    ) -> np.ndarray:
        """Compute the class weights and row count for each bin of the given features."""
        stats = np.empty((n_bins, len(features), 3))
        weights = self.weights.take(indices).astype(float)
        class_offsets = self.labels.take(indices) * np.intp(n_bins)
        for i, feature in enumerate(features):
            flat_bins = class_offsets + self.bins[:, feature].take(indices)
            stats[:, i, :2] = (
                np.bincount(flat_bins, weights, 2 * n_bins).reshape(2, n_bins).T
            )
            stats[:, i, 2] = (
                np.bincount(flat_bins, None, 2 * n_bins).reshape(2, n_bins).sum(axis=0)
            )
        return stats


def get_paths_to_leaves(
    nodes: np.ndarray, leaf_ids: Sequence[int]
) -> dict[int, Sequence[int]]:
    """Map the given leaves and their ancestors to ``(feature, threshold, left child)``."""
    paths = {}
    for node, (feature, threshold, left, _) in reversed(
        list(enumerate(nodes.tolist()))
    ):
        if node in leaf_ids or feature >= 0 and (left in paths or left + 1 in paths):
            paths[node] = feature, threshold, left
    return paths


def sample_candidate_features(
    rng: np.random.Generator, n_nodes: int, n_features: int
) -> np.ndarray:
    """Sample ``ceil(sqrt(n_features))`` features per node, without replacement."""
    return rng.random((n_nodes, n_features)).argsort(axis=1)[
        :, : math.ceil(math.sqrt(n_features))
    ]


def make_leaves(weights: np.ndarray) -> np.ndarray:
    """Create a leaf node for each pair of class weights."""
    nodes = np.zeros(weights.shape[1], NODE_DTYPE)
    nodes["axis"] = nodes["left"] = -1
    np.divide(
        weights[1], weights[0] + weights[1], nodes["fraud_share"], where=weights[1] > 0
    )
    return nodes


def split_nodes(
    histograms: np.ndarray, features: np.ndarray, first_child: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each node to maximize the Gini impurity decrease; nodes with no gain stay leaves.

    ``histograms`` is indexed by bin, candidate feature, statistic and node, and its first two
    statistics are the class weights. Returns the nodes and the statistics of their children,
    which are numbered from ``first_child``.
    """
    cumulative = histograms.copy()
    for previous, current in pairwise(cumulative):
        current += previous
    totals = cumulative[-1, 0]
    legit = cumulative[:, :, 0]
    fraud = cumulative[:, :, 1]
    # The gain is the impurity decrease scaled by half the squared node weight.
    gain = fraud * legit[-1]
    denominator = legit + fraud
    gain -= legit * fraud[-1]
    gain *= gain
    denominator *= denominator[-1] - denominator
    denominator += np.finfo(float).tiny
    gain /= denominator
    max_gain = gain.max(axis=0)
    to_split = np.flatnonzero(
        max_gain.max(axis=0) > np.square(_EPSILON * (totals[0] + totals[1]))
    )
    best = max_gain.argmax(axis=0)[to_split]
    threshold = gain[:, best, to_split].argmax(axis=0)

    nodes = make_leaves(totals)
    nodes["axis"][to_split], nodes["cut"][to_split] = (
        features[to_split, best],
        threshold,
    )
    nodes["left"][to_split] = first_child + 2 * np.arange(len(to_split))
    left = cumulative[threshold, best, :, to_split]
    parent = cumulative[-1, best, :, to_split]
    return nodes, np.hstack([left, parent - left]).reshape(-1, len(totals)).T


def grow_subtree(
    rows: Rows, max_depth: int, n_bins: int, rng: np.random.Generator
) -> np.ndarray:
    """Grow a subtree of at most ``max_depth`` from the rows and return its nodes, root first."""
    n_rows, n_features = rows.bins.shape
    bins = rows.bins.ravel()
    offsets = np.arange(n_rows) * n_features
    weights = rows.weights.astype(float)
    # A row's slot encodes its class and its node's index among this level's impure nodes.
    slots = rows.labels.astype(np.intp)
    levels = [make_leaves(np.bincount(slots, weights, 2)[:, None])]
    impure = np.zeros(1, np.intp)
    while len(impure) and len(levels) <= max_depth:
        features = sample_candidate_features(rng, len(impure), n_features)
        n_slots = np.intp(2 * len(impure))
        histograms = np.empty((n_bins, features.shape[1], 2, len(impure)))
        for i, axis in enumerate(np.tile(features.T, 2)):
            flat_bins = bins.take(offsets + axis.take(slots)) * n_slots + slots
            sums = np.bincount(flat_bins, weights, n_bins * n_slots)
            histograms[:, i] = sums.reshape(n_bins, 2, -1)
        nodes, child_weights = split_nodes(histograms, features, sum(map(len, levels)))
        levels[-1][impure] = nodes
        levels.append(make_leaves(child_weights))

        is_impure = (child_weights > 0).all(axis=0)
        impure = np.flatnonzero(is_impure)
        is_active = np.zeros((2, n_slots), bool)
        is_active[:, np.repeat(nodes["axis"] >= 0, 2)] = is_impure
        next_slot = np.where(is_active.ravel(), is_active.cumsum() - 1, -1)
        axis = np.tile(nodes["axis"].clip(0).astype(np.intp), 2)
        cut = np.tile(nodes["cut"], 2)
        slots = next_slot.take(
            2 * slots + (bins.take(offsets + axis.take(slots)) > cut.take(slots))
        )
        active = np.flatnonzero(slots >= 0)
        if len(active) < len(slots):
            slots = slots.take(active)
            offsets = offsets.take(active)
            weights = weights.take(active)
    return np.concatenate(levels)
