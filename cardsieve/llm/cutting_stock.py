"""The cutting-stock problem, solved by column generation (Gilmore and Gomory, 1961).

Items have integer sizes from 1 to the capacity, and ``demand[s - 1]`` items have size ``s``. A
pattern counts the items of each size that share one bin. Runtime depends only on the capacity,
not on the number of items.
"""

from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
# Iteration limit that guards against rounding errors. Every basis is a feasible plan, so stopping
# early can only cost a few bins.
_PIVOTS_PER_SIZE = 100


class CuttingPlan(NamedTuple):
    """A packing plan in which row ``p`` of ``patterns`` is used for ``repeats[p]`` bins."""

    patterns: np.ndarray
    repeats: np.ndarray


def find_best_pattern(prices: np.ndarray) -> np.ndarray:
    """Find the highest-value pattern by solving an unbounded knapsack with dynamic programming."""
    capacity = len(prices)
    item_values = np.maximum(prices, 0)
    best_value = np.zeros(capacity + 1)
    last_item = [0] * (capacity + 1)
    for free_space in range(1, capacity + 1):
        candidates = item_values[:free_space] + best_value[free_space - 1 :: -1]
        last_item[free_space] = candidates.argmax()
        best_value[free_space] = candidates[last_item[free_space]]
    pattern = np.zeros(capacity, np.int64)
    free_space = capacity
    while free_space:
        pattern[last_item[free_space]] += 1
        free_space -= last_item[free_space] + 1
    return np.where(item_values > 0, pattern, 0)


def solve_relaxation(demand: np.ndarray, gap: float = 1e-4) -> CuttingPlan:
    """Minimize the bin count of the LP relaxation to within the relative optimality ``gap``.

    Uses the revised simplex method. The entering column is the pattern with the highest value at
    the current dual prices.
    """
    capacity = len(demand)
    demanded = np.flatnonzero(demand)
    basis, repeats = _build_initial_basis(demand)
    inverse = _invert_matrix(basis[:, demanded].T)
    lower_bound = demand @ np.arange(1, capacity + 1) / capacity
    prices = np.zeros(capacity)
    for _ in range(_PIVOTS_PER_SIZE * len(demanded)):
        prices[demanded] = inverse.sum(axis=0)
        pattern = find_best_pattern(prices)
        lower_bound = max(lower_bound, repeats.sum() / (pattern @ prices))
        if repeats.sum() <= lower_bound * (1 + gap):
            break
        used = np.flatnonzero(pattern[demanded])
        direction = (inverse[:, used] * pattern[demanded[used]]).sum(axis=1)
        candidate_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidate_rows[
            np.argmin(repeats[candidate_rows] / direction[candidate_rows])
        ]
        step = repeats[leaving] / direction[leaving]
        pivot_row = inverse[leaving] / direction[leaving]
        repeats -= step * direction
        inverse -= np.outer(direction, pivot_row)
        basis[leaving], repeats[leaving], inverse[leaving] = pattern, step, pivot_row
    return CuttingPlan(basis, np.maximum(repeats, 0))


def solve(demand: np.ndarray) -> CuttingPlan:
    """Return a plan with integer bin counts that meets the demand exactly.

    The LP solution is rounded down, then up where enough items remain. The few leftover items
    are packed greedily into additional bins, largest first.
    """
    relaxed = solve_relaxation(demand)
    remaining = demand.copy()
    patterns, repeats = [], []

    def fill_bins(pattern: np.ndarray, bin_count: int) -> None:
        used = pattern > 0
        if bin_count := min(bin_count, (remaining[used] // pattern[used]).min()):
            remaining[used] -= bin_count * pattern[used]
            patterns.append(pattern)
            repeats.append(bin_count)

    for pattern, bin_count in zip(*relaxed):
        fill_bins(pattern, int(bin_count))
    for pattern in relaxed.patterns[np.argsort(-(relaxed.repeats % 1), kind="stable")]:
        fill_bins(pattern, 1)
    while remaining.any():
        fill_bins(_build_greedy_pattern(remaining), remaining.max())
    pattern_matrix = np.array(patterns, np.int64).reshape(-1, len(demand))
    return CuttingPlan(pattern_matrix, np.array(repeats, np.int64))


def _build_initial_basis(demand: np.ndarray) -> CuttingPlan:
    """Build a greedy basis. Each pattern exhausts one size, so they are linearly independent."""
    capacity = len(demand)
    size_count = np.count_nonzero(demand)
    # Perturb the demand to avoid degenerate ties, on which the simplex method could cycle.
    remaining = demand + 1e-6 * np.sqrt(np.arange(capacity) + 2)
    has_demand = demand > 0
    basis = np.zeros((size_count, capacity), np.int64)
    repeats = np.zeros(size_count)
    for row in range(size_count):
        basis[row] = pattern = _build_greedy_pattern(has_demand * capacity)
        used = np.flatnonzero(pattern)
        bottleneck = used[np.argmin(remaining[used] / pattern[used])]
        repeats[row], has_demand[bottleneck] = (
            remaining[bottleneck] / pattern[bottleneck],
            False,
        )
        remaining -= repeats[row] * pattern
    return CuttingPlan(basis, repeats)


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a matrix by Gauss-Jordan elimination. ``np.linalg.inv`` can hang in a process that
    has started Spark, because OpenBLAS's threaded factorisation is not fork-safe."""
    augmented = np.hstack([matrix, np.eye(len(matrix))])
    for i in range(len(matrix)):
        pivot_index = i + np.abs(augmented[i:, i]).argmax()
        augmented[[i, pivot_index]] = augmented[[pivot_index, i]]
        pivot_row = augmented[i] / augmented[i, i]
        augmented -= np.outer(augmented[:, i], pivot_row)
        augmented[i] = pivot_row
    return augmented[:, len(matrix) :].copy()


def _build_greedy_pattern(demand: np.ndarray) -> np.ndarray:
    pattern = np.zeros_like(demand)
    free_space = len(demand)
    for item in np.flatnonzero(demand)[::-1]:
        pattern[item] = min(demand[item], free_space // (item + 1))
        free_space -= pattern[item] * (item + 1)
    return pattern
