import numpy as np
import pandas as pd
import pytest

from cardsieve.functions.gini_splits import Rows, grow_subtree


def impurity(rows, mask):
    weights = np.bincount(rows.labels[mask], rows.weights[mask], 2)
    return 2 * weights.prod() / weights.sum() if mask.any() else 0


@pytest.mark.parametrize("levels", [2, 30])
def test_every_subtree_split_minimizes_gini_impurity(levels):
    rng = np.random.default_rng(1)
    bins = rng.integers(9, size=(300, 2), dtype="u1")
    labels = rng.integers(2, size=300)
    rows = Rows(bins, labels, rng.random(300) + 0.1)
    nodes = grow_subtree(rows.merged(), levels, 9, rng)
    queue = [(0, 0, np.ones(300, bool))]
    for node_index, depth, mask in queue:
        split_feature, split_bin, left_child, fraud_rate = nodes[node_index]
        assert fraud_rate == pytest.approx(
            np.average(labels, weights=rows.weights * mask)
        )
        split_impurities = {
            (feature, threshold): impurity(rows, mask & (bins[:, feature] <= threshold))
            + impurity(rows, mask & (bins[:, feature] > threshold))
            for feature in range(2)
            for threshold in range(9)
        }
        if depth < levels:
            assert split_impurities[
                (split_feature, split_bin) if split_feature >= 0 else (0, 8)
            ] == pytest.approx(min(split_impurities.values()))
        if split_feature >= 0:
            assert depth < levels
            right_mask = bins[:, split_feature] > split_bin
            queue += [
                (left_child, depth + 1, mask & ~right_mask),
                (left_child + 1, depth + 1, mask & right_mask),
            ]
    assert len(queue) == len(nodes)
