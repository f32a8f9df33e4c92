import pickle
import tracemalloc
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from cardsieve.models.forest import Forest
from tests.builders import INF, NAN, columns

NUM_LEAVES = 2**13


def make_binary_search_trees(num_trees):
    """Build full binary trees that score each integer ``a < NUM_LEAVES`` as ``a / NUM_LEAVES``."""
    node = np.arange(2 * NUM_LEAVES - 1)
    level_width = 2 ** np.floor(np.log2(node + 1))
    level_offset = node + 1 - level_width
    tree = pd.DataFrame(
        {
            "node": 3 * node,
            "feature": np.where(level_width < NUM_LEAVES, "a", None),
            "threshold": (level_offset + 0.5) * NUM_LEAVES / level_width - 1,
            "left_node": 6 * node + 3,
            "right_node": 6 * node + 6,
            "fraud_share": level_offset / level_width,
        }
    )
    return pd.concat(tree.assign(tree=tree_id) for tree_id in range(num_trees))


def test_large_forest_scores_exactly_with_bounded_memory(spark):
    nodes = make_binary_search_trees(40)
    forest = Forest(["b", "a", "c"], nodes)
    df = columns(spark, a=[NAN, -INF, INF, *map(float, range(NUM_LEAVES))]).coalesce(1)
    tracemalloc.start()
    try:
        scored_df = forest.with_score(df, ["0D", "a", "0D"])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = [None, 0, 1 - 1 / NUM_LEAVES, *np.arange(NUM_LEAVES) / NUM_LEAVES]
    assert [row.score for row in scored_df.collect()] == expected
    assert peak_bytes < 50 * len(nodes)


def test_saved_large_forest_scores_without_pandas_conversion(
    spark, folder, monkeypatch
):
    Forest(["b", "a"], make_binary_search_trees(9)).save(spark, folder)
    df = columns(spark, a=[0.0, 17.0, NUM_LEAVES - 1.0]).coalesce(1)
    with monkeypatch.context() as patch:
        patch.delattr("pyarrow.pandas_compat.table_to_dataframe")
        scored_df = Forest.load(spark, folder).with_score(df, ["0D", "a"])
    assert [row.score * NUM_LEAVES for row in scored_df.collect()] == [
        0,
        17,
        NUM_LEAVES - 1,
    ]


def test_broadcast_uses_under_four_bytes_per_node(spark, monkeypatch):
    nodes = make_binary_search_trees(2).round({"threshold": -2, "fraud_share": 1})
    broadcast_spy = Mock(wraps=spark.sparkContext.broadcast)
    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    scored_df = Forest(["a"], nodes).with_score(
        columns(spark, a=[-INF, INF]).coalesce(1), ["a"]
    )
    assert [row.score for row in scored_df.collect()] == [0, 1]
    assert (
        0
        < sum(len(pickle.dumps(call.args)) for call in broadcast_spy.call_args_list)
        < 4 * len(nodes)
    )


@pytest.mark.parametrize("child", [0, 1, 6])
def test_rejects_large_tree_with_cycle_missing_node_or_shared_child(spark, child):
    nodes = make_binary_search_trees(1)
    nodes.loc[0, "left_node"] = child
    with pytest.raises(ValueError, match="trees"):
        Forest(["a"], nodes).with_score(columns(spark, a=[1.0]), ["a"])
