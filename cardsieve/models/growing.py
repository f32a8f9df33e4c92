"""Train all trees of a forest in parallel, in two phases (after Panda et al., "PLANET", 2009).

1. Large nodes are split level by level. Rows are not shuffled; only their histograms are
   aggregated across the cluster.
2. Once a node fits in a single task, its rows are shuffled to one that grows the whole subtree.

Nearly all nodes are small, and their histograms would be far larger than their rows. All sampling
is seeded by tree and by block or node, so task retries produce the same output.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from cardsieve.functions.gini_splits import (
    NODE_DTYPE,
    Rows,
    sample_candidate_features,
    grow_subtree,
    make_leaves,
    split_nodes,
    get_paths_to_leaves,
)

MAX_SUBTREE_ROWS = 250_000
_SUBTREE_ROWS_PER_TASK = 3_000_000
_BOOTSTRAP, _CANDIDATES = range(2)
# (tree id, node id)
NodeKey = tuple[int, int]
NodeBlock = tuple[NodeKey, int, Rows, np.ndarray]


def build_binned_blocks(df: DataFrame, bin_edges: Sequence[np.ndarray]) -> RDD:
    """Bin the features and pack the rows into an RDD of (block id, rows).

    Expects the columns ``block``, ``label``, ``weight`` and then the features. Sorting each block
    makes sampling independent of input order and partitioning, and improves compression.
    """
    bin_dtype = np.min_scalar_type(max(map(len, bin_edges)))

    def serialize_block(block: pa.Table) -> pa.Table:
        block_ids, labels, weights, *features = (
            column.to_numpy() for column in block.columns
        )
        bins = np.stack(
            [
                np.searchsorted(*pair).astype(bin_dtype)
                for pair in zip(bin_edges, features)
            ]
        )
        order = np.lexsort([*bins[::-1], weights, labels])
        fields = {
            "bins": bins,
            "labels": labels.astype("u1"),
            "weights": weights.astype("f4"),
        }
        serialized = {
            name: [field[..., order].tobytes()] for name, field in fields.items()
        }
        return pa.table({"block": block_ids[:1], **serialized})

    def deserialize_block(row: Row) -> tuple[int, Rows]:
        bins = np.frombuffer(row.bins, bin_dtype).reshape(len(bin_edges), -1).T
        labels = np.frombuffer(row.labels, "u1")
        weights = np.frombuffer(row.weights, "f4")
        return row.block, Rows(bins, labels, weights)

    schema = "block int, bins binary, labels binary, weights binary"
    return (
        df.groupBy("block")
        .applyInArrow(serialize_block, schema)
        .rdd.map(deserialize_block)
    )


def _route_rows_to_nodes(
    blocks: RDD,
    partial_trees: Sequence[np.ndarray],
    node_keys: Iterable[NodeKey],
    seed: int,
) -> RDD:
    """Return (node key, block id, bootstrap sample, rows at the node) for each node and block."""
    nodes_by_tree = defaultdict(list)
    for tree, node in node_keys:
        nodes_by_tree[tree].append(node)
    paths_by_tree = {
        tree: get_paths_to_leaves(partial_trees[tree], nodes)
        for tree, nodes in nodes_by_tree.items()
    }

    def route_block(block: tuple[int, Rows]) -> Iterator[NodeBlock]:
        block_id, rows = block
        for tree, paths in paths_by_tree.items():
            sample = rows.bootstrap(
                np.random.default_rng([seed, _BOOTSTRAP, tree, block_id])
            )
            for node, row_idx in sample.reaching(paths):
                yield (tree, node), block_id, sample, row_idx

    return blocks.flatMap(route_block)


def _split_large_nodes(node_blocks: RDD, max_bins: int, seed: int) -> list:
    """Aggregate histograms and return each node key with its best split and child statistics."""

    def compute_histograms(node_block: NodeBlock) -> tuple:
        key, _, sample, row_idx = node_block
        rng = np.random.default_rng([seed, _CANDIDATES, *key])
        candidates = sample_candidate_features(rng, 1, sample.bins.shape[1])
        return key, (
            sample.histograms(row_idx, candidates[0], max_bins)[..., None],
            candidates,
        )

    histograms = node_blocks.map(compute_histograms).reduceByKey(
        lambda a, b: (a[0] + b[0], a[1])
    )
    return sorted(histograms.mapValues(lambda stats: split_nodes(*stats, 0)).collect())


def _grow_subtrees(
    node_blocks: RDD,
    subtree_depths: Mapping[NodeKey, int],
    num_partitions: int,
    max_bins: int,
    seed: int,
) -> dict[NodeKey, bytes]:
    """Grow a subtree at each node up to its depth limit and return the compressed node arrays."""

    def serialize_rows(node_block: NodeBlock) -> tuple:
        key, block_id, sample, row_idx = node_block
        return key, (block_id, sample.take(row_idx).pack())

    def build_subtree(group: tuple[NodeKey, Iterable]) -> tuple[NodeKey, bytes]:
        key, serialized_blocks = group
        rows = Rows.unpack(
            [payload for _, payload in sorted(serialized_blocks)]
        ).merged()
        rng = np.random.default_rng([seed, _CANDIDATES, *key])
        return key, zlib.compress(
            grow_subtree(rows, subtree_depths[key], max_bins, rng).tobytes(), 1
        )

    rank_by_node = {key: rank for rank, key in enumerate(subtree_depths)}
    subtrees = (
        node_blocks.map(serialize_rows)
        .groupByKey(num_partitions, rank_by_node.get)
        .map(build_subtree)
    )
    try:
        return subtrees.collectAsMap()
    finally:
        subtrees.cleanShuffleDependencies()


def _attach_subtrees(
    partial_tree: np.ndarray, subtrees: Mapping[int, bytes]
) -> np.ndarray:
    parts = [partial_tree]
    for node, compressed in sorted(subtrees.items()):
        subtree = np.frombuffer(zlib.decompress(compressed), NODE_DTYPE).copy()
        subtree["left"][subtree["axis"] >= 0] += sum(map(len, parts)) - 1
        partial_tree[node] = subtree[0]
        parts.append(subtree[1:])
    return np.concatenate(parts)


def grow_trees(
    blocks: RDD,
    num_trees: int,
    max_depth: int,
    max_bins: int,
    seed: int,
    max_subtree_rows: int = MAX_SUBTREE_ROWS,
) -> Iterator[np.ndarray]:
    """Grow each tree on its own bootstrap sample of all blocks and return the node arrays.

    Features have at most ``max_bins`` bins, and at most ``max_subtree_rows`` rows are shuffled
    for any one subtree.
    """
    seed %= 2**64
    partial_trees = [make_leaves(np.zeros((2, 1))) for _ in range(num_trees)]
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        row_count = blocks.map(lambda block: len(block[1].labels)).sum()
        node_sizes = {(tree, 0): row_count for tree in range(num_trees)}
        impure_nodes, subtree_depths = list(node_sizes), {}
        for remaining_depth in range(max_depth, 0, -1):
            subtree_depths |= {
                key: remaining_depth
                for key in impure_nodes
                if node_sizes[key] <= max_subtree_rows
            }
            large_nodes, impure_nodes = [
                key for key in impure_nodes if key not in subtree_depths
            ], []
            if not large_nodes:
                break
            node_blocks = _route_rows_to_nodes(blocks, partial_trees, large_nodes, seed)
            for (tree, node), (split, child_stats) in _split_large_nodes(
                node_blocks, max_bins, seed
            ):
                first_child = len(partial_trees[tree])
                split["left"][split["axis"] >= 0] = first_child
                partial_trees[tree] = np.concatenate(
                    [partial_trees[tree], make_leaves(child_stats)]
                )
                partial_trees[tree][node] = split[0]
                for child, (legit_weight, fraud_weight, count) in enumerate(
                    child_stats.T, first_child
                ):
                    if legit_weight > 0 and fraud_weight > 0:
                        node_sizes[tree, child] = count
                        impure_nodes.append((tree, child))

        # Sort subtrees by size so that round-robin partitioning balances the load across tasks.
        subtree_depths = {
            key: subtree_depths[key]
            for key in sorted(subtree_depths, key=node_sizes.get, reverse=True)
        }
        num_cores = blocks.context.defaultParallelism
        num_waves = math.ceil(
            sum(map(node_sizes.get, subtree_depths))
            / _SUBTREE_ROWS_PER_TASK
            / num_cores
        )
        node_blocks = _route_rows_to_nodes(blocks, partial_trees, subtree_depths, seed)
        subtrees = _grow_subtrees(
            node_blocks, subtree_depths, max(num_waves, 1) * num_cores, max_bins, seed
        )
    finally:
        blocks.unpersist()
    subtrees_by_tree = defaultdict(dict)
    for (tree, node), compressed in subtrees.items():
        subtrees_by_tree[tree][node] = compressed
    return (
        _attach_subtrees(nodes, subtrees_by_tree[tree])
        for tree, nodes in enumerate(partial_trees)
    )
