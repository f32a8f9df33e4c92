"""A random forest stored as a node table, the format used for model registration and scoring."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from io import BytesIO
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import DoubleType

from cardsieve.functions.leaf_lookup import LeafBlock, build_leaf_blocks
from cardsieve.functions.tree_walk import FlatTree, flatten_tree, sum_leaf_values
from cardsieve.sources.files import FileSystem

NODE_COLUMNS = (
    "tree",
    "node",
    "feature",
    "threshold",
    "left_node",
    "right_node",
    "fraud_share",
)
_MONOTONIC_COLUMNS = ("tree", "node", "left_node", "right_node")
# Bitmask scoring costs time and memory per leaf, so trees with more nodes than this are traversed.
_LARGEST_MASKED_TREE = 1024
_TREES_PER_BROADCAST = 25


class Forest:
    """An ensemble of decision trees over standardized features.

    Node 0 is a tree's root. A row goes to ``left_node`` if its value of ``feature`` is at most
    ``threshold``, else to ``right_node``. A leaf has no feature, and a row's score is the mean
    ``fraud_share`` of the leaves it reaches.

    Fully grown trees have millions of nodes, so the table is kept in memory in its on-disk format:
    compressed Parquet, sorted by tree and node.
    """

    kind = "forest"

    def __init__(self, features: Sequence[str], nodes: pd.DataFrame | bytes) -> None:
        if isinstance(nodes, pd.DataFrame):
            sorted_nodes = nodes[list(NODE_COLUMNS)].sort_values(
                ["tree", "node"], ignore_index=True
            )
            nodes = sorted_nodes.to_parquet(compression="zstd")
        self.features = list(features)
        self._parquet = nodes
        self._fraud_share: Callable[..., Column] | None = None
        if unknown := self._distinct("feature") - set(features):
            raise ValueError(
                f"the forest splits on features that are no inputs: {sorted(unknown)}"
            )

    @classmethod
    def of_trees(cls, features: Sequence[str], trees: Iterable[pa.Table]) -> "Forest":
        """Concatenate the sorted node tables of successive trees, loading one at a time."""
        trees, buffer = iter(trees), BytesIO()
        first_tree = next(trees)
        with pq.ParquetWriter(
            buffer,
            first_tree.schema,
            compression="zstd",
            use_dictionary=[
                name for name in NODE_COLUMNS if name not in _MONOTONIC_COLUMNS
            ],
            column_encoding=dict.fromkeys(_MONOTONIC_COLUMNS, "DELTA_BINARY_PACKED"),
            write_statistics=False,
            store_schema=False,
        ) as writer:
            for tree in chain([first_tree], trees):
                writer.write_table(tree)
        return cls(features, buffer.getvalue())

    @classmethod
    def constant(cls, features: Sequence[str], score: float) -> "Forest":
        """Build a single-leaf forest that gives every row the same score."""
        leaf = {
            **dict.fromkeys(NODE_COLUMNS),
            "tree": 0,
            "node": 0,
            "fraud_share": score,
        }
        return cls(features, pd.DataFrame([leaf]))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        fs = FileSystem(spark, path)
        nodes = fs.read(f"{path}/nodes.parquet")
        return cls(fs.read_json(f"{path}/features.json"), nodes)

    def save(self, spark: SparkSession, path: str) -> None:
        fs = FileSystem(spark, path)
        fs.create(f"{path}/nodes.parquet", self._parquet)
        fs.create_json(f"{path}/features.json", self.features)

    @property
    def nodes(self) -> pd.DataFrame:
        """The full node table, deserialized on every access."""
        return self._file().read().to_pandas()

    @cached_property
    def tree_count(self) -> int:
        return len(self._distinct("tree"))

    def pruned(self, num_trees: int, max_depth: int) -> "Forest":
        """Return the first ``num_trees`` trees, pruned to ``max_depth``.

        Internal nodes must have ``fraud_share`` set.
        """
        nodes = self.nodes
        depth = np.full(len(nodes), np.inf)
        for level, (node_idx, _, _) in enumerate(self._levels()):
            depth[node_idx] = level
        truncated = nodes.assign(feature=nodes.feature.where(depth < max_depth, None))
        return Forest(
            self.features,
            truncated[
                (depth <= max_depth)
                & (truncated.tree.rank(method="dense") <= num_trees)
            ],
        )

    def with_score(self, df: DataFrame, input_exprs: Sequence[str]) -> DataFrame:
        """Add a ``score`` column. Only the input features are sent to Python, in Arrow batches."""
        # Cache the UDF so that a streaming query ships the forest to its executors only once.
        self._fraud_share = self._fraud_share or self._scorer(df.sparkSession)
        return df.withColumn("score", self._fraud_share(*map(expr, input_exprs)))

    def _scorer(self, spark: SparkSession) -> Callable[..., Column]:
        sum_leaves = self._leaf_totals(spark)
        tree_count = self.tree_count

        @arrow_udf(DoubleType())
        def fraud_share(*columns: pa.Array) -> pa.Array:
            values = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            return pa.array(
                sum_leaves(values) / tree_count, mask=np.isnan(values).any(axis=0)
            )

        # Mark as nondeterministic to block predicate pushdown, which would evaluate the UDF twice.
        return fraud_share.asNondeterministic()

    def _leaf_totals(self, spark: SparkSession) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that sums ``fraud_share`` over the leaves each row reaches."""
        if self._file().metadata.num_rows <= _LARGEST_MASKED_TREE * self.tree_count:
            blocks = self._blocks()
            return lambda values: sum(block.totals(values) for block in blocks)
        tree_batches = batched(self._flat_trees(), _TREES_PER_BROADCAST)
        broadcasts = list(map(spark.sparkContext.broadcast, tree_batches))
        return lambda values: sum(
            sum_leaf_values(trees.value, values) for trees in broadcasts
        )

    def _flat_trees(self) -> Iterator[FlatTree]:
        for _, chunks in groupby(self._tree_parts(), itemgetter(0)):
            node_ids, feature_idx, value, left, right = np.hstack(
                [chunk for _, chunk in chunks]
            )
            yield flatten_tree(
                node_ids, feature_idx, value, np.column_stack([left, right])
            )

    def _tree_parts(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield per-tree chunks of node ids, feature indices, values, and left and right children."""
        for batch in self._file("feature").iter_batches(use_threads=False):
            feature = batch["feature"].cast(pa.dictionary(pa.int32(), pa.string()))
            feature_lookup = pc.index_in(
                feature.dictionary, pa.array(self.features, pa.string())
            )
            feature_idx = feature_lookup.take(feature.indices).fill_null(-1).to_numpy()
            tree_ids, node_ids, threshold, left, right, fraud_share = (
                batch[name].cast(pa.float64()).to_numpy(zero_copy_only=False)
                for name in NODE_COLUMNS
                if name != "feature"
            )
            nodes = np.stack(
                [
                    node_ids,
                    feature_idx,
                    np.where(feature_idx >= 0, threshold, fraud_share),
                    left,
                    right,
                ]
            )
            for tree in batch["tree"].unique().drop_null().to_pylist():
                yield tree, nodes[
                    :,
                    tree_ids.searchsorted(tree) : tree_ids.searchsorted(tree, "right"),
                ]

    def _file(self, *dictionary_cols: str) -> pq.ParquetFile:
        return pq.ParquetFile(
            pa.BufferReader(self._parquet), read_dictionary=dictionary_cols
        )

    def _distinct(self, column: str) -> set:
        batches = self._file("feature").iter_batches(
            columns=[column], use_threads=False
        )
        return {
            value for batch in batches for value in batch[0].unique().to_pylist()
        } - {None}

    def _levels(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each depth's node table indices and their lower and upper feature bounds."""
        nodes = self.nodes
        node_keys = pd.MultiIndex.from_arrays([nodes.tree, nodes.node])
        left, right = (
            node_keys.get_indexer(
                pd.MultiIndex.from_arrays(
                    [nodes.tree, child.astype(float).fillna(-1).astype(int)]
                )
            )
            for child in (nodes.left_node, nodes.right_node)
        )
        feature_idx = pd.Index(self.features).get_indexer(nodes.feature)
        threshold = nodes.threshold.to_numpy(float)
        node_idx = np.flatnonzero(nodes.node == 0)
        referenced = np.concatenate(
            [node_idx, left[feature_idx >= 0], right[feature_idx >= 0]]
        )
        if (
            len(node_idx) != self.tree_count
            or referenced.min() < 0
            or len(np.unique(referenced)) < len(referenced)
        ):
            raise ValueError("the nodes do not form trees")
        upper = np.full((len(node_idx), len(self.features)), np.inf)
        lower = -upper
        while len(node_idx):
            yield node_idx, lower, upper
            is_internal = feature_idx[node_idx] >= 0
            node_idx = node_idx[is_internal]
            lower = lower[is_internal]
            upper = upper[is_internal]
            split_mask = feature_idx[node_idx, None] == np.arange(len(self.features))
            split_value = threshold[node_idx, None]
            lower = np.vstack(
                [lower, np.where(split_mask, np.maximum(lower, split_value), lower)]
            )
            upper = np.vstack(
                [np.where(split_mask, np.minimum(upper, split_value), upper), upper]
            )
            node_idx = np.concatenate([left[node_idx], right[node_idx]])

    def _blocks(self) -> list[LeafBlock]:
        node_idx, lower, upper = (
            np.concatenate(parts) for parts in zip(*self._levels())
        )
        nodes = self.nodes
        leaf_idx = np.flatnonzero(nodes.feature.isna().to_numpy()[node_idx])
        leaf_idx = leaf_idx[np.argsort(node_idx[leaf_idx])]
        leaves = nodes.iloc[node_idx[leaf_idx]]
        return build_leaf_blocks(
            leaves.tree.to_numpy(),
            lower[leaf_idx],
            upper[leaf_idx],
            leaves.fraud_share.to_numpy(float),
        )
