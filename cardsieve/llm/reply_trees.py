"""Select conversations from reply trees using only DataFrame operations."""

import math

from pyspark.sql import DataFrame

from cardsieve.functions.sql_text import aliased_columns
from cardsieve.llm.corpus import store, sanitize_text, workspace

_NODE_KEYS = ["conv_id", "message_id"]
_BRANCH_KEYS = ["conv_id", "leaf_id"]


def to_reply_chain(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows into messages that each reply to the previous one.

    All rows are kept. Ties on ``turn`` are broken by role and text, and a null ``turn`` sorts last.
    """
    turn_window = "PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text"
    return turns.selectExpr(
        "conv_id", "role", "text", f"row_number() OVER ({turn_window}) AS message_id"
    ).selectExpr("*", "nullif(message_id - 1, 0) AS parent_id", "double(NULL) AS score")


def select_best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return a materialized table of the turns on each conversation's best root-to-leaf paths.

    ``messages`` has ``conv_id, message_id, parent_id, role, text, score``. A path's
    ``branch_score`` is the mean of its message scores, ignoring null and infinite values. Unscored
    paths rank last, and ties go to the smaller leaf id. The result has ``conv_id``,
    ``branch`` (1-based rank), ``branch_score``, ``turn`` (0-based), ``role`` and ``text``.

    A message whose parent is null or missing is a root. Messages with null ids, or whose ancestors
    form a cycle, are dropped. Rows are deduplicated by their ids, keeping the highest score. Null
    texts and roles become empty strings.
    """
    with workspace(messages.sparkSession) as result_path:
        nodes = store(
            messages.dropna(subset=_NODE_KEYS)
            .select(*_NODE_KEYS, "parent_id", "score", "role", "text")
            .withColumns({name: sanitize_text(name) for name in ("role", "text")})
            # Decimal sums are independent of row order, which keeps ties deterministic.
            .withColumn("score", messages["score"].try_cast("decimal(28, 9)"))
            .groupBy(*_NODE_KEYS)
            .agg(*aliased_columns(best="max(struct(score, parent_id, role, text))"))
            .select(*_NODE_KEYS, "best.*")
        )
        valid_parent_ids = nodes.selectExpr("conv_id", "message_id AS parent_id")
        replies = nodes.join(valid_parent_ids, ["conv_id", "parent_id"], "left_semi")
        parents = store(replies.selectExpr(*_NODE_KEYS, "parent_id AS ancestor_id"))
        path_nodes = _paths(nodes, parents)

        scored_nodes = nodes.select(*_NODE_KEYS, "score").join(
            parents, _NODE_KEYS, "left"
        )
        rank_window = (
            "PARTITION BY conv_id ORDER BY branch_score DESC NULLS LAST, leaf_id"
        )
        top_branches = (
            path_nodes.join(store(scored_nodes), _NODE_KEYS)
            .groupBy(*_BRANCH_KEYS)
            .agg(
                *aliased_columns(
                    branch_score="double(avg(score))",
                    root_height="max(if(ancestor_id IS NULL, height, NULL))",
                )
            )
            .filter("root_height IS NOT NULL")
            .selectExpr("*", f"row_number() OVER ({rank_window}) AS branch")
            .filter(f"branch <= {branches}")
        )
        turns = path_nodes.join(top_branches, _BRANCH_KEYS).join(nodes, _NODE_KEYS)
        columns = ["conv_id", "branch", "branch_score", "root_height - height AS turn"]
        return store(turns.selectExpr(*columns, "role", "text"), result_path)


def _paths(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Pair each leaf with itself and its ancestors, with ``height`` as the distance from the leaf.

    Uses pointer jumping: each iteration self-joins the jump table, doubling the stride and the
    known path length. Once the table stops shrinking, the remaining jumps all lead into cycles.
    """
    parent_ids = parents.selectExpr("conv_id", "ancestor_id AS message_id").distinct()
    leaves = nodes.join(parent_ids, _NODE_KEYS, "left_anti")
    path_nodes = store(
        leaves.selectExpr(*_NODE_KEYS, "message_id AS leaf_id", "0L AS height")
    )
    jumps, stride, prev_count = parents, 1, math.inf
    while 0 < (count := jumps.count()) < prev_count:
        ancestors = path_nodes.join(jumps, _NODE_KEYS).selectExpr(
            "conv_id",
            "ancestor_id AS message_id",
            "leaf_id",
            f"height + {stride} AS height",
        )
        path_nodes = path_nodes.unionByName(store(ancestors))
        first_hop = jumps.selectExpr(
            "conv_id", "message_id AS origin", "ancestor_id AS message_id"
        )
        two_hops = first_hop.join(jumps, _NODE_KEYS)
        jumps = store(
            two_hops.selectExpr("conv_id", "origin AS message_id", "ancestor_id")
        )
        stride, prev_count = 2 * stride, count
    return path_nodes
