from dataclasses import replace
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from cardsieve.models.forest import NODE_COLUMNS, Forest
from cardsieve.models.model import version_as_of
from cardsieve.models.registry import ModelRegistry
from cardsieve.models.scaler import SignatureError
from cardsieve.plans.scoring import ServingScoreTable
from cardsieve.sources.tables import create_small_dataframe
from tests.builders import (
    INF,
    NAN,
    make_amount_threshold_model,
    columns,
    payments,
    prediction_log,
)


def make_random_tree_nodes(rng, tree_ids):
    """Build trees of up to several hundred leaves with sparse node ids and unreachable branches."""
    nodes = {}

    def build_subtree(tree_id, node_id, depth):
        split = (None, None, None, None)
        if depth < 11 and rng.random() < 0.85:
            split = (
                str(rng.choice(["a", "b", "c"])),
                float(rng.integers(-9, 9)),
                3 * node_id + 2,
                3 * node_id + 1,
            )
            for child_id in split[2:]:
                build_subtree(tree_id, child_id, depth + 1)
        nodes[tree_id, node_id] = dict(
            zip(NODE_COLUMNS, (tree_id, node_id, *split, rng.random()))
        )

    for tree_id in tree_ids:
        build_subtree(tree_id, 0, 0)
    return nodes


def traverse_tree(nodes, tree_id, row, max_depth):
    node = nodes[tree_id, 0]
    for _ in range(max_depth):
        if node["feature"]:
            node = nodes[
                tree_id,
                node[
                    (
                        "left_node"
                        if row[node["feature"]] <= node["threshold"]
                        else "right_node"
                    )
                ],
            ]
    return node["fraud_share"]


@pytest.mark.parametrize(("kept", "max_depth"), [(30, 99), (7, 3)])
def test_forest_scores_match_reference_tree_traversal(spark, kept, max_depth):
    rng = np.random.default_rng(6)
    tree_ids = range(5, 65, 2)
    nodes = make_random_tree_nodes(rng, tree_ids)
    forest = Forest(["c", "a", "b"], pd.DataFrame(nodes.values())).pruned(
        kept, max_depth
    )
    values = [-INF, INF, *np.arange(-10, 10, 0.5)]
    df = columns(spark, **{name: rng.choice(values, 3000) for name in "abc"}).coalesce(
        1
    )
    for row in forest.with_score(df, forest.features).collect():
        assert row.score == pytest.approx(
            sum(
                traverse_tree(nodes, tree_id, row, max_depth)
                for tree_id in tree_ids[:kept]
            )
            / kept
        )


def test_rejects_tree_with_cycle(spark):
    cyclic_nodes = pd.DataFrame([(0, 0, "a", 1.0, 0, 0, None)], columns=NODE_COLUMNS)
    with pytest.raises(ValueError, match="trees"):
        Forest(["a"], cyclic_nodes).with_score(columns(spark, a=[1.0]), ["a"])


def test_null_or_non_finite_features_are_not_scored_and_ties_are_not_flagged(spark):
    df = payments(
        spark,
        [{"amt": 100.0}, {"amt": 100.5}, {"zip": None}, {"lat": NAN}, {"amt": INF}],
    )
    assert [
        row.prediction for row in make_amount_threshold_model().score(df).collect()
    ] == [
        0,
        1,
        None,
        None,
        None,
    ]
    tied_model = replace(
        make_amount_threshold_model(),
        classifier=Forest.constant(make_amount_threshold_model().scaler.features, 0.5),
    )
    assert tied_model.score(df).first().prediction == 0


def test_validates_input_against_model_signature(spark):
    df = payments(spark, [{}, {"lat": NAN}]).selectExpr(
        "* EXCEPT (amt, zip)", "int(zip) AS zip"
    )
    with pytest.raises(SignatureError, match="amt"):
        make_amount_threshold_model().score(df)
    report = {
        row.feature: row[3:]
        for row in make_amount_threshold_model().scaler.signature_report(df).collect()
    }
    assert report["amt"] == (False, 2, 2, 2, False)
    assert report["zip"] == (False, 2, 0, 2, False)
    assert report["lat"] == (True, 2, 1, 2, False)
    assert report["long"] == (True, 2, 0, 2, True)


def test_registry_versions_persists_and_serves_models(spark, folder):
    registry = ModelRegistry(spark, folder)
    with pytest.raises(LookupError):
        registry.load()
    assert [
        registry.register(make_amount_threshold_model(threshold)).version
        for threshold in (5, 50, 500)
    ] == [1, 2, 3]
    reopened = ModelRegistry(spark, folder)
    payment_df = payments(spark, [{}])
    assert [
        reopened.load(version).score(payment_df).first()[-3:] for version in (1, None)
    ] == [
        (1, 0.9, 1),
        (3, 0.1, 0),
    ]
    assert (registry.serving_model().version, registry.fallback_version()) == (3, 2)
    registry.serve(1, "test")
    assert registry.fallback_version() == 1
    registry.serve(3, "test")
    assert (reopened.serving_version(), reopened.fallback_version()) == (3, 1)
    with pytest.raises(LookupError):
        registry.serve(4, "test")


def test_version_as_of_orders_by_timestamp_then_version(spark):
    timestamps = [datetime(2024, 3, day, 2, 30) for day in range(8, 13)]
    version_expr = version_as_of(
        {1: timestamps[1], 2: timestamps[3], 3: timestamps[2], 4: timestamps[2]}, "at"
    )
    df = create_small_dataframe(
        spark, [{"at": ts} for ts in timestamps], {"at": "timestamp_ntz"}
    )
    assert [row[0] for row in df.selectExpr(version_expr).collect()] == [
        None,
        1,
        4,
        2,
        2,
    ]


def test_rollback_updates_only_existing_rows_and_is_idempotent(spark, folder):
    registry = ModelRegistry(spark, folder)
    for threshold in (100, 5):
        registry.serve(
            registry.register(make_amount_threshold_model(threshold)).version, "test"
        )
    log_df = prediction_log(spark, [{}, {"amt": None}, {}])
    score_table = ServingScoreTable(registry, f"{folder}/scores")
    score_table.fill(log_df.where("log_id < 2"))
    score_table.roll_back(log_df)
    expected = [(0, "a", 1, 0.1, 0, 1), (1, "a", 1, None, None, None)]
    assert sorted(score_table.read().collect()) == expected
    score_table.correct(log_df)
    assert sorted(score_table.read().collect()) == expected
    assert (registry.serving_version(), registry.versions()) == (1, [1, 2])
