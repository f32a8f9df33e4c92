"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from cardsieve.operators.transaction_messages import (
    decode_payments,
    select_rejected_messages,
    parse_transaction_messages,
)
from cardsieve.queries import drift, evaluation, feedback, preparation, profile
from cardsieve.sources.tables import read_table
from tests.builders import make_amount_threshold_model
from tests.compare import get_physical_plan


def test_decoding_stays_in_jvm_and_scoring_adds_one_python_udf(spark, tiny_data):
    decoded_df = decode_payments(read_table(spark, tiny_data, "transaction_messages"))
    assert not re.search("Exchange|Python", get_physical_plan(decoded_df))
    scoring_plan = get_physical_plan(
        make_amount_threshold_model().score(decoded_df).filter("prediction = 1")
    )
    assert (scoring_plan.count("ArrowEvalPython"), scoring_plan.count("Exchange")) == (
        1,
        0,
    )


def test_filters_do_not_reparse_json(spark, tiny_data):
    messages_df = read_table(spark, tiny_data, "transaction_messages")
    for df in (
        select_rejected_messages(parse_transaction_messages(messages_df)),
        decode_payments(messages_df).filter("amt > 0"),
    ):
        assert not re.search("Filter.*from_json", get_physical_plan(df))


@pytest.mark.parametrize(
    "query",
    [
        preparation.stratified_split,
        preparation.standardize_features,
        preparation.balanced_class_weights,
    ],
)
def test_row_wise_preparation_avoids_shuffles_and_prunes_text_columns(
    spark, tiny_data, query
):
    plan = get_physical_plan(query(spark, tiny_data))
    assert not re.search("Exchange|street", plan)
    assert "In(is_fraud" in plan


def test_fraud_rate_reads_only_label_column(spark, tiny_data):
    assert "ReadSchema: struct<is_fraud:bigint>" in get_physical_plan(
        profile.fraud_rate(spark, tiny_data)
    )


@pytest.mark.parametrize(
    "query",
    [
        profile.rank_text_values,
        preparation.minority_neighbours,
        evaluation.roc_auc,
        evaluation.roc_curve,
        drift.drift_value_counts,
        drift.drift_wasserstein,
        feedback.review_queue,
    ],
)
def test_plan_has_no_cross_join_or_unpartitioned_window(spark, tiny_data, query):
    plan = get_physical_plan(query(spark, tiny_data))
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)
    for window_keys in re.findall(r"windowspecdefinition\((.*?) ASC", plan):
        assert "_slice" in window_keys or window_keys.startswith("row_id")
