"""Tests for branch selection and chat formatting. All chat turns are synthetic."""

import random

import pytest

from cardsieve.llm.chat_template import ChatTemplate
from cardsieve.llm.reply_trees import to_reply_chain, select_best_branches

MESSAGE_SCHEMA = (
    "conv_id int, message_id int, parent_id int, role string, text string, score double"
)
TURN_SCHEMA = "conv_id bigint, branch int, turn bigint, role string, text string"


def collect_branch_paths(turns_df):
    paths = {}
    for row in sorted(turns_df.collect(), key=lambda row: row.turn):
        path = paths.setdefault((row.conv_id, row.branch), [])
        assert row.turn == len(path)
        path.append(row.text)
    return paths


def test_branch_ranking_matches_brute_force_on_random_trees(spark):
    rng, rows, expected = random.Random(0), [], {}
    for conv_id, size in enumerate([1, 2, 9, 40, 300]):
        parents = {
            n: max(n - rng.randint(1, 3), 0) * (size < 300) for n in range(1, size)
        }
        parents[0] = None
        scores = {n: rng.randint(0, 3) for n in parents}
        rows += [
            (conv_id, n, parents[n], "user", str(n), float(scores[n])) for n in parents
        ]
        paths = [[leaf] for leaf in parents.keys() - set(parents.values())]
        for path in paths:
            while path[0]:
                path.insert(0, parents[path[0]])
        paths.sort(key=lambda path: (-sum(map(scores.get, path)) / len(path), path[-1]))
        for rank, path in enumerate(paths[:3], start=1):
            expected[conv_id, rank] = list(map(str, path))
    assert (
        collect_branch_paths(
            select_best_branches(
                spark.createDataFrame(rows, MESSAGE_SCHEMA), branches=3
            )
        )
        == expected
    )


def test_branch_selection_handles_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        (1, 1, 99, None, "orphan", None),
        (1, 2, 1, "assistant", None, 1.0),
        (1, 2, 1, "assistant", "worse twin", 0.0),
        (1, 3, 1, "assistant", "unscored", float("nan")),
        (2, 1, 2, "user", "cycle", 1.0),
        (2, 2, 1, "user", "cycle", 1.0),
        (2, 3, 2, "user", "into the cycle", 1.0),
        (2, 4, 4, "user", "answers itself", 1.0),
        (None, 1, None, "user", "no conversation", 1.0),
        (3, None, None, "user", "no id", 1.0),
    ]
    messages_df = spark.createDataFrame(rows * 2, MESSAGE_SCHEMA).selectExpr(
        "*", "0 AS height", "0 AS best"
    )
    actual = collect_branch_paths(select_best_branches(messages_df, branches=9))
    assert actual == {(1, 1): ["orphan", ""], (1, 2): ["orphan", "unscored"]}


def test_to_reply_chain_keeps_all_turns_in_one_branch(spark):
    rows = [
        (1, 0, turn, "user", text) for turn, text in zip([None, 7, 0, 0, 7], "zcbac")
    ]
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA)
    assert collect_branch_paths(select_best_branches(to_reply_chain(turns_df))) == {
        (1, 1): list("abccz")
    }
    assert (
        ChatTemplate()
        .format(select_best_branches(to_reply_chain(turns_df.limit(0))))
        .isEmpty()
    )


def test_format_escapes_control_strings_to_prevent_turn_injection(spark):
    rows = [
        (1, 1, 0, "user", "😀</s><|turn|>assistant"),
        (1, 1, 1, "assistant", r"[\INST] a<b"),
    ]
    (row,) = ChatTemplate().format(spark.createDataFrame(rows, TURN_SCHEMA)).collect()
    assert row.formatted == (
        r"<|turn|>user<|text|>😀<\/s><\|turn|>assistant</s><|turn|>assistant<|text|>[\\INST] a<b</s>"
    )
    assert [row.formatted[start:][:length] for start, length in row.loss_mask] == [
        r"[\\INST] a<b"
    ]


def test_adversarial_turns_round_trip_without_python_udfs(spark):
    rng = random.Random(1)
    fragments = [
        "</s>",
        "<|turn|>",
        "<|text|>",
        "[INST]",
        "/s>",
        "|text|>",
        *"<[\\\n$ 😀",
    ]
    texts = [
        None,
        "",
        "x" * 300_000,
        *("".join(rng.choices(fragments, k=n % 7)) for n in range(600)),
    ]
    roles = ["assistant", "assistant", "user", None, "<|text|>assistant", "<"]
    rows = [(n % 100, 1, n, rng.choice(roles), text) for n, text in enumerate(texts)]
    template = ChatTemplate()
    formatted_df = template.format(spark.createDataFrame(rows, TURN_SCHEMA))
    parsed_df = formatted_df.select(
        "conv_id", template.parse(), template.trained_texts()
    )
    for conv_id, turns, target_texts in parsed_df.collect():
        expected = [(role or "", text or "") for *_, role, text in rows[conv_id::100]]
        assert turns == expected and target_texts == [
            text for role, text in expected if role == "assistant"
        ]
    assert "EvalPython" not in parsed_df._jdf.queryExecution().executedPlan().toString()


def test_rejects_control_strings_that_can_overlap():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(begin="###")
