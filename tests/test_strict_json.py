"""Test that the four JSON parsers enforce strict JSON syntax. Malformed inputs are synthetic."""

import json
import random

from cardsieve.functions.json_text import is_json
from cardsieve.operators.prediction_messages import parse_prediction_messages
from cardsieve.operators.score_requests import validate_requests
from cardsieve.operators.transaction_messages import (
    decode_payments,
    parse_transaction_messages,
    responses_to_messages,
)
from cardsieve.schema import FEED_RESPONSE_TYPES, MESSAGE_TYPES, REQUEST_TYPES
from cardsieve.sources.tables import create_small_dataframe
from tests.builders import columns, make_message, make_raw_message

JSON_SUFFIXES = [
    " \n",
    '],"x":[1',
    '],"closed":true} junk',
    ',"closed":true}',
    ',"x":1',
    ",1",
    "]",
    "}",
]


def test_parsers_reject_trailing_content_after_valid_json(spark):
    def make_suffixed_df(valid_json, schema, id_column, payload_column):
        rows = [
            {id_column: i, payload_column: valid_json + suffix}
            for i, suffix in enumerate(JSON_SUFFIXES)
        ]
        return create_small_dataframe(spark, rows, schema)

    def make_messages_df(valid_json):
        return make_suffixed_df(valid_json, MESSAGE_TYPES, "msg_offset", "msg_value")

    responses_df = make_suffixed_df(
        '{"data":[1]}', FEED_RESPONSE_TYPES, "response_id", "body"
    )
    requests_df = make_suffixed_df(
        json.dumps({"input": [[1] * 9]}), REQUEST_TYPES, "request_id", "body"
    )
    validation_results = [
        responses_to_messages(responses_df).selectExpr(
            "msg_offset", "nvl2(msg_value, NULL, 'malformed')"
        ),
        validate_requests(requests_df).select("request_id", "reason"),
        parse_transaction_messages(
            make_messages_df(make_message(0, {})["msg_value"])
        ).select("msg_offset", "reason"),
        parse_prediction_messages(make_messages_df('{"trans_num":{"0":"a"}}')).select(
            "msg_offset", "reason"
        ),
    ]
    for result_df in validation_results:
        assert dict(result_df.collect()) == {0: None} | dict.fromkeys(
            range(1, len(JSON_SUFFIXES)), "malformed"
        )


def test_is_json_matches_python_parser_on_random_strings(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_valid_json(text):
        try:
            json.loads(text, parse_constant=reject_constant)
        except ValueError:
            return False
        return True

    rng = random.Random(0)
    tokens = [
        *'{}[],:" \n\\-.0e1',
        '"a"',
        "'a'",
        "null",
        "NaN",
        '{"a":[1]}',
        '"found":',
        *JSON_SUFFIXES,
    ]
    fragments = {
        "".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(10_000)
    }
    texts = [
        template % fragment
        for fragment in fragments
        for template in ("%s", "[%s]", '{"a":%s}')
    ]
    actual = dict(
        columns(spark, text=texts).selectExpr("text", is_json("text")).collect()
    )
    assert [text for text in texts if actual[text] != is_valid_json(text)] == []
    assert sum(actual.values()) > 100


def test_numeric_literal_is_preserved_in_string_column(spark):
    literals = ["12345678.50", "1e400", "-0", "1E2", "7"]
    template = make_message(0, {"job": "NUMBER", "city": 'a \\" 1.50'})["msg_value"]
    rows = [
        make_raw_message(offset, template.replace('"NUMBER"', literal))
        for offset, literal in enumerate(literals)
    ]
    decoded = sorted(
        decode_payments(create_small_dataframe(spark, rows, MESSAGE_TYPES)).collect()
    )
    assert [row.job for row in decoded] == literals
    assert {(row.city, row.amt, row.zip) for row in decoded} == {
        ('a \\" 1.50', 12.5, 12345)
    }
