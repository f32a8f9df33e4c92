"""Tests for message and request formats. All malformed messages here are synthetic."""

import json

from cardsieve.operators.prediction_messages import (
    encode_predictions,
    select_prediction_records,
    parse_prediction_messages,
)
from cardsieve.operators.score_requests import (
    validate_requests,
    select_invalid_requests,
    explode_request_rows,
)
from cardsieve.operators.transaction_messages import (
    decode_payments,
    encode_batches,
    select_rejected_messages,
    parse_transaction_messages,
    responses_to_messages,
)
from cardsieve.queries import scoring, scoring_sql
from cardsieve.schema import (
    FEATURES,
    FEED_RESPONSE_TYPES,
    FEED_TYPES,
    MESSAGE_TYPES,
    PREDICTION_TYPES,
    REQUEST_TYPES,
)
from cardsieve.sources.tables import create_small_dataframe
from tests.brute_force import group_by_column
from tests.builders import (
    INF,
    NOON_DATETIME,
    NAN,
    NOON_EPOCH_SECONDS,
    make_amount_threshold_model,
    frame,
    make_message,
    make_payment,
    payments,
    make_raw_message,
)
from tests.compare import assert_rows_equal, records, run_duckdb_query


def topic(spark, values):
    return create_small_dataframe(
        spark,
        [make_raw_message(offset, value) for offset, value in enumerate(values)],
        MESSAGE_TYPES,
    )


def wrap_payload(payload):
    return json.dumps({"data": payload})


def test_decoding_maps_columns_by_name_and_uses_per_row_timestamps(spark):
    rows = make_payment(), make_payment(trans_num=None, current_time=-1)
    column_names = ["extra", *reversed(FEED_TYPES)]
    pre_epoch_row = make_payment(
        trans_num=None, unix_time=-1, trans_date_trans_time="1969-12-31 23:59:59"
    )
    assert_rows_equal(
        decode_payments(
            topic(
                spark,
                [
                    wrap_payload(frame(*rows)),
                    wrap_payload(frame(*rows, names=column_names)),
                ],
            )
        ),
        [
            {"msg_offset": offset, "row_pos": i, "row_id": 100 + i, **row}
            for offset in (0, 1)
            for i, row in enumerate([make_payment(), pre_epoch_row])
        ],
    )


def test_values_incompatible_with_schema_decode_to_null(spark):
    valid_values = {
        "zip": "77",
        "amt": "1.5",
        "lat": 3,
        "job": 42,
        "city": "true",
        "state": "[x]",
        "gender": "",
    }
    cast_values = valid_values | {"zip": 77, "amt": 1.5, "lat": 3.0, "job": "42"}
    invalid_values = {
        "cc_num": 2**63,
        "city_pop": 5.0,
        "is_fraud": True,
        "long": "NaN",
        "first": True,
        "last": [1],
        "dob": {},
    }
    decoded_df = decode_payments(
        topic(
            spark,
            [
                wrap_payload(
                    frame(
                        make_payment(
                            **valid_values, **invalid_values, current_time="soon"
                        )
                    )
                )
            ],
        )
    )
    nulls = dict.fromkeys([*invalid_values, "unix_time", "trans_date_trans_time"])
    assert_rows_equal(
        decoded_df.drop("msg_offset", "row_pos", "row_id"),
        [make_payment(**cast_values, **nulls)],
    )


def test_messages_are_accepted_or_rejected_with_first_validation_error(spark):
    valid_frame = frame(make_payment())
    cases = [
        (None, "malformed"),
        ("", "malformed"),
        (wrap_payload(valid_frame)[:-1], "malformed"),
        (wrap_payload(valid_frame) + "x", "malformed"),
        (f"[{wrap_payload(valid_frame)}]", "malformed"),
        (json.dumps(valid_frame), "malformed"),
        (wrap_payload(json.dumps(valid_frame)), "malformed"),
        (wrap_payload(valid_frame | {"index": 1}), "malformed"),
        (wrap_payload(frame(make_payment(), names=[*FEED_TYPES, "amt"])), "columns"),
        (
            wrap_payload(
                valid_frame | {"columns": [name.upper() for name in FEED_TYPES]}
            ),
            "columns",
        ),
        (wrap_payload(valid_frame | {"columns": [], "data": [1]}), "columns"),
        (wrap_payload(valid_frame | {"index": []}), "shape"),
        (wrap_payload(valid_frame | {"data": [valid_frame["data"][0][1:]]}), "shape"),
        (wrap_payload(valid_frame | {"data": [None]}), "shape"),
        (
            wrap_payload(valid_frame | {"data": [json.dumps(valid_frame["data"][0])]}),
            "shape",
        ),
        (wrap_payload(frame()), None),
        (wrap_payload(valid_frame), None),
    ]
    messages_df = topic(spark, [value for value, _ in cases])
    rejected_df = select_rejected_messages(
        parse_transaction_messages(messages_df)
    ).select("msg_value", "reason")
    assert dict(rejected_df.collect()) == {
        value: reason for value, reason in cases if reason
    }
    assert [row.msg_offset for row in decode_payments(messages_df).collect()] == [
        len(cases) - 1
    ]


def test_payments_round_trip_through_batch_encoding(spark):
    edge_values = {
        "merchant": "[a]",
        "category": None,
        "street": "line\nbreak\t\\",
        "job": "",
        "lat": 1e-7,
    }
    df = payments(
        spark,
        [
            edge_values,
            {"amt": NAN, "long": -INF},
            {"unix_time": None},
            {},
            {"row_id": -5},
        ],
    )
    batches_df = encode_batches(df.repartition(3), 2)
    nulls = {"unix_time": None, "trans_date_trans_time": None}
    expected = zip(
        [-5, 0, 1, 2, 3], [{}, edge_values, {"amt": None, "long": None}, nulls, {}]
    )
    assert_rows_equal(
        decode_payments(batches_df),
        [
            {
                "msg_offset": i // 2,
                "row_pos": i % 2,
                "row_id": row_id,
                **make_payment(**overrides),
            }
            for i, (row_id, overrides) in enumerate(expected)
        ],
    )


def reference_published_messages(responses):
    for response in responses:
        try:
            payload = json.loads(response["body"] or "")
            payload = json.loads(payload) if isinstance(payload, str) else payload
        except json.JSONDecodeError:
            continue
        rows = payload.get("data") if isinstance(payload, dict) else None
        yield response["response_id"], (
            {"data": payload},
            len(rows) if isinstance(rows, list) else None,
        )


def test_publishes_single_and_double_encoded_json_payloads(spark):
    single_encoded = [
        json.dumps(frame(make_payment())),
        '{"error": "busy"}',
        '{"data": 5}',
        "[1]",
        "null",
        '"text"',
    ]
    bodies = [
        *single_encoded,
        *map(json.dumps, single_encoded),
        None,
        "",
        '""',
        "<html>",
        single_encoded[0][:-1],
        '{"a": 1} x',
    ]
    responses = [
        {"response_id": i, "fetched_at": NOON_DATETIME, "body": body}
        for i, body in enumerate(bodies)
    ]
    messages_df = responses_to_messages(
        create_small_dataframe(spark, responses, FEED_RESPONSE_TYPES)
    ).dropna(subset="msg_value")
    actual = {
        row.msg_offset: (json.loads(row.msg_value), row.headers["n_rows"])
        for row in messages_df.collect()
    }
    assert actual == dict(reference_published_messages(responses))


def test_prediction_messages_encode_scored_rows_by_column(spark, data):
    scored_by_offset = group_by_column(
        run_duckdb_query(data, scoring_sql.SCORE_TRANSACTION_STREAM), "msg_offset"
    )
    published = scoring.publish_prediction_messages(spark, data).collect()
    assert len(published) == len(scored_by_offset)
    for offset, key, n_rows, n_flagged, value in published:
        rows = scored_by_offset[offset]
        by_column = [
            (name, {str(row["row_pos"]): row[name] for row in rows})
            for name in PREDICTION_TYPES
        ]
        assert list(json.loads(value).items()) == by_column
        assert (key, n_rows, n_flagged) == (
            "prediction",
            len(rows),
            sum(row["prediction"] == 1 for row in rows),
        )


def test_predictions_round_trip_to_ten_decimal_places(spark):
    message = make_message(
        7, {"amt": 200.123456789012}, {"trans_num": None}, {"lat": None, "job": "[x]"}
    )
    payments_df = decode_payments(
        create_small_dataframe(spark, [message], MESSAGE_TYPES)
    )
    scored_df = (
        make_amount_threshold_model()
        .score(payments_df)
        .selectExpr("*", "localtimestamp() AS appended_at")
    )
    assert_rows_equal(
        select_prediction_records(
            parse_prediction_messages(encode_predictions(scored_df))
        ),
        [
            {
                "msg_offset": 7,
                "row_key": "0",
                **make_payment(amt=200.123456789, prediction=1),
            },
            {
                "msg_offset": 7,
                "row_key": "2",
                **make_payment(lat=None, job="[x]", prediction=None),
            },
        ],
        tolerance=0,
    )


def test_prediction_values_are_aligned_by_row_key(spark):
    ragged_payload = {
        "trans_num": {"0": "a", "1": "b"},
        "amt": {"1": "2.5", "0": 1},
        "job": {"1": True, "0": "true"},
        "prediction": {"0": "Fraud"},
        "unix_time": {"0": NOON_EPOCH_SECONDS, "9": NOON_EPOCH_SECONDS},
    }
    malformed_values = [
        None,
        "ping",
        "[{}]",
        '{"trans_num": {"0": "c"}, "amt": 5}',
        '{"trans_num": {"0": "c"}, "amt": null}',
    ]
    parsed_df = parse_prediction_messages(
        topic(spark, [json.dumps(ragged_payload), "{}", *malformed_values])
    )
    null_row = {"msg_offset": 0, **dict.fromkeys(PREDICTION_TYPES)}
    first_row = {
        "row_key": "0",
        "trans_num": "a",
        "amt": 1.0,
        "job": "true",
        "unix_time": NOON_EPOCH_SECONDS,
    }
    assert_rows_equal(
        select_prediction_records(parsed_df),
        [
            null_row | first_row,
            null_row | {"row_key": "1", "trans_num": "b", "amt": 2.5},
        ],
    )
    assert {
        row.msg_value for row in select_rejected_messages(parsed_df).collect()
    } == set(malformed_values)


def test_requests_are_parsed_or_rejected_with_first_validation_error(spark):
    row = list(range(9))
    cases = {
        None: ("malformed", None),
        json.dumps({"Input": [row]}): ("malformed", None),
        json.dumps([{"input": [row]}]): ("malformed", None),
        json.dumps({"input": "[]"}): ("malformed", None),
        json.dumps({"input": []}): ("empty", None),
        json.dumps({"input": row}): ("width", 0),
        json.dumps({"input": [row, json.dumps(row)]}): ("width", 1),
        json.dumps({"input": [[None] * 9, row[1:]]}): ("width", 1),
        json.dumps({"input": [row, [True] * 9]}): ("value", 1),
        json.dumps({"input": [[*row[1:], "NaN"]]}): ("value", 0),
        json.dumps({"input": [row, list(map(str, row))], "note": 1}, indent=1): None,
    }
    requests = [
        {"request_id": i, "received_at": NOON_DATETIME, "body": body}
        for i, body in enumerate(cases)
    ]
    validated_df = validate_requests(
        create_small_dataframe(spark, requests * 2, REQUEST_TYPES)
    )
    errors_df = (
        select_invalid_requests(validated_df)
        .orderBy("request_id")
        .select("reason", "first_bad_row")
    )
    assert [*errors_df.collect(), None] == list(cases.values())
    expected_row = {
        "request_id": len(cases) - 1,
        **dict(zip(FEATURES, map(float, row))),
    }
    assert_rows_equal(
        explode_request_rows(validated_df),
        [expected_row | {"row_pos": i} for i in (0, 1)],
    )
