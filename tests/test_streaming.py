"""Test streaming jobs across batches, failures and restarts. Each run is a new job on one folder."""

import json
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from cardsieve.models.registry import ModelRegistry
from cardsieve.models.scaler import ModelInput, Scaler, SignatureError
from cardsieve.schema import (
    FEED_RESPONSE_TYPES,
    MESSAGE_TYPES,
    REQUEST_TYPES,
    VERIFICATION_TYPES,
)
from cardsieve.sources.tables import stream_parquet
from cardsieve.sources.topics import FolderTopic
from cardsieve.streaming.alerting import AlertFeed, EpisodeTracker
from cardsieve.streaming.application import FeedToStore
from cardsieve.streaming.scoring import (
    MessageValidator,
    ModelInForce,
    RequestResponder,
    TransactionScorer,
)
from cardsieve.streaming.storing import PredictionMerger, VerificationMerger
from tests.builders import (
    NOON_DATETIME,
    NOON_EPOCH_SECONDS,
    FakeStreamSource,
    make_amount_threshold_model,
    frame,
    make_message,
    make_payment,
    payments,
    prediction_log,
    make_raw_message,
    inject_failure_after,
    make_verification,
)


def flagged(trans_num, seconds=0, **overrides):
    return {
        "amt": 200.0,
        "trans_num": trans_num,
        "unix_time": NOON_EPOCH_SECONDS + seconds,
        **overrides,
    }


def run_batch_without_commit(job):
    """Process the next batch completely, then fail before it is committed to the checkpoint."""
    inject_failure_after(job, "process")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.run()


def collect_sorted_rows(df, *column_names):
    return sorted(df.select(*column_names).collect())


@pytest.mark.parametrize("last_sink", ["quarantine", "topic", "predictions", "alerts"])
def test_scorer_recovers_from_failure_after_any_sink(spark, folder, last_sink):
    source = FakeStreamSource(spark, folder)
    source.deliver(
        make_message(1, {}, flagged("b"), {"amt": None}), make_raw_message(2, "ping")
    )

    def make_scorer_and_topic():
        topic = FolderTopic(spark, f"{folder}/topic")
        return (
            TransactionScorer(
                source.stream(), make_amount_threshold_model(), folder, topic
            ),
            topic,
        )

    job, topic = make_scorer_and_topic()
    inject_failure_after(
        *(
            (topic, "publish")
            if last_sink == "topic"
            else (getattr(job, last_sink), "write")
        )
    )
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.run()
    job, topic = make_scorer_and_topic()
    job.run().run()
    assert collect_sorted_rows(job.predictions.read(), "row_pos", "prediction") == [
        (0, 0),
        (1, 1),
        (2, None),
    ]
    assert [sink.read().count() for sink in (job.alerts, job.quarantine, topic)] == [
        1,
        1,
        1,
    ]
    assert len(job.predictions.commits()) == 1


def test_scorer_rejects_incompatible_model_signature(spark, folder):
    incompatible_model = replace(
        make_amount_threshold_model(),
        scaler=Scaler((ModelInput("height", "double", 0, 1),)),
    )
    with pytest.raises(SignatureError):
        TransactionScorer(
            FakeStreamSource(spark, folder).stream(), incompatible_model, folder
        )


def test_running_scorer_loads_new_model_versions(spark, folder):
    source = FakeStreamSource(spark, folder)
    registry = ModelRegistry(spark, f"{folder}/models")
    job = TransactionScorer(source.stream(), ModelInForce(registry), folder)
    query = job.start("100 milliseconds")
    try:
        for offset, threshold in [(1, 100), (3, 5)]:
            before_registration = datetime.now(UTC).replace(tzinfo=None)
            created_at = registry.register(
                make_amount_threshold_model(threshold)
            ).created_at
            source.deliver(
                make_message(offset, {}, at=before_registration),
                make_message(offset + 1, {}, at=created_at),
            )
            query.processAllAvailable()
    finally:
        query.stop()
    stored_rows = collect_sorted_rows(
        job.predictions.read(), "msg_offset", "model_version", "prediction"
    )
    assert stored_rows == [(1, None, None), (2, 1, 0), (3, 1, 0), (4, 2, 1)]


def test_application_stages_run_and_restart_independently(spark, folder):
    source = FakeStreamSource(spark, folder, FEED_RESPONSE_TYPES)
    body = json.dumps(frame(make_payment(amt=200.0), make_payment(trans_num=None)))
    application = FeedToStore(
        source.stream(), make_amount_threshold_model(), folder
    ).run()
    for response_id, payload in enumerate(
        [body, "<html>", '{"error": 1}', json.dumps(body)]
    ):
        source.deliver(
            {"response_id": response_id, "fetched_at": NOON_DATETIME, "body": payload}
        )
    for stage in application.stages:
        run_batch_without_commit(stage)
    application = FeedToStore(
        source.stream(), make_amount_threshold_model(), folder
    ).run()
    stored_rows = collect_sorted_rows(
        application.archiver.predictions.read(), "msg_offset", "prediction"
    )
    assert stored_rows == [(0, 0), (0, 1), (3, 0), (3, 1)]
    assert collect_sorted_rows(application.publisher.quarantine.read(), "body") == [
        ("<html>",)
    ]
    assert collect_sorted_rows(application.scorer.quarantine.read(), "msg_offset") == [
        (2,)
    ]


def test_requests_are_deduplicated_across_batches(spark, folder):
    source = FakeStreamSource(spark, folder, REQUEST_TYPES)
    bodies = {
        1: json.dumps({"input": [[1] * 9, [200] * 9]}),
        2: "{}",
        3: json.dumps({"input": [[1] * 9]}),
    }
    for request_ids in ([1, 1, 2], [1, 2, 3]):
        source.deliver(
            *[
                {
                    "request_id": request_id,
                    "received_at": NOON_DATETIME,
                    "body": bodies[request_id],
                }
                for request_id in request_ids
            ]
        )
        handler = (
            RequestResponder(source.stream(), make_amount_threshold_model(), folder)
            .run()
            .desk
        )
    assert collect_sorted_rows(
        handler.responses.read(), "request_id", "row_pos", "prediction"
    ) == [
        (1, 0, 0),
        (1, 1, 1),
        (3, 0, 0),
    ]
    assert collect_sorted_rows(handler.quarantine.read(), "request_id", "reason") == [
        (2, "malformed")
    ]


def test_alerts_are_deduplicated_per_payment_regardless_of_arrival_order(spark, folder):
    source = FakeStreamSource(spark, folder)
    source.deliver(
        make_message(
            5,
            flagged("a"),
            flagged("a"),
            flagged("b"),
            flagged(None),
            {"trans_num": "c"},
        )
    )
    run_batch_without_commit(
        AlertFeed(source.stream(), make_amount_threshold_model(), folder)
    )
    source.deliver(
        make_message(9, flagged("a"), flagged(None), flagged("c")),
        make_message(1, flagged("b")),
    )
    alerts_df = (
        AlertFeed(source.stream(), make_amount_threshold_model(), folder)
        .run()
        .alerts.read()
    )
    expected = [(1, 0, "b"), (5, 0, "a"), (5, 3, None), (9, 1, None), (9, 2, "c")]
    assert (
        collect_sorted_rows(alerts_df, "msg_offset", "row_pos", "trans_num") == expected
    )
    assert all(
        "0001" in row.body and str(row.cc_num) not in row.body
        for row in alerts_df.collect()
    )


def test_late_alerts_merge_and_split_episodes(spark, folder):
    source = FakeStreamSource(spark, folder)

    def ingest_and_collect_episodes(*messages):
        source.deliver(*messages)
        episodes_df = (
            EpisodeTracker(source.stream(), make_amount_threshold_model(), folder)
            .run()
            .episodes()
        )
        return sorted(
            (
                row.first_time - NOON_EPOCH_SECONDS,
                row.last_time - NOON_EPOCH_SECONDS,
                row.alerts,
            )
            for row in episodes_df.collect()
        )

    initial_message = make_message(
        5,
        flagged("a", 0),
        flagged("b", 7200),
        flagged("c", 10_801),
        flagged("d", 5, cc_num=1),
    )
    assert ingest_and_collect_episodes(initial_message) == [
        (0, 0, 1),
        (5, 5, 1),
        (7200, 7200, 1),
        (10_801, 10_801, 1),
    ]
    assert ingest_and_collect_episodes(make_message(6, flagged("bridge", 3600))) == [
        (0, 7200, 3),
        (5, 5, 1),
        (10_801, 10_801, 1),
    ]
    superseding_message = make_message(1, flagged("bridge", 6, cc_num=1))
    assert ingest_and_collect_episodes(superseding_message) == [
        (0, 0, 1),
        (5, 6, 2),
        (7200, 7200, 1),
        (10_801, 10_801, 1),
    ]


@pytest.mark.parametrize("last_sink", ["alerts", "_by_card"])
def test_episode_tracker_recovers_from_failure_between_table_writes(
    spark, folder, last_sink
):
    source = FakeStreamSource(spark, folder)
    source.deliver(make_message(1, flagged("a", 0), flagged("b", 60)))
    failing_job = EpisodeTracker(source.stream(), make_amount_threshold_model(), folder)
    inject_failure_after(getattr(failing_job, last_sink), "write")
    with pytest.raises(StreamingQueryException):
        failing_job.run()
    episodes_df = (
        EpisodeTracker(source.stream(), make_amount_threshold_model(), folder)
        .run()
        .episodes()
    )
    assert [row[1:] for row in episodes_df.collect()] == [
        (NOON_EPOCH_SECONDS, NOON_EPOCH_SECONDS + 60, 2, 400)
    ]


def test_prediction_merger_inserts_missing_payments_from_lowest_offset(spark, folder):
    source = FakeStreamSource(spark, folder)
    trans_nums_by_offset = {
        2: {"10": "b", "9": "b", "0": "a", "1": "d"},
        3: {"0": "b", "1": "c"},
        1: {"0": "d"},
    }
    for offset, trans_nums in trans_nums_by_offset.items():
        amounts = {key: 100 * offset + int(key) for key in trans_nums}
        source.deliver(
            make_raw_message(
                offset, json.dumps({"trans_num": trans_nums, "amt": amounts})
            )
        )
        merger = PredictionMerger(source.stream(), folder)
        merger.start_from(prediction_log(spark, [{}, {}]))
        merger.run()
    replay_merger = PredictionMerger(source.stream(), f"{folder}/second-reading")
    replay_merger.predictions = merger.predictions
    history_count = merger.predictions.history().count()
    stored_rows = collect_sorted_rows(
        replay_merger.run().predictions.read(), "trans_num", "amt"
    )
    assert stored_rows == [("a", 12.5), ("a", 12.5), ("b", 209), ("c", 301), ("d", 100)]
    assert merger.predictions.history().count() == history_count


def test_backlog_is_processed_in_bounded_batches(spark, folder):
    source = FakeStreamSource(spark, folder)
    for offset in range(3):
        source.deliver(make_raw_message(offset, "ping"))
    messages_df = stream_parquet(spark, source.path, MESSAGE_TYPES, batch_bytes=1)
    quarantine = MessageValidator(messages_df, folder).run().quarantine
    assert (len(quarantine.commits()), quarantine.read().count()) == (3, 3)


def test_latest_verification_is_kept_regardless_of_arrival_order(spark, folder):
    source = FakeStreamSource(spark, folder, VERIFICATION_TYPES)
    next_day = NOON_DATETIME + timedelta(1)
    merger = VerificationMerger(source.stream(), folder)
    merger.start_from(
        prediction_log(
            spark,
            [{"trans_num": trans_num} for trans_num in ("a", "a", "b", "c", None)],
        )
    )
    source.deliver(
        make_verification(5, "a", 1, next_day),
        make_verification(6, "b", 1, NOON_DATETIME),
        make_verification(7, None, 1, NOON_DATETIME),
    )
    run_batch_without_commit(merger)
    source.deliver(
        make_verification(8, "a", 0, NOON_DATETIME),
        make_verification(9, "b", 0, NOON_DATETIME),
        make_verification(10, "b", -1, next_day),
    )
    predictions_df = (
        VerificationMerger(source.stream(), folder).run().predictions.read()
    )
    expected = [(0, 5, 1), (1, 5, 1), (2, 9, 0), (3, None, None), (4, None, None)]
    assert (
        collect_sorted_rows(predictions_df, "log_id", "verification_id", "true_value")
        == expected
    )
