from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from cardsieve.operators.joins import filter_by_batch_keys
from cardsieve.schema import MESSAGE_TYPES
from cardsieve.session import changed_setting
from cardsieve.sources.files import FileSystem
from cardsieve.sources.scratch import (
    materialize,
    materialize_summary,
    new_folder,
    scratch_scope,
)
from cardsieve.sources.tables import (
    AppendTable,
    UpsertTable,
    PartitionedTable,
    create_small_dataframe,
)
from cardsieve.sources.topics import (
    TOPIC_OPTION_PREFIX,
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from cardsieve.streaming.scoring import TransactionScorer
from tests.builders import make_amount_threshold_model, columns, make_message, payments

COLUMN_TYPES = {"k": "bigint", "v": "string"}


def content(table):
    return sorted(map(tuple, table.read().collect()), key=repr)


def test_append_is_idempotent_per_label(spark, folder):
    table = AppendTable(spark, f"{folder}/odd, [name]", COLUMN_TYPES)
    assert content(table) == []
    for label, value in [("x.1", "first"), ("x.1", "replayed"), ("x.11", "next")]:
        table.write(columns(spark, k=[1], v=[value]), label)
    assert content(table) == [(1, "first"), (1, "next")]
    assert table.written_under("x.1").collect() == [(1, "first")]


def test_uncommitted_write_is_invisible_and_can_be_retried(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), COLUMN_TYPES)
    table.write(columns(spark, k=[1], v=["half"]), "batch")
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert content(table) == []
    table.write(columns(spark, k=[1], v=["whole"]), "batch")
    assert content(table) == [(1, "whole")]


def test_upsert_replaces_rows_by_key_before_and_after_compaction(spark, folder):
    table = UpsertTable(spark, folder, COLUMN_TYPES, ["k"])
    table.commits_per_size_check = 2
    table.write(columns(spark, k=[1, 2, None], v=["a", "b", "c"]), "first")
    table.write(columns(spark, k=[2, None], v=[None, "d"]))
    table.write(columns(spark, k=[1], v=["e"]))
    table.write(columns(spark, k=[1], v=["replayed"]), "first")
    assert content(table) == [(1, "e"), (2, None), (None, "d")]
    assert len(table.commits()) == 2


def test_small_batches_avoid_compaction_and_full_scan_of_large_table(spark, folder):
    table = UpsertTable(spark, folder, COLUMN_TYPES, ["v"], sorted_by="v")
    table.commits_per_size_check = 2
    df = spark.range(1_000_000).selectExpr("id AS k", "md5(string(id)) AS v")
    table.load(df, "all")
    batch_df = materialize(df.filter("k < 3"))
    table.write(batch_df)
    table.write(batch_df)
    assert len(table.commits()) == 3

    with changed_setting(spark, "spark.sql.adaptive.enabled", "false"):
        matched_df = filter_by_batch_keys(table.history(), batch_df, "v")
        assert sorted(row.k for row in matched_df.collect()) == sorted([0, 1, 2] * 3)
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000


def test_write_overwrites_only_affected_partitions(spark, folder):
    table = PartitionedTable(spark, folder, COLUMN_TYPES, "k")
    table.write(columns(spark, k=[1, 1, 2, None], v=["a", "b", "c", "d"]))
    table.write(columns(spark, k=[1], v=["e"]))
    assert content(table) == [(1, "e"), (2, "c"), (None, "d")]


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scoped_path.exists()
    assert not scoped_path.exists()
    assert outer_df.count() == 3
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_folder(spark, "test").startswith(checkpoint_dir)


@pytest.mark.parametrize(("rows", "stored"), [(5, False), (30_000, True)])
def test_materialize_summary_preserves_all_rows_at_any_size(spark, rows, stored):
    summary_df = materialize_summary(spark.range(rows))
    assert (summary_df.count(), bool(summary_df.inputFiles())) == (rows, stored)


def test_messages_map_to_and_from_kafka_records(spark, folder):
    timestamp = datetime(2024, 3, 10, 2, 30)
    kafka_df = columns(
        spark,
        key=[b"k"] * 2,
        value=["é".encode()] * 2,
        partition=[0, 1],
        offset=[5, 5],
        timestamp=[timestamp.replace(tzinfo=UTC)] * 2,
    )
    messages_df = from_kafka_records(kafka_df)
    first, second = messages_df.collect()
    assert first.msg_offset < second.msg_offset
    assert first[1:] == ("k", "é", timestamp)
    record = to_kafka_records(
        messages_df.selectExpr("*", "map('n_rows', 3) AS headers"), 4
    ).first()
    assert (record.key, record.value, record.partition in range(4)) == ("k", "é", True)
    assert dict(record.headers) == {
        "n_rows": b"3",
        "source_offset": str(first.msg_offset).encode(),
    }
    assert isinstance(
        open_topic(spark, "kafka://broker.invalid:9092/payments/4"), KafkaTopic
    )
    assert isinstance(open_topic(spark, folder), FolderTopic)


def test_kafka_options_merge_defaults_session_config_and_url(spark):
    session = spark.newSession()
    session.conf.set(f"{TOPIC_OPTION_PREFIX}kafka.sasl.mechanism", "PLAIN")
    topic = open_topic(
        session, "kafka://a.invalid:1,b.invalid:2/payments?minPartitions=99"
    )
    for options in (topic.read_options, topic.write_options):
        assert options["kafka.bootstrap.servers"] == "a.invalid:1,b.invalid:2"
        assert options["kafka.sasl.mechanism"] == "PLAIN"
    assert topic.read_options["minPartitions"] == "99"
    assert int(topic.read_options["maxOffsetsPerTrigger"]) > 0
    assert topic.write_options["kafka.partitioner.ignore.keys"] == "true"
    messages_df = create_small_dataframe(
        spark, [], MESSAGE_TYPES | {"headers": "map<string, bigint>"}
    )
    assert "partition" not in to_kafka_records(messages_df).columns


@pytest.mark.parametrize("released_files", [0, 1])
def test_interrupted_publish_is_consumed_exactly_once_after_retry(
    spark, tmp_path, monkeypatch, released_files
):
    rows = [make_message(offset, {}) for offset in range(4)]
    messages_df = create_small_dataframe(
        spark, rows, MESSAGE_TYPES | {"headers": "map<string, bigint>"}
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    consumer = TransactionScorer(
        topic.stream(), make_amount_threshold_model(), str(tmp_path / "consumer")
    )
    allowed_moves = [FileSystem.move] * released_files
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(FileSystem, "move", lambda *args: allowed_moves.pop()(*args))
        topic.publish(messages_df.repartitionByRange(2, "msg_offset"), "batch")
    if not released_files:
        next(tmp_path.glob("topic/held/*/_SUCCESS")).unlink()
    assert consumer.run().predictions.read().count() == 2 * released_files
    topic.publish(messages_df, "batch")
    assert sorted(
        row.msg_offset for row in consumer.run().predictions.read().collect()
    ) == [*range(4)]
    assert topic.read().count() == 4
