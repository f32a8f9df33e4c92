"""Message topics backed by Kafka or by a directory of Parquet files.

Both use the ``schema.MESSAGE_TYPES`` schema. Outgoing messages also have ``headers``, a map of
numeric metadata, and their ``msg_offset`` is the offset of the source record.
"""

from collections.abc import Mapping
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.times import to_utc_ntz
from cardsieve.schema import MESSAGE_TYPES
from cardsieve.session import core_count
from cardsieve.sources.tables import StreamTable

# Range reserved for the partition number when encoding a Kafka partition and offset as one value.
_MAX_KAFKA_PARTITIONS = 2**14
_BATCH_MESSAGES_PER_CORE = 100_000
# Session settings with this prefix are connector options, so secrets can stay off command lines.
TOPIC_OPTION_PREFIX = "spark.cardsieve.topic."


class Topic(Protocol):
    """Interface for consuming and publishing messages."""

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset."""

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Publish messages with at-least-once delivery. ``label`` identifies replayed batches."""


class FolderTopic:
    """A topic backed by Parquet files. Publishing is idempotent by batch label."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StreamTable(
            spark, path, {**MESSAGE_TYPES, "headers": "map<string, bigint>"}
        )

    def stream(self) -> DataFrame:
        return self._table.stream().drop("headers")

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        self._table.write(messages, label)

    def read(self) -> DataFrame:
        """Return all published messages, including their headers."""
        return self._table.read()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, with offsets unique across partitions."""
    return records.selectExpr(
        f"offset * {_MAX_KAFKA_PARTITIONS} + partition AS msg_offset",
        "string(key) AS msg_key",
        "string(value) AS msg_value",
        f"{to_utc_ntz('timestamp')} AS appended_at",
    )


def to_kafka_records(
    messages: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Convert messages to Kafka records.

    All messages share one key, so they are partitioned by offset hash if ``num_partitions`` is set.
    """
    headers = "map_concat(headers, map('source_offset', msg_offset))"
    partition_exprs = (
        [f"int(pmod(xxhash64(msg_offset), {num_partitions})) AS partition"]
        if num_partitions
        else []
    )
    return messages.selectExpr(
        "msg_key AS key",
        "msg_value AS value",
        f"map_entries(transform_values({headers}, (name, n) -> binary(string(n)))) AS headers",
        *partition_exprs,
    )


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, to which ``options`` are passed.

    By default, reads use bounded micro-batches across all cores, and the producer ignores the
    shared message key so that all partitions are used. If ``num_partitions`` is set, messages are
    partitioned by offset hash instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        num_partitions: int | None = None,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._partitions = num_partitions
        common_options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }
        self.read_options = {
            "subscribe": name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(_BATCH_MESSAGES_PER_CORE * core_count(spark)),
            "minPartitions": str(core_count(spark)),
            **common_options,
        }
        self.write_options = {
            "topic": name,
            "kafka.partitioner.ignore.keys": "true",
            **common_options,
        }

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self._spark.readStream.load(format="kafka", **self.read_options)
        )

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        records = to_kafka_records(messages, self._partitions)
        records.write.save(format="kafka", **self.write_options)


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open ``kafka://servers/name[/partitions][?option=value&...]``, or a directory, as a topic."""
    if not uri.startswith("kafka://"):
        return FolderTopic(spark, uri)
    parts = urlsplit(uri)
    name, _, partitions = parts.path.strip("/").partition("/")
    options = {
        conf_key.removeprefix(TOPIC_OPTION_PREFIX): value
        for conf_key, value in spark.conf.getAll.items()
        if conf_key.startswith(TOPIC_OPTION_PREFIX)
    }
    options.update(parse_qsl(parts.query))
    return KafkaTopic(
        spark, parts.netloc, name, int(partitions) if partitions else None, options
    )
