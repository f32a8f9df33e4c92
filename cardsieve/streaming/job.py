"""Base class for streaming jobs, providing checkpointing and batch labels for idempotent writes."""

import uuid
from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardsieve.sources.files import FileSystem
from cardsieve.sources.scratch import scratch_scope


class StreamJob(ABC):
    """Passes each micro-batch of a stream to :meth:`process`, checkpointing under ``job_dir``.

    On restart, Spark replays the incomplete batch with the same rows and label. Tables skip labels
    that are already committed, so a job with multiple sinks can safely stop between any two writes.
    """

    output_mode = "append"

    def __init__(self, stream: DataFrame, job_dir: str) -> None:
        self.spark = stream.sparkSession
        self.folder = job_dir
        self._stream = stream

    @abstractmethod
    def process(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch to the job's sinks."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval (e.g. "20 seconds"), or else ``availableNow``."""
        checkpoint_id = self._lifetime()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.process(batch_df, f"{checkpoint_id}.{batch_id}")

        writer = self._stream.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        triggered_writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return triggered_writer.option(
            "checkpointLocation", f"{self.folder}/progress/checkpoint"
        ).start()

    def run(self) -> Self:
        """Process all new data since the last run, then stop."""
        self.start().awaitTermination()
        return self

    def _lifetime(self) -> str:
        """Get or create an ID for this checkpoint, since batch IDs restart at 0 with a new one."""
        path = f"{self.folder}/progress/job.json"
        fs = FileSystem(self.spark, path)
        if not fs.exists(path):
            fs.create_json(path, uuid.uuid4().hex[:12])
        return fs.read_json(path)
