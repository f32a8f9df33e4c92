"""Training run tracking, with one row per parameter, metric, stage duration or tag."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from cardsieve.sources.tables import AppendTable, create_small_dataframe

RUN_TYPES = {
    "run_id": "string",
    "kind": "string",
    "name": "string",
    "param_value": "bigint",
    "metric_value": "double",
    "tag_value": "string",
}


@dataclass
class Run:
    """Parameters, metrics and tags for a single training run."""

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    params: dict[str, int] = field(default_factory=dict)
    metrics: dict[str, float | None] = field(default_factory=dict)
    tags: dict[str, str] = field(default_factory=dict)

    @contextmanager
    def timed(self, metric_name: str) -> Iterator[None]:
        """Record the block's duration in seconds as a metric."""
        start_time = time.monotonic()
        yield
        self.metrics[metric_name] = round(time.monotonic() - start_time, 2)


class RunTable(AppendTable):
    """A long-format table with separate value columns for parameters, metrics and tags."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, RUN_TYPES)

    def record(self, run: Run) -> None:
        values_by_kind = {"param": run.params, "metric": run.metrics, "tag": run.tags}
        records = [
            {"run_id": run.run_id, "kind": kind, "name": name, f"{kind}_value": value}
            for kind, values in values_by_kind.items()
            for name, value in values.items()
        ]
        self.write(create_small_dataframe(self.spark, records, RUN_TYPES))
