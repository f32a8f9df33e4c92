"""Test data builders. All cards, people and payments are synthetic."""

import json
import random
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardsieve.models.forest import NODE_COLUMNS, Forest
from cardsieve.models.model import FraudModel
from cardsieve.models.scaler import ModelInput, Scaler
from cardsieve.schema import (
    EXPORT_TYPES,
    FEATURES,
    FEED_TYPES,
    LOG_TYPES,
    MESSAGE_TYPES,
    PAYMENT_TYPES,
)
from cardsieve.sources.tables import create_small_dataframe, stream_parquet

NOON_EPOCH_SECONDS = 1_727_092_800
NAN, INF = float("nan"), float("inf")
NOON_DATETIME = datetime(2024, 9, 23, 12)


def make_payment(**overrides) -> dict:
    return {
        "trans_date_trans_time": "2024-09-23 12:00:00",
        "cc_num": 9_000_000_000_000_000_001,
        "merchant": 'Odd, "Quoted" \\ Shop',
        "category": "cafés",
        "amt": 12.5,
        "first": "Zoë",
        "last": "Test 🙂",
        "gender": "F",
        "street": " 1 Example Row ",
        "city": "Nowhere",
        "state": "ZZ",
        "zip": 12345,
        "lat": 40.5,
        "long": -100.25,
        "city_pop": 1000,
        "job": "Tester",
        "dob": "1990-01-01",
        "trans_num": "a",
        "unix_time": NOON_EPOCH_SECONDS,
        "merch_lat": 41.5,
        "merch_long": -101.25,
        "is_fraud": 0,
    } | overrides


def payments(spark: SparkSession, overrides: Sequence[Mapping]) -> DataFrame:
    """Build a training DataFrame with one row per override mapping and zero-based row IDs."""
    rows = [
        {"row_id": i} | make_payment(**override) for i, override in enumerate(overrides)
    ]
    return create_small_dataframe(spark, rows, EXPORT_TYPES)


def prediction_log(spark: SparkSession, overrides: Sequence[Mapping]) -> DataFrame:
    defaults = {"prediction": 0, "score": 0.0, "stored_at": NOON_DATETIME}
    rows = [
        {"log_id": i} | defaults | make_payment(**override)
        for i, override in enumerate(overrides)
    ]
    return create_small_dataframe(spark, rows, LOG_TYPES)


def make_verification(
    verification_id: int, trans_num: str | None, true_value: int | None, at: datetime
) -> dict:
    return {
        "verification_id": verification_id,
        "trans_num": trans_num,
        "true_value": true_value,
        "confirmed_at": at,
    }


def columns(spark: SparkSession, **values: Sequence) -> DataFrame:
    """Build a DataFrame from one list or array per column."""
    return spark.createDataFrame(pa.table(values))


def frame(*rows: Mapping, names: Sequence[str] = tuple(FEED_TYPES)) -> dict:
    timestamped_rows = [
        {"current_time": row["unix_time"] and row["unix_time"] * 1000, **row}
        for row in rows
    ]
    return {
        "columns": list(names),
        "index": list(range(100, 100 + len(rows))),
        "data": [[row.get(name) for name in names] for row in timestamped_rows],
    }


def make_raw_message(
    offset: int, value: str | None, at: datetime = NOON_DATETIME
) -> dict:
    return {
        "msg_offset": offset,
        "msg_key": "transaction",
        "msg_value": value,
        "appended_at": at,
    }


def make_message(
    offset: int, *overrides: Mapping, at: datetime = NOON_DATETIME
) -> dict:
    return make_raw_message(
        offset,
        json.dumps(
            {"data": frame(*[make_payment(**override) for override in overrides])}
        ),
        at,
    )


def make_amount_threshold_model(limit: float = 100.0) -> FraudModel:
    """Build a model that scores 0.9 for amounts above ``limit`` and 0.1 otherwise."""
    inputs = tuple(
        ModelInput(
            name, "double" if PAYMENT_TYPES[name] == "double" else "long", 10.0, 2.0
        )
        for name in FEATURES
    )
    nodes = [
        (0, 0, "amt", (limit - 10) / 2, 1, 2, None),
        (0, 1, None, None, None, None, 0.1),
        (0, 2, None, None, None, None, 0.9),
    ]
    return FraudModel(
        Scaler(inputs), Forest(FEATURES, pd.DataFrame(nodes, columns=NODE_COLUMNS))
    )


def inject_failure_after(target: object, method_name: str) -> None:
    """Patch a method so that its next call completes and then raises InterruptedError."""
    original_method = getattr(target, method_name)

    def call_then_fail(*args):
        setattr(target, method_name, original_method)
        original_method(*args)
        raise InterruptedError("stopped by the test")

    setattr(target, method_name, call_then_fail)


class FakeStreamSource:
    """A Parquet-backed streaming source that tests can append records to."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        column_types: Mapping[str, str] = MESSAGE_TYPES,
    ) -> None:
        self._spark = spark
        self._types = column_types
        self.path = f"{base_dir}/inbox"
        Path(self.path).mkdir()

    def deliver(self, *rows: Mapping) -> None:
        table = create_small_dataframe(self._spark, rows, self._types).toArrow()
        staging_path = Path(self.path, ".arriving")
        pq.write_table(table, staging_path)
        staging_path.rename(f"{self.path}/{uuid.uuid4().hex}.parquet")

    def stream(self) -> DataFrame:
        return stream_parquet(self._spark, self.path, self._types)


def write_dirty_copy(source_dir: str, target_dir: str) -> None:
    """Copy the payment tables, injecting nulls, duplicates and hot keys."""
    rng = random.Random(7)
    nullable_columns = {*PAYMENT_TYPES, "prediction", "score", "true_value"}
    hot_keys = {
        "trans_num": "hot",
        "cc_num": 4_000_000_000_000_000_007,
        "state": "HOT",
        "score": 0.75,
    }
    tables_with_duplicates = [
        "score_requests",
        "verifications",
        "drift_baseline",
        "drift_rows",
    ]
    other_tables = [
        "card_transactions",
        "csv_lines",
        "feed_responses",
        "transaction_messages",
        "prediction_log",
        "prediction_messages",
        "drift_files",
        "model_versions",
    ]
    for table_name in tables_with_duplicates + other_tables:
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        rows = list({repr(row): row for row in table.to_pylist()}.values())
        for row in rows:
            for column in row:
                if column in hot_keys and rng.random() < 1 / 3:
                    row[column] = hot_keys[column]
                elif column in nullable_columns and rng.random() < 0.02:
                    row[column] = None
        if table_name in tables_with_duplicates:
            rows += rng.sample(rows, len(rows) // 20)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            f"{target_dir}/{table_name}.parquet",
        )
