"""Shared query helpers for loading streams and models from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.models.model import FraudModel
from cardsieve.models.registry import ModelRegistry, ModelTable
from cardsieve.schema import FEED_RESPONSE_TYPES, MESSAGE_TYPES, REQUEST_TYPES
from cardsieve.sources.scratch import new_folder
from cardsieve.sources.tables import read_table, stream_parquet, table_path


def feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed responses from the payments feed."""
    return stream_parquet(
        spark, table_path(data_dir, "feed_responses"), FEED_RESPONSE_TYPES
    )


def transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived transaction topic from its earliest offset."""
    return stream_parquet(
        spark, table_path(data_dir, "transaction_messages"), MESSAGE_TYPES
    )


def prediction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived prediction topic from its earliest offset."""
    return stream_parquet(
        spark, table_path(data_dir, "prediction_messages"), MESSAGE_TYPES
    )


def request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logged scoring requests."""
    return stream_parquet(spark, table_path(data_dir, "score_requests"), REQUEST_TYPES)


def load_published_models(spark: SparkSession, data_dir: str) -> ModelTable:
    """Load all published versions of the random forest model."""
    return ModelTable(read_table(spark, data_dir, "model_versions"))


def load_current_model(spark: SparkSession, data_dir: str) -> FraudModel:
    """Load the published model with the highest version number."""
    return load_published_models(spark, data_dir).load()


def create_seeded_registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    """Create a registry seeded with the published models, serving the highest version."""
    registry = ModelRegistry(spark, new_folder(spark, "models"))
    return registry.adopt(load_published_models(spark, data_dir))
