"""End-to-end pipeline: feed -> transaction topic -> scoring -> prediction topic -> table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardsieve.models.model import FraudModel
from cardsieve.sources.topics import FolderTopic, Topic
from cardsieve.streaming.ingest import FeedPublisher
from cardsieve.streaming.scoring import TransactionScorer
from cardsieve.streaming.storing import PredictionArchiver


class FeedToStore:
    """Three jobs decoupled by two topics. Each has its own checkpoint and can run independently."""

    def __init__(
        self,
        responses: DataFrame,
        model: FraudModel,
        base_dir: str,
        transaction_topic: Topic | None = None,
        prediction_topic: Topic | None = None,
    ) -> None:
        spark = responses.sparkSession
        transaction_topic = transaction_topic or FolderTopic(
            spark, f"{base_dir}/topics/transactions"
        )
        prediction_topic = prediction_topic or FolderTopic(
            spark, f"{base_dir}/topics/predictions"
        )
        self.publisher = FeedPublisher(
            responses, transaction_topic, f"{base_dir}/publisher"
        )
        self.scorer = TransactionScorer(
            transaction_topic.stream(),
            model,
            f"{base_dir}/scorer",
            prediction_topic,
            tables=[],
        )
        self.archiver = PredictionArchiver(
            prediction_topic.stream(), f"{base_dir}/archiver"
        )
        self.stages = (self.publisher, self.scorer, self.archiver)

    def start(self, interval: str) -> list[StreamingQuery]:
        """Start all three stages with the given trigger interval."""
        return [stage.start(interval) for stage in self.stages]

    def run(self) -> "FeedToStore":
        """Process all available data through each stage in order, then stop."""
        for stage in self.stages:
            stage.run()
        return self
