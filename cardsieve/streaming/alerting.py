"""Feeds for the notification centre: deduplicated fraud alerts and per-card alert episodes."""

from pyspark.sql import DataFrame

from cardsieve.functions.times import HOUR_SECONDS
from cardsieve.models.model import FraudModel
from cardsieve.operators.alerts import (
    ALERT_TYPES,
    EPISODE_TYPES,
    sessionize_alerts,
    build_fraud_alerts,
)
from cardsieve.operators.columns import union_all
from cardsieve.operators.joins import filter_new_records, filter_by_batch_keys
from cardsieve.operators.prediction_table import first_per_key
from cardsieve.operators.transaction_messages import decode_payments
from cardsieve.session import use_all_cores
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import UpsertTable
from cardsieve.streaming.job import StreamJob

_STORED_ALERT_TYPES = {
    **{name: ALERT_TYPES[name] for name in ("cc_num", "alert_key", "unix_time", "amt")},
    "stands": "boolean",
}


class AlertFeed(StreamJob):
    """Maintains one row in ``alerts`` per flagged payment, keeping the earliest in topic order.

    Duplicates can arrive arbitrarily late, so they are deduplicated against the table itself
    rather than against state that expires.
    """

    def __init__(self, messages: DataFrame, model: FraudModel, job_dir: str) -> None:
        super().__init__(messages, job_dir)
        self._model = model
        self.alerts = UpsertTable(
            self.spark,
            f"{job_dir}/alerts",
            ALERT_TYPES,
            ["alert_key"],
            sorted_by="alert_key",
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        self._raise(self._flagged(batch_df), label)

    def _flagged(self, batch_df: DataFrame) -> DataFrame:
        alerts = build_fraud_alerts(
            self._model.score(decode_payments(use_all_cores(batch_df)))
        )
        return materialize(
            first_per_key(alerts, ["alert_key"], ["msg_offset", "row_pos"])
        )

    def _raise(self, batch_alerts: DataFrame, label: str) -> None:
        new_alerts = filter_new_records(
            batch_alerts, self.alerts.history(), "alert_key", "(msg_offset, row_pos)"
        )
        self.alerts.write(new_alerts, label)


class EpisodeTracker(AlertFeed):
    """An alert feed that also sessionizes each card's alerts into episodes.

    A late alert can extend an episode or merge two, so episodes are recomputed from stored alerts
    for every card in the batch. Alert times and amounts are also indexed by card, which lets scans
    skip the Parquet pages of other cards. Obsolete episodes get a tombstone row with zero alerts.
    """

    def __init__(
        self,
        messages: DataFrame,
        model: FraudModel,
        job_dir: str,
        gap_seconds: int = HOUR_SECONDS,
    ) -> None:
        super().__init__(messages, model, job_dir)
        self._gap_seconds = gap_seconds
        self._by_card = UpsertTable(
            self.spark,
            f"{job_dir}/by_card",
            _STORED_ALERT_TYPES,
            ["cc_num", "alert_key"],
            "cc_num",
        )
        self._episodes = UpsertTable(
            self.spark,
            f"{job_dir}/episodes",
            EPISODE_TYPES,
            ["cc_num", "first_time"],
            "cc_num",
        )

    def episodes(self) -> DataFrame:
        """Return the current episodes, including open ones."""
        return self._episodes.read().filter("alerts > 0")

    def process(self, batch_df: DataFrame, label: str) -> None:
        batch_alerts = self._flagged(batch_df)
        self._raise(batch_alerts, label)

        index_rows = materialize(self._filings(batch_alerts))
        self._by_card.write(index_rows, label)

        def read_affected_cards(table: UpsertTable) -> DataFrame:
            return table.newest(
                filter_by_batch_keys(table.history(), index_rows, "cc_num")
            )

        active_alerts = read_affected_cards(self._by_card).filter("stands")
        recomputed = materialize(sessionize_alerts(active_alerts, self._gap_seconds))
        existing = read_affected_cards(self._episodes).filter("alerts > 0")

        join_keys = self._episodes.key
        upserts = recomputed.join(existing, list(EPISODE_TYPES), "left_anti")
        tombstones = existing.join(recomputed, join_keys, "left_anti").selectExpr(
            *join_keys, "0L AS alerts"
        )
        self._episodes.write(union_all([upserts, tombstones]), label)

    def _filings(self, batch_alerts: DataFrame) -> DataFrame:
        """Build an index row for every card in each alert's history.

        Only the row for the card in the alert's latest version is active (``stands`` is true).
        """
        versions = filter_by_batch_keys(
            self.alerts.history(), batch_alerts, "alert_key"
        )
        latest = self.alerts.newest(versions).selectExpr("*", "true AS stands")
        join_keys = self._by_card.key
        index_rows = (
            versions.select(join_keys).distinct().join(latest, join_keys, "left")
        )
        return index_rows.fillna({"stands": False}).select(*_STORED_ALERT_TYPES)
