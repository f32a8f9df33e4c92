"""Monthly versioning of the training set, providing data lineage for every model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.sql_text import aliased_columns
from cardsieve.operators.columns import collect_distinct_values
from cardsieve.operators.feedback import (
    assign_next_indices,
    get_new_verdicts,
    append_training_rows,
)
from cardsieve.schema import EXPORT_TYPES, LABEL, PAYMENT_TYPES
from cardsieve.sources.files import Journal
from cardsieve.sources.tables import (
    AppendTable,
    PartitionedTable,
    create_small_dataframe,
)

# The "earlier" column holds the payment's previous label, or null if the payment is new.
_CHANGE_TYPES = {
    "log_id": "bigint",
    **PAYMENT_TYPES,
    "earlier": "bigint",
    "data_version": "int",
}


class TrainingSetVersions:
    """Versioned training set in which each new version adds payments confirmed before its cutoff.

    Version 0 is the original set, stored once. Later versions store only new or relabelled rows.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._original = AppendTable(spark, f"{base_dir}/original", EXPORT_TYPES)
        self._changes = PartitionedTable(
            spark, f"{base_dir}/changes", _CHANGE_TYPES, "data_version"
        )
        self._catalogue = Journal(spark, f"{base_dir}/versions")
        self._current = Journal(spark, f"{base_dir}/current")

    def cutoffs(self) -> list[date | None]:
        """Return the cutoff date of each stored version, indexed by version number."""
        return [
            record["cutoff"] and date.fromisoformat(record["cutoff"])
            for record in self._catalogue.records()
        ]

    def update(
        self, training_df: DataFrame, predictions: DataFrame, verifications: DataFrame
    ) -> None:
        """Add a version for each newer month with verifications and set the latest as current."""
        if not self.cutoffs():
            self._original.write(training_df, "original")
            self._add(None)
        existing_cutoffs = self.cutoffs()
        cutoff_expr = "add_months(trunc(date(confirmed_at), 'month'), 1) AS cutoff"
        last_cutoff = existing_cutoffs[-1] or date.min
        new_cutoffs = [
            cutoff
            for cutoff in collect_distinct_values(verifications, cutoff_expr)
            if cutoff > last_cutoff
        ]
        if not new_cutoffs:
            return
        when_clauses = " ".join(
            f"WHEN date(confirmed_at) < DATE '{cutoff}' THEN {version}"
            for version, cutoff in enumerate(new_cutoffs, len(existing_cutoffs))
        )
        confirmed_df = verifications.filter("confirmed_at IS NOT NULL")
        versioned_df = confirmed_df.selectExpr(
            "*", f"CASE {when_clauses} END AS data_version"
        )
        labels_df = get_new_verdicts(
            self._original.read(), predictions, versioned_df, ["data_version"]
        )
        previous_label_expr = (
            f"lag({LABEL}) OVER (PARTITION BY log_id ORDER BY data_version) AS earlier"
        )
        changes_df = (
            labels_df.unionByName(
                self._changes_up_to(len(existing_cutoffs) - 1).select(
                    *labels_df.columns
                )
            )
            .selectExpr("*", previous_label_expr)
            .filter(
                f"data_version >= {len(existing_cutoffs)} AND NOT earlier <=> {LABEL}"
            )
        )
        self._changes.write(predictions.drop(LABEL).join(changes_df, "log_id"))
        for cutoff in new_cutoffs:
            self._add(cutoff)

    def current(self) -> int | None:
        latest_record = self._current.last()
        return latest_record["data_version"] if latest_record else None

    def set_current(self, version: int) -> None:
        self._current.append({"data_version": self._existing(version)})

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given training set version, defaulting to the current one."""
        version = self._existing(self.current() if version is None else version)
        original_df = self._original.read()
        changes_df = self._changes_up_to(version)
        latest_df = changes_df.groupBy("log_id").agg(
            *aliased_columns(data_version="max(data_version)")
        )
        verified_df = changes_df.join(
            assign_next_indices(original_df, latest_df), latest_df.columns
        )
        return append_training_rows(original_df, verified_df)

    def changes(self) -> DataFrame:
        """Return each version's row and fraud totals and its added and relabelled row counts."""
        original_row_count, original_fraud_count = (
            self._original.read()
            .selectExpr("count(*)", f"count_if({LABEL} = 1)")
            .first()
        )
        counts_df = (
            self._changes.read()
            .groupBy("data_version")
            .agg(
                *aliased_columns(
                    more_frauds=f"sum({LABEL} - coalesce(earlier, 0))",
                    added="count_if(earlier IS NULL)",
                    relabelled="count(earlier)",
                )
            )
        )
        records = [
            {"data_version": version, "cutoff": cutoff}
            for version, cutoff in enumerate(self.cutoffs())
        ]
        versions_df = create_small_dataframe(
            self._spark, records, {"data_version": "int", "cutoff": "date"}
        )
        return (
            versions_df.join(counts_df, "data_version", "left")
            .fillna(0)
            .selectExpr(
                *versions_df.columns,
                f"{original_row_count} + sum(added) OVER (ORDER BY data_version) AS n_rows",
                f"{original_fraud_count} + sum(more_frauds) OVER (ORDER BY data_version) AS n_frauds",
                "added",
                "relabelled",
            )
        )

    def _changes_up_to(self, version: int) -> DataFrame:
        return self._changes.read().filter(f"data_version <= {version}")

    def _add(self, cutoff: date | None) -> None:
        self._catalogue.append({"cutoff": cutoff and cutoff.isoformat()})
        self.set_current(len(self.cutoffs()) - 1)

    def _existing(self, version: int | None) -> int:
        if version not in range(len(self.cutoffs())):
            raise LookupError(f"no such version of the training set: {version}")
        return version
