"""Versioned model storage and tracking of the serving version."""

from dataclasses import replace
from datetime import UTC, datetime
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cardsieve.models.forest import Forest
from cardsieve.models.model import FraudModel, MLlibClassifier
from cardsieve.models.scaler import Scaler
from cardsieve.sources.files import FileSystem, Journal, literal_path

DEFAULT_MODEL_NAME = "random_forest"
_CLASSIFIERS = {classifier.kind: classifier for classifier in (Forest, MLlibClassifier)}
# Cache the serving version plus its challenger or predecessor.
_MAX_ACTIVE_VERSIONS = 2


class ModelSource(Protocol):
    """Interface that scoring jobs use to load model versions."""

    def created(self) -> dict[int, datetime]:
        """Return the UTC registration time of each version."""

    def load(self, version: int | None = None) -> FraudModel:
        """Load a version, defaulting to the latest. Raise ``LookupError`` if it does not exist."""


class ModelTable:
    """Forests published as a table: one row per version, with its ``inputs`` and ``nodes``."""

    def __init__(self, versions_df: DataFrame) -> None:
        self._versions = versions_df

    def created(self) -> dict[int, datetime]:
        return dict(
            sorted(self._versions.select("model_version", "created_at").collect())
        )

    def load(self, version: int | None = None) -> FraudModel:
        candidates_df = (
            self._versions
            if version is None
            else self._versions.where(f"model_version = {version:d}")
        )
        arrow_table = (
            candidates_df.orderBy("model_version", ascending=False).limit(1).toArrow()
        )
        if not arrow_table.num_rows:
            raise LookupError(f"no such model version: {version}")
        (row,) = arrow_table.drop_columns("nodes").to_pylist()
        scaler = Scaler.from_records(row["inputs"])
        nodes = pa.Table.from_struct_array(arrow_table["nodes"][0].values).to_pandas()
        forest = Forest(scaler.features, nodes)
        return FraudModel(
            scaler, forest, row["run_id"], row["model_version"], row["created_at"]
        )


class ModelRegistry:
    """Stores immutable versions of a named model in a shared directory."""

    def __init__(
        self, spark: SparkSession, root: str, name: str = DEFAULT_MODEL_NAME
    ) -> None:
        self.spark, self._folder = spark, f"{root}/{name}"
        self._files = FileSystem(spark, root)
        self._serving = Journal(spark, f"{self._folder}/serving")
        self._in_use: tuple[FraudModel, ...] = ()

    def versions(self) -> list[int]:
        """List fully written versions. The metadata file is written last and marks completion."""
        return self._numbers("/model.json")

    def created(self) -> dict[int, datetime]:
        return {
            version: datetime.fromisoformat(self._description(version)["created_at"])
            for version in self.versions()
        }

    def version_of_run(self, prefix: str) -> int | None:
        """Return the latest version whose run ID starts with ``prefix``, or ``None``."""
        for version in reversed(self.versions()):
            if (self._description(version)["run_id"] or "").startswith(prefix):
                return version
        return None

    def load(self, version: int | None = None) -> FraudModel:
        version = self._existing(version)
        metadata = self._description(version)
        classifier = _CLASSIFIERS[metadata["kind"]].load(
            self.spark, f"{self._path(version)}/classifier"
        )
        created_at = datetime.fromisoformat(metadata["created_at"])
        return FraudModel(
            Scaler.from_records(metadata["inputs"]),
            classifier,
            metadata["run_id"],
            version,
            created_at,
        )

    def shared(self, version: int | None = None) -> FraudModel:
        """Like :meth:`load`, but reuse the cached model for a recently used version."""
        version = self._existing(version)
        cached_models = {model.version: model for model in self._in_use}
        return self._hold(cached_models.get(version) or self.load(version))

    def register(self, model: FraudModel) -> FraudModel:
        """Save a model as the next version. Any version pinned by :meth:`serve` keeps serving."""
        now = datetime.now(UTC).replace(tzinfo=None)
        version = max(self._numbers(""), default=0) + 1
        return self._hold(self._save(replace(model, version=version, created_at=now)))

    def adopt(self, source: ModelSource) -> "ModelRegistry":
        """Import missing versions from ``source``, and serve the latest if none is pinned."""
        for version in sorted(set(source.created()) - set(self.versions())):
            self._save(source.load(version))
        if self.serving_version() is None and self.versions():
            self.serve(self.versions()[-1], "adopted")
        return self

    def serve(self, version: int, reason: str) -> None:
        self._serving.append({"version": self._existing(version), "reason": reason})

    def serve_once(self, version: int, reason: str) -> None:
        """Like :meth:`serve`, but use ``reason`` as an idempotency key."""
        if all(record["reason"] != reason for record in self._serving.records()):
            self.serve(version, reason)

    def serving_version(self) -> int | None:
        last_record = self._serving.last()
        return last_record["version"] if last_record else None

    def serving_model(self) -> FraudModel:
        """Return the model pinned for serving, or the latest version if none is pinned."""
        return self.shared(self.serving_version())

    def fallback_version(self) -> int:
        """Return the rollback target: the most recently served version below the current one.

        If there is none, use the next lower version. The first version falls back to itself.
        """
        current = self._existing(self.serving_version())
        served = [record["version"] for record in self._serving.records()]
        candidates = [
            version for version in [*self.versions(), *served] if version < current
        ]
        return candidates[-1] if candidates else current

    def _hold(self, model: FraudModel) -> FraudModel:
        other_models = (
            cached for cached in self._in_use if cached.version != model.version
        )
        self._in_use = (*other_models, model)[-_MAX_ACTIVE_VERSIONS:]
        return model

    def _path(self, version: int) -> str:
        return f"{self._folder}/version={version}"

    def _numbers(self, suffix: str) -> list[int]:
        paths = self._files.paths(f"{literal_path(self._folder)}/version=*{suffix}")
        return sorted(
            int(path.removesuffix(suffix).rpartition("=")[2]) for path in paths
        )

    def _existing(self, version: int | None) -> int:
        matching = [
            candidate for candidate in self.versions() if version in (None, candidate)
        ]
        if not matching:
            raise LookupError(f"no such model version in {self._folder}: {version}")
        return matching[-1]

    def _description(self, version: int) -> dict:
        return self._files.read_json(f"{self._path(version)}/model.json")

    def _save(self, model: FraudModel) -> FraudModel:
        path = self._path(model.version)
        model.classifier.save(self.spark, f"{path}/classifier")
        metadata = {
            "kind": model.classifier.kind,
            "run_id": model.run_id,
            "created_at": model.created_at.isoformat(),
            "inputs": model.scaler.records(),
        }
        self._files.create_json(f"{path}/model.json", metadata)
        return model
