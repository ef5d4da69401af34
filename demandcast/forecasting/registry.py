"""Model registry keyed by model id. Retraining atomically replaces the current version."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandcast.forecasting import specs
from demandcast.forecasting.matrix import TrainingMatrix
from demandcast.forecasting.regressors import MODEL_FAMILIES, IterationLoss, Regressor
from demandcast.forecasting.seasonal import SeasonalModel
from demandcast.forecasting.specs import ModelSpec, SpecError
from demandcast.runtime import run_concurrently
from demandcast.sources.versions import NotStoredError, VersionedFolder
from demandcast.sources.warehouse import Warehouse

Model = Regressor | SeasonalModel
MODEL_CLASSES = {
    **dict.fromkeys(MODEL_FAMILIES, Regressor),
    specs.SEASONAL: SeasonalModel,
}


def model_class(spec: ModelSpec) -> type[Model]:
    """Return the class that implements the spec's model type."""
    if spec.model_type not in MODEL_CLASSES:
        raise SpecError(
            f"{spec.name}: model_type must be one of {', '.join(MODEL_CLASSES)}"
        )
    return MODEL_CLASSES[spec.model_type]


class SavedModel:
    """A persisted model with its feature schema and training history."""

    def __init__(self, spark: SparkSession, folder: str, metadata: dict):
        self._spark = spark
        self._record = metadata
        self.folder = folder
        self.feature_schema = StructType.fromJson({"fields": metadata["features"]})
        self.history = [IterationLoss(*iteration) for iteration in metadata["history"]]
        self.fitted_rows = metadata["fitted_rows"]
        self.held_out_rows = metadata["held_out_rows"]

    @cached_property
    def model(self) -> Model:
        """The trained model, loaded lazily from storage without refitting."""
        model_type = self._record["model_type"]
        details = self._record["details"]
        return MODEL_CLASSES[model_type].load(
            self._spark, model_type, self.folder, details
        )

    def held_out(self) -> DataFrame:
        """Read the snapshot of the holdout set saved at training time."""
        if not self.held_out_rows:
            raise SpecError(
                "the model was trained without held-out rows; name validation rows"
            )
        return self._spark.read.parquet(f"{self.folder}/held_out")


class ModelStore:
    """Versioned warehouse storage for one spec's model."""

    def __init__(self, warehouse: Warehouse, spec: ModelSpec):
        self._spark = warehouse.spark
        self._spec = spec
        self._versions = VersionedFolder(
            warehouse.spark, warehouse.path("models", spec.model_id)
        )
        self._current: tuple[int, SavedModel | None] = (0, None)

    def is_filled(self) -> bool:
        """Return whether a saved model exists."""
        return self._versions.latest_version() > 0

    def new_folder(self) -> str:
        """Return an unused folder path for a training run's artifacts."""
        return self._versions.path(self._versions.new_data_folder())

    def save(
        self,
        model: Model,
        history: Sequence[IterationLoss],
        matrix: TrainingMatrix,
        folder: str,
    ) -> None:
        """Write a model and its holdout set to ``folder``, then publish it as the latest version."""
        write_tasks = [lambda: model.save(self._spark, folder)]
        if matrix.held_out_rows:
            write_tasks.append(
                lambda: matrix.held_out.write.parquet(f"{folder}/held_out")
            )
        details, *_ = run_concurrently(self._spark, write_tasks)
        metadata = {
            "model_type": self._spec.model_type,
            "folder": folder.removeprefix(self._versions.path("")),
            "details": details,
            "features": [
                matrix.rows.schema[name].jsonValue() for name in matrix.features
            ],
            "history": history,
            "fitted_rows": matrix.fitted_rows,
            "held_out_rows": matrix.held_out_rows,
        }
        self._versions.publish(self._versions.latest_version() + 1, metadata)
        # Populate the cache to avoid reloading the model that was just saved.
        self.load().model = model

    def load(self) -> SavedModel:
        """Return the latest version of the saved model."""
        version = self._versions.latest_version()
        if not version:
            raise NotStoredError(f"no model has been trained at {self._versions.root}")
        if version != self._current[0]:
            metadata = self._versions.record(version)
            saved_model = SavedModel(
                self._spark, self._versions.path(metadata["folder"]), metadata
            )
            self._current = (version, saved_model)
        return self._current[1]
