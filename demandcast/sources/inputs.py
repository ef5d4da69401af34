"""Batch and streaming readers for source tables, with schema validation."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandcast.functions.columns import quoted
from demandcast.runtime import tune_session
from demandcast.sources import schemas

CATALOG_PREFIX = "catalog:"

SOURCE_SCHEMAS = {
    "service_requests": schemas.SERVICE_REQUESTS,
    "request_feed": schemas.REQUEST_FEED,
    "holiday_events": schemas.HOLIDAY_EVENTS,
    "zip_census": schemas.ZIP_CENSUS,
    "agency_predictions": schemas.AGENCY_PREDICTIONS,
    "training_runs": schemas.TRAINING_RUNS,
    "training_iterations": schemas.TRAINING_ITERATIONS,
    "training_facts": schemas.TRAINING_FACTS,
    "validation_facts": schemas.VALIDATION_FACTS,
}
# Tables that require only a subset of their declared columns.
_REQUIRED_COLUMNS = {
    "service_requests": schemas.CORE_REQUEST_COLUMNS,
    "zip_census": ("zip_code",),
}


class MissingTableError(schemas.SchemaError):
    """Raised when a source table does not exist."""


class Sources:
    """Reader for the source tables at a given location.

    ``location`` is either a directory of ``<table>.parquet`` files or subdirectories, or
    ``catalog:<database>``. ``overrides`` maps table names to DataFrames to use in their place.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = tune_session(spark)
        self.location = str(location).rstrip("/")
        self._overrides = dict(overrides or {})

    def read(self, name: str, required: Collection[str] | None = None) -> DataFrame:
        """Read a table and enforce its schema. ``required`` overrides its required columns."""
        required = required or _REQUIRED_COLUMNS.get(name)
        return schemas.enforce_schema(
            self._unchecked(name), SOURCE_SCHEMAS[name], name, required
        )

    def stream(
        self,
        name: str,
        files_per_batch: int | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read a table as a file stream, using its declared schema unless ``schema`` is given."""
        schema = schema or SOURCE_SCHEMAS[name]
        # By default, Spark skips files more than a week older than the latest file it has seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self._in_catalog:
            return reader.table(self._identifier(name)).to(schema)
        # Use a glob pattern so the path can be either a single file or a directory.
        return reader.schema(schema).parquet(f"{self.location}/{{{name}}}.parquet")

    def new_files(self, name: str) -> DataFrame:
        """Stream an existing table with the same schema validation as ``read``."""
        df = self.stream(name, schema=self._load(name).schema)
        return schemas.enforce_schema(
            df, SOURCE_SCHEMAS[name], name, _REQUIRED_COLUMNS.get(name)
        )

    def live_relation(self, name: str, columns: Collection[str] | None = None) -> str:
        """Return a SQL subquery equivalent to ``read``, optionally selecting only ``columns``.

        A view over the subquery picks up files added later.
        """
        relation = self._identifier(name)
        if name in self._overrides:
            relation = f"supplied_{name}"
            self._overrides[name].createOrReplaceTempView(relation)
        actual_schema = self._unchecked(name).schema
        required = _REQUIRED_COLUMNS.get(name)
        casts = schemas.get_required_casts(
            actual_schema, SOURCE_SCHEMAS[name], name, required
        )
        select_exprs = (
            f"{casts[column]} AS {column}" if column in casts else quoted(column)
            for column in columns or actual_schema.names
        )
        return f"(SELECT {', '.join(select_exprs)} FROM {relation})"

    def _unchecked(self, name: str) -> DataFrame:
        return self._overrides[name] if name in self._overrides else self._load(name)

    def _load(self, name: str) -> DataFrame:
        try:
            if self._in_catalog:
                return self.spark.table(self._identifier(name))
            return self.spark.read.parquet(f"{self.location}/{name}.parquet")
        except AnalysisException as exc:
            if exc.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
                raise MissingTableError(
                    f"{self.location} has no table {name}"
                ) from None
            raise

    @property
    def _in_catalog(self) -> bool:
        return self.location.startswith(CATALOG_PREFIX)

    def _identifier(self, name: str) -> str:
        if self._in_catalog:
            return f"{self.location.removeprefix(CATALOG_PREFIX)}.{name}"
        return "parquet." + quoted(f"{self.location}/{name}.parquet")


def read_requests(spark: SparkSession, source: str, *extra_columns: str) -> DataFrame:
    """Read the request log at ``source``, requiring its core columns and ``extra_columns``."""
    required = (*schemas.CORE_REQUEST_COLUMNS, *extra_columns)
    return Sources(spark, source).read("service_requests", required)
