"""Source table schemas and DataFrame schema validation."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_STRING = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIMESTAMP = TimestampType()


class SchemaError(ValueError):
    """Raised when a required column is missing or a column has an incompatible type."""


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


MODEL_IDENTITY_COLUMNS = (
    "model_run_id",
    "model_name",
    "model_version",
    "model_id",
    "model_type",
)
_IDENTITY_FIELDS = dict.fromkeys(MODEL_IDENTITY_COLUMNS, _STRING)

SERVICE_REQUESTS = _struct(
    unique_key=_LONG,
    created_date=_TIMESTAMP,
    closed_date=_TIMESTAMP,
    agency=_STRING,
    complaint_type=_STRING,
    descriptor=_STRING,
    incident_zip=_STRING,
    incident_address=_STRING,
    borough=_STRING,
    channel=_STRING,
    status=_STRING,
    resolution_description=_STRING,
    loaded_at=_TIMESTAMP,
)
# Required in every request log. Other columns are required only by the reports that read them.
CORE_REQUEST_COLUMNS = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "complaint_type",
)

REQUEST_FEED = _struct(
    message_id=_LONG, unique_key=_LONG, sent_at=_TIMESTAMP, payload=_STRING
)

HOLIDAY_EVENTS = _struct(
    region=_STRING,
    holiday_name=_STRING,
    primary_date=_DATE,
    preholiday_days=_LONG,
    postholiday_days=_LONG,
)

ZIP_CENSUS = _struct(
    zip_code=_STRING,
    population=_LONG,
    households=_LONG,
    median_income=_DOUBLE,
    median_age=_DOUBLE,
)

AGENCY_PREDICTIONS = _struct(
    agency_code=_STRING,
    asof_date=_DATE,
    predicted_requests_next_1day=_DOUBLE,
    **_IDENTITY_FIELDS,
    predicted_at=_TIMESTAMP,
)

TRAINING_RUNS = _struct(
    model_run_id=_STRING,
    model_name=_STRING,
    model_version=_STRING,
    model_type=_STRING,
    lifecycle=_STRING,
    model_interval=_STRING,
    label_columns=ArrayType(_STRING),
    parameters=_struct(
        max_iterations=_LONG,
        learn_rate=_DOUBLE,
        max_tree_depth=_LONG,
        subsample=_DOUBLE,
        l2_reg=_DOUBLE,
        early_stop=BooleanType(),
    ),
    trained_at=_TIMESTAMP,
)

TRAINING_ITERATIONS = _struct(
    model_run_id=_STRING,
    model_id=_STRING,
    iteration=_LONG,
    loss=_DOUBLE,
    eval_loss=_DOUBLE,
    learning_rate=_DOUBLE,
    duration_ms=_LONG,
)

TRAINING_FACTS = _struct(
    **_IDENTITY_FIELDS,
    lifecycle=_STRING,
    model_interval=_STRING,
    label_columns=_STRING,
    parameters=_STRING,
    iteration_count=_LONG,
    training_info=_STRING,
    trained_at=_TIMESTAMP,
)

VALIDATION_FACTS = _struct(**_IDENTITY_FIELDS, metrics=_STRING, evaluated_at=_TIMESTAMP)


def enforce_schema(
    df: DataFrame,
    schema: StructType,
    name: str,
    required: Collection[str] | None = None,
) -> DataFrame:
    """Validate ``df`` against ``schema`` and upcast narrower types. Extra columns pass through.

    ``required`` lists the columns that must be present and defaults to all of them. All
    validation errors are reported in a single ``SchemaError``.
    """
    casts = get_required_casts(df.schema, schema, name, required)
    return df.withColumns({column: expr(sql) for column, sql in casts.items()})


def get_required_casts(
    actual: StructType,
    expected: StructType,
    name: str,
    required: Collection[str] | None = None,
) -> dict[str, str]:
    """Run the ``enforce_schema`` validation and return SQL for each column that needs a cast."""
    actual_types = {column.name: column.dataType for column in actual}
    required_columns = expected.names if required is None else required
    errors = [
        f"{column} is missing"
        for column in required_columns
        if column not in actual_types
    ]
    casts = {}
    for column in expected:
        actual_type = actual_types.get(column.name)
        if actual_type is None or type(actual_type) is type(column.dataType):
            continue
        casts[column.name] = _build_safe_cast_sql(column, actual_type)
        if casts[column.name] is None:
            expected_type = column.dataType.simpleString()
            errors.append(
                f"{column.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return casts


def _build_safe_cast_sql(expected: StructField, actual_type: DataType) -> str | None:
    """Return SQL that casts the column to its expected type, or None if no safe cast exists."""
    if expected.dataType == _TIMESTAMP and isinstance(actual_type, TimestampNTZType):
        micros = (
            f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {expected.name})"
        )
        return f"timestamp_micros({micros})"
    if expected.dataType == _LONG and isinstance(actual_type, IntegralType):
        return f"bigint({expected.name})"
    if expected.dataType == _DOUBLE and isinstance(actual_type, NumericType):
        return f"double({expected.name})"
    return None
