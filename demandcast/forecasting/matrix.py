"""Model input preparation: reading data, masking incomplete labels and train/holdout splits."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from demandcast.forecasting.specs import ModelSpec, InputSpec, SpecError
from demandcast.functions.columns import quoted
from demandcast.functions.dates import in_years
from demandcast.operators.calendars import DateSpan
from demandcast.operators.ranking import cumulative_window, unbounded_window
from demandcast.sources.warehouse import Warehouse, publish_view

HELD_OUT_COLUMN = "held_out"
SPLIT_SETTINGS = ("data_split_method", "data_split_eval_fraction", "data_split_col")

_HASH_RANGE = 1_000_000

# Table overrides by name: either a DataFrame or a callable that builds one on demand.
SuppliedTables = Mapping[str, DataFrame | Callable[[], DataFrame]]


@dataclass(frozen=True)
class ModelInputs:
    """Resolves table names from ``supplied``, then the warehouse, then the session catalog."""

    warehouse: Warehouse
    supplied: SuppliedTables = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        """Return the named table as a DataFrame."""
        if name in self.supplied:
            override = self.supplied[name]
            return override() if callable(override) else override
        if self.warehouse.has(name):
            return self.warehouse.table(name).read()
        return self.warehouse.spark.table(name)

    def read(self, spec: ModelSpec, input_spec: InputSpec) -> DataFrame:
        """Read the rows selected by ``input_spec``, setting incomplete labels to null."""
        if not (input_spec.sql or input_spec.table):
            raise SpecError(f"{spec.name}: rows need a table or a query")
        if input_spec.sql:
            table_names = input_spec.names & {
                *self.warehouse.table_names(),
                *self.supplied,
            }
            tables = [
                publish_view(self.table(name), name) for name in sorted(table_names)
            ]
            df = self.warehouse.spark.sql(input_spec.sql, args=dict(spec.variables))
        else:
            tables, df = [], self.table(input_spec.table)
        df = df.withColumns(
            {name: expr(sql) for name, sql in spec.derived_columns.items()}
        )
        if spec.horizon_days and spec.label in df.columns:
            # Completeness depends on the last date in the label's source table, not in the selection.
            required_cols = {spec.label, spec.time_column}
            label_source_df = next(
                (table for table in tables if required_cols <= set(table.columns)), df
            )
            date_span = DateSpan.of(
                label_source_df.filter(spec.whole_periods or "true"), spec.time_column
            )
            is_complete = date_span.widened(0, -spec.horizon_days).contains(
                spec.time_column
            )
            df = df.withColumn(spec.label, when(is_complete, col(spec.label)))
        in_range = in_years(
            spec.time_column, input_spec.first_year, input_spec.last_year
        )
        return df.filter(in_range).filter(input_spec.where or "true")


@dataclass(frozen=True)
class TrainingMatrix:
    """The label, features and ``held_out`` flag, with training and holdout row counts."""

    rows: DataFrame
    features: list[str]
    fitted_rows: int
    held_out_rows: int

    @property
    def fitted(self) -> DataFrame:
        """The training set."""
        return self.rows.filter(~col(HELD_OUT_COLUMN))

    @property
    def held_out(self) -> DataFrame:
        """The holdout set used for evaluation."""
        return self.rows.filter(col(HELD_OUT_COLUMN))


def build_matrix(df: DataFrame, spec: ModelSpec) -> TrainingMatrix:
    """Build a training matrix from the labelled rows, split by the spec's ``data_split_method``.

    * ``SEQ``, the default, holds out the latest ``data_split_eval_fraction`` of the rows. No date
      spans both sets, and every training date precedes the holdout dates.
    * ``RANDOM`` holds out approximately that fraction using a deterministic hash of the features.
    * ``CUSTOM`` holds out the rows whose boolean ``data_split_col`` is true.
    * ``NO_SPLIT`` uses all rows for training.
    """
    method = spec.parameters.get("data_split_method", "SEQ")
    split_col = spec.parameters.get("data_split_col", spec.time_column)
    eval_fraction = Fraction(str(spec.parameters.get("data_split_eval_fraction", 0.2)))
    features = spec.features((df.drop(split_col) if method == "CUSTOM" else df).columns)
    labelled_df = df.filter(col(spec.label).isNotNull())
    if method == "SEQ":
        is_holdout, total_count, holdout_count = _sequential_split(
            labelled_df, split_col, 1 - eval_fraction
        )
    else:
        is_holdout = _row_level_split(method, split_col, eval_fraction, features)
        total_count, holdout_count = labelled_df.agg(
            count("*"), count_if(is_holdout)
        ).first()
    output_cols = [
        spec.label,
        *features,
        *([spec.weight_column] if spec.weight_column else []),
        HELD_OUT_COLUMN,
    ]
    matrix_df = labelled_df.withColumn(HELD_OUT_COLUMN, is_holdout).selectExpr(
        *map(quoted, output_cols)
    )
    return TrainingMatrix(
        matrix_df, features, total_count - holdout_count, holdout_count
    )


def _sequential_split(
    df: DataFrame, time_col: str, train_fraction: Fraction
) -> tuple[Column, int, int]:
    """Return the holdout predicate, total row count and holdout row count for a time-based split.

    A date is held out once the cumulative row count, including that date, exceeds
    ``train_fraction`` of the total.
    """
    # The window is unpartitioned, but it only processes one row per date.
    date_window = Window.orderBy(time_col)
    running_total, total = (
        F.sum("count").over(frame)
        for frame in (cumulative_window(date_window), unbounded_window(date_window))
    )
    exceeds_train_fraction = (
        running_total * train_fraction.denominator > total * train_fraction.numerator
    )
    date_counts_df = (
        df.groupBy(time_col).count().withColumn("late", exceeds_train_fraction)
    )
    is_holdout = col("late")
    cutoff, total_count, holdout_count = date_counts_df.agg(
        F.min(when(is_holdout, col(time_col))),
        F.sum("count"),
        F.sum(when(is_holdout, col("count"))),
    ).first()
    return (
        coalesce(col(time_col) >= lit(cutoff), lit(False)),
        total_count or 0,
        holdout_count or 0,
    )


def _row_level_split(
    method: str, split_col: str, eval_fraction: Fraction, features: list[str]
) -> Column:
    if method == "NO_SPLIT":
        return lit(False)
    if method == "CUSTOM":
        return coalesce(col(split_col), lit(False))
    if method == "RANDOM":
        hash_bucket = pmod(xxhash64(*map(quoted, features)), lit(_HASH_RANGE))
        return hash_bucket < int(eval_fraction * _HASH_RANGE)
    raise SpecError(
        f"data_split_method must be SEQ, RANDOM, CUSTOM or NO_SPLIT, not {method!r}"
    )
