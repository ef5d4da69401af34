"""Model specifications: identity, input data, features, hyperparameters and output."""

from __future__ import annotations

import re
import tomllib
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from pathlib import Path

from demandcast.operators.calendars import DateSpan
from demandcast.operators.features import FEATURE_GROUPS, is_forward_looking

BOOSTED_TREES = "BOOSTED_TREE_REGRESSOR"
RANDOM_FOREST = "RANDOM_FOREST_REGRESSOR"
LINEAR = "LINEAR_REG"
SEASONAL = "SEASONAL_AUTOREGRESSION"
BOOSTED_CLASSIFIER = "BOOSTED_TREE_CLASSIFIER"
FOREST_CLASSIFIER = "RANDOM_FOREST_CLASSIFIER"
LOGISTIC = "LOGISTIC_REG"
# Model types with a boolean label, whose ``prediction`` is the positive-class probability.
CLASSIFIERS = (BOOSTED_CLASSIFIER, FOREST_CLASSIFIER, LOGISTIC)


class SpecError(ValueError):
    """Raised when a model spec is invalid or no spec matches a selection."""


@dataclass(frozen=True)
class InputSpec:
    """Input data for a training, validation or scoring step.

    ``table`` names a stored table, falling back to any table or view in the session. ``sql`` is
    a query to use instead, in which ``:name`` binds one of the spec's variables. The result is
    then filtered by ``where`` and the inclusive year range.
    """

    table: str | None = None
    first_year: int | None = None
    last_year: int | None = None
    where: str | None = None
    sql: str | None = None

    @property
    def names(self) -> set[str]:
        """Candidate table names: every word token in ``sql`` if set, otherwise ``table``."""
        return set(re.findall(r"\w+", self.sql)) if self.sql else {self.table} - {None}


@dataclass(frozen=True)
class ScoringSpec:
    """Input and output configuration for scoring.

    ``outcome_sql`` converts the model's ``prediction`` to the stored ``outcome_field``, and
    ``more_fields`` maps additional output columns to the SQL expressions that derive them.
    """

    rows: InputSpec | None = None
    outcome_field: str | None = None
    id_fields: Sequence[str] = ()
    output_table: str | None = None
    outcome_sql: str = "prediction"
    more_fields: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class ModelSpec:
    """Configuration for a single model.

    If neither ``feature_columns`` nor ``feature_groups`` is set, every training column is a
    candidate feature, including the SQL expressions in ``derived_columns``. ``horizon_days`` is the
    label's forecast horizon: labels within that many days of the end of the table are incomplete
    and treated as unknown. If a table can end in a partial period, ``whole_periods`` is the
    predicate that selects complete periods. ``include_in_run`` enables training and validation,
    and ``include_in_forecast`` enables scoring.
    """

    name: str
    label: str
    train: InputSpec
    version: str = "v1.0"
    model_type: str = BOOSTED_TREES
    lifecycle: str = "prod"
    interval: str = "day"
    time_column: str = "asof_date"
    horizon_days: int = 0
    whole_periods: str | None = None
    derived_columns: Mapping[str, str] = field(default_factory=dict)
    weight_column: str | None = None
    parameters: Mapping[str, object] = field(default_factory=dict)
    feature_columns: Sequence[str] | None = None
    feature_groups: Sequence[str] | None = None
    known_groups: Mapping[str, Sequence[str]] = field(
        default_factory=FEATURE_GROUPS.copy
    )
    allow_forward_looking: bool = False
    variables: Mapping[str, object] = field(default_factory=dict)
    validation: InputSpec | None = None
    scoring: ScoringSpec | None = None
    include_in_run: bool = True
    include_in_forecast: bool = True

    @property
    def model_id(self) -> str:
        """The name under which the model is saved and logged."""
        return f"{self.name}_{self.version.replace('.', '_')}"

    @property
    def classifies(self) -> bool:
        """Whether the model is a binary classifier rather than a regressor."""
        return self.model_type in CLASSIFIERS

    @property
    def output_table(self) -> str:
        """The table that scoring overwrites."""
        return self.checked_scoring().output_table or f"predictions_{self.model_id}"

    @property
    def inputs(self) -> list[InputSpec]:
        """The input specs of all enabled steps."""
        input_specs = [self.train, self.validation] if self.include_in_run else []
        if self.include_in_forecast and self.scoring:
            input_specs.append(self.scoring.rows)
        return [input_spec for input_spec in input_specs if input_spec]

    def features(self, available_columns: Sequence[str]) -> list[str]:
        """Return the deduplicated feature columns in declaration order.

        The label and weight columns are always excluded. Forward-looking columns are excluded
        unless ``allow_forward_looking`` is set.
        """
        candidates = list(available_columns)
        if self.feature_columns is not None or self.feature_groups is not None:
            candidates = list(self.feature_columns or ())
            for group in self.feature_groups or ():
                if group not in self.known_groups:
                    raise SpecError(f"{self.name}: unknown feature group {group!r}")
                candidates.extend(self.known_groups[group])
        features = [
            name
            for name in dict.fromkeys(candidates)
            if name not in (self.label, self.weight_column)
            and (self.allow_forward_looking or not is_forward_looking(name))
        ]
        if not features:
            raise SpecError(f"{self.name}: the feature list is empty")
        if missing := [
            name for name in (self.label, *features) if name not in available_columns
        ]:
            raise SpecError(f"{self.name}: the training rows lack {', '.join(missing)}")
        return features

    def checked_scoring(self) -> ScoringSpec:
        """Return the scoring spec, validating that its required fields are set."""
        scoring = self.scoring or ScoringSpec()
        required_fields = ("rows", "outcome_field", "id_fields")
        if missing := [name for name in required_fields if not getattr(scoring, name)]:
            raise SpecError(f"{self.name}: scoring needs {', '.join(missing)}")
        return scoring

    def tuned(self, overrides: Mapping[str, object]) -> ModelSpec:
        """Return a copy with the given hyperparameter overrides applied."""
        return replace(self, parameters={**self.parameters, **overrides})

    def unscored(self) -> ModelSpec:
        """Return a copy with scoring disabled, for jobs that do not need the scoring input."""
        return replace(self, include_in_forecast=False)

    def scoring_from(self, first_year: int | None) -> ModelSpec:
        """Return a copy that scores from ``first_year`` onward; None leaves the spec unchanged."""
        if first_year is None or not (self.scoring and self.scoring.rows):
            return self
        input_spec = replace(self.scoring.rows, first_year=first_year)
        return replace(self, scoring=replace(self.scoring, rows=input_spec))


def get_required_date_spans(specs: Sequence[ModelSpec]) -> dict[str, DateSpan]:
    """Return the date span that enabled steps need from each table, including label horizons."""
    spans = defaultdict(DateSpan)
    for spec in specs:
        for source in spec.inputs:
            # A query may read any date, since the year filter applies only to its result.
            span = DateSpan.of_years(
                *(() if source.sql else (source.first_year, source.last_year))
            )
            for name in source.names:
                spans[name] = spans[name].cover(span.widened(0, spec.horizon_days))
    return dict(spans)


def select_specs(
    specs: Sequence[ModelSpec], name: str | None = None, lifecycle: str | None = None
) -> list[ModelSpec]:
    """Filter specs by name and lifecycle, where None matches any value. Raise if none match."""
    if duplicates := [
        key for key, n in Counter(spec.name for spec in specs).items() if n > 1
    ]:
        raise SpecError(f"model names must be unique: {', '.join(duplicates)}")
    selected = [
        spec
        for spec in specs
        if name in (None, spec.name) and lifecycle in (None, spec.lifecycle)
    ]
    if not selected:
        raise SpecError(f"no model has name={name!r} and lifecycle={lifecycle!r}")
    return selected


def load_specs(path: str | Path) -> list[ModelSpec]:
    """Read ``[[models]]`` and optional ``[feature_groups]`` from a TOML file.

    Keys are the field names of ``ModelSpec``, ``InputSpec`` and ``ScoringSpec``.
    """
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    groups = {**FEATURE_GROUPS, **config.get("feature_groups", {})}
    nested = {
        "train": InputSpec,
        "validation": InputSpec,
        "rows": InputSpec,
        "scoring": ScoringSpec,
    }

    def build_spec(spec_class: type, values: Mapping):
        fields = {
            k: build_spec(nested[k], v) if k in nested else v for k, v in values.items()
        }
        try:
            return spec_class(**fields)
        except TypeError as exc:
            raise SpecError(f"{path}: {exc}") from None

    models = config.get("models", ())
    return [
        build_spec(ModelSpec, {"known_groups": groups, **model}) for model in models
    ]
