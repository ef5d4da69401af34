"""Registry of runnable jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from demandcast.plans import (
    loading,
    models,
    monitoring,
    reports,
    restatement,
    studies,
    tables,
)
from demandcast.streaming import counts, records

Job = Callable[..., DataFrame]
_MODULES = (
    tables,
    models,
    studies,
    monitoring,
    reports,
    loading,
    restatement,
    counts,
    records,
)


def _is_job(obj: object) -> bool:
    """Check for a public function with the signature ``(spark, source, ...) -> DataFrame``."""
    if not inspect.isfunction(obj) or obj.__name__.startswith("_"):
        return False
    signature = inspect.signature(obj)
    leading_params = list(signature.parameters)[:2]
    return (
        leading_params == ["spark", "source"]
        and signature.return_annotation == "DataFrame"
    )


JOBS: dict[str, Job] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if _is_job(job) and job.__module__ == module.__name__
}


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]
