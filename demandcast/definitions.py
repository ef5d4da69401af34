"""Reference SQL queries that define each job's expected output, in the DuckDB dialect.

The queries live in ``sql`` directories next to the jobs and favor readability over performance.
Jobs never run them: they are used by the tests and can also cross-check results on a data extract.
Queries reference source tables and other queries by name. For jobs that fit a model, the query
covers only the part of the output that is independent of the fit.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("demandcast.plans", "demandcast.streaming")
_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


@cache
def statements() -> dict[str, str]:
    """Load all reference queries, keyed by the name of the result they compute."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (files(package) / "sql").iterdir()
    }


def resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the queries that ``sql`` depends on, directly or transitively, in topological order."""
    dependencies = {}
    for name in _TABLE_REF_PATTERN.findall(sql):
        if name in statements() and name not in dependencies:
            dependencies |= resolve_dependencies(statements()[name]) | {
                name: statements()[name]
            }
    return dependencies


def inline_dependencies(sql: str) -> str:
    """Inline the dependencies of ``sql`` as CTEs, so that it reads only source tables."""
    ctes = {**resolve_dependencies(sql), "result": sql}
    cte_sql = ",\n".join(f"{name} AS (\n{query})" for name, query in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM result"


def definition(name: str) -> str:
    """Return the self-contained reference query for the job ``name``."""
    return inline_dependencies(statements()[name])
