"""Helpers for quoting SQL identifiers and string literals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a SQL identifier that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def not_null(*columns: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, allows predicate pushdown."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))
