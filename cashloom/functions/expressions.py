"""Helpers for using SQL expression strings with the DataFrame API."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def columns(**expressions: str) -> dict[str, Column]:
    """Build a name-to-column mapping for ``withColumns``."""
    return {name: expr(expression) for name, expression in expressions.items()}


def literal(value: str | date) -> str:
    """Render a string or date as a SQL literal."""
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def sql_literals(values: Iterable[str]) -> str:
    """Render comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def coalesce_fields(fields: Iterable[str]) -> str:
    """Return the first non-null value among the given fields."""
    return f"coalesce({', '.join(fields)})"
