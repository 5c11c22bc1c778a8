"""Helpers for an installment's category and cost centre arrays. Null arrays are treated as empty."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import arrays_overlap, lit


def non_null_values(array_col: str, field: str) -> str:
    """Return the non-null values of a struct field, preserving array order."""
    return f"array_compact({array_col}.{field})"


def non_empty_values(array_col: str, field: str) -> str:
    """Return the non-null, non-empty values of a struct field, preserving array order."""
    return f"filter({array_col}.{field}, value -> value <> '')"


def first_non_null_value(array_col: str, field: str) -> str:
    """Return the first non-null value of a struct field."""
    return f"get({non_null_values(array_col, field)}, 0)"


def entry_count(array_col: str) -> str:
    """Count the non-null elements of an array."""
    return f"coalesce(array_size(array_compact({array_col})), 0)"


def names_any(array_col: str, names: Sequence[str]) -> Column:
    """Check whether any element's name is in ``names``.

    ``names`` is user input, so it must never be interpolated into SQL.
    """
    return arrays_overlap(f"{array_col}.nome", lit(list(names))).eqNullSafe(True)
