"""Reference SQL definitions (DuckDB dialect) that the tests use to validate job output.

Each definition is stored in the ``sql`` directory next to its implementation. It reads raw tables
by name and declares dependencies on other definitions in a ``-- uses:`` line. A
``-- swaps: a -> b`` directive makes all its dependencies read ``b`` instead of ``a``, except those
used to build ``b`` itself. The SQL favours clarity over speed.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SWAPS_PATTERN = re.compile(r"^-- swaps: (\w+) -> (\w+)$", re.MULTILINE)


def _resolve_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    if name not in resolved:
        sql = _SQL_FILES[name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                _resolve_dependencies(dependency, resolved)
        resolved[name] = sql
    return resolved


def get_definition_names() -> frozenset[str]:
    """Return the names of all SQL definitions."""
    return frozenset(_SQL_FILES)


def build_sql_definition(name: str) -> str:
    """Build a self-contained query that computes the named result from the raw tables."""
    overrides = dict(
        _SWAPS_PATTERN.findall(_SQL_FILES[name].read_text(encoding="utf-8"))
    )
    # Each replacement is a self-contained query, emitted before any name is overridden.
    ctes = {
        replacement: build_sql_definition(replacement)
        for replacement in overrides.values()
    }
    ctes |= {
        original: f"FROM {replacement}" for original, replacement in overrides.items()
    }
    _resolve_dependencies(name, ctes)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH\n{cte_clauses}\nSELECT * FROM {name}"
