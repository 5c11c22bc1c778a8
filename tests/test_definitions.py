"""Compare query results with their SQL definitions on the sample and edge-case datasets."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from cashloom.definitions import get_definition_names
from tests.comparison import assert_matches_sql_definition, assert_same_rows

PACKAGES = (
    "star",
    "reports",
    "scenarios",
    "audits",
    "insights",
    "ingest",
    "plans",
    "streaming",
)


def _discover_queries() -> dict:
    queries = {}
    for package in PACKAGES:
        module = importlib.import_module(f"cashloom.{package}.queries")
        prefix = "stream_" if package == "streaming" else ""
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[prefix + name] = function
    return queries


QUERIES = _discover_queries()
QUERIES_WITH_SQL_DEFINITIONS = [
    name for name in QUERIES if name in get_definition_names()
]


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_books):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    folders = {"awkward": awkward_books}
    with suppress(pytest.skip.Exception):
        folders["sample"] = str(request.getfixturevalue("sample_books") / "sf0.001")

    def compare(name: str, source: str) -> int:
        return assert_matches_sql_definition(
            QUERIES[name](spark, folders[source]), name, folders[source]
        )

    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["source"])
        for test in request.session.items
        if test.originalname == "test_result_is_as_defined"
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(compare, *case)
        for case in selected_cases
        if case[1] in folders
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_DEFINITIONS)
@pytest.mark.parametrize("source", ["awkward", "sample"])
def test_result_is_as_defined(request, outcomes, source, name):
    request.getfixturevalue(f"{source}_books")
    row_count = outcomes[name, source].result()
    assert row_count > 0 or source == "sample"


@pytest.mark.parametrize(
    "other",
    [
        [(1, 2.0)],
        [(1, 2.0), (1, 2.001)],
        [(1, 2.0), (1, None)],
        [(1, 2.0), (True, 2.0)],
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 2.0), (1, 2.0)], other)
