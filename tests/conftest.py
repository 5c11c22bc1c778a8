import os
from pathlib import Path

import pytest

from cashloom.session import build_session
from tests.awkward_books import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run many plans on few rows, so using only the C1 JIT compiler is fastest.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_books() -> Path:
    """Return the folder containing the sample dataset for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample books")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_books(tmp_path_factory) -> str:
    """Write a small dataset in which almost every row is an edge case, and return its folder."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def books(tmp_path_factory):
    """Return a factory that writes the given tables to a new folder, leaving all others empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("books"), **tables)


@pytest.fixture
def with_conf(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
