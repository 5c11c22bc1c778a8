"""Jobs that load landed responses into raw tables, and readers for their output.

Each execution appends one load to its output folder. The load's ``contents`` table lists its runs,
and a run's rows are read from the latest load that lists it. A run can therefore be reprocessed
without affecting other runs.
"""

import logging
from collections.abc import Collection, Mapping
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from cashloom.functions.expressions import columns, literal, sql_literals, named
from cashloom.ingest import raw_layer
from cashloom.ingest.extraction import OTHER_RESOURCES, Extraction
from cashloom.ingest.responses import CALL_KEY
from cashloom.operators.frames import filter_by_companies, union_by_name
from cashloom.operators.ranking import first_per_key
from cashloom.session import run_concurrently_by_name, materialize, run_concurrently
from cashloom.settings import (
    COMPANY_KEYS,
    DEFAULT_SETTINGS,
    RUN_KEYS,
    ExtractionSettings,
)
from cashloom.sources import files
from cashloom.sources.schemas import RESOURCE_FIELDS
from cashloom.sources.store import LOAD_NUMBER, Load, MissingTableError, Store
from cashloom.star.schema import DIMENSION_SOURCES, STAR_TABLES

log = logging.getLogger(__name__)

RAW = "raw"
ANALYTICS = "analytics"
CONTENTS = "contents"
FAILED_RESPONSES = "failed_responses"
INCOMPLETE_LISTINGS = "incomplete_listings"

# Identifies the version of a run written by a given load.
VERSION_KEYS = (*RUN_KEYS, LOAD_NUMBER)


def location(table: str) -> str:
    """Return a table's relative path within a load."""
    if table in (CONTENTS, FAILED_RESPONSES, INCOMPLETE_LISTINGS):
        return table
    return f"{ANALYTICS if table in STAR_TABLES else RAW}/{table}"


@dataclass(frozen=True)
class ExtractionResult:
    """The result of an extraction job: its source, the written tables and their row counts."""

    extraction: Extraction
    tables: Mapping[str, DataFrame]
    contents: DataFrame


class RawWriter:
    """Lazily writes each raw table on first access and returns the written DataFrame.

    Concurrent tasks therefore block only on the tables they depend on.
    """

    def __init__(self, load: Load, extraction: Extraction):
        self._load, self._extraction = load, extraction
        self._written: dict[str, Future[DataFrame]] = {}

    def __getitem__(self, table: str) -> DataFrame:
        future: Future[DataFrame] = Future()
        if self._written.setdefault(table, future) is future:
            try:
                df = raw_layer.raw_table(table, self._extraction, self)
                future.set_result(self._load.write(location(table), df))
            except BaseException as exc:
                future.set_exception(exc)
        return self._written[table].result()

    def write_all(self, tables: Collection[str]) -> dict[str, DataFrame]:
        """Write the given raw tables concurrently."""
        return run_concurrently_by_name(
            self._load.store.spark, self.__getitem__, tables
        )


def _expected_tables(extraction: Extraction, tables: Collection[str]) -> DataFrame:
    """Return the tables expected for each run, so that empty tables also get a row count.

    A run has a raw table for each resource it requested, and has the people dimension only if it
    requested people.
    """

    def build_struct(layer: str, name_expr: str) -> str:
        return f"struct('{layer}' AS layer, {name_expr} AS table_name)"

    structs = [build_struct(RAW, "recurso")]
    structs += [
        build_struct(ANALYTICS, literal(table))
        for table in tables
        if table in STAR_TABLES
    ]
    if raw_layer.FOLLOW_UP_TABLE in set(tables) - extraction.settings.disabled:
        structs.append(build_struct(RAW, literal(raw_layer.FOLLOW_UP_TABLE)))
    return (
        extraction.pages.select(*RUN_KEYS, "recurso")
        .distinct()
        .selectExpr("*", f"inline(array({', '.join(structs)}))")
        .where("table_name <> 'dim_pessoa' OR recurso = 'pessoas'")
    )


def _count_table_rows(
    load: Load, extraction: Extraction, tables: Mapping[str, DataFrame]
) -> DataFrame:
    table_names = [table for table in tables if table != OTHER_RESOURCES]
    layer_expr = (
        f"if(table_name IN ({sql_literals(STAR_TABLES)}), '{ANALYTICS}', '{RAW}')"
    )
    counts = [
        load.count_runs(map(location, table_names)).withColumns(
            columns(layer=layer_expr)
        )
    ]
    if OTHER_RESOURCES in tables:
        resource_columns = named(layer=f"'{RAW}'", table_name="recurso", row_count="1L")
        counts.append(tables[OTHER_RESOURCES].select(*RUN_KEYS, *resource_columns))
    return (
        union_by_name(_expected_tables(extraction, table_names), *counts)
        .groupBy(*RUN_KEYS, "layer", "table_name")
        .agg(*named(row_count="coalesce(sum(row_count), 0)"))
        .withColumns(columns(zero_rows="row_count = 0"))
    )


def _quarantine_failed_responses(load: Load, extraction: Extraction) -> None:
    bad_pages = extraction.bad_pages.select(
        *CALL_KEY, "resposta_id", "status_http", "corpo"
    )
    load.write(FAILED_RESPONSES, bad_pages)
    for table, count in sorted(
        extraction.bad_pages.groupBy("raw_table").count().collect()
    ):
        log.warning(
            "%d calls for %s failed; their requests are set aside", count, table
        )


def finish_load(
    load: Load,
    extraction: Extraction,
    tables: Mapping[str, DataFrame],
    check: Collection[str] = (),
) -> DataFrame:
    """Write and return the row counts of each run's tables.

    Also quarantines failed responses and warns about gaps in the raw tables listed in ``check``.
    """
    contents, *_ = run_concurrently(
        load.store.spark,
        lambda: load.write(CONTENTS, _count_table_rows(load, extraction, tables)),
        lambda: _quarantine_failed_responses(load, extraction),
        *(
            partial(raw_layer.warn_about_gaps, table, extraction, tables)
            for table in check
        ),
    )
    return contents


def extract_items(
    responses: DataFrame, output: str, settings: ExtractionSettings = DEFAULT_SETTINGS
) -> ExtractionResult:
    """Write every resource's items as received, preserving all fields."""
    extraction = Extraction(responses, settings)
    with Store(responses.sparkSession, output).new_load("items") as load:
        tables = run_concurrently_by_name(
            responses.sparkSession,
            lambda table: load.write(location(table), extraction.items(table)),
            [*RESOURCE_FIELDS, OTHER_RESOURCES],
        )
        contents = finish_load(load, extraction, tables)
    return ExtractionResult(extraction, tables, contents)


def extract_tables(
    responses: DataFrame,
    output: str,
    tables: Collection[str],
    settings: ExtractionSettings = DEFAULT_SETTINGS,
) -> ExtractionResult:
    """Write the given raw tables or their star schema copies, reading only the required resources."""
    spark = responses.sparkSession
    required_tables = raw_layer.resolve_table_dependencies(
        DIMENSION_SOURCES.get(table, table) for table in tables
    )
    extraction = Extraction(responses, settings, only=required_tables)
    with Store(spark, output).new_load("raw_tables") as load:
        written = RawWriter(load, extraction).write_all(required_tables)
        for table in DIMENSION_SOURCES.keys() & set(tables):
            written[table] = load.write(
                location(table), written[DIMENSION_SOURCES[table]]
            )
        contents = finish_load(load, extraction, written, check=required_tables)
    return ExtractionResult(extraction, written, contents)


def read_runs(store: Store, table: str) -> DataFrame:
    """Read the full history of a stored table, keeping only the latest version of each run."""
    path = location(table)
    loads = store.loads_with(path)
    if len(loads) == 1:
        return store.read(path)

    run_versions = store.read_numbered(CONTENTS, loads)
    df = store.read_numbered(path)
    if table == FAILED_RESPONSES:
        # An aborted run has failed responses but no rows in the contents table.
        run_versions = union_by_name(run_versions, df)
    # Runs are rarely reprocessed, so this DataFrame stays small as the history grows.
    superseded = materialize(
        run_versions.select(*VERSION_KEYS)
        .distinct()
        .selectExpr(
            "*",
            f"max({LOAD_NUMBER}) OVER (PARTITION BY {', '.join(RUN_KEYS)}) AS last_load",
        )
        .where(f"{LOAD_NUMBER} < last_load")
    )
    return df.join(superseded, list(VERSION_KEYS), "left_anti").drop(LOAD_NUMBER)


def read_versions(
    store: Store, table: str, versions: DataFrame, load_numbers: Collection[int]
) -> DataFrame:
    """Read a table's rows for the given run versions, scanning only the loads in ``load_numbers``."""
    loads = [
        load for load in store.loads() if load.number in load_numbers
    ] or store.loads()[-1:]
    if not all(files.exists(store.spark, load.path(location(table))) for load in loads):
        raise MissingTableError(f"No table {table} in {store.folder}")
    return store.read_numbered(location(table), loads).join(
        versions, list(VERSION_KEYS), "left_semi"
    )


class LatestRuns:
    """Reads the tables of each company's latest completed run from the daily batch output.

    If a table is empty in the latest run, there is no fallback to an earlier run.
    """

    def __init__(self, store: Store, companies: Collection[int] = ()):
        if not files.exists(store.spark, store.folder):
            raise FileNotFoundError(
                f"No daily runs at {store.folder}; run the daily batch first"
            )
        self._store, self._companies = store, companies
        completed_runs = (
            store.read_numbered(CONTENTS)
            .where(f"layer = '{ANALYTICS}'")
            .select(*VERSION_KEYS)
        )
        latest_first = ["data_execucao DESC", f"{LOAD_NUMBER} DESC"]
        self.runs = materialize(
            first_per_key(
                filter_by_companies(completed_runs, companies),
                COMPANY_KEYS,
                latest_first,
            )
        )
        self._numbers = {
            number for (number,) in self.runs.select(LOAD_NUMBER).distinct().collect()
        }

    def read(self, table: str) -> DataFrame:
        """Read a table, filtered to each company's latest completed run."""
        df = read_versions(self._store, table, self.runs, self._numbers)
        return filter_by_companies(df, self._companies)
