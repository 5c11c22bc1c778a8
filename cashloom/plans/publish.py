"""Jobs that publish star tables to a serving store."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from cashloom.functions.expressions import literal, named
from cashloom.operators.ranking import first_per_key
from cashloom.plans.extract import ANALYTICS, CONTENTS, read_versions
from cashloom.session import run_concurrently_by_name, materialize
from cashloom.settings import RUN_KEYS
from cashloom.sources.serving import COMPANY_TABLE_KEYS, CONTENT_COLUMNS, ServingStore
from cashloom.sources.store import LOAD_NUMBER, Store
from cashloom.star.schema import STAR_TABLES, StarSchema

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """The star tables that a publish job wrote, and those it skipped because they were empty."""

    written: tuple[str, ...]
    skipped: tuple[str, ...]


def publish_runs(
    tables: Mapping[str, DataFrame], contents: DataFrame, serving: ServingStore
) -> PublishResult:
    """Publish the star tables in ``tables``, using the per-run row counts in ``contents``.

    A run's table overwrites the company's published rows unless it is empty. Only each company's
    latest non-empty version is written, which is equivalent to publishing the runs sequentially.
    A daily batch has no earlier versions to filter out, so its tables need no shuffle.
    """
    non_empty = contents.where(f"layer = '{ANALYTICS}' AND row_count > 0")
    last_run_expr = (
        "max(data_execucao) OVER (PARTITION BY empresa_id, table_name) AS last_run"
    )
    superseded = materialize(
        non_empty.selectExpr("*", last_run_expr).where("data_execucao < last_run")
    )

    def get_latest_rows(table: str) -> DataFrame:
        return tables[table].join(
            superseded.where(f"table_name = '{table}'"), list(RUN_KEYS), "left_anti"
        )

    candidate_tables = [table for table in STAR_TABLES if table in tables]
    serving.replace({table: get_latest_rows(table) for table in candidate_tables})

    non_empty_tables = {
        row.table_name for row in non_empty.select("table_name").distinct().collect()
    }
    result = PublishResult(
        written=tuple(table for table in candidate_tables if table in non_empty_tables),
        skipped=tuple(
            table for table in candidate_tables if table not in non_empty_tables
        ),
    )
    log.info("Published %d tables: %s", len(result.written), ", ".join(result.written))
    if result.skipped:
        log.warning("Skipped empty tables: %s", ", ".join(result.skipped))
    return result


def publish_stored_runs(run_store: Store, serving: ServingStore) -> PublishResult:
    """Backfill or repair a serving store from the output folder of earlier daily runs.

    Row counts identify the latest non-empty run for each company and table, and only the loads
    containing those runs are scanned.
    """
    contents = run_store.read_numbered(CONTENTS).where(f"layer = '{ANALYTICS}'")
    last_load_expr = (
        f"max({LOAD_NUMBER}) OVER (PARTITION BY {', '.join(RUN_KEYS)}) AS last_load"
    )
    non_empty = contents.selectExpr("*", last_load_expr).where(
        f"{LOAD_NUMBER} = last_load AND row_count > 0"
    )
    latest_runs = materialize(
        first_per_key(non_empty, COMPANY_TABLE_KEYS, ["data_execucao DESC"])
    )
    load_numbers_by_table = dict(
        latest_runs.groupBy("table_name").agg(collect_set(LOAD_NUMBER)).collect()
    )

    def read_latest_rows(table: str) -> DataFrame:
        versions = latest_runs.where(latest_runs.table_name == table)
        return read_versions(
            run_store, table, versions, load_numbers_by_table.get(table, ())
        )

    return publish_runs(
        run_concurrently_by_name(run_store.spark, read_latest_rows, STAR_TABLES),
        latest_runs,
        serving,
    )


def publish_star(
    star: StarSchema, tables: Collection[str], run_date: date, serving: ServingStore
) -> None:
    """Publish tables from a star schema with one extraction per company, dated ``run_date``."""
    run_date_expr = f"{literal(run_date)} AS data_execucao"
    serving.replace(
        {table: star[table].selectExpr("*", run_date_expr) for table in tables}
    )


def check_freshness(serving: ServingStore, contents: DataFrame) -> DataFrame:
    """Return the store's contents, flagged ``stale`` where the company has a later completed run."""
    last_runs = (
        contents.where(f"layer = '{ANALYTICS}'")
        .groupBy("empresa_id")
        .agg(*named(last_run="max(data_execucao)"))
    )
    return (
        serving.contents()
        .join(last_runs, "empresa_id", "left")
        .selectExpr(
            *CONTENT_COLUMNS, "coalesce(last_run > data_execucao, false) AS stale"
        )
    )
