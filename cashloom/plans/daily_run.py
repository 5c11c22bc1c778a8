"""Daily batch job: load landed responses into raw tables, star schema, summary and serving store."""

import logging
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from cashloom.functions.expressions import literal, sql_literals, named
from cashloom.ingest import raw_layer
from cashloom.ingest.audits import check_parsed_page_completeness
from cashloom.ingest.extraction import Extraction
from cashloom.operators.frames import union_by_name
from cashloom.plans.extract import INCOMPLETE_LISTINGS, RawWriter, finish_load, location
from cashloom.plans.publish import publish_runs
from cashloom.plans.star_build import write_star
from cashloom.session import run_concurrently
from cashloom.settings import DEFAULT_SETTINGS, RUN_KEYS, ExtractionSettings
from cashloom.sources import files
from cashloom.sources.serving import ServingStore
from cashloom.sources.store import Load, Store
from cashloom.star.schema import STAR_TABLES, StarSchema
from cashloom.star.scope import RUN_SCOPE

log = logging.getLogger(__name__)

RUNS = "runs"

# Limits only the batch summary; the run summaries and the incomplete listings table are not capped.
MAX_LISTINGS_IN_SUMMARY = 1000
INCOMPLETE_LISTING_MESSAGE = (
    "Listing %(recurso)s[%(parametro)s] of company %(empresa_id)s on %(data_execucao)s "
    "is incomplete: %(verdict)s, with %(item_count)s items of %(declared_total)s"
)


def run_daily(
    responses: DataFrame,
    output: str,
    settings: ExtractionSettings = DEFAULT_SETTINGS,
    serving: ServingStore | None = None,
) -> DataFrame:
    """Process all runs in ``responses`` as one batch and return their table row counts.

    Each run is built from its own items, as of its own run date. An aborted run writes only its
    failed responses and does not block other runs. A listing that does not match its declared
    total is loaded as is, and is reported in the summaries and the log.
    """
    spark = responses.sparkSession
    started_at = datetime.now(UTC)
    extraction = Extraction(responses, settings, skip_aborted=True)
    with closing(extraction), Store(spark, output).new_load(RUNS) as load:
        writer = RawWriter(load, extraction)
        raw_tables, star_tables, incomplete_listings = run_concurrently(
            spark,
            lambda: writer.write_all(raw_layer.RAW_TABLES),
            lambda: write_star(
                StarSchema(writer, RUN_SCOPE),
                STAR_TABLES,
                lambda table, df: load.write(location(table), df),
            ),
            lambda: load.write(
                INCOMPLETE_LISTINGS,
                check_parsed_page_completeness(extraction.pages, settings).where(
                    "verdict <> 'complete'"
                ),
            ),
        )
        contents = finish_load(
            load, extraction, raw_tables | star_tables, check=raw_tables
        )
        _write_summaries(load, extraction, contents, incomplete_listings, started_at)
    if serving is not None:
        publish_runs(star_tables, contents, serving)
    return contents


def _log_incomplete_listings(listings: DataFrame) -> dict[str, object]:
    """Log every incomplete listing and return the entries for the batch summary."""
    count, summary_listings = 0, []
    for count, listing in enumerate(listings.toLocalIterator(), 1):
        log.warning(INCOMPLETE_LISTING_MESSAGE, listing.asDict())
        if count <= MAX_LISTINGS_IN_SUMMARY:
            summary_listings.append(listing.asDict())
    return {"incomplete_listing_count": count, INCOMPLETE_LISTINGS: summary_listings}


def _write_summaries(
    load: Load,
    extraction: Extraction,
    contents: DataFrame,
    incomplete_listings: DataFrame,
    started_at: datetime,
) -> None:
    """Write ``run_summaries``, one JSON line for each run, and ``summary.json`` for the batch."""
    finished_at = datetime.now(UTC)
    timestamps = {
        "started_at": started_at.isoformat(),
        "finished_at": finished_at.isoformat(),
    }

    def collect_sorted(expr: str, condition: str) -> str:
        return f"sort_array(collect_list({expr}) FILTER (WHERE {condition}))"

    listing_struct = "struct(recurso, parametro, verdict, item_count, declared_total)"
    run_metrics = union_by_name(contents, incomplete_listings)
    run_summaries = run_metrics.groupBy(*RUN_KEYS).agg(
        *named(
            **{name: literal(timestamp) for name, timestamp in timestamps.items()},
            tables=collect_sorted(
                "struct(layer, table_name, row_count)", "verdict IS NULL"
            ),
            zero_row_warnings=collect_sorted("table_name", "zero_rows"),
            incomplete_listings=collect_sorted(listing_struct, "verdict IS NOT NULL"),
        )
    )
    table_stats_df = (
        contents.where(
            f"table_name IN ({sql_literals([*raw_layer.RAW_TABLES, *STAR_TABLES])})"
        )
        .groupBy("layer", "table_name")
        .agg(
            *named(
                runs="count(*)",
                rows="sum(row_count)",
                zero_row_runs="count_if(zero_rows)",
            )
        )
    )
    table_stats, aborted_count, listings_summary, _ = run_concurrently(
        load.store.spark,
        lambda: sorted(table_stats_df.collect()),
        extraction.aborted_runs().distinct().count,
        lambda: _log_incomplete_listings(incomplete_listings),
        lambda: run_summaries.write.json(load.path("run_summaries")),
    )

    warnings = [
        f"{row.table_name} has no rows in {row.zero_row_runs} of {row.runs} runs"
        for row in table_stats
        if row.zero_row_runs
    ]
    summary = {
        **timestamps,
        "duration_seconds": (finished_at - started_at).total_seconds(),
        "aborted_runs": aborted_count,
        "zero_row_warnings": warnings,
        **listings_summary,
        "tables": [row.asDict() for row in table_stats],
    }
    files.write_json(load.store.spark, load.path("summary.json"), summary)

    if aborted_count:
        log.warning(
            "%d runs were aborted by a failed request and wrote no tables",
            aborted_count,
        )
    for warning in warnings:
        log.warning("Table %s", warning)
