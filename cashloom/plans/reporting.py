"""Jobs that write reports."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from cashloom.functions.expressions import named
from cashloom.plans.extract import INCOMPLETE_LISTINGS, LatestRuns
from cashloom.reports.overview import company_overview
from cashloom.reports.working_set import read_working_set
from cashloom.settings import RUN_KEYS, UNFILTERED, ReportOptions
from cashloom.sources.store import Store

LATEST_RUN_REPORT = "latest_run_report"


class Report(Protocol):
    """Common interface of the cash, revenue, income-statement and scenario reports."""

    def tables(self) -> dict[str, DataFrame]:
        """Return all report tables by name, with the main table first."""


def write_report(spark: SparkSession, report: Report, output: str) -> DataFrame:
    """Overwrite the report in ``output`` and return its main table as written."""
    tables = report.tables()
    main_table = next(iter(tables))
    return Store(spark, output).replace(main_table, tables)[main_table]


def write_latest_run_report(
    spark: SparkSession,
    runs_folder: str,
    output: str,
    options: ReportOptions = UNFILTERED,
) -> DataFrame:
    """Overwrite and return the overview of each company's latest completed run in ``runs_folder``.

    Includes an ``incomplete_listings`` count, since metrics based on them may be understated.
    """
    latest_runs = LatestRuns(Store(spark, runs_folder), options.companies)
    overview = company_overview(
        latest_runs.runs.select(*RUN_KEYS), read_working_set(latest_runs.read), options
    )
    listings = latest_runs.read(INCOMPLETE_LISTINGS)
    incomplete_counts = listings.groupBy(*RUN_KEYS).agg(
        *named(incomplete_listings="count(*)")
    )
    report = overview.join(incomplete_counts, list(RUN_KEYS), "left").fillna(
        0, INCOMPLETE_LISTINGS
    )
    written = Store(spark, output).replace(
        LATEST_RUN_REPORT, {LATEST_RUN_REPORT: report}
    )
    return written[LATEST_RUN_REPORT]
