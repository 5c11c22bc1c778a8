"""Individual scenario tables, computed directly from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from cashloom.reports.working_set import RawWorkingSet
from cashloom.scenarios import projections
from cashloom.scenarios.documents import current_scenarios
from cashloom.scenarios.report import ScenarioReport
from cashloom.settings import UNFILTERED, ReportOptions
from cashloom.sources.tables import open_job_input


def _projections(spark: SparkSession, data_dir: str) -> DataFrame:
    return projections.saved_projections(
        current_scenarios(open_job_input(spark, data_dir)["cenarios"])
    )


def _build_report(
    spark: SparkSession, data_dir: str, options: ReportOptions = UNFILTERED
) -> ScenarioReport:
    raw_tables = open_job_input(spark, data_dir)
    return ScenarioReport(
        RawWorkingSet(raw_tables, options.today), raw_tables["cenarios"], options
    )


def scenario_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's manual projections with month count, total and validation error."""
    return projections.validate_projections(_projections(spark, data_dir))


def manual_projection_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly inflows and outflows from each company's manual projections."""
    return projections.manual_series(_projections(spark, data_dir))


def renewal_contract_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contracts eligible for renewal, flagging those that the scenario excludes."""
    return _build_report(spark, data_dir).contract_list()


def renewal_gap_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month from which each renewing contract is no longer invoiced."""
    return _build_report(spark, data_dir).gap_scan()


def renewal_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly inflows from assumed contract renewals."""
    return _build_report(spark, data_dir).renewal_series()


def scenario_monthly_series(
    spark: SparkSession, data_dir: str, options: ReportOptions = UNFILTERED
) -> DataFrame:
    """Return the monthly cash series adjusted for manual projections and renewals."""
    return _build_report(spark, data_dir, options).monthly_series()


def scenario_daily_series(
    spark: SparkSession, data_dir: str, options: ReportOptions = UNFILTERED
) -> DataFrame:
    """Return the daily cash series with each month's adjustments spread over its future days."""
    return _build_report(spark, data_dir, options).daily_series()


def scenario_four_month_projection(
    spark: SparkSession, data_dir: str, options: ReportOptions = UNFILTERED
) -> DataFrame:
    """Return the four-month projection adjusted for manual projections and renewals."""
    return _build_report(spark, data_dir, options).horizon_projection()
