"""Entry points that run the analyses and models on a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashloom.ingest.extraction import Extraction
from cashloom.insights import categorisation, clients, hierarchy, lapse, punctuality
from cashloom.insights.backtest import backtest_forecast
from cashloom.insights.revenue_dynamics import (
    compute_churn_movements,
    forecast_revenue_trend,
)
from cashloom.reports.working_set import RawWorkingSet
from cashloom.settings import DEFAULT_SETTINGS, DEFAULT_TODAY
from cashloom.sources.tables import RawTables, open_job_input
from cashloom.star.installments import union_receivables_and_payables
from cashloom.star.payments import payment_fact


def _build_ledger(raw: RawTables) -> DataFrame:
    return union_receivables_and_payables(raw["contas_receber"], raw["contas_pagar"])


def category_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's root, depth and path, flagging cycles in the hierarchy."""
    return hierarchy.get_category_ancestry(
        hierarchy.build_parent_chains(open_job_input(spark, data_dir)["categorias"])
    )


def category_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly revenue and expense through the category hierarchy."""
    raw = open_job_input(spark, data_dir)
    return hierarchy.compute_subtree_totals(
        _build_ledger(raw), hierarchy.build_parent_chains(raw["categorias"])
    )


def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client ids that are linked by shared names."""
    raw = open_job_input(spark, data_dir)
    return clients.resolve_client_identities(
        raw["contas_receber"], raw["vendas"], raw["contratos"]
    )


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, yearly and all-time active client counts, per company and overall."""
    return clients.estimate_active_clients(open_job_input(spark, data_dir)["vendas"])


def approx_payment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment delay percentiles by company and event type (revenue or expense)."""
    raw = open_job_input(spark, data_dir)
    return punctuality.compute_delay_quantiles(
        payment_fact(raw["baixas"]), _build_ledger(raw)
    )


def revenue_churn_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the month-over-month change in contract revenue by movement type."""
    return compute_churn_movements(open_job_input(spark, data_dir)["vendas"])


def revenue_trend_forecast(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Forecast each company's revenue for this month and the next three with a linear trend."""
    return forecast_revenue_trend(open_job_input(spark, data_dir)["vendas"], today)


def late_payment_risk(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Estimate the probability that each recent or upcoming receivable misses its due date."""
    raw = open_job_input(spark, data_dir)
    follow_up_days = DEFAULT_SETTINGS.follow_up_days
    payments = payment_fact(raw["baixas"])
    return punctuality.score_late_payment_risk(
        raw["contas_receber"], payments, today, follow_up_days
    )


def contract_lapse_risk(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the probability that billing stops for each active contract, and the true outcome."""
    return lapse.score_lapse_risk(open_job_input(spark, data_dir)["vendas"], today)


def category_suggestion(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Suggest a category for each uncategorised or held-out payable."""
    return categorisation.suggest_categories(
        open_job_input(spark, data_dir)["contas_pagar"], today
    )


def cash_forecast_backtest(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Compare the four-month projection of each past daily run with the actual cash flow."""
    raw = open_job_input(spark, data_dir)
    extraction = Extraction(raw["respostas_api"], skip_aborted=True)
    return backtest_forecast(extraction, RawWorkingSet(raw, today), today)
