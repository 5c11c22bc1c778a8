"""Individual report tables, computed directly from a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashloom.reports import dues, filters, rankings, revenue, runway, shares, statement
from cashloom.reports.cash import CARD_METRICS, CashReport
from cashloom.reports.working_set import RawWorkingSet, WorkingSet
from cashloom.settings import DEFAULT_TODAY, UNFILTERED, ReportOptions
from cashloom.sources.tables import open_job_input

CORE_CATEGORIES = ReportOptions(categories=("Mensalidades", "Salários", "Aluguel"))
COMMERCIAL_VIEW = ReportOptions(
    cost_centres=("Comercial",), categories=CORE_CATEGORIES.categories
)


def _books(
    spark: SparkSession, data_dir: str, options: ReportOptions = UNFILTERED
) -> WorkingSet:
    return RawWorkingSet(open_job_input(spark, data_dir), options.today).only(
        options.companies
    )


def _cash(spark: SparkSession, data_dir: str, options: ReportOptions) -> CashReport:
    return CashReport(_books(spark, data_dir, options), options)


def cash_detail_cards(
    spark: SparkSession, data_dir: str, options: ReportOptions = UNFILTERED
) -> DataFrame:
    """Return open, realised and overdue revenue and expenses per company and month."""
    return _cash(spark, data_dir, options).monthly_figures(*CARD_METRICS)


def cash_summary_filtered(
    spark: SparkSession, data_dir: str, options: ReportOptions = COMMERCIAL_VIEW
) -> DataFrame:
    """Return filtered monthly cash metrics, followed by the metrics that ignore filters."""
    return _cash(spark, data_dir, options).monthly_figures(
        "entradas",
        "saidas",
        "liquido",
        "rec_aberto",
        "rec_realizado",
        "des_aberto",
        "des_realizado",
        "saldo_atual",
        "cr_vencidas",
        "cp_vencidas",
        "runway",
    )


def balance_anchors(
    spark: SparkSession, data_dir: str, options: ReportOptions = UNFILTERED
) -> DataFrame:
    """Roll the current balance back or forward to each month and year."""
    return _cash(spark, data_dir, options).anchors()


def daily_cash_series(
    spark: SparkSession, data_dir: str, options: ReportOptions = UNFILTERED
) -> DataFrame:
    """Return inflows, outflows and the balance for each day of a year."""
    return _cash(spark, data_dir, options).daily_series()


def daily_cash_series_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``COMMERCIAL_VIEW`` daily series, starting from the company's anchor balance."""
    return daily_cash_series(spark, data_dir, COMMERCIAL_VIEW)


def monthly_cash_series(
    spark: SparkSession, data_dir: str, options: ReportOptions = UNFILTERED
) -> DataFrame:
    """Return inflows, outflows and the closing balance for each month."""
    return _cash(spark, data_dir, options).monthly_series()


def cost_center_cash_series(
    spark: SparkSession, data_dir: str, options: ReportOptions = UNFILTERED
) -> DataFrame:
    """Return one year's monthly cash series for each cost centre."""
    return _cash(spark, data_dir, options).cost_centre_series()


def four_month_projection(
    spark: SparkSession, data_dir: str, options: ReportOptions = UNFILTERED
) -> DataFrame:
    """Project net cash for the current and next three months."""
    return _cash(spark, data_dir, options).horizon_projection()


def expense_structure(
    spark: SparkSession, data_dir: str, options: ReportOptions = UNFILTERED
) -> DataFrame:
    """Compare operational and other payables with realised revenue for each month."""
    return _cash(spark, data_dir, options).expense_structure()


def top_expense_categories(
    spark: SparkSession, data_dir: str, options: ReportOptions = UNFILTERED
) -> DataFrame:
    """Return the top ten expense categories per company and month."""
    return _cash(spark, data_dir, options).top_expense_categories()


def projected_balance(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Project each company's balance over the upcoming due dates of its open installments."""
    return runway.projected_balance(_books(spark, data_dir), today)


def cash_runway(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the number of days until each company's projected balance turns negative."""
    return runway.cash_runway(_books(spark, data_dir), today)


def runway_month_balances(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return projected month-end balances for companies that run out of cash."""
    return runway.month_end_balances(projected_balance(spark, data_dir, today))


def balance_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's balance and last payment date, with formatted labels."""
    return runway.balance_headline(_books(spark, data_dir))


def monthly_due_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receivables and payables by due month, with a year-to-date net total."""
    return dues.due_series(_books(spark, data_dir).ledger)


def overdue_aging(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Sum overdue amounts into aging buckets for each client and supplier."""
    return dues.overdue_aging(_books(spark, data_dir).ledger, today)


def recurring_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twelve months of recurring revenue per company and year."""
    return revenue.recurring_revenue_series(_books(spark, data_dir).sales)


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five clients per company and month."""
    return rankings.top_clients(_books(spark, data_dir).receivables)


def category_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each installment equally across its categories and add their statement groups."""
    working_set = _books(spark, data_dir)
    return shares.allocate_to_categories(working_set.ledger, working_set.categories)


def income_statement_lines(
    spark: SparkSession, data_dir: str, options: ReportOptions = UNFILTERED
) -> DataFrame:
    """Return the income statement as ten display lines per company and year."""
    report = statement.StatementReport(_books(spark, data_dir, options), options)
    return statement.statement_lines(report.statement)


def income_statement_cards(
    spark: SparkSession, data_dir: str, options: ReportOptions = UNFILTERED
) -> DataFrame:
    """Return formatted labels for each year's growth, margin, score and expense cards."""
    report = statement.StatementReport(_books(spark, data_dir, options), options)
    return statement.statement_cards(report.scored)


def rule_of_40(
    spark: SparkSession, data_dir: str, options: ReportOptions = UNFILTERED
) -> DataFrame:
    """Compute the Rule of 40 score (sales growth plus EBITDA margin) per company and year."""
    report = statement.StatementReport(_books(spark, data_dir, options), options)
    return report.scored.drop(*statement.LINES)


def income_statement_filtered(
    spark: SparkSession, data_dir: str, options: ReportOptions = CORE_CATEGORIES
) -> DataFrame:
    """Compute the income statement and Rule of 40 from filtered installments and all sales."""
    report = statement.StatementReport(_books(spark, data_dir, options), options)
    return report.scored.drop("meets_40", "despesa_nao_oper")


def cost_center_income_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly income statement for each cost centre."""
    working_set = _books(spark, data_dir)
    return statement.cost_centre_statement(working_set.ledger, working_set.categories)


def statement_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue and expenses by statement group, subgroup and category."""
    working_set = _books(spark, data_dir)
    return statement.drilldown(working_set.ledger, working_set.categories)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the years, cost centres and categories that each company can filter by."""
    return filters.filter_options(_books(spark, data_dir))


def category_search(
    spark: SparkSession, data_dir: str, term: str = "SERVIÇ"
) -> DataFrame:
    """Return the category names in use that contain ``term``."""
    return filters.search_categories(_books(spark, data_dir).ledger, term)


def filter_working_set(
    spark: SparkSession, data_dir: str, options: ReportOptions = COMMERCIAL_VIEW
) -> DataFrame:
    """Return the receivables, payables and realised cash that match the filters."""
    working_set = _books(spark, data_dir, options)
    return filters.apply_selection(
        working_set, filters.Selection.of(working_set, options)
    )
