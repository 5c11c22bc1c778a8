"""Key metrics from the cash, revenue and income statement reports, with one row per company."""

from dataclasses import replace

from pyspark.sql import DataFrame

from cashloom.functions.expressions import columns
from cashloom.operators.frames import union_by_name
from cashloom.reports import statement
from cashloom.reports.cash import HEADLINE_METRICS, CashReport
from cashloom.reports.revenue import RevenueReport
from cashloom.reports.working_set import WORKING_TABLES, WorkingSet
from cashloom.settings import UNFILTERED, ReportOptions

CASH_METRICS = (*HEADLINE_METRICS, "cr_vencidas", "cp_vencidas")
REVENUE_METRICS = ("mrr", "n_clientes", "nao_recorrente")
STATEMENT_METRICS = (
    "receita_bruta",
    "ebitda",
    "lucro_liquido",
    "score_r40",
    "r40_status",
)


def company_overview(
    companies: DataFrame, working_set: WorkingSet, options: ReportOptions = UNFILTERED
) -> DataFrame:
    """Enrich ``companies`` with metrics for the selected month and year (default: current).

    If a company has no balances, sales or installments, the corresponding metrics are zero-filled.
    """
    options = replace(
        options, year=options.detail_year, month=options.month or options.today.month
    )
    company_ids_df = companies.select("empresa_id")
    cash_working_set = WorkingSet(
        {
            WORKING_TABLES["balances"]: union_by_name(
                working_set.balances, company_ids_df
            ),
            WORKING_TABLES["receivables"]: working_set.receivables,
            WORKING_TABLES["payables"]: working_set.payables,
            WORKING_TABLES["realised"]: working_set.realised,
        }
    )
    cash_df = CashReport(cash_working_set, options).monthly_figures(*CASH_METRICS)

    years_df = company_ids_df.selectExpr("*", f"{options.year} AS ano")
    statement_df = years_df.join(
        statement.StatementReport(working_set, options).statement,
        years_df.columns,
        "left",
    )
    scored_df = statement.with_rule_of_40(
        statement_df.fillna(0, statement.LINES), working_set.sales
    )
    return (
        companies.join(cash_df, "empresa_id")
        .join(RevenueReport(working_set, options).figures(), "empresa_id", "left")
        .join(
            scored_df.withColumns(columns(r40_status=statement.SCORE_STATUS)),
            "empresa_id",
        )
        .select(*companies.columns, *CASH_METRICS, *REVENUE_METRICS, *STATEMENT_METRICS)
        .fillna(0, REVENUE_METRICS)
    )
