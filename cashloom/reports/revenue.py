"""Revenue metrics and the revenue report. All sales are treated as recurring revenue."""

from pyspark.sql import DataFrame

from cashloom.functions.dates import MONTH_ABBREVIATIONS, month_name, month_start
from cashloom.functions.expressions import named
from cashloom.functions.money import cast_to_total, zero_if_null, ratio, total
from cashloom.operators.frames import union_by_name
from cashloom.operators.periods import fill_missing_months
from cashloom.reports.filters import Selection, in_period
from cashloom.reports.rankings import top_clients
from cashloom.reports.working_set import WorkingSet
from cashloom.settings import UNFILTERED, ReportOptions

AVERAGE_TICKET = zero_if_null(ratio("mrr", "n_clientes"))


def compute_revenue_metrics(sales: DataFrame, receivables: DataFrame) -> DataFrame:
    """Compute MRR, ARR, distinct clients (by name), average ticket and non-recurring revenue."""
    sales_df = sales.selectExpr("empresa_id", "data", "total AS sold", "cliente_nome")
    accruals_df = receivables.selectExpr(
        "empresa_id", "data_competencia AS data", "total AS accrued"
    )
    return (
        union_by_name(sales_df, accruals_df)
        .where("data IS NOT NULL")
        .groupBy("empresa_id", *named(month_start=month_start("data")))
        .agg(
            *named(
                mrr=total("sold"),
                n_clientes="count(DISTINCT cliente_nome)",
                accrued=total("accrued"),
            )
        )
        .selectExpr(
            "empresa_id",
            "month_start",
            "mrr",
            f"{cast_to_total('12 * mrr')} AS arr",
            "n_clientes",
            f"{AVERAGE_TICKET} AS ticket_medio",
            f"{cast_to_total('greatest(accrued - mrr, 0)')} AS nao_recorrente",
        )
    )


def recurring_revenue_series(sales: DataFrame) -> DataFrame:
    """Return MRR and a label for all twelve months of each year in which a company has sales."""
    monthly_df = (
        sales.where("data IS NOT NULL")
        .groupBy("empresa_id", *named(month_start=month_start("data")))
        .agg(*named(mrr=total("total")))
    )
    month_label = f"{month_name('mes', MONTH_ABBREVIATIONS)} || ' ' || ano"
    return fill_missing_months(monthly_df, ["empresa_id"], ["mrr"]).selectExpr(
        "empresa_id", "ano", "mes", f"{month_label} AS month_label", "mrr"
    )


class RevenueReport:
    """The revenue report. Cost-centre and category filters apply to receivables, not sales."""

    def __init__(self, working_set: WorkingSet, options: ReportOptions = UNFILTERED):
        working_set = working_set.only(options.companies)
        self._sales = working_set.sales
        self._receivables = Selection.of(working_set, options).installments(
            working_set.receivables
        )
        self._year = options.year
        self._month = options.month

    def figures(self) -> DataFrame:
        """Return revenue metrics per company and month in the selected period."""
        return compute_revenue_metrics(
            self._sales.where(self._chosen("data")),
            self._receivables.where(self._chosen("data_competencia")),
        )

    def tables(self) -> dict[str, DataFrame]:
        """Build all report tables. The series covers the full year even if a month is selected."""
        sales = self._sales
        receivables = self._receivables
        return {
            "revenue_report": self.figures(),
            "recurring_revenue_series": recurring_revenue_series(
                sales.where(in_period("data", self._year))
            ),
            "top_clients": top_clients(
                receivables.where(self._chosen("data_vencimento"))
            ),
        }

    def _chosen(self, date_col: str) -> str:
        return in_period(date_col, self._year, self._month)
