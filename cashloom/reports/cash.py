"""The cash summary report."""

from functools import cached_property

from pyspark.sql import DataFrame

from cashloom.functions.expressions import columns, literal
from cashloom.operators.frames import join_lookup
from cashloom.reports import movements, series, summary
from cashloom.reports.dues import MONTH_KEYS
from cashloom.reports.filters import Selection, in_period, in_years
from cashloom.reports.rankings import top_expense_categories
from cashloom.reports.runway import balance_headline, compute_runway
from cashloom.reports.statement import expense_structure
from cashloom.reports.working_set import WorkingSet
from cashloom.session import materialize
from cashloom.settings import COMPANY_KEYS, UNFILTERED, ReportOptions

RUNWAY_METRICS = ("runway", "funding_date")
HEADLINE_METRICS = ("saldo_atual", "entradas", "saidas", "liquido", *RUNWAY_METRICS)
CARD_METRICS = (
    "rec_aberto",
    "rec_realizado",
    "cr_vencidas",
    "des_aberto",
    "des_realizado",
    "cp_vencidas",
)


class CashReport:
    """Cash metrics for the selected companies, period and filters.

    The balance, anchor balances, overdue amounts and runway are company-level metrics and
    ignore the filters.
    """

    def __init__(self, working_set: WorkingSet, options: ReportOptions = UNFILTERED):
        self._books = working_set.only(options.companies)
        self._options = options
        self._selection = Selection.of(self._books, options)
        self._stored_days: DataFrame | None = None

    @cached_property
    def _balances(self) -> DataFrame:
        return movements.company_balances(self._books.balances)

    @cached_property
    def _movements(self) -> DataFrame:
        return movements.cash_movements(self._books, self._selection)

    @cached_property
    def _months(self) -> DataFrame:
        today = self._options.today
        years = self._options.years
        return series.anchored_months(self._days_for_series(years), today, years)

    def read_books_once(self) -> None:
        """Materialize the daily movements so that multiple outputs share one scan of the inputs.

        Movements are pre-aggregated to the coarsest grain that supports every output. The runway
        needs daily grain from today onwards, and the daily series needs it for payments in its
        year. Derivable columns are dropped and recomputed after the shuffles.
        """
        options = self._options
        paid_in_year = (
            f"last_payment IS NOT NULL AND {in_period('data', options.detail_year)}"
        )
        daily_condition = f"data >= {literal(options.today)} OR ({paid_in_year})"
        daily_df = movements.report_days(
            self._movements, self._balances, options.years, daily_condition
        )
        has_filters = options.cost_centres or options.categories
        derived_cols = (
            {} if has_filters else columns(**movements.UNFILTERED_BOOK_AMOUNTS)
        )
        materialized_df = materialize(daily_df.drop(*derived_cols))
        self._movements = materialized_df.drop("saldo_atual").withColumns(derived_cols)
        # Each company has at most one row per day, so aggregations and windows can share a shuffle.
        # Match the partition count to the number of write tasks: AQE would coalesce partitions
        # based on their compressed size, giving each task more rows to sort.
        num_partitions = max(1, len(materialized_df.inputFiles()))
        self._stored_days = materialized_df.repartition(
            num_partitions, *COMPANY_KEYS
        ).withColumns(derived_cols)

    def monthly_figures(
        self, *metrics: str, keep_null_company: bool = False
    ) -> DataFrame:
        """Return the requested headline and card metrics per company and month in the period.

        Rows with a null company key have no runway. Requesting a runway metric drops them unless
        ``keep_null_company`` is set.
        """
        today = self._options.today
        years = self._options.years
        monthly_df = summary.monthly_figures(self._days_for_summary(), today, years)
        if set(metrics) & set(RUNWAY_METRICS):
            runway_df = compute_runway(self._movements, self._balances, today)
            # The monthly rows are already sorted by company, so a broadcast join would not help.
            runway_df = runway_df.select(*COMPANY_KEYS, *RUNWAY_METRICS).hint("merge")
            monthly_df = join_lookup(
                monthly_df,
                runway_df,
                COMPANY_KEYS,
                "left" if keep_null_company else "inner",
            )
        return monthly_df.where(self._chosen("month_start")).select(
            *MONTH_KEYS, *metrics
        )

    def anchors(self) -> DataFrame:
        """Roll the current balance back or forward to each month in the period and to its year."""
        monthly_df = self._months.where(self._chosen("month_start"))
        return monthly_df.select(*MONTH_KEYS, "month_anchor", "year_anchor")

    def monthly_series(self) -> DataFrame:
        """Return the monthly cash series, covering the full year even if a month is selected."""
        today = self._options.today
        years = self._options.years
        condition = f"{series.REALISED_OR_PENDING} OR month(data) = 1"
        daily_df = self._days_for_series(years).where(condition)
        return series.monthly_series(series.anchored_months(daily_df, today, years))

    def active_days(self) -> DataFrame:
        """Return the daily cash series, excluding days with no activity."""
        today = self._options.today
        year = self._options.detail_year
        daily_df = self._days_for_series(
            range(year, year + 1), daily=in_period("data", year)
        )
        return series.active_days(daily_df, today, year).where(
            self._chosen("month_start")
        )

    def daily_series(self) -> DataFrame:
        """Return the daily cash series for the selected year (default: the current year)."""
        return series.fill_missing_days(self.active_days()).drop(
            "month_start", "month_anchor"
        )

    def horizon_projection(self) -> DataFrame:
        """Project net cash for the current and next three months, ignoring the selected period."""
        return summary.horizon_projection(
            self._movements, self._balances, self._options.today
        )

    def cost_centre_series(self) -> DataFrame:
        """Return the monthly series per cost centre for the selected year (default: current)."""
        year = self._options.detail_year
        if year == self._options.today.year:
            anchors_df = balance_headline(self._books).withColumnRenamed(
                "saldo_atual", "year_anchor"
            )
        else:
            anchors_df = self._months.where(in_period("month_start", year, 1))
        anchors_df = anchors_df.select("empresa_id", "year_anchor", "last_payment")
        return series.cost_centre_series(self._books, anchors_df, year)

    def expense_structure(self) -> DataFrame:
        """Compare operational and other payables with realised revenue for each due month."""
        realised_df = self._movements.where("realised_in IS NOT NULL").where(
            self._chosen("data")
        )
        return expense_structure(
            self._due(self._books.payables), self._books.categories, realised_df
        )

    def top_expense_categories(self) -> DataFrame:
        """Return the top ten expense categories for each due month."""
        working_set = self._books
        return top_expense_categories(
            self._due(working_set.receivables), self._due(working_set.payables)
        )

    def tables(self) -> dict[str, DataFrame]:
        """Build all report tables, keyed by table name."""
        self.read_books_once()
        monthly_df = materialize(
            self.monthly_figures(
                *HEADLINE_METRICS, *CARD_METRICS, keep_null_company=True
            )
        )
        with_runway_df = monthly_df.where("runway IS NOT NULL")
        return {
            "cash_summary_report": with_runway_df.select(
                *MONTH_KEYS, *HEADLINE_METRICS
            ),
            "cash_detail_cards": monthly_df.select(*MONTH_KEYS, *CARD_METRICS),
            "expense_structure": self.expense_structure(),
            "daily_cash_series": self.daily_series(),
            "monthly_cash_series": self.monthly_series(),
            "four_month_projection": self.horizon_projection(),
            "top_expense_categories": self.top_expense_categories(),
        }

    def _days_for_summary(self) -> DataFrame:
        if self._stored_days is None:
            required_dates = movements.month_starts(self._options.years)
            return movements.with_required_days(
                self._movements, self._balances, required_dates
            )
        return self._stored_days

    def _days_for_series(self, years: range, daily: str = "false") -> DataFrame:
        if self._stored_days is None:
            movements_df = self._movements.where(series.REALISED_OR_PENDING)
            return movements.report_days(movements_df, self._balances, years, daily)
        is_required_date = (
            f"saldo_atual IS NOT NULL AND {in_years('data', years[0], years[-1])}"
        )
        return self._stored_days.where(
            f"{series.REALISED_OR_PENDING} OR ({is_required_date})"
        )

    def _chosen(self, date_col: str) -> str:
        return in_period(date_col, self._options.year, self._options.month)

    def _due(self, installments: DataFrame) -> DataFrame:
        return self._selection.installments(
            installments.where(self._chosen("data_vencimento"))
        )
