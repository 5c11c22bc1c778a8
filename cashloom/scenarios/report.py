"""Cash reports adjusted for saved or edited scenarios."""

from functools import cached_property

from pyspark.sql import DataFrame

from cashloom.operators.frames import filter_by_companies
from cashloom.reports.cash import HEADLINE_METRICS, CashReport
from cashloom.reports.dues import MONTH_KEYS
from cashloom.reports.working_set import WorkingSet
from cashloom.scenarios import overlay, projections, renewals
from cashloom.scenarios.documents import current_scenarios, excluded_contracts
from cashloom.scenarios.edits import (
    apply_exclusion_edits,
    apply_projection_edits,
    renumber_projections,
)
from cashloom.session import materialize, run_concurrently
from cashloom.settings import UNFILTERED, ReportOptions


class ScenarioReport:
    """The cash report with each company's saved scenario applied.

    A company without a readable scenario has no projections and renews all eligible contracts.
    Filters apply to the accounting data, never to the scenario adjustments.
    """

    def __init__(
        self,
        working_set: WorkingSet,
        saved_scenarios: DataFrame,
        options: ReportOptions = UNFILTERED,
    ):
        self._books = working_set.only(options.companies)
        self._today = options.today
        self._cash = CashReport(working_set, options)
        self._scenarios = current_scenarios(
            filter_by_companies(saved_scenarios, options.companies)
        )
        self._projections = projections.saved_projections(self._scenarios)
        self._exclusions = excluded_contracts(self._scenarios)

    @cached_property
    def _eligible(self) -> DataFrame:
        return renewals.eligible_contracts(self._books.contracts, self._exclusions)

    @cached_property
    def _extras(self) -> DataFrame:
        manual_series = projections.manual_series(self._projections)
        return overlay.monthly_adjustments(manual_series, self.renewal_series())

    def contract_list(self) -> DataFrame:
        """Return contracts eligible for renewal, flagging the excluded ones."""
        return renewals.contract_list(materialize(self._eligible))

    def gap_scan(self) -> DataFrame:
        """Return the first month in which each renewal adds a cash inflow."""
        return renewals.gap_scan(self._eligible, self._books.receivables)

    def renewal_series(self) -> DataFrame:
        """Return monthly cash inflows from renewals."""
        return renewals.renewal_series(self.gap_scan(), self._scenarios)

    def summary(self) -> DataFrame:
        """Return the monthly cash summary with scenario adjustments."""
        summary = self._cash.monthly_figures(*HEADLINE_METRICS)
        return overlay.summary_with_adjustments(summary, self._extras)

    def monthly_series(self) -> DataFrame:
        """Return the monthly series with scenario adjustments."""
        return overlay.monthly_series_with_adjustments(
            self._cash.monthly_series(), self._extras, self._today
        )

    def daily_series(self) -> DataFrame:
        """Return the daily series with scenario adjustments."""
        return overlay.daily_series_with_adjustments(
            self._cash.active_days(), self._extras, self._today
        )

    def horizon_projection(self) -> DataFrame:
        """Return the four-month projection with scenario adjustments."""
        return overlay.horizon_with_adjustments(
            self._cash.horizon_projection(), self._extras
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return all report tables, computing shared intermediate results only once."""
        run_concurrently(
            self._scenarios.sparkSession,
            self._cash.read_books_once,
            self._find_extras_once,
        )
        return {
            "scenario_report": self.summary(),
            "scenario_projections": projections.validate_projections(self._projections),
            "renewal_contract_list": renewals.contract_list(self._eligible),
            "scenario_daily_series": self.daily_series(),
            "scenario_monthly_series": self.monthly_series(),
            "scenario_four_month_projection": self.horizon_projection(),
        }

    def _find_extras_once(self) -> None:
        self._eligible = materialize(self._eligible)
        self._extras = materialize(self._extras)


class EditedScenarioReport(ScenarioReport):
    """The scenario report with edits applied to the saved scenarios, regardless of edit time."""

    def __init__(
        self,
        working_set: WorkingSet,
        saved_scenarios: DataFrame,
        edits: DataFrame,
        options: ReportOptions = UNFILTERED,
    ):
        super().__init__(working_set, saved_scenarios, options)
        edits = filter_by_companies(edits, options.companies)
        self._projections = renumber_projections(
            apply_projection_edits(self._projections, edits)
        )
        self._exclusions = apply_exclusion_edits(self._exclusions, edits)

    def tables(self) -> dict[str, DataFrame]:
        """Return the summary with closing ``saldo``, then all report tables and the forecast base."""
        self._projections = materialize(self._projections)
        tables = super().tables()
        monthly_series = materialize(tables["scenario_monthly_series"])
        # Use a sort-merge join: the series grows with the number of companies, and its on-disk
        # size greatly underestimates its broadcast size.
        closing_balances = monthly_series.select(*MONTH_KEYS, "saldo").hint("merge")
        edited_summary = materialize(
            tables["scenario_report"].join(closing_balances, list(MONTH_KEYS))
        )
        return {
            "edited_scenario": edited_summary,
            **tables,
            "scenario_report": edited_summary.drop("saldo"),
            "scenario_monthly_series": monthly_series,
            "forecast_month_base": projections.forecast_base(self._projections),
        }
