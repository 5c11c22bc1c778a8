"""Job parameters. Calculations never read the system clock: "today" is always passed in."""

from dataclasses import dataclass
from datetime import date

# The extraction date, used when the caller does not provide one.
DEFAULT_TODAY = date(2026, 6, 15)

COMPANY_KEYS = ("empresa_id",)
RUN_KEYS = ("empresa_id", "data_execucao")

OPTIONAL_SOURCES = (
    "pessoas",
    "vendas",
    "contratos",
    "notas_fiscais",
    "parcelas",
    "baixas",
)


@dataclass(frozen=True)
class ExtractionSettings:
    """The date windows of an extraction and the optional sources it skips.

    With ``window_contracts``, listed contracts that start after the window are also excluded.
    """

    lookback_years: int = 3
    lookahead_years: int = 3
    follow_up_months: int = 12
    page_size: int = 100
    switched_off: frozenset[str] = frozenset()
    window_contracts: bool = False

    def __post_init__(self) -> None:
        unknown_sources = sorted(set(self.switched_off) - set(OPTIONAL_SOURCES))
        if unknown_sources:
            raise ValueError(
                f"Only {OPTIONAL_SOURCES} can be switched off, not {unknown_sources}"
            )
        if min(self.lookback_years, self.lookahead_years, self.follow_up_months) < 0:
            raise ValueError("Window lengths cannot be negative")
        if self.page_size < 1:
            raise ValueError("A page holds at least one item")

    @property
    def follow_up_days(self) -> int:
        """The follow-up window for unpaid installments in days, assuming 30-day months."""
        return 30 * self.follow_up_months

    @property
    def disabled(self) -> frozenset[str]:
        """Disabled sources and their dependents: payments are fetched per followed-up installment."""
        dependent_sources = {"baixas"} if "parcelas" in self.switched_off else set()
        return frozenset(self.switched_off) | dependent_sources


@dataclass(frozen=True)
class ReportOptions:
    """The period, filters and companies of a report. The defaults select everything."""

    today: date = DEFAULT_TODAY
    year: int | None = None
    month: int | None = None
    cost_centres: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()
    companies: tuple[int, ...] = ()
    years_around: int = 3

    def __post_init__(self) -> None:
        if self.month is not None and not 1 <= self.month <= 12:
            raise ValueError(f"The month must lie between 1 and 12, not {self.month}")

    @property
    def years(self) -> range:
        """The years covered by the gap-filled monthly reports."""
        if self.year is not None:
            return range(self.year, self.year + 1)
        return range(
            self.today.year - self.years_around, self.today.year + self.years_around + 1
        )

    @property
    def detail_year(self) -> int:
        """The year covered by the daily and cost centre series."""
        return self.today.year if self.year is None else self.year


DEFAULT_SETTINGS = ExtractionSettings()
UNFILTERED = ReportOptions()
