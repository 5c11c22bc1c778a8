"""Date parsing and formatting, month arithmetic and month names."""

from cashloom.functions.expressions import sql_literals

# Portuguese month names and abbreviations, spelled as the reports show them.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Marco",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
MONTH_ABBREVIATIONS = (
    "jan",
    "fev",
    "mar",
    "abr",
    "mai",
    "jun",
    "jul",
    "ago",
    "set",
    "out",
    "nov",
    "dez",
)

DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}"


def read_date(text: str) -> str:
    """Parse the first ten characters as a yyyy-MM-dd date, returning null if invalid."""
    return f"CASE WHEN {text} RLIKE r'{DATE_PATTERN}' THEN try_cast(left({text}, 10) AS DATE) END"


def read_timestamp(text: str) -> str:
    """Parse an ISO datetime string as TIMESTAMP_NTZ, returning null if invalid."""
    return f"CASE WHEN {text} RLIKE r'{DATE_PATTERN}' THEN try_cast({text} AS TIMESTAMP_NTZ) END"


def month_start(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'MM')"


def month_index(date_expr: str) -> str:
    """Return a sequential month index that is continuous across years."""
    return f"(year({date_expr}) * 12 + month({date_expr}))"


def month_span(start_date: str, end_date: str) -> str:
    """Count the calendar months between two dates, inclusive."""
    return f"({month_index(end_date)} - {month_index(start_date)} + 1)"


def month_range(start_date: str, end_date: str) -> str:
    """Return the start of each month in an inclusive range, or null for reversed or null bounds."""
    offsets = f"sequence(0, {month_span(start_date, end_date)} - 1)"
    return (
        f"CASE WHEN {start_date} <= {end_date} "
        f"THEN transform({offsets}, step -> add_months({month_start(start_date)}, step)) END"
    )


def months_of_year(year: str) -> str:
    """Return the start dates of the twelve months of a year."""
    return f"transform(sequence(1, 12), number -> make_date({year}, number, 1))"


def year_month(date_expr: str) -> str:
    """Format a date as yyyy-MM."""
    return f"date_format({date_expr}, 'yyyy-MM')"


def format_date(date_expr: str) -> str:
    """Format a date as dd/MM/yyyy."""
    return f"date_format({date_expr}, 'dd/MM/yyyy')"


def month_name(month_number: str, names: tuple[str, ...] = MONTH_NAMES) -> str:
    """Return the name for a month number (1-12)."""
    return f"element_at(array({sql_literals(names)}), {month_number})"
