"""Cash movements by company and day, the shared input for all cash reports.

Each movement has a company, a date (``data``) and a subset of these amounts; the rest are null.

``realised_in``, ``realised_out``
    Net cash from the payments that match the filters.
``pending_in``, ``pending_out``, ``open_in``, ``open_out``
    Unpaid amounts of the pending and open installments, respectively, that match the filters.
``book_realised``, ``book_pending``, ``book_open_in``, ``book_open_out``
    Unfiltered equivalents, since filters do not apply to bank balances. The first two are net.

Every payment also records its date in ``last_payment``, whether or not it matches the filters.

Movements are aggregated by day before any per-company window function runs, so each window
partition has at most one row per calendar day regardless of company size.
"""

from datetime import date

from pyspark.sql import DataFrame

from cashloom.functions.dates import month_range, month_start
from cashloom.functions.expressions import columns, literal, named
from cashloom.functions.money import zero_if_null, total
from cashloom.functions.statuses import (
    IS_EXPENSE,
    IS_OPEN,
    IS_PENDING,
    IS_REVENUE,
    signed_amount,
)
from cashloom.operators.frames import repartition_for_fanout, union_by_name
from cashloom.reports.filters import Selection
from cashloom.reports.working_set import WorkingSet

DAY_KEYS = ("empresa_id", "data")

COMPANY_DATE_WINDOW = "PARTITION BY empresa_id ORDER BY data"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

# When no filters are set, the book_* amounts can be derived from the other columns.
UNFILTERED_BOOK_AMOUNTS = {
    "book_realised": "realised_in - realised_out",
    "book_pending": "coalesce(pending_in - pending_out, pending_in, -pending_out)",
    "book_open_in": "open_in",
    "book_open_out": "open_out",
}


def company_balances(balances: DataFrame) -> DataFrame:
    """Sum ``saldo_atual`` across each company's bank accounts."""
    return balances.groupBy("empresa_id").agg(*named(saldo_atual=total("saldo_atual")))


def installment_movements(ledger: DataFrame, selection: Selection) -> DataFrame:
    """Return each open installment's unpaid amount as a movement on its due date."""
    unpaid_amount = zero_if_null("nao_pago")

    def unpaid_if(*conditions: str) -> str:
        return f"CASE WHEN {' AND '.join(conditions)} THEN {unpaid_amount} END"

    return (
        selection.mark_installments(ledger)
        .where(f"{IS_OPEN} AND data_vencimento IS NOT NULL")
        .select(
            "empresa_id",
            *named(
                data="data_vencimento",
                pending_in=unpaid_if("selected", IS_PENDING, IS_REVENUE),
                pending_out=unpaid_if("selected", IS_PENDING, IS_EXPENSE),
                open_in=unpaid_if("selected", IS_REVENUE),
                open_out=unpaid_if("selected", IS_EXPENSE),
                book_pending=f"CASE WHEN {IS_PENDING} THEN {signed_amount(unpaid_amount, 'tipo_evento')} END",
                book_open_in=unpaid_if(IS_REVENUE),
                book_open_out=unpaid_if(IS_EXPENSE),
            ),
        )
    )


def payment_movements(working_set: WorkingSet, selection: Selection) -> DataFrame:
    """Return realised cash movements by payment date."""
    return selection.mark_realised(
        working_set.realised_cash(by=selection.realised_columns)
    ).select(
        *DAY_KEYS,
        *named(
            realised_in="CASE WHEN selected THEN realised_in END",
            realised_out="CASE WHEN selected THEN realised_out END",
            book_realised="realised_in - realised_out",
            last_payment="data",
        ),
    )


def cash_movements(working_set: WorkingSet, selection: Selection) -> DataFrame:
    """Union the payment and installment movements."""
    return union_by_name(
        payment_movements(working_set, selection),
        installment_movements(working_set.ledger, selection),
    )


def aggregate_by_day(movements: DataFrame) -> DataFrame:
    """Aggregate movements to one row per company and day."""
    agg_exprs = {
        name: f"max({name})" if name == "last_payment" else f"sum({name})"
        for name in movements.columns
        if name not in DAY_KEYS
    }
    return movements.groupBy(*DAY_KEYS).agg(*named(**agg_exprs))


def with_required_days(
    movements: DataFrame, balances: DataFrame, required_dates: str
) -> DataFrame:
    """Append a placeholder row with ``saldo_atual`` for each company and required date.

    ``required_dates`` is a SQL array expression. The union fills date gaps in a report and adds
    the balance to the movements without a join.
    """
    date_spine_df = repartition_for_fanout(balances).selectExpr(
        "empresa_id", "saldo_atual", f"explode({required_dates}) AS data"
    )
    return union_by_name(movements, date_spine_df)


def report_days(
    movements: DataFrame, balances: DataFrame, years: range, daily_condition: str
) -> DataFrame:
    """Aggregate movements by date, adding ``saldo_atual`` on each month start in ``years``.

    Pending amounts stay at daily grain for comparison with the last payment date. Movements that
    match ``daily_condition`` also keep their date. The rest are rolled up to their month start.
    """
    date_expr = f"if(book_pending IS NOT NULL OR {daily_condition}, data, {month_start('data')})"
    mixed_grain_df = movements.withColumns(columns(data=date_expr))
    return aggregate_by_day(
        with_required_days(mixed_grain_df, balances, month_starts(years))
    )


def propagate_balance(daily_df: DataFrame) -> DataFrame:
    """Propagate each company's ``saldo_atual`` to all its rows, dropping companies without one."""
    balance_expr = f"max(saldo_atual) OVER ({COMPANY_DATE_WINDOW} {UNBOUNDED_FRAME})"
    return daily_df.withColumns(columns(saldo_atual=balance_expr)).where(
        "saldo_atual IS NOT NULL"
    )


def company_days(
    movements: DataFrame, balances: DataFrame, required_dates: str
) -> DataFrame:
    """Return daily movements for companies that have a balance, with ``saldo_atual`` on each row."""
    return propagate_balance(
        aggregate_by_day(with_required_days(movements, balances, required_dates))
    )


def month_starts(years: range) -> str:
    """Build a SQL array expression with the first day of every month in ``years``."""
    return month_range(literal(date(years[0], 1, 1)), literal(date(years[-1], 12, 1)))
