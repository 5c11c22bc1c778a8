"""Monthly cash metrics as of today: realised cash through yesterday and amounts due from today."""

from datetime import date

from pyspark.sql import DataFrame

from cashloom.functions.dates import month_range, month_start
from cashloom.functions.expressions import literal, named
from cashloom.functions.money import total
from cashloom.reports.filters import in_years
from cashloom.reports.movements import (
    UNBOUNDED_FRAME,
    CUMULATIVE_FRAME,
    with_required_days,
)

HORIZON_MONTHS = 4


def _expected_flow_expr(direction: str, today: date) -> str:
    return total(
        f"if(data < {literal(today)}, realised_{direction}, pending_{direction})"
    )


def monthly_figures(daily_flows: DataFrame, today: date, years: range) -> DataFrame:
    """Compute headline and card metrics per month of ``years`` for each company with a balance.

    ``daily_flows`` holds movements, with the company's ``saldo_atual`` on the first of those
    months. Open amounts are cumulative from today to month end, so they include earlier months.
    Spark prunes the aggregates and windows of any metrics that a report does not select.
    """
    is_upcoming = f"data >= {literal(today)}"
    is_overdue = f"data < {literal(today)}"
    monthly_totals = daily_flows.groupBy(
        "empresa_id", *named(month_start=month_start("data"))
    ).agg(
        *named(
            balance="max(saldo_atual)",
            entradas=_expected_flow_expr("in", today),
            saidas=_expected_flow_expr("out", today),
            rec_realizado=total("realised_in"),
            des_realizado=total("realised_out"),
            ahead_in=total("open_in", where=is_upcoming),
            ahead_out=total("open_out", where=is_upcoming),
            overdue_in=total("book_open_in", where=is_overdue),
            overdue_out=total("book_open_out", where=is_overdue),
        )
    )
    window = "PARTITION BY empresa_id ORDER BY month_start"
    derived_cols = named(
        saldo_atual=f"max(balance) OVER ({window} {UNBOUNDED_FRAME})",
        liquido="entradas - saidas",
        rec_aberto=f"sum(ahead_in) OVER ({window} {CUMULATIVE_FRAME})",
        des_aberto=f"sum(ahead_out) OVER ({window} {CUMULATIVE_FRAME})",
        cr_vencidas=f"sum(overdue_in) OVER ({window} {UNBOUNDED_FRAME})",
        cp_vencidas=f"sum(overdue_out) OVER ({window} {UNBOUNDED_FRAME})",
    )
    return monthly_totals.select("*", *derived_cols).where(
        f"saldo_atual IS NOT NULL AND {in_years('month_start', years[0], years[-1])}"
    )


def horizon_projection(
    movements: DataFrame, balances: DataFrame, today: date
) -> DataFrame:
    """Project non-cumulative net cash flow for the current month and each of the next three."""
    start_date = literal(today.replace(day=1))
    end_date = f"last_day(add_months({start_date}, {HORIZON_MONTHS - 1}))"
    horizon_movements = movements.where(f"data BETWEEN {start_date} AND {end_date}")
    net_flow = (
        f"{_expected_flow_expr('in', today)} - {_expected_flow_expr('out', today)}"
    )
    return (
        with_required_days(
            horizon_movements, balances, month_range(start_date, end_date)
        )
        .groupBy("empresa_id", *named(month_start=month_start("data")))
        .agg(*named(liquido=net_flow, has_balance="count(saldo_atual) > 0"))
        .where("has_balance")
        .drop("has_balance")
    )
