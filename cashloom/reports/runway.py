"""Cash runway and projected balances per company. Filters never apply to these metrics."""

from datetime import date

from pyspark.sql import DataFrame

from cashloom.functions.dates import format_date, month_start
from cashloom.functions.expressions import columns, literal, named
from cashloom.functions.money import cast_to_total, format_compact_amount, zero_if_null
from cashloom.reports.filters import Selection
from cashloom.reports.movements import (
    UNBOUNDED_FRAME,
    COMPANY_DATE_WINDOW,
    DAY_KEYS,
    CUMULATIVE_FRAME,
    company_balances,
    company_days,
    installment_movements,
)
from cashloom.reports.working_set import WorkingSet

# Sentinel values reported for a company whose projected balance never turns negative.
INFINITE_RUNWAY = 999
NO_FUNDING_LABEL = "Sem previsao"

CHARTED_MONTHS = 6


def _get_unfiltered_inputs(working_set: WorkingSet) -> tuple[DataFrame, DataFrame]:
    return installment_movements(working_set.ledger, Selection()), company_balances(
        working_set.balances
    )


def _project_daily_balances(
    movements: DataFrame, balances: DataFrame, today: date
) -> DataFrame:
    """Return a projection row per company for today and each later due date.

    ``net_flow`` and ``projected`` are null on today's row if nothing is due today.
    """
    net_flows_df = movements.where(
        f"data >= {literal(today)} AND coalesce(book_open_in, book_open_out) IS NOT NULL"
    ).select(
        *DAY_KEYS,
        *named(
            net_flow=f"{zero_if_null('book_open_in')} - {zero_if_null('book_open_out')}"
        ),
    )
    daily_df = company_days(net_flows_df, balances, f"array({literal(today)})")
    running_balance = (
        f"saldo_atual + sum(net_flow) OVER ({COMPANY_DATE_WINDOW} {CUMULATIVE_FRAME})"
    )
    return daily_df.withColumns(
        columns(projected=f"if(net_flow IS NULL, NULL, {running_balance})")
    )


def projected_balance(working_set: WorkingSet, today: date) -> DataFrame:
    """Project the closing balance for each date with an open installment due, from today onwards."""
    return (
        _project_daily_balances(*_get_unfiltered_inputs(working_set), today)
        .where("net_flow IS NOT NULL")
        .select(
            *DAY_KEYS,
            *named(
                net_flow=cast_to_total("net_flow"), saldo=cast_to_total("projected")
            ),
        )
    )


def cash_runway(working_set: WorkingSet, today: date) -> DataFrame:
    """Return the first due date with a negative projected balance and the days until that date."""
    return compute_runway(*_get_unfiltered_inputs(working_set), today)


def compute_runway(movements: DataFrame, balances: DataFrame, today: date) -> DataFrame:
    """Compute ``cash_runway`` from precomputed movements and company balances."""
    funding_date = "min(CASE WHEN projected < 0 THEN data END)"
    return (
        _project_daily_balances(movements, balances, today)
        .groupBy("empresa_id")
        .agg(
            *named(
                saldo_atual="max(saldo_atual)",
                runway=f"coalesce(datediff({funding_date}, {literal(today)}), {INFINITE_RUNWAY})",
                funding_date=funding_date,
                funding_label=f"coalesce({format_date(funding_date)}, '{NO_FUNDING_LABEL}')",
            )
        )
    )


def month_end_balances(projected_balances: DataFrame) -> DataFrame:
    """Return the last ``projected_balance`` of each month for companies that run out of cash."""
    company_window = "PARTITION BY empresa_id ORDER BY month_start"
    return (
        projected_balances.groupBy(
            "empresa_id", *named(month_start=month_start("data"))
        )
        .agg(*named(saldo="max_by(saldo, data)", lowest="min(saldo)"))
        .withColumns(
            columns(
                month_number=f"row_number() OVER ({company_window})",
                lowest=f"min(lowest) OVER ({company_window} {UNBOUNDED_FRAME})",
            )
        )
        .where("lowest < 0")
        .withColumns(columns(charted=f"month_number <= {CHARTED_MONTHS}"))
        .drop("lowest")
    )


def balance_headline(working_set: WorkingSet) -> DataFrame:
    """Return each company's balance and last payment date, with formatted labels."""
    last_payments_df = working_set.payments.groupBy("empresa_id").agg(
        *named(last_payment="max(data_pagamento)")
    )
    return (
        company_balances(working_set.balances)
        .join(last_payments_df, "empresa_id", "left")
        .selectExpr(
            "empresa_id",
            "saldo_atual",
            f"{format_compact_amount('saldo_atual')} AS saldo_label",
            "last_payment",
            f"{format_date('last_payment')} AS last_payment_label",
        )
    )
