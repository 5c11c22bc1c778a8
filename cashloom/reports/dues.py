"""Installment aggregations by due date: monthly totals and overdue aging."""

from datetime import date

from pyspark.sql import DataFrame

from cashloom.functions.dates import month_start
from cashloom.functions.expressions import columns, literal, named
from cashloom.functions.money import total
from cashloom.functions.statuses import IS_EXPENSE, IS_OPEN, IS_REVENUE
from cashloom.operators.periods import fill_missing_months

MONTH_KEYS = ("empresa_id", "month_start")

AGING_BUCKETS = {
    "days_1_30": "age <= 30",
    "days_31_60": "age BETWEEN 31 AND 60",
    "days_61_90": "age BETWEEN 61 AND 90",
    "days_over_90": "age > 90",
}


def with_due_month(installments: DataFrame) -> DataFrame:
    """Drop installments with a null due date and add the due month as ``month_start``."""
    dated_df = installments.where("data_vencimento IS NOT NULL")
    return dated_df.withColumns(columns(month_start=month_start("data_vencimento")))


def due_totals(ledger: DataFrame) -> DataFrame:
    """Sum ``receivable`` and ``payable`` amounts by company and due month, regardless of status."""
    return (
        with_due_month(ledger)
        .groupBy(*MONTH_KEYS)
        .agg(
            *named(
                receivable=total("total", IS_REVENUE),
                payable=total("total", IS_EXPENSE),
            )
        )
    )


def due_series(ledger: DataFrame) -> DataFrame:
    """Return monthly due totals, gap-filled to full years, with a year-to-date net total."""
    ytd_net = (
        "sum(receivable - payable) OVER (PARTITION BY empresa_id, ano ORDER BY mes)"
    )
    return fill_missing_months(
        due_totals(ledger), ["empresa_id"], ["receivable", "payable"]
    ).select(
        *MONTH_KEYS,
        *named(entradas="receivable", saidas="payable", saldo_acumulado=ytd_net),
    )


def overdue_aging(ledger: DataFrame, today: date) -> DataFrame:
    """Sum overdue amounts into aging buckets for each client and supplier."""
    counterparty_id = f"coalesce(if({IS_REVENUE}, cliente_id, fornecedor_id), '')"
    return (
        ledger.where(
            f"data_vencimento < {literal(today)} AND {IS_OPEN} AND nao_pago <> 0"
        )
        .withColumns(columns(age=f"datediff({literal(today)}, data_vencimento)"))
        .groupBy("empresa_id", "tipo_evento", *named(party_id=counterparty_id))
        .agg(
            *named(
                installments="count(*)",
                oldest_due="min(data_vencimento)",
                **{
                    bucket: total("nao_pago", where=condition)
                    for bucket, condition in AGING_BUCKETS.items()
                },
                overdue=total("nao_pago"),
            )
        )
    )
