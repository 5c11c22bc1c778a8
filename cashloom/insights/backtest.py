"""Backtest the cash flow projections of past daily runs against actuals."""

from datetime import date

from pyspark.sql import DataFrame

from cashloom.functions.dates import month_start
from cashloom.functions.expressions import columns, literal, named
from cashloom.functions.money import cast_to_total
from cashloom.functions.statuses import IS_EXPENSE, IS_PENDING, IS_REVENUE
from cashloom.ingest import raw_layer
from cashloom.ingest.extraction import Extraction
from cashloom.operators.frames import join_lookup, union_by_name
from cashloom.reports.dues import MONTH_KEYS
from cashloom.reports.summary import HORIZON_MONTHS
from cashloom.reports.working_set import WorkingSet
from cashloom.settings import RUN_KEYS
from cashloom.star.payments import weighted_flow
from cashloom.star.schema import StarSchema
from cashloom.star.scope import RUN_SCOPE


def backtest_forecast(
    history: Extraction, working_set: WorkingSet, today: date
) -> DataFrame:
    """Compare each past run's projection, built from its own items, with the current actuals in
    ``working_set``. Return both and their ``net_error`` for each completed month of the horizon.
    """
    horizon = (
        history.pages.select(*RUN_KEYS)
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {HORIZON_MONTHS - 1})) AS months_ahead")
        .selectExpr(
            "*",
            f"add_months({month_start('data_execucao')}, months_ahead) AS month_start",
        )
        .where(f"last_day(month_start) < {literal(today)}")
    )
    month = named(month_start=month_start("data"))
    projected = (
        _get_expected_cash(history)
        .groupBy(*RUN_KEYS, *month)
        .agg(*named(projected_in="sum(money_in)", projected_out="sum(money_out)"))
    )
    realised = (
        working_set.realised_cash()
        .groupBy("empresa_id", *month)
        .agg(*named(realised_in="sum(realised_in)", realised_out="sum(realised_out)"))
    )
    amounts = ("projected_in", "projected_out", "realised_in", "realised_out")
    return (
        join_lookup(
            horizon.join(projected, [*RUN_KEYS, "month_start"], "left"),
            realised,
            MONTH_KEYS,
        )
        .select(
            *RUN_KEYS,
            "month_start",
            "months_ahead",
            *named(**{x: cast_to_total(x) for x in amounts}),
        )
        .withColumns(
            columns(
                net_error="realised_in - realised_out - projected_in + projected_out"
            )
        )
    )


def _get_expected_cash(history: Extraction) -> DataFrame:
    """Return cash flows as of each run: realised before the run date, pending from that date on."""
    raw_tables: dict[str, DataFrame] = {}
    for table in (
        "contas_receber",
        "contas_pagar",
        raw_layer.FOLLOW_UP_TABLE,
        "baixas",
    ):
        raw_tables[table] = raw_layer.raw_table(table, history, raw_tables)
    star = StarSchema(raw_tables, RUN_SCOPE)
    paid = weighted_flow(star.payments, star.ledger, keys=RUN_KEYS).where(
        "data_fluxo < data_execucao"
    )
    pending = star.ledger.where(f"{IS_PENDING} AND data_vencimento >= data_execucao")
    return union_by_name(
        paid.select(
            *RUN_KEYS,
            *named(
                data="data_fluxo",
                money_in="valor_liquido * receivable_rows",
                money_out="valor_liquido * payable_rows",
            ),
        ),
        pending.select(
            *RUN_KEYS,
            *named(
                data="data_vencimento",
                money_in=f"if({IS_REVENUE}, nao_pago, 0)",
                money_out=f"if({IS_EXPENSE}, nao_pago, 0)",
            ),
        ),
    )
