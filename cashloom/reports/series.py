"""Monthly and daily cash series: realised cash up to the last payment, pending amounts after it."""

from datetime import date

from pyspark.sql import DataFrame

from cashloom.functions.dates import month_index, month_start, months_of_year
from cashloom.functions.expressions import columns, literal, named
from cashloom.functions.lists import non_null_values
from cashloom.functions.money import cast_to_total, zero_if_null, total
from cashloom.functions.statuses import IS_EXPENSE, IS_PENDING, IS_REVENUE
from cashloom.operators.frames import join_lookup, union_by_name
from cashloom.reports.filters import in_period, in_years
from cashloom.reports.movements import (
    UNBOUNDED_FRAME,
    COMPANY_DATE_WINDOW,
    CUMULATIVE_FRAME,
    propagate_balance,
)
from cashloom.reports.working_set import WorkingSet

REALISED_OR_PENDING = "book_pending IS NOT NULL OR last_payment IS NOT NULL"
AFTER_LAST_PAYMENT = "last_payment IS NULL OR data > last_payment"

# Monthly aggregates: realised cash, and pending amounts due after the last payment date.
MONTH_FLOWS = {
    "realised_in": total("realised_in"),
    "realised_out": total("realised_out"),
    "counted_in": total("pending_in", where=AFTER_LAST_PAYMENT),
    "counted_out": total("pending_out", where=AFTER_LAST_PAYMENT),
}


def _prepare_series_days(daily_flows: DataFrame) -> DataFrame:
    """Add the company's ``saldo_atual`` and ``last_payment`` to each ``report_days`` row.

    ``still_pending`` holds the pending amounts due after that payment.
    """
    return (
        propagate_balance(daily_flows)
        .withColumns(
            columns(
                last_payment=f"max(last_payment) OVER ({COMPANY_DATE_WINDOW} {UNBOUNDED_FRAME})"
            )
        )
        .withColumns(
            columns(still_pending="if(data > last_payment, book_pending, NULL)")
        )
    )


def _with_anchors(periods: DataFrame, date_col: str, today: date) -> DataFrame:
    """Add the reference balances ``month_anchor`` and ``year_anchor``.

    Only today's balance is known. A past period's anchor is its closing balance, derived by
    subtracting the cash realised since. A future period's anchor is its opening balance, derived
    by adding the amounts pending between the last payment and the start of the period.
    """

    def anchor_expr(period_col: str, current_period: str) -> str:
        window = f"PARTITION BY empresa_id ORDER BY {period_col}"
        total_realised = zero_if_null(
            f"sum(book_realised) OVER ({window} {UNBOUNDED_FRAME})"
        )
        cumulative_realised = zero_if_null(f"sum(book_realised) OVER ({window})")
        prior_pending = zero_if_null(
            f"sum(still_pending) OVER ({window} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        return cast_to_total(f"""saldo_atual + CASE
                WHEN {period_col} < {current_period} THEN {cumulative_realised} - {total_realised}
                WHEN {period_col} > {current_period} THEN {prior_pending}
                ELSE 0 END""")

    indexed_periods = periods.withColumns(
        columns(_month=month_index(date_col), _year=f"year({date_col})")
    )
    anchors = columns(
        month_anchor=anchor_expr("_month", month_index(literal(today))),
        year_anchor=anchor_expr("_year", str(today.year)),
    )
    return indexed_periods.withColumns(anchors).drop("_month", "_year")


def _series_columns(anchor_col: str, window: str) -> dict[str, str]:
    """Build inflow, outflow and running balance expressions, anchored where realised cash ends."""
    inflow = "(realised_in + counted_in)"
    outflow = "(realised_out + counted_out)"
    opening_balance = f"{anchor_col} - sum(realised_in - realised_out) OVER ({window} {UNBOUNDED_FRAME})"
    return {
        "entradas": cast_to_total(inflow),
        "saidas": cast_to_total(outflow),
        "saldo": cast_to_total(
            f"{opening_balance} + sum({inflow} - {outflow}) OVER ({window} {CUMULATIVE_FRAME})"
        ),
    }


def anchored_months(daily_flows: DataFrame, today: date, years: range) -> DataFrame:
    """Aggregate the ``report_days`` rows for ``years`` into monthly flows with balance anchors."""
    monthly_flows = (
        _prepare_series_days(daily_flows)
        .groupBy("empresa_id", *named(month_start=month_start("data")))
        .agg(
            *named(
                **MONTH_FLOWS,
                saldo_atual="max(saldo_atual)",
                last_payment="max(last_payment)",
                book_realised="sum(book_realised)",
                still_pending="sum(still_pending)",
            )
        )
    )
    return _with_anchors(monthly_flows, "month_start", today).where(
        in_years("month_start", years[0], years[-1])
    )


def monthly_series(monthly_flows: DataFrame) -> DataFrame:
    """Compute each year's inflows, outflows and month-end balances from ``anchored_months``.

    ``monthly_flows`` may omit months with no activity, except January. The missing months are
    generated last to keep them out of every shuffle.
    """
    window = "PARTITION BY empresa_id, year(month_start) ORDER BY month_start"
    series_cols = named(
        **_series_columns("year_anchor", window),
        silent=f"lead(month(month_start), 1, 13) OVER ({window}) - month(month_start) - 1",
    )
    return (
        monthly_flows.select("empresa_id", "month_start", *series_cols)
        .selectExpr("*", "explode(sequence(0, silent)) AS later")
        .selectExpr(
            "empresa_id",
            "add_months(month_start, later) AS month_start",
            "if(later = 0, entradas, 0) AS entradas",
            "if(later = 0, saidas, 0) AS saidas",
            "saldo",
        )
    )


def active_days(daily_flows: DataFrame, today: date, year: int) -> DataFrame:
    """Compute a sparse daily series for each month of ``year``: day 1 and the days with activity.

    Each row has its ``month_start`` and ``month_anchor``, and its balance is valid through
    ``until``, the day before the next row. Pending amounts count only after the last payment in
    the same month. ``daily_flows`` must be ``report_days`` rows with the year's payments at daily
    granularity.
    """
    window = "PARTITION BY empresa_id, month_start ORDER BY data"
    last_payment = (
        f"max(if(realised_in IS NULL, NULL, data)) OVER ({window} {UNBOUNDED_FRAME})"
    )
    return (
        _with_anchors(_prepare_series_days(daily_flows), "data", today)
        .where(in_period("data", year))
        .withColumns(columns(month_start=month_start("data")))
        .withColumns(columns(last_payment=last_payment))
        .withColumns(
            columns(
                realised_in=zero_if_null("realised_in"),
                realised_out=zero_if_null("realised_out"),
                counted_in=f"if({AFTER_LAST_PAYMENT}, {zero_if_null('pending_in')}, 0)",
                counted_out=f"if({AFTER_LAST_PAYMENT}, {zero_if_null('pending_out')}, 0)",
            )
        )
        .select(
            "empresa_id",
            "data",
            "month_start",
            "month_anchor",
            *named(
                **_series_columns("month_anchor", window),
                until=f"coalesce(lead(data) OVER ({window}) - 1, last_day(data))",
            ),
        )
    )


def fill_missing_days(sparse_series: DataFrame) -> DataFrame:
    """Fill the date gaps in ``active_days``. Done last to keep the new rows out of shuffles."""
    return (
        sparse_series.selectExpr(
            "*", "explode(sequence(0, datediff(until, data))) AS _later"
        )
        .withColumns(
            columns(
                data="date_add(data, _later)",
                entradas="if(_later = 0, entradas, 0)",
                saidas="if(_later = 0, saidas, 0)",
            )
        )
        .drop("until", "_later")
    )


def cost_centre_series(
    working_set: WorkingSet, year_anchors: DataFrame, year: int
) -> DataFrame:
    """Compute one year's monthly series for each company and cost-centre name.

    ``year_anchors`` provides ``year_anchor`` and ``last_payment``, which remain company-level
    values. An installment counts in all of its cost centres, a payment only in the first.
    """
    centre_keys = ["empresa_id", "centro"]
    centre_names = working_set.cost_centres.where("nome IS NOT NULL").selectExpr(
        "empresa_id", "nome AS centro"
    )
    month_spine = join_lookup(
        centre_names.distinct(), year_anchors, ["empresa_id"], "inner"
    ).selectExpr(
        *centre_keys,
        "year_anchor",
        "last_payment",
        f"explode({months_of_year(str(year))}) AS data",
    )
    pending = working_set.ledger.where(IS_PENDING).selectExpr(
        "empresa_id",
        f"explode(array_distinct({non_null_values('centros_de_custo', 'nome')})) AS centro",
        "data_vencimento AS data",
        f"CASE WHEN {IS_REVENUE} THEN nao_pago END AS pending_in",
        f"CASE WHEN {IS_EXPENSE} THEN nao_pago END AS pending_out",
    )
    realised = (
        working_set.realised_cash(by=["centro_custo_nome"])
        .withColumnRenamed("centro_custo_nome", "centro")
        .where("centro IS NOT NULL")
    )

    amount_cols = ("realised_in", "realised_out", "pending_in", "pending_out")
    daily_flows = (
        union_by_name(month_spine, pending, realised)
        .where(in_period("data", year))
        .groupBy(*centre_keys, "data")
        .agg(
            *named(**{name: f"sum({name})" for name in amount_cols}),
            *named(year_anchor="max(year_anchor)", last_payment="max(last_payment)"),
        )
    )
    centre_window = "PARTITION BY empresa_id, centro"
    series_exprs = _series_columns(
        "year_anchor", f"{centre_window} ORDER BY month_start"
    )
    return (
        daily_flows.withColumns(
            columns(last_payment=f"max(last_payment) OVER ({centre_window})")
        )
        .groupBy(*centre_keys, *named(month_start=month_start("data")))
        .agg(*named(**MONTH_FLOWS, year_anchor="max(year_anchor)"))
        .where("year_anchor IS NOT NULL")
        .select(*centre_keys, "month_start", *named(**series_exprs))
    )
