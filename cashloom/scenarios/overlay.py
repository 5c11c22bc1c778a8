"""Apply a scenario's monthly adjustments to the baseline cash reports."""

from datetime import date

from pyspark.sql import DataFrame

from cashloom.functions.expressions import columns, literal, named
from cashloom.functions.money import cast_to_total, ratio, total
from cashloom.operators.frames import union_by_name
from cashloom.reports.dues import MONTH_KEYS
from cashloom.reports.movements import CUMULATIVE_FRAME
from cashloom.reports.series import fill_missing_days


def monthly_adjustments(
    manual_series: DataFrame, renewal_series: DataFrame
) -> DataFrame:
    """Combine the manual and renewal series into one row per company and month."""
    return (
        union_by_name(
            manual_series.selectExpr(
                *MONTH_KEYS, "entradas AS manual_in", "saidas AS manual_out"
            ),
            renewal_series.selectExpr(*MONTH_KEYS, "entradas AS renewals"),
        )
        .groupBy(*MONTH_KEYS)
        .agg(
            *named(
                **{
                    name: total(name)
                    for name in ("manual_in", "manual_out", "renewals")
                }
            )
        )
    )


def _with_adjustments(baseline: DataFrame, adjustments: DataFrame) -> DataFrame:
    return baseline.join(adjustments, list(MONTH_KEYS), "left").withColumns(
        columns(
            extra_ent=cast_to_total("manual_in + renewals"),
            extra_sai=cast_to_total("manual_out"),
        )
    )


def summary_with_adjustments(summary: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Adjust the cash summary's inflows and outflows. The balance and runway are unchanged."""
    return _with_adjustments(summary, adjustments).selectExpr(
        *MONTH_KEYS,
        "saldo_atual",
        "extra_ent",
        "extra_sai",
        "entradas + extra_ent AS entradas",
        "saidas + extra_sai AS saidas",
        "liquido + extra_ent - extra_sai AS liquido",
        "runway",
        "funding_date",
    )


def horizon_with_adjustments(
    projection: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Return the adjusted four-month projection by component. The current month is not prorated."""
    return (
        projection.withColumnRenamed("liquido", "base_net")
        .join(adjustments, list(MONTH_KEYS), "left")
        .select(
            *MONTH_KEYS,
            "base_net",
            *named(
                manual_net=cast_to_total("manual_in - manual_out"),
                renewals=cast_to_total("renewals"),
            ),
        )
        .withColumns(columns(liquido="base_net + manual_net + renewals"))
    )


def monthly_series_with_adjustments(
    series: DataFrame, adjustments: DataFrame, today: date
) -> DataFrame:
    """Adjust the monthly series. Past months' adjustments affect the flows but not the balance."""
    balance_delta = (
        f"if(month_start >= {literal(today.replace(day=1))}, extra_ent - extra_sai, 0)"
    )
    window = "PARTITION BY empresa_id, year(month_start) ORDER BY month_start"
    return _with_adjustments(series, adjustments).selectExpr(
        *MONTH_KEYS,
        "entradas + extra_ent AS entradas",
        "saidas + extra_sai AS saidas",
        f"saldo + sum({balance_delta}) OVER ({window} {CUMULATIVE_FRAME}) AS saldo",
    )


def daily_series_with_adjustments(
    active_days: DataFrame, adjustments: DataFrame, today: date
) -> DataFrame:
    """Return the daily series with each month's adjustments spread evenly over its future days.

    On those days the running balance starts from today's balance, or from ``month_anchor`` in a
    later month.
    """
    over_clause = (
        f"OVER (PARTITION BY empresa_id, month_start ORDER BY data {CUMULATIVE_FRAME})"
    )
    is_future = f"data > {literal(today)}"
    opening_balance = f"coalesce(last(if({is_future}, NULL, saldo), true) {over_clause}, month_anchor)"
    running_balance = (
        f"{opening_balance} + sum(if({is_future}, entradas - saidas, 0)) {over_clause}"
    )
    days = fill_missing_days(
        _with_adjustments(
            active_days.withColumns(columns(carried=running_balance)), adjustments
        )
    )

    is_adjusted = f"{is_future} AND (extra_ent > 0 OR extra_sai > 0)"
    start_exclusive = f"greatest({literal(today)}, month_start - 1)"

    def prorate_daily(amount: str) -> str:
        return f"if({is_adjusted}, {ratio(amount, f'datediff(last_day(data), {start_exclusive})')}, 0)"

    cumulative_adjustment = (
        f"{prorate_daily('extra_ent - extra_sai')} * datediff(data, {start_exclusive})"
    )
    return days.selectExpr(
        "empresa_id",
        "data",
        f"entradas + {prorate_daily('extra_ent')} AS entradas",
        f"saidas + {prorate_daily('extra_sai')} AS saidas",
        f"if({is_adjusted}, carried, saldo) + {cumulative_adjustment} AS saldo",
    )
