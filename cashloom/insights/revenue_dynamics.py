"""Monthly recurring revenue (MRR) movements and trend forecasting."""

from datetime import date

from pyspark.sql import DataFrame

from cashloom.functions.dates import month_index, month_start
from cashloom.functions.expressions import columns, literal, named
from cashloom.functions.money import ratio, total
from cashloom.reports.summary import HORIZON_MONTHS
from cashloom.star.contracts import IS_BILLED_SALE

MIN_HISTORY_MONTHS = 3


def compute_churn_movements(sales: DataFrame) -> DataFrame:
    """Split each month's change in contract revenue into new, expansion, contraction and churn.

    A contract counts as having revenue in a month if its sales for that month sum to more than 0.
    """
    contract_window = "OVER (PARTITION BY empresa_id, id_contrato ORDER BY billed_in)"
    monthly_revenue = (
        sales.where(IS_BILLED_SALE)
        .groupBy("empresa_id", "id_contrato", *named(billed_in=month_start("data")))
        .agg(*named(revenue="sum(total)"))
        .where("revenue > 0")
        .withColumns(
            columns(
                continues=f"lag(billed_in) {contract_window} <=> add_months(billed_in, -1)",
                goes_on=f"lead(billed_in) {contract_window} <=> add_months(billed_in, 1)",
                last_revenue=f"lag(revenue) {contract_window}",
            )
        )
    )
    billed_row = "billed_in, if(continues, last_revenue, 0), revenue"
    churn_row = (
        "if(goes_on, NULL, add_months(billed_in, 1)), revenue, least(revenue, 0)"
    )
    return (
        monthly_revenue.selectExpr(
            "empresa_id",
            f"stack(2, {billed_row}, {churn_row}) AS (month_start, before, after)",
        )
        .where("month_start IS NOT NULL")
        .groupBy("empresa_id", "month_start")
        .agg(
            *named(
                opening=total("before"),
                gained=total("after", where="before = 0"),
                expanded=total("after - before", where="before > 0 AND after > before"),
                reduced=total("before - after", where="after > 0 AND after < before"),
                lost=total("before", where="after = 0"),
                closing=total("after"),
                lost_contracts="count_if(after = 0)",
            )
        )
    )


def forecast_revenue_trend(sales: DataFrame, today: date) -> DataFrame:
    """Fit a least-squares line to each company's full months and extrapolate over the horizon.

    Months are evenly spaced, so the fit only needs the month count, total revenue and revenue
    weighted by age in months. Months without sales contribute nothing to either sum, so no gap
    filling is needed. Both sums are exact.
    """
    this_month = literal(today.replace(day=1))
    age = f"({month_index(this_month)} - {month_index('data')})"
    slope = ratio(
        "6 * (months + 1) * revenue - 12 * aged_revenue", "pow(months, 3) - months"
    )
    forecast = f"{ratio('revenue', 'months')} + slope * (ahead + (months + 1) / 2)"
    return (
        sales.where(f"data < {this_month}")
        .groupBy("empresa_id")
        .agg(
            *named(
                months=f"max({age})",
                revenue=total("total"),
                aged_revenue=total(f"total * {age}"),
            )
        )
        .where(f"months >= {MIN_HISTORY_MONTHS}")
        .withColumns(columns(slope=slope))
        .selectExpr("*", f"explode(sequence(0, {HORIZON_MONTHS - 1})) AS ahead")
        .selectExpr(
            "empresa_id",
            f"add_months({this_month}, ahead) AS month_start",
            "months AS history_months",
            "slope",
            f"greatest({forecast}, 0) AS forecast_mrr",
        )
    )
