"""Payment delay statistics and late payment risk. Cash projections assume on-time payment."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from cashloom.functions.expressions import columns, literal, named
from cashloom.functions.statuses import EXPENSE, REVENUE
from cashloom.operators.frames import join_lookup
from cashloom.session import materialize
from cashloom.star.installments import get_latest_versions
from cashloom.star.payments import weighted_flow

PERCENTILES = (50, 90, 99)

HELD_OUT_MONTHS = 3
# Weight of the parent level's late rate, as a pseudo-count of receivables. Late rates vary
# widely between clients, but little between companies once client mix is accounted for.
CLIENT_PRIOR_WEIGHT = 2
COMPANY_PRIOR_WEIGHT = 500


def compute_delay_quantiles(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute percentiles of the days from due date to payment, by company and event type.

    Delays are whole days, so a histogram is a compact, mergeable summary with exact quantiles.
    """
    unpivot_expr = f"stack(2, '{REVENUE}', receivable_rows, '{EXPENSE}', payable_rows)"
    histogram = (
        weighted_flow(payments, ledger, by=["data_vencimento_origem"])
        .where("data_vencimento_origem IS NOT NULL")
        .selectExpr("*", f"{unpivot_expr} AS (tipo_evento, copies)")
        .where("copies > 0")
        .withColumns(columns(delay="datediff(data_fluxo, data_vencimento_origem)"))
        .groupBy("empresa_id", "tipo_evento", "delay")
        .agg(*named(payments="sum(payment_rows * copies)"))
    )
    partition_clause = "PARTITION BY empresa_id, tipo_evento"
    quantiles = {
        f"p{percentile}": f"min(if(100 * so_far >= {percentile} * in_all, delay, NULL))"
        for percentile in PERCENTILES
    }
    return (
        histogram.withColumns(
            columns(
                so_far=f"sum(payments) OVER ({partition_clause} ORDER BY delay)",
                in_all=f"sum(payments) OVER ({partition_clause})",
            )
        )
        .groupBy("empresa_id", "tipo_evento")
        .agg(*named(payment_count="sum(payments)", **quantiles))
    )


def _smoothed_late_rate(prior: str, weight: int) -> str:
    return (
        f"(coalesce(missed, 0) + {weight} * {prior}) / (coalesce(seen, 0) + {weight})"
    )


def score_late_payment_risk(
    receivables: DataFrame, payments: DataFrame, today: date, follow_up_days: int
) -> DataFrame:
    """Estimate the probability that each receivable has no payment by its due date.

    Receivables due in the last three full months form the holdout set and are returned with both
    a score and the true label ``late``. Later ones only get a score. The model is trained on
    earlier receivables, limited to the lookback window for which payments are fetched.

    The model is a hierarchical beta-binomial. Each client's late rate is shrunk towards its
    company's rate, and that towards the global rate. Shorter histories are shrunk more.
    """
    this_month = literal(today.replace(day=1))
    holdout_start = f"add_months({this_month}, -{HELD_OUT_MONTHS})"
    first_payments = payments.groupBy("empresa_id", *named(id="id_parcela")).agg(
        *named(first_paid="min(data_pagamento)")
    )
    labelled = materialize(
        get_latest_versions(receivables)
        .where(f"data_vencimento >= {literal(today - timedelta(days=follow_up_days))}")
        .join(first_payments, ["empresa_id", "id"], "left")
        .selectExpr(
            "empresa_id",
            "id",
            "cliente_id",
            "data_vencimento",
            "coalesce(first_paid > data_vencimento, true) AS late",
        )
    )

    training = labelled.where(f"data_vencimento < {holdout_start}")
    count_exprs = named(missed="count_if(late)", seen="count(*)")
    n_late, n_total = training.agg(*count_exprs).first()
    global_rate = f"{(n_late + 1) / (n_total + 2)}D"
    company_rates = (
        training.groupBy("empresa_id")
        .agg(*count_exprs)
        .selectExpr(
            "empresa_id",
            f"{_smoothed_late_rate(global_rate, COMPANY_PRIOR_WEIGHT)} AS company_share",
        )
    )
    client_counts = training.groupBy("empresa_id", "cliente_id").agg(*count_exprs)

    scored = labelled.where(f"data_vencimento >= {holdout_start}")
    scored = join_lookup(scored, company_rates, ["empresa_id"])
    scored = join_lookup(scored, client_counts, ["empresa_id", "cliente_id"])
    return scored.select(
        "empresa_id",
        "id",
        *named(
            late=f"if(data_vencimento < {this_month}, late, NULL)",
            risk=_smoothed_late_rate(
                f"coalesce(company_share, {global_rate})", CLIENT_PRIOR_WEIGHT
            ),
        ),
    )
