"""Reconcile installment paid amounts with recorded payments."""

from pyspark.sql import DataFrame

from cashloom.functions.expressions import columns, named
from cashloom.functions.money import cast_to_total, zero_if_null

FINDING_EXPR = """CASE WHEN payment_count = 0 THEN 'no_payment'
                  WHEN difference > 0 THEN 'over'
                  WHEN difference < 0 THEN 'under' END"""


def find_unreconciled_installments(
    candidates_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Return candidate installments whose payments are missing or do not sum to ``pago``."""
    join_keys = ["empresa_id", "id_parcela"]
    payment_totals_df = payments_df.groupBy(*join_keys).agg(
        *named(payment_count="count(*)", payments_total="sum(valor_baixa)")
    )
    return (
        candidates_df.select(*join_keys, "tipo_evento_financeiro", "pago")
        .join(payment_totals_df, join_keys, "left")
        .withColumns(
            columns(
                pago=zero_if_null("pago"),
                payment_count=zero_if_null("payment_count"),
                payments_total=cast_to_total("payments_total"),
                difference=f"{cast_to_total('payments_total')} - {zero_if_null('pago')}",
            )
        )
        .withColumns(columns(finding=FINDING_EXPR))
        .where("finding IS NOT NULL")
    )
