"""Receivable and payable facts, and the selection of installments for follow-up."""

from pyspark.sql import DataFrame

from cashloom.functions import statuses
from cashloom.functions.dates import year_month
from cashloom.functions.expressions import columns, coalesce_fields, literal
from cashloom.functions.money import AMOUNT_TYPE, zero_if_null, parse_amount
from cashloom.functions.statuses import EXPENSE, REVENUE
from cashloom.operators.frames import union_by_name, with_missing_columns
from cashloom.operators.ranking import first_per_key
from cashloom.star.scope import Scope

# Source fields for each amount, in order of precedence.
AMOUNT_FIELDS = {
    "valor_documento": (
        "valor_composicao_valor_bruto",
        "valor_bruto",
        "valor",
        "valor_original",
        "valor_previsto",
    ),
    "valor_desconto": ("valor_composicao_desconto", "desconto"),
    "valor_juros": ("valor_composicao_juros", "juros"),
    "valor_multa": ("valor_composicao_multa", "multa"),
    "valor_pago_total": ("valor_pago", "baixas_valor_composicao_valor_bruto"),
}

# Candidate columns for the installment id, in order of precedence.
ID_COLUMNS = ("id_parcela", "id", "parcela_id")

FOLLOW_UP_COLUMNS = {
    "status": "STRING",
    "data_vencimento": "DATE",
    "data_pagamento": "DATE",
    "pago": AMOUNT_TYPE,
}


def union_receivables_and_payables(
    receivables: DataFrame, payables: DataFrame, type_column: str = "tipo_evento"
) -> DataFrame:
    """Union raw receivables and payables, recording each row's event type in ``type_column``."""
    return union_by_name(
        receivables.selectExpr("*", f"'{REVENUE}' AS {type_column}"),
        payables.selectExpr("*", f"'{EXPENSE}' AS {type_column}"),
    )


def get_latest_versions(installments: DataFrame) -> DataFrame:
    """Return the latest version of each installment, given either receivables or payables."""
    return first_per_key(installments, ["empresa_id", "id"], ["atualizado_em DESC"])


def installment_fact(
    installments: DataFrame, event_type: str, scope: Scope
) -> DataFrame:
    """Add the coalesced and signed amounts, the normalised status and the overdue flag.

    Source fields are coalesced before parsing, so an unparseable amount becomes null
    instead of falling back to a less reliable field.
    """
    amounts = {
        name: parse_amount(coalesce_fields(fields))
        for name, fields in AMOUNT_FIELDS.items()
    }
    is_never_overdue = statuses.is_status_in("status", statuses.NEVER_OVERDUE_STATUSES)
    return installments.withColumns(
        columns(tipo_evento=literal(event_type), **amounts)
    ).withColumns(
        columns(
            valor_documento_sinal=statuses.signed_amount(
                zero_if_null("valor_documento"), "tipo_evento"
            ),
            valor_pago_sinal=statuses.signed_amount(
                zero_if_null("valor_pago_total"), "tipo_evento"
            ),
            status_normalizado=statuses.normalise_status("status"),
            esta_vencido=f"coalesce(data_vencimento < {scope.today} AND NOT {is_never_overdue}, false)",
        )
    )


def committed_flow(ledger: DataFrame) -> DataFrame:
    """Return every installment fact, paid or not, as a signed cash flow on its due date."""
    return ledger.withColumns(
        columns(data_fluxo="data_vencimento", valor_fluxo="valor_documento_sinal")
    )


def with_ledger_months(ledger: DataFrame) -> DataFrame:
    """Add the accrual and due months to installment facts."""
    return ledger.withColumns(
        columns(
            ano_mes_competencia=year_month("data_competencia"),
            ano_mes_vencimento=year_month("data_vencimento"),
        )
    )


def recent_installments(
    receivables: DataFrame, payables: DataFrame, scope: Scope, follow_up_days: int
) -> DataFrame:
    """Return installments with a payment date, or due no more than ``follow_up_days`` days ago.

    Matching rows are deduplicated by ``id_parcela``, preferring receivables over payables and
    breaking ties by source order.
    """
    type_column = "tipo_evento_financeiro"
    recent = union_receivables_and_payables(
        _with_installment_id(receivables), _with_installment_id(payables), type_column
    ).where(
        "id_parcela IS NOT NULL AND (data_pagamento IS NOT NULL "
        f"OR data_vencimento >= date_sub({scope.today}, {follow_up_days}))"
    )
    order_by = [f"{type_column} = '{EXPENSE}'", *scope.installment_order]
    return first_per_key(recent, [*scope.keys, "id_parcela"], order_by)


def _with_installment_id(installments: DataFrame) -> DataFrame:
    id_column = next(
        (name for name in ID_COLUMNS if name in installments.columns), None
    )
    if id_column is None:
        raise ValueError(f"Installments need one of the id columns {ID_COLUMNS}")
    return with_missing_columns(installments, FOLLOW_UP_COLUMNS).withColumns(
        columns(id_parcela=f"CAST({id_column} AS STRING)")
    )


def payment_candidates(installments: DataFrame) -> DataFrame:
    """Filter recent installments to the fully or partly paid ones, which have payments to fetch."""
    return installments.where(
        f"{statuses.is_status_in('status', statuses.PAID_STATUSES)} OR pago > 0"
    )
