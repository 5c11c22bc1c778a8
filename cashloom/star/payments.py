"""Payment facts, and the realised cash flow derived by joining them to their installments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cashloom.functions import statuses
from cashloom.functions.dates import read_date
from cashloom.functions.expressions import columns, coalesce_fields, named
from cashloom.functions.lists import entry_count, first_non_null_value
from cashloom.functions.money import zero_if_null, parse_amount
from cashloom.functions.statuses import EXPENSE, REVENUE
from cashloom.operators.frames import (
    with_pushdown_barrier,
    skew_safe_left_join,
    join_lookup,
)
from cashloom.settings import COMPANY_KEYS

# Source fields for the payment date and amount, in order of precedence.
DAY_FIELDS = (
    "data_pagamento",
    "data_baixa",
    "data_recebimento",
    "data_liquidacao",
    "baixa_data_pagamento",
    "baixa_data_baixa",
)
AMOUNT_FIELDS = ("valor_composicao_valor_bruto", "valor_bruto", "valor")

# Installment columns that are joined onto payments with the suffix _origem.
ORIGIN_COLUMNS = (
    "descricao",
    "tipo_evento",
    "status",
    "data_vencimento",
    "data_competencia",
    "cliente_id",
    "cliente_nome",
    "fornecedor_id",
    "fornecedor_nome",
)


def payment_fact(payments: DataFrame) -> DataFrame:
    """Resolve each raw payment's date and gross amount, signed by the payment's own event type.

    The two raw columns whose names collide with derived ones are kept with the suffix _original.
    """
    return (
        payments.withColumnsRenamed(
            {
                name: f"{name}_original"
                for name in ("data_pagamento", "tipo_evento_financeiro")
            }
        )
        .withColumns(
            columns(
                tipo_evento_financeiro=statuses.normalise_status(
                    "tipo_evento_financeiro_original"
                ),
                data_pagamento=read_date(
                    coalesce_fields(["data_pagamento_original", *DAY_FIELDS[1:]])
                ),
                valor_baixa=zero_if_null(parse_amount(coalesce_fields(AMOUNT_FIELDS))),
                valor_liquido="valor_composicao_valor_liquido",
            )
        )
        .withColumns(
            columns(
                valor_baixa_sinal=statuses.signed_amount(
                    "valor_baixa", "tipo_evento_financeiro"
                )
            )
        )
    )


def select_origin_columns(ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the installment attributes that enrich payments, with the join key ``id_parcela``."""
    return ledger.select(
        *keys,
        "categorias",
        "centros_de_custo",
        *named(
            id_parcela="id",
            **{f"{name}_origem": name for name in ORIGIN_COLUMNS},
            categoria_id=first_non_null_value("categorias", "id"),
            categoria_nome=first_non_null_value("categorias", "nome"),
            quantidade_categorias=entry_count("categorias"),
            centro_custo_id=first_non_null_value("centros_de_custo", "id"),
            centro_custo_nome=first_non_null_value("centros_de_custo", "nome"),
            quantidade_centros_custo=entry_count("centros_de_custo"),
        ),
    )


def with_origin(
    payments: DataFrame, ledger: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join payment facts to all matching installment rows; unmatched payments appear once."""
    return skew_safe_left_join(
        payments, select_origin_columns(ledger, keys), [*keys, "id_parcela"]
    )


def realised_flow(payments_with_origin: DataFrame) -> DataFrame:
    """Return each payment as a signed gross cash flow on its payment date."""
    return payments_with_origin.withColumns(
        columns(data_fluxo="data_pagamento", valor_fluxo="valor_baixa_sinal")
    )


def weighted_flow(
    payments: DataFrame,
    ledger: DataFrame,
    by: Sequence[str] = (),
    keys: Sequence[str] = COMPANY_KEYS,
) -> DataFrame:
    """Return the dated realised flow for aggregation, with row counts in place of duplicate rows.

    Each row joins ``payment_rows`` payments of one installment and date, totalling
    ``valor_liquido``, to ``receivable_rows`` and ``payable_rows`` installment rows grouped by the
    origin columns ``by``; both counts are null for unmatched payments. With ``by``, an id can have
    many groups, so payments are pre-aggregated too. This avoids a many-to-many join explosion for
    ids with many duplicates and many payments.
    """
    join_keys = ["id_parcela", *keys]
    event_types = ledger.select(
        *keys, *named(id_parcela="id", tipo_evento_origem="tipo_evento")
    )
    installment_counts = (
        (select_origin_columns(ledger, keys) if by else event_types)
        .groupBy(*join_keys, *by)
        .agg(
            *named(
                receivable_rows=f"count_if(tipo_evento_origem = '{REVENUE}')",
                payable_rows=f"count_if(tipo_evento_origem = '{EXPENSE}')",
            )
        )
    )
    if by:
        weighted_payments = payments.groupBy(
            *join_keys, *named(data_fluxo="data_pagamento")
        ).agg(
            *named(
                valor_liquido="sum(valor_liquido)", payment_rows="count(data_pagamento)"
            )
        )
        return weighted_payments.where("payment_rows > 0").join(
            installment_counts, join_keys, "left"
        )
    dated_payments = with_pushdown_barrier(payments, data_fluxo="data_pagamento").where(
        "data_fluxo IS NOT NULL"
    )
    weighted_payments = dated_payments.selectExpr(
        *join_keys, "data_fluxo", "valor_liquido", "1L AS payment_rows"
    )
    return join_lookup(weighted_payments, installment_counts, join_keys)
