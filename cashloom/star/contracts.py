"""Recurring contracts: backfill of missing contracts, billing history and renewal terms."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cashloom.functions import statuses
from cashloom.functions.dates import month_span, month_start
from cashloom.functions.expressions import columns, named
from cashloom.functions.money import cast_to_total, zero_if_null, total
from cashloom.operators.frames import join_lookup, union_by_name
from cashloom.star.scope import Scope

log = logging.getLogger(__name__)

ACTIVE = "ATIVO"
INACTIVE = "INATIVO"

MIN_SALES_FOR_RENEWAL = 4
AVERAGED_MONTHS = 3
RENEWAL_MONTHS = 12

IS_BILLED_SALE = "id_contrato IS NOT NULL AND data IS NOT NULL"


def contract_sales(sales: DataFrame, scope: Scope) -> DataFrame:
    """Aggregate sales into one summary row per referenced contract ``id``.

    Months without sales count toward the month span, and as zeros in the three-month average.
    Undated sales are excluded from the billing history, but rank as latest for ``last_client``.

    Only billed amounts are needed at monthly grain, so sales are pre-aggregated by quarter with
    one column per month. Dates and clients are then shuffled once per quarter instead of per month.
    """
    contract_keys = [*scope.keys, "id_contrato"]
    monthly_totals = {
        f"billed_{n}": total("total", where=f"(month(data) - 1) % 3 = {n}")
        for n in range(3)
    }
    quarterly_sales = (
        sales.where("id_contrato IS NOT NULL")
        .groupBy(*contract_keys, *named(quarter_start="trunc(data, 'QUARTER')"))
        .agg(
            *named(
                sale_count="count(data)",
                **monthly_totals,
                first_day="min(data)",
                last_day="max(data)",
                next_sale=f"min(if(data >= {scope.today}, data, NULL))",
                last_sale=f"max(struct(data, id, {zero_if_null('total')} AS total)).total",
                last_client="max(struct(data, id, struct(cliente_id, cliente_nome) AS who)).who",
            )
        )
    )
    last_month = month_start(
        f"max(last_day) OVER (PARTITION BY {', '.join(contract_keys)})"
    )
    months_spanned = month_span("min(first_day)", "max(last_day)")
    recent_total = " + ".join(
        total(
            month_column,
            where=f"add_months(quarter_start, {n + AVERAGED_MONTHS}) > last_month",
        )
        for n, month_column in enumerate(monthly_totals)
    )
    return (
        quarterly_sales.withColumns(columns(last_month=last_month))
        .groupBy(*contract_keys)
        .agg(
            *named(
                quantidade_vendas_vinculadas="sum(sale_count)",
                meses_faturados=months_spanned,
                primeira_venda="min(first_day)",
                ultima_venda="max(last_day)",
                competencia_ultima_venda="max(last_month)",
                valor_ultima_venda="max(if(last_day >= last_month, last_sale, NULL))",
                valor_medio_ultimos_3_meses=recent_monthly_mean(
                    recent_total, months_spanned
                ),
                next_sale="min(next_sale)",
                last_client="max_by(last_client, struct(last_day IS NULL, last_day))",
            )
        )
        .withColumnRenamed("id_contrato", "id")
    )


def recent_monthly_mean(recent_total: str, months_spanned: str) -> str:
    """Build SQL for average monthly billing over the last three months, or all months if fewer."""
    return cast_to_total(
        f"round(({recent_total}) / least({AVERAGED_MONTHS}, {months_spanned}), 2)"
    )


def backfill_contracts(
    contracts: DataFrame, sales_summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append contracts that appear only in ``contract_sales``, flagged as ``backfilled``.

    Each takes the client of its latest sale, and is active if it has a sale dated today or later.
    """
    contract_keys = [*keys, "id"]
    inferred_contracts = sales_summary.select(
        *contract_keys,
        *named(
            status=f"if(next_sale IS NULL, '{INACTIVE}', '{ACTIVE}')",
            numero="0",
            data_inicio="primeira_venda",
            proximo_vencimento="next_sale",
            cliente_id="last_client.cliente_id",
            cliente_nome="last_client.cliente_nome",
            backfilled="true",
        ),
    )
    missing_contracts = inferred_contracts.join(
        contracts.select(*contract_keys).distinct(), contract_keys, "left_anti"
    )
    return union_by_name(
        contracts.selectExpr("*", "false AS backfilled"), missing_contracts
    )


def warn_about_backfill(contracts: DataFrame) -> int:
    """Count backfilled contracts and warn if there are any, as they indicate gaps in the source."""
    backfilled_count = contracts.where("backfilled").count()
    if backfilled_count:
        log.warning(
            "Added %d contracts that sales refer to but the source did not list",
            backfilled_count,
        )
    return backfilled_count


def with_sales_metrics(
    contracts: DataFrame, sales_summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``contract_sales`` metrics. Contracts without a dated sale get zeros and null dates."""
    sale_count = zero_if_null("quantidade_vendas_vinculadas")
    return join_lookup(
        contracts, sales_summary.drop("next_sale", "last_client"), [*keys, "id"]
    ).withColumns(
        columns(
            quantidade_vendas_vinculadas=sale_count,
            meses_faturados=zero_if_null("meses_faturados"),
            valor_ultima_venda=zero_if_null("valor_ultima_venda"),
            valor_medio_ultimos_3_meses=cast_to_total("valor_medio_ultimos_3_meses"),
            possui_historico_recorrente=f"{sale_count} >= {MIN_SALES_FOR_RENEWAL}",
        )
    )


def contract_fact(
    contracts: DataFrame, sales_summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the billing history and the terms of an assumed twelve-month renewal.

    A renewal starts in the month after the last sale, falling back to the next due date. Scopes in
    which no dated sale references a contract have no billing data and get no renewal period.
    """
    scopes_with_billing = (
        sales_summary.where("ultima_venda IS NOT NULL")
        .selectExpr(*keys, "true AS bills")
        .distinct()
    )
    billed_through = month_start(
        "coalesce(ultima_venda, if(bills, proximo_vencimento, NULL))"
    )
    return (
        join_lookup(
            with_sales_metrics(contracts, sales_summary, keys),
            scopes_with_billing,
            keys,
        )
        .withColumns(
            columns(
                valor_base_renovacao="valor_medio_ultimos_3_meses",
                valor_base_renovacao_num="CAST(valor_medio_ultimos_3_meses AS DOUBLE)",
                possui_venda_apos_vencimento="coalesce(ultima_venda > proximo_vencimento, false)",
                competencia_inicio_renovacao=f"add_months({billed_through}, 1)",
                competencia_fim_renovacao=f"add_months({billed_through}, {RENEWAL_MONTHS})",
                meses_renovacao_automatica=str(RENEWAL_MONTHS),
                elegivel_renovacao_sem_churn=(
                    f"{statuses.is_status_in('status', (ACTIVE,))} AND possui_historico_recorrente "
                    "AND valor_medio_ultimos_3_meses > 0"
                ),
            )
        )
        .drop("bills")
    )
