"""Projected cash inflows from contract renewals, assuming no churn and avoiding double counting."""

from pyspark.sql import DataFrame

from cashloom.functions.dates import month_range, month_start
from cashloom.functions.expressions import columns, named
from cashloom.functions.money import zero_if_null, total
from cashloom.operators.frames import with_pushdown_barrier, join_lookup

RENEWAL_START_COLUMN = "competencia_inicio_renovacao"
END = "competencia_fim_renovacao"
RENEWAL_VALUE_COLUMN = "valor_base_renovacao"


def eligible_contracts(contracts: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return contracts eligible for renewal, flagging manual exclusions as ``excluido``."""
    excluded = exclusions.selectExpr(
        "empresa_id", "id_contrato AS id", "true AS excluido"
    )
    return (
        contracts.where("elegivel_renovacao_sem_churn")
        .select(
            "empresa_id",
            "id",
            "cliente_id",
            "cliente_nome",
            RENEWAL_START_COLUMN,
            END,
            RENEWAL_VALUE_COLUMN,
        )
        .join(excluded, ["empresa_id", "id"], "left")
        .withColumns(columns(excluido="coalesce(excluido, false)"))
    )


def contract_list(eligible: DataFrame) -> DataFrame:
    """Return eligible contracts for display, with eligible and included counts per company."""
    counts = eligible.groupBy("empresa_id").agg(
        *named(eligible_count="count(*)", included_count="count_if(NOT excluido)")
    )
    return join_lookup(eligible.drop("cliente_id"), counts, ["empresa_id"], "inner")


def gap_scan(eligible: DataFrame, receivables: DataFrame) -> DataFrame:
    """Find the first renewal month not covered by receivables for each included contract.

    This is the renewal start month if the client had no unpaid amount due in the previous month.
    Otherwise it is the first month in which the client's unpaid amount drops by more than half the
    contract value. Without such a drop, the renewal is already invoiced and adds nothing.

    Receivables are aggregated into one month-to-amount map per client to avoid join fan-out.
    """
    client_keys = ["empresa_id", "cliente_id"]
    unpaid_by_client = (
        receivables.where("cliente_id IS NOT NULL AND data_vencimento IS NOT NULL")
        .where("nao_pago <> 0")
        .groupBy(*client_keys, *named(due=month_start("data_vencimento")))
        .agg(*named(unpaid="sum(nao_pago)"))
        .groupBy(*client_keys)
        .agg(
            *named(open_by_month="map_from_entries(collect_list(struct(due, unpaid)))")
        )
    )

    def unpaid_expr(month: str) -> str:
        return zero_if_null(f"try_element_at(open_by_month, {month})")

    drop_condition = f"2 * ({unpaid_expr('add_months(due, -1)')} - {unpaid_expr('due')}) > {RENEWAL_VALUE_COLUMN}"
    scanned = with_pushdown_barrier(
        join_lookup(eligible.where("NOT excluido"), unpaid_by_client, client_keys),
        was_invoiced=f"{unpaid_expr(f'add_months({RENEWAL_START_COLUMN}, -1)')} <> 0",
        first_drop=f"get(filter({month_range(RENEWAL_START_COLUMN, END)}, due -> {drop_condition}), 0)",
    )
    return scanned.selectExpr(
        "empresa_id",
        "id",
        f"if(was_invoiced, first_drop, {RENEWAL_START_COLUMN}) AS add_from",
        END,
        RENEWAL_VALUE_COLUMN,
        """CASE WHEN NOT was_invoiced THEN 'not_invoiced'
                WHEN first_drop IS NOT NULL THEN 'drop'
                ELSE 'still_invoiced' END AS reason""",
    )


def renewal_series(gaps: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Aggregate monthly renewal inflows, excluding companies that have disabled renewals."""
    return (
        gaps.selectExpr("*", f"explode({month_range('add_from', END)}) AS month_start")
        .groupBy("empresa_id", "month_start")
        .agg(*named(entradas=total(RENEWAL_VALUE_COLUMN), contract_count="count(*)"))
        .join(scenarios.where("NOT renovacao_ativa"), "empresa_id", "left_anti")
    )
