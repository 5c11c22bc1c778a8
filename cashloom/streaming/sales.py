"""Streaming jobs that derive revenue and contract metrics from sales."""

from pyspark.sql import DataFrame

from cashloom.functions.dates import month_index, month_span, month_start
from cashloom.functions.expressions import columns, named
from cashloom.functions.money import zero_if_null, total
from cashloom.operators.frames import union_by_name
from cashloom.reports.dues import MONTH_KEYS
from cashloom.reports.revenue import AVERAGE_TICKET
from cashloom.star.contracts import AVERAGED_MONTHS, IS_BILLED_SALE, recent_monthly_mean
from cashloom.streaming.job import StreamJob, deduplicate_stream

CONTRACT_KEYS = ("empresa_id", "id_contrato")


def _aggregate_monthly_revenue(parts: DataFrame) -> DataFrame:
    return (
        parts.groupBy(*MONTH_KEYS)
        .agg(*named(mrr=total("mrr"), n_clientes=zero_if_null("sum(n_clientes)")))
        .withColumns(columns(ticket_medio=AVERAGE_TICKET))
    )


class RevenueFigures(StreamJob):
    """Maintains monthly recurring revenue, exact distinct client count and average ticket."""

    merges = {"months": _aggregate_monthly_revenue}

    def changes(self) -> DataFrame:
        """Stream sale amounts and the first occurrence of each client per company and month.

        State has one row per client and month, so row size does not grow with the client count.
        """
        sales = (
            self.stream("vendas")
            .where("data IS NOT NULL")
            .withColumns(columns(month_start=month_start("data")))
        )
        clients = sales.where("cliente_nome IS NOT NULL").select(
            *MONTH_KEYS, "cliente_nome"
        )
        return union_by_name(
            sales.selectExpr(*MONTH_KEYS, "total AS mrr"),
            deduplicate_stream(clients).selectExpr(*MONTH_KEYS, "1L AS n_clientes"),
        )

    def upserts(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        """Aggregate the batch by company and month."""
        return {"months": _aggregate_monthly_revenue(batch_df)}

    def result(self) -> DataFrame:
        """Return one row per company and month with at least one sale."""
        return self.tables.read("months")


def _merge_billing_histories(parts: DataFrame) -> DataFrame:
    """Merge partial billing histories. ``billed`` holds the recent monthly totals, latest first.

    A contract's latest month never decreases, so months outside this window are never needed again.
    """
    last_month = month_index("ultima_venda")
    month_lag = f"max({last_month}) OVER (PARTITION BY {', '.join(CONTRACT_KEYS)}) - {last_month}"
    aligned_totals = ", ".join(
        total(f"get(billed, {offset} - behind)") for offset in range(AVERAGED_MONTHS)
    )
    return (
        parts.withColumns(columns(behind=month_lag))
        .groupBy(*CONTRACT_KEYS)
        .agg(
            *named(
                quantidade_vendas_vinculadas="sum(quantidade_vendas_vinculadas)",
                primeira_venda="min(primeira_venda)",
                ultima_venda="max(ultima_venda)",
                billed=f"array({aligned_totals})",
            )
        )
    )


class ContractMetrics(StreamJob):
    """Maintains each contract's billing history, allowing sales to arrive out of order."""

    merges = {"histories": _merge_billing_histories}

    def changes(self) -> DataFrame:
        """Stream sales that have a date and belong to a contract."""
        return self.stream("vendas").where(IS_BILLED_SALE)

    def upserts(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        """Build partial billing histories from the batch without reading the stored tables."""
        monthly_sales = batch_df.groupBy(
            *CONTRACT_KEYS, *named(month_start=month_start("data"))
        ).agg(
            *named(
                quantidade_vendas_vinculadas="count(*)",
                primeira_venda="min(data)",
                ultima_venda="max(data)",
                billed=f"array({total('total')})",
            )
        )
        return {"histories": _merge_billing_histories(monthly_sales)}

    def result(self) -> DataFrame:
        """Return one row per contract with at least one dated sale."""
        billed_months = month_span("primeira_venda", "ultima_venda")
        recent_total = " + ".join(
            f"billed[{offset}]" for offset in range(AVERAGED_MONTHS)
        )
        return self.tables.read("histories").selectExpr(
            *CONTRACT_KEYS,
            "quantidade_vendas_vinculadas",
            f"{billed_months} AS meses_faturados",
            "primeira_venda",
            "ultima_venda",
            f"{recent_monthly_mean(recent_total, billed_months)} AS valor_base_renovacao",
        )
