"""Streaming jobs for installment versions and payments."""

from functools import cached_property

from pyspark.sql import DataFrame

from cashloom.functions import statuses
from cashloom.functions.expressions import columns, named
from cashloom.functions.money import zero_if_null, total
from cashloom.operators.frames import join_lookup, union_by_name
from cashloom.operators.ranking import first_per_key
from cashloom.sources import files
from cashloom.star.installments import union_receivables_and_payables
from cashloom.star.payments import payment_fact, weighted_flow
from cashloom.streaming.job import StreamJob, deduplicate_stream
from cashloom.streaming.sides import InstallmentSides

RECEIVABLE_KEYS = ("empresa_id", "id")
DAILY_CASH_FLOW_KEYS = ("empresa_id", "data_fluxo")

SETTLEMENT_STATUS_EXPR = """CASE WHEN atualizado_em IS NULL THEN NULL
                     WHEN payment_count = 0 THEN 'open'
                     WHEN received >= total THEN 'settled'
                     ELSE 'partial' END"""


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return first_per_key(
        versions, ["empresa_id", "tipo_evento", "id"], ["atualizado_em DESC"]
    )


class InstallmentUpsert(StreamJob):
    """Upserts the latest version of each receivable and payable, retaining all columns."""

    merges = {"installments": _get_latest_versions}

    def changes(self) -> DataFrame:
        """Stream receivable and payable versions with their normalised status."""
        versions = union_receivables_and_payables(
            self.stream("contas_receber"), self.stream("contas_pagar")
        )
        return versions.withColumns(
            columns(status_normalizado=statuses.normalise_status("status"))
        )

    def upserts(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        """Return the latest version of each installment in the batch."""
        return {"installments": _get_latest_versions(batch_df)}

    def result(self) -> DataFrame:
        """Return one row per company, installment type and id."""
        return self.tables.read("installments").select(
            "empresa_id",
            "tipo_evento",
            "id",
            "status_normalizado",
            "data_vencimento",
            "total",
            "pago",
            "nao_pago",
        )


def _aggregate_daily_cash_flow(days: DataFrame) -> DataFrame:
    sum_exprs = {name: total(name) for name in ("entradas", "saidas", "unmatched")}
    return days.groupBy(*DAILY_CASH_FLOW_KEYS).agg(
        *named(**sum_exprs, flow_rows="sum(flow_rows)")
    )


class RealisedCash(StreamJob):
    """Maintains daily realised cash flow, classifying payments against the static installment tables."""

    merges = {"days": _aggregate_daily_cash_flow, "undated_payments": lambda df: df}

    @cached_property
    def sides(self) -> InstallmentSides:
        """Receivable/payable lookup for payments that avoids a full scan of the installments."""
        return InstallmentSides(self.raw, files.join(self.tables.store.folder, "sides"))

    def changes(self) -> DataFrame:
        """Stream payment fact rows."""
        return payment_fact(self.stream("baixas"))

    def upserts(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        """Return the batch's daily cash flow increments and its undated payments.

        The lookup is filtered to the installments paid in the batch, so a small batch needs only a
        small shuffle.
        """
        installments = self.sides.around(batch_df)
        paid_keys = batch_df.selectExpr("id_parcela AS id", "empresa_id").distinct()
        flows = weighted_flow(
            batch_df,
            join_lookup(installments, paid_keys, paid_keys.columns, "left_semi"),
        ).select(
            *DAILY_CASH_FLOW_KEYS,
            *named(
                entradas="valor_liquido * receivable_rows",
                saidas="valor_liquido * payable_rows",
                unmatched="if(receivable_rows IS NULL, valor_liquido, NULL)",
                flow_rows="payment_rows * coalesce(receivable_rows + payable_rows, 1)",
            ),
        )
        undated_payments = batch_df.where("data_pagamento IS NULL")
        return {
            "days": _aggregate_daily_cash_flow(flows),
            "undated_payments": undated_payments,
        }

    def result(self) -> DataFrame:
        """Return one row per company and payment date."""
        return self.tables.read("days")


def _aggregate_payment_matches(parts: DataFrame) -> DataFrame:
    return (
        parts.groupBy(*RECEIVABLE_KEYS)
        .agg(
            *named(
                atualizado_em="max(atualizado_em)",
                total=zero_if_null("max_by(total, atualizado_em)"),
                payment_count=zero_if_null("sum(payment_count)"),
                received=total("received"),
                last_payment="max(last_payment)",
            )
        )
        .withColumns(columns(settlement=SETTLEMENT_STATUS_EXPR))
    )


class PaymentMatching(StreamJob):
    """Tracks each receivable's settlement status, whether it or its payments arrive first.

    Both streams are merged into one stored row per receivable key. Early payments accumulate in
    that row, and ``settlement`` stays null until a version of the receivable arrives.
    """

    merges = {"matches": _aggregate_payment_matches}

    def changes(self) -> DataFrame:
        """Stream the union of receivable versions and deduplicated payments."""
        versions = self.stream("contas_receber").select(
            *RECEIVABLE_KEYS, "total", "atualizado_em"
        )
        payments = payment_fact(deduplicate_stream(self.stream("baixas"))).selectExpr(
            "empresa_id",
            "id_parcela AS id",
            "1L AS payment_count",
            "valor_baixa AS received",
            "data_pagamento AS last_payment",
        )
        return union_by_name(versions, payments)

    def upserts(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        """Aggregate the batch by receivable key."""
        return {"matches": _aggregate_payment_matches(batch_df)}

    def result(self) -> DataFrame:
        """Return one row per company and receivable id."""
        return (
            self.tables.read("matches")
            .where("settlement IS NOT NULL")
            .drop("atualizado_em")
        )
