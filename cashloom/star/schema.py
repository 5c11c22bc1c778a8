"""The sixteen star schema tables, each defined as a DataFrame over the raw tables."""

from functools import cached_property

from pyspark.sql import DataFrame

from cashloom.functions.statuses import EXPENSE, REVENUE
from cashloom.operators.frames import union_by_name
from cashloom.session import materialize
from cashloom.sources.tables import Tables
from cashloom.star import contracts, installments, payments
from cashloom.star.calendar import calendar_dimension
from cashloom.star.categories import category_dimension
from cashloom.star.scope import Scope

# Pass-through star tables, mapped to their raw source tables.
DIMENSION_SOURCES = {
    "dim_categoria_dre": "categorias_dre",
    "dim_centro_custo": "centros_custo",
    "dim_conta_financeira": "contas_financeiras",
    "dim_pessoa": "pessoas",
    "fato_saldos_contas": "saldos_contas_financeiras",
    "fato_transferencias": "transferencias",
    "fato_vendas": "vendas",
}

# Derived star tables, ordered so that the most expensive ones start first.
DERIVED_TABLES = (
    "fato_baixas",
    "fato_fluxo_caixa_realizado",
    "fato_contratos",
    "fato_financeiro_consolidado",
    "fato_fluxo_caixa_compromissado",
    "fato_contas_a_receber",
    "fato_contas_a_pagar",
    "dim_categoria",
    "dim_calendario",
)

STAR_TABLES = (*DERIVED_TABLES, *DIMENSION_SOURCES)


class StarSchema:
    """Builds star tables on demand. Facts keep their raw columns alongside the derived ones."""

    def __init__(self, raw_tables: Tables, scope: Scope):
        self._raw = raw_tables
        self._scope = scope

    def __getitem__(self, table: str) -> DataFrame:
        """Return a star table by name."""
        raw_tables, scope = self._raw, self._scope
        match table:
            case "fato_baixas":
                return payments.with_origin(self.payments, self.ledger, scope.keys)
            case "fato_fluxo_caixa_realizado":
                return payments.realised_flow(self["fato_baixas"])
            case "fato_contratos":
                return contracts.contract_fact(
                    self.contracts, self.contract_sales, scope.keys
                )
            case "fato_financeiro_consolidado":
                return installments.with_ledger_months(self.ledger)
            case "fato_fluxo_caixa_compromissado":
                return installments.committed_flow(self.ledger)
            case "fato_contas_a_receber":
                return self.receivables
            case "fato_contas_a_pagar":
                return self.payables
            case "dim_categoria":
                return category_dimension(
                    raw_tables["categorias"], raw_tables["categorias_dre"], scope
                )
            case "dim_calendario":
                return calendar_dimension(
                    self.ledger, self.payments, scope.calendar_keys
                )
            case _:
                return raw_tables[DIMENSION_SOURCES[table]]

    @cached_property
    def receivables(self) -> DataFrame:
        """The receivable facts."""
        return installments.installment_fact(
            self._raw["contas_receber"], REVENUE, self._scope
        )

    @cached_property
    def payables(self) -> DataFrame:
        """The payable facts."""
        return installments.installment_fact(
            self._raw["contas_pagar"], EXPENSE, self._scope
        )

    @cached_property
    def ledger(self) -> DataFrame:
        """The union of the receivable and payable facts."""
        return union_by_name(self.receivables, self.payables)

    @cached_property
    def payments(self) -> DataFrame:
        """The payment facts, before the join to their installments."""
        return payments.payment_fact(self._raw["baixas"])

    @cached_property
    def contract_sales(self) -> DataFrame:
        """The sales summary per contract, materialized so that sales are scanned only once."""
        return materialize(contracts.contract_sales(self._raw["vendas"], self._scope))

    @cached_property
    def contracts(self) -> DataFrame:
        """Source and backfilled contracts. An already backfilled table is returned unchanged."""
        raw_contracts = self._raw["contratos"]
        if "backfilled" in raw_contracts.columns:
            return raw_contracts
        return contracts.backfill_contracts(
            raw_contracts, self.contract_sales, self._scope.keys
        )
