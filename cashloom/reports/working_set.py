"""The eight star schema tables that the reports read."""

import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from cashloom.functions.expressions import named
from cashloom.functions.money import zero_if_null
from cashloom.functions.statuses import EXPENSE, REVENUE
from cashloom.operators.frames import union_by_name
from cashloom.sources import files
from cashloom.sources.serving import ServingStore, from_serving_types
from cashloom.sources.store import MissingTableError, Store
from cashloom.sources.tables import CompanyTables, Tables
from cashloom.star.payments import weighted_flow
from cashloom.star.schema import StarSchema
from cashloom.star.scope import build_company_scope

log = logging.getLogger(__name__)

WORKING_TABLES = {
    "balances": "fato_saldos_contas",
    "receivables": "fato_contas_a_receber",
    "payables": "fato_contas_a_pagar",
    "realised": "fato_fluxo_caixa_realizado",
    "sales": "fato_vendas",
    "contracts": "fato_contratos",
    "cost_centres": "dim_centro_custo",
    "categories": "dim_categoria",
}


def _table_property(alias: str) -> cached_property:
    return cached_property(lambda self: self.table(WORKING_TABLES[alias]))


class WorkingSet:
    """Input tables for the reports. A missing table fails only the reports that need it."""

    balances = _table_property("balances")
    receivables = _table_property("receivables")
    payables = _table_property("payables")
    realised = _table_property("realised")
    sales = _table_property("sales")
    contracts = _table_property("contracts")
    cost_centres = _table_property("cost_centres")
    categories = _table_property("categories")

    def __init__(self, tables: Tables):
        self._tables = tables

    def only(self, companies: Collection[int]) -> "WorkingSet":
        """Return a working set filtered to ``companies``, or this one if none are given."""
        return WorkingSet(CompanyTables(self._tables, companies)) if companies else self

    def table(self, name: str) -> DataFrame:
        """Return a star schema table by name."""
        try:
            return self._tables[name]
        except KeyError:
            raise MissingTableError(
                f"The working set was loaded without {name}"
            ) from None

    @cached_property
    def ledger(self) -> DataFrame:
        """The union of receivables and payables."""
        return union_by_name(self.receivables, self.payables)

    @property
    def payments(self) -> DataFrame:
        """All payments with their ``data_pagamento``. May contain duplicates."""
        return self.realised

    def realised_cash(self, by: Sequence[str] = ()) -> DataFrame:
        """Return net cash flow rows to be summed by company, ``data`` and the ``by`` columns.

        The installment determines the flow direction. A payment with no matching installment
        contributes 0 but still produces a row for its date.
        """
        net_amount = zero_if_null("valor_liquido")
        return self.realised.where("data_fluxo IS NOT NULL").select(
            "empresa_id",
            *by,
            *named(
                data="data_fluxo",
                realised_in=f"if(tipo_evento_origem = '{REVENUE}', {net_amount}, 0)",
                realised_out=f"if(tipo_evento_origem = '{EXPENSE}', {net_amount}, 0)",
            ),
        )


class RawWorkingSet(WorkingSet):
    """A working set computed directly from the raw tables, without a persisted star schema."""

    def __init__(self, raw_tables: Tables, today: date):
        self._raw, self._today = raw_tables, today
        self._star = StarSchema(raw_tables, build_company_scope(today))
        super().__init__(self._star)

    def only(self, companies: Collection[int]) -> WorkingSet:
        """Return a working set for ``companies``, pushing the filter down to the raw tables."""
        if not companies:
            return self
        return RawWorkingSet(CompanyTables(self._raw, companies), self._today)

    @property
    def ledger(self) -> DataFrame:
        """The union of receivables and payables."""
        return self._star.ledger

    @property
    def payments(self) -> DataFrame:
        """One row per payment, without the join to installments."""
        return self._star.payments

    def realised_cash(self, by: Sequence[str] = ()) -> DataFrame:
        """Return the same totals as the stored fact table, using weights instead of repeated rows."""
        return weighted_flow(self.payments, self.ledger, by).select(
            "empresa_id",
            *by,
            *named(
                data="data_fluxo",
                realised_in=zero_if_null("valor_liquido * receivable_rows"),
                realised_out=zero_if_null("valor_liquido * payable_rows"),
            ),
        )


def load_working_set(
    spark: SparkSession,
    star_dir: str | None = None,
    serving: ServingStore | None = None,
    companies: Collection[int] = (),
) -> WorkingSet:
    """Load the working set from the serving store if one is given, otherwise from ``star_dir``."""
    if serving is not None:
        return read_working_set(partial(serving.read, companies=companies))
    if not (star_dir and files.exists(spark, star_dir)):
        raise FileNotFoundError(
            f"No star schema at {star_dir}; run the star build first"
        )
    return read_working_set(Store(spark, star_dir).read).only(companies)


def read_working_set(read_table: Callable[[str], DataFrame]) -> WorkingSet:
    """Load each table with ``read_table``, skipping missing tables with a warning."""
    tables = {}
    for name in WORKING_TABLES.values():
        try:
            tables[name] = from_serving_types(read_table(name))
        except MissingTableError:
            log.warning(
                "Table %s is missing; the reports that need it cannot run", name
            )
    return WorkingSet(tables)
