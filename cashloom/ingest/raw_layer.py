"""Build each run's raw tables by applying resource-specific filters and backfills."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from cashloom.functions.expressions import columns, named
from cashloom.ingest.extraction import OTHER_RESOURCES, Extraction, get_request_outcomes
from cashloom.ingest.responses import BALANCES_RESOURCE
from cashloom.operators.frames import join_lookup
from cashloom.settings import RUN_KEYS, ExtractionSettings
from cashloom.sources.schemas import OTHER_FIELDS, RESOURCE_FIELDS, item_columns
from cashloom.sources.tables import Tables
from cashloom.star.contracts import (
    backfill_contracts,
    contract_sales,
    warn_about_backfill,
)
from cashloom.star.installments import payment_candidates, recent_installments
from cashloom.star.scope import RUN_SCOPE

log = logging.getLogger(__name__)

FOLLOW_UP_TABLE = "parcelas"
RAW_TABLES = (*RESOURCE_FIELDS, FOLLOW_UP_TABLE, OTHER_RESOURCES)

# Upstream dependencies of the raw tables that are built from other raw tables.
TABLE_DEPENDENCIES = {
    "contratos": ("vendas",),
    BALANCES_RESOURCE: ("contas_financeiras",),
    FOLLOW_UP_TABLE: ("contas_receber", "contas_pagar"),
    "baixas": (FOLLOW_UP_TABLE,),
}

# The date column used to filter each resource to the extraction window.
WINDOW_DATE_COLUMNS = {
    "contas_receber": "data_vencimento",
    "contas_pagar": "data_vencimento",
    "vendas": "data",
    "notas_fiscais": "data_emissao",
}

ACCOUNT_KEY = (*RUN_KEYS, "id_conta_financeira")
INSTALLMENT_KEY = (*RUN_KEYS, "id_parcela")


def get_window_bounds(settings: ExtractionSettings) -> tuple[str, str]:
    """Build SQL for the extraction window's first and last day. 29 February is clamped to the 28th."""
    return (
        f"add_months(data_execucao, {-12 * settings.lookback_years})",
        f"add_months(data_execucao, {12 * settings.lookahead_years})",
    )


def get_items_in_window(
    extraction: Extraction, resource: str, fields: Sequence[str] = ()
) -> DataFrame:
    """Return items within their run's window, plus those with a missing or unparseable date."""
    start, end = get_window_bounds(extraction.settings)
    in_window = (
        f"coalesce({WINDOW_DATE_COLUMNS[resource]} BETWEEN {start} AND {end}, true)"
    )
    return extraction.items(resource, fields).where(in_window)


def resolve_table_dependencies(tables: Iterable[str]) -> list[str]:
    """Return the given raw tables and their transitive dependencies."""
    required = set(tables)
    for table in list(required):
        required.update(resolve_table_dependencies(TABLE_DEPENDENCIES.get(table, ())))
    return [table for table in RAW_TABLES if table in required]


def raw_table(table: str, extraction: Extraction, built_tables: Tables) -> DataFrame:
    """Build one raw table. ``built_tables`` must contain its upstream dependencies."""
    settings = extraction.settings
    if table == FOLLOW_UP_TABLE:
        installment_dfs = built_tables["contas_receber"], built_tables["contas_pagar"]
        recent = recent_installments(
            *installment_dfs, RUN_SCOPE, settings.follow_up_days
        )
        return recent.limit(0) if table in settings.disabled else recent
    if table == BALANCES_RESOURCE:
        balances = get_account_balances(extraction, built_tables["contas_financeiras"])
        return balances.where("outcome = 'ok'").drop("outcome")
    if table in WINDOW_DATE_COLUMNS:
        return get_items_in_window(extraction, table)

    items = extraction.items(table)
    if table == "transferencias":
        grouped = items.groupBy(*RUN_KEYS, *item_columns(table))
        return grouped.agg(F.max(OTHER_FIELDS).alias(OTHER_FIELDS))
    if table == "contratos":
        # Missing contracts can only be detected in runs with a usable contract listing.
        contracts = backfill_contracts(
            items, contract_sales(built_tables["vendas"], RUN_SCOPE), RUN_KEYS
        )
        if settings.window_contracts:
            contracts = contracts.where(
                f"(data_inicio > {get_window_bounds(settings)[1]}) IS NOT TRUE"
            )
        return join_lookup(
            contracts, extraction.runs_answered(table), RUN_KEYS, "left_semi"
        )
    if table == "baixas":
        payments = items.withColumnRenamed("parametro", "id_parcela")
        return payments.join(
            payment_candidates(built_tables[FOLLOW_UP_TABLE]),
            list(INSTALLMENT_KEY),
            "left_semi",
        )
    return items


def _join_request_outcomes(
    expected: DataFrame, extraction: Extraction, resource: str, key: str
) -> DataFrame:
    """Join each expected request, identified by run and ``key``, to its outcome."""
    requests = get_request_outcomes(extraction.pages.where(f"raw_table = '{resource}'"))
    outcome = """CASE WHEN failed IS NULL THEN 'missing' WHEN failed THEN 'failed'
                      WHEN item_count = 0 THEN 'empty' ELSE 'ok' END"""
    return (
        expected.join(
            requests.withColumnRenamed("parametro", key), [*RUN_KEYS, key], "left"
        )
        .withColumns(columns(outcome=outcome))
        .select(*RUN_KEYS, key, "outcome", "item_count")
    )


def _get_account_requests(extraction: Extraction, accounts: DataFrame) -> DataFrame:
    account_keys = accounts.where("id IS NOT NULL").selectExpr(
        *RUN_KEYS, "id AS id_conta_financeira"
    )
    return _join_request_outcomes(
        account_keys.distinct(), extraction, BALANCES_RESOURCE, "id_conta_financeira"
    )


def get_account_balances(extraction: Extraction, accounts: DataFrame) -> DataFrame:
    """Return every listed account with its balance and the ``outcome`` of its balance request."""
    balances = (
        extraction.items(BALANCES_RESOURCE)
        .groupBy(*RUN_KEYS, *named(id_conta_financeira="parametro"))
        .agg(
            *(
                min_by(name, "pagina").alias(name)
                for name in ("saldo_atual", OTHER_FIELDS)
            )
        )
    )
    requests = _get_account_requests(extraction, accounts).drop("item_count")
    return requests.join(balances, list(ACCOUNT_KEY), "left")


def get_payment_requests(extraction: Extraction, installments: DataFrame) -> DataFrame:
    """Return every payment candidate with the ``outcome`` and ``item_count`` of its request."""
    candidates = payment_candidates(installments).select(*INSTALLMENT_KEY)
    return _join_request_outcomes(candidates, extraction, "baixas", "id_parcela")


def warn_about_gaps(table: str, extraction: Extraction, built_tables: Tables) -> None:
    """Log warnings for missing, malformed or backfilled data in a built raw table."""
    if table == "contratos":
        warn_about_backfill(built_tables[table])
    elif table == "categorias_dre":
        if malformed_count := built_tables[table].where("unreadable_lists").count():
            log.warning(
                "%d statement groups hold nested text that cannot be read",
                malformed_count,
            )
    elif table == BALANCES_RESOURCE:
        requests = _get_account_requests(extraction, built_tables["contas_financeiras"])
        _log_unsuccessful_requests(requests, "accounts have no balance")
    elif table == "baixas":
        requests = get_payment_requests(extraction, built_tables[FOLLOW_UP_TABLE])
        _log_unsuccessful_requests(requests, "paid installments have no payments")


def _log_unsuccessful_requests(requests: DataFrame, message: str) -> None:
    for outcome, count in (
        requests.where("outcome <> 'ok'").groupBy("outcome").count().collect()
    ):
        log.warning("%d %s: request %s", count, message, outcome)
