"""Job that builds the star schema from raw tables."""

import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation

from cashloom.functions.expressions import sql_literals, named
from cashloom.functions.money import TOTAL_TYPE, total
from cashloom.operators.frames import union_by_name
from cashloom.session import run_concurrently_by_name
from cashloom.sources.layout import sort_for_write
from cashloom.sources.store import Load, Store
from cashloom.sources.tables import RawTables
from cashloom.star.calendar import INSTALLMENT_DATES, calendar_dimension
from cashloom.star.contracts import warn_about_backfill
from cashloom.star.installments import committed_flow, with_ledger_months
from cashloom.star.payments import realised_flow
from cashloom.star.schema import STAR_TABLES, StarSchema
from cashloom.star.scope import build_company_scope

log = logging.getLogger(__name__)

RECEIVABLES = "fato_contas_a_receber"
PAYABLES = "fato_contas_a_pagar"
PAYMENTS = "fato_baixas"
REALISED_FLOW = "fato_fluxo_caixa_realizado"
COMMITTED_FLOW = "fato_fluxo_caixa_compromissado"
CONSOLIDATED = "fato_financeiro_consolidado"
CALENDAR = "dim_calendario"

# These tables are built only from landed responses; a folder of raw tables has no source for them.
RESPONSE_ONLY = ("dim_conta_financeira", "dim_pessoa", "fato_transferencias")
BUILT_TABLES = tuple(table for table in STAR_TABLES if table not in RESPONSE_ONLY)
OPTIONAL_INPUTS = ("vendas", "contratos", "baixas")

# Derived from the written fact tables to avoid re-reading raw amounts and dates.
FACT_DERIVED_TABLES = (CONSOLIDATED, COMMITTED_FLOW, CALENDAR)

# Amount column summed into each table's control total, to reconcile a build against its source.
CONTROL_AMOUNTS = {
    "fato_contas_a_receber": "total",
    "fato_contas_a_pagar": "total",
    "fato_financeiro_consolidado": "total",
    "fato_vendas": "total",
    "fato_contratos": "valor_base_renovacao",
    "fato_baixas": "valor_baixa",
    "fato_fluxo_caixa_realizado": "valor_fluxo",
    "fato_fluxo_caixa_compromissado": "valor_fluxo",
    "fato_saldos_contas": "saldo_atual",
}

# Date columns of each fact table that the calendar dimension must cover.
CALENDAR_DATES = {
    RECEIVABLES: INSTALLMENT_DATES.split(", "),
    PAYABLES: INSTALLMENT_DATES.split(", "),
    PAYMENTS: ["data_pagamento"],
}


class _MetricsWriter:
    """Writes tables and collects their metrics during the write, avoiding a second scan.

    Metrics are observed in the write tasks, which Spark counts once even if they are retried.
    """

    def __init__(self, load: Load):
        self._load = load
        self._measured: dict[str, dict[str, str]] = {}

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write one table, record its metrics and return the written DataFrame."""
        metric_exprs = {
            "row_count": "count(*)",
            "control_total": total(CONTROL_AMOUNTS.get(table, "0")),
        }
        for column in CALENDAR_DATES.get(table, ()):
            metric_exprs |= {
                f"first_{column}": f"min({column})",
                f"last_{column}": f"max({column})",
            }
        # Cast to string because Spark supports dates outside Python's date range.
        string_exprs = {
            name: f"coalesce(string({expr}), '')" for name, expr in metric_exprs.items()
        }
        observation = Observation()
        written = self._load.write(
            table, rows.observe(observation, *named(**string_exprs))
        )
        self._measured[table] = observation.get
        return written

    def outermost_dates(self, table: str) -> DataFrame:
        """Return two rows with the min and max of each calendar date column in a written fact table."""
        date_columns = CALENDAR_DATES[table]
        metrics = self._measured[table]
        rows = (
            [metrics[f"{bound}_{column}"] for column in date_columns]
            for bound in ("first", "last")
        )
        return self._typed(rows, **dict.fromkeys(date_columns, "DATE"))

    def summary(self) -> DataFrame:
        """Return the row count and control total of each written table."""
        rows = (
            (table, metrics["row_count"], metrics["control_total"])
            for table, metrics in sorted(self._measured.items())
        )
        return self._typed(
            rows, table_name="STRING", row_count="BIGINT", control_total=TOTAL_TYPE
        )

    def _typed(self, rows: Iterable[Sequence[str]], **column_types: str) -> DataFrame:
        values = ", ".join(f"({sql_literals(row)})" for row in rows)
        string_df = (
            self._load.store.spark.sql(f"VALUES {values}")
            .toDF(*column_types)
            .coalesce(1)
        )
        casts = {
            name: f"CAST(nullif({name}, '') AS {dtype})"
            for name, dtype in column_types.items()
        }
        return string_df.select(*named(**casts))


def write_star(
    star: StarSchema,
    tables: Collection[str],
    write_fn: Callable[[str, DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Write star tables concurrently, sorted by company and date within each file; return them.

    Realised cash flow is derived from the written payments, so they are joined and sorted only once.
    """

    def write_table(table: str) -> dict[str, DataFrame]:
        written = {table: write_fn(table, sort_for_write(table, star[table]))}
        if table == PAYMENTS:
            written[REALISED_FLOW] = write_fn(
                REALISED_FLOW, realised_flow(written[table])
            )
        return written

    independent_tables = [table for table in tables if table != REALISED_FLOW]
    results = run_concurrently_by_name(
        star.ledger.sparkSession, write_table, independent_tables
    )
    return {table: df for written in results.values() for table, df in written.items()}


def build_star(raw_tables: RawTables, output: str, today: date) -> DataFrame:
    """Overwrite the star schema in ``output``; return each table's row count and control total."""
    scope = build_company_scope(today)
    with Store(raw_tables.spark, output).new_load("star", full=True) as load:
        writer = _MetricsWriter(load)
        base_tables = [
            table for table in BUILT_TABLES if table not in FACT_DERIVED_TABLES
        ]
        written = write_star(StarSchema(raw_tables, scope), base_tables, writer.write)

        ledger = union_by_name(written[RECEIVABLES], written[PAYABLES])
        installment_date_bounds = union_by_name(
            writer.outermost_dates(RECEIVABLES), writer.outermost_dates(PAYABLES)
        )
        payment_date_bounds = writer.outermost_dates(PAYMENTS)
        derived_tables = {
            CONSOLIDATED: sort_for_write(CONSOLIDATED, with_ledger_months(ledger)),
            COMMITTED_FLOW: sort_for_write(COMMITTED_FLOW, committed_flow(ledger)),
            CALENDAR: calendar_dimension(
                installment_date_bounds, payment_date_bounds, scope.calendar_keys
            ),
        }
        run_concurrently_by_name(
            raw_tables.spark,
            lambda table: writer.write(table, derived_tables[table]),
            FACT_DERIVED_TABLES,
        )
        summary = load.write("build_summary", writer.summary())

    warn_about_backfill(written["fato_contratos"])
    for empty_table in summary.where("row_count = 0").collect():
        log.warning(
            "Table %s has no rows; check the extraction", empty_table.table_name
        )
    return summary
