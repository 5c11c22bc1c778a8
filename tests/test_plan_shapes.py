"""Tests for the physical plan properties that determine whether a query scales."""

import inspect
import re

import pytest

from cashloom.audits import queries as audits
from cashloom.ingest import queries as ingest
from cashloom.ingest.responses import deduplicate_stored_attempts
from cashloom.insights import queries as insights
from cashloom.plans import queries as jobs
from cashloom.reports import queries as reports
from cashloom.reports.cash import CashReport
from cashloom.reports.movements import (
    company_balances,
    month_starts,
    with_required_days,
)
from cashloom.reports.working_set import RawWorkingSet
from cashloom.scenarios import queries as scenarios
from cashloom.settings import DEFAULT_TODAY, RUN_KEYS, ReportOptions
from cashloom.sources import files
from cashloom.sources.tables import RawTables
from cashloom.star import queries as star
from cashloom.star.calendar import calendar_dimension
from tests.comparison import plan_of

QUERIES = [
    function
    for module in (star, reports, scenarios, audits, ingest, insights)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
]


@pytest.fixture
def plan(spark, awkward_books, with_conf, monkeypatch):
    """Disable auto-broadcast and return a function that explains a query and its scratch tables."""
    with_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "9999",
        }
    )
    written_dfs = []
    original_write = files.write_parquet

    def spy_write(df, *args):
        written_dfs.append(df)
        return original_write(df, *args)

    monkeypatch.setattr(files, "write_parquet", spy_write)
    return lambda query, *args: "".join(
        map(plan_of, [query(spark, awkward_books, *args), *written_dfs])
    )


@pytest.mark.parametrize("query", QUERIES)
def test_plan_has_no_forced_broadcast_cross_join_python_udf_or_single_partition(
    plan, query
):
    plan_text = plan(query)
    assert not re.search("NestedLoop|CartesianProduct|EvalPython|InPandas", plan_text)
    # Duplicate-call markers have bounded cardinality, so they are safe to broadcast.
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plan_text)) <= {"mark"}
    # The calendar's single partition receives only two dates from each task.
    assert "SinglePartition" not in plan_text or query is star.calendar_dim


@pytest.mark.parametrize(
    "query", [star.contract_renewal_terms, scenarios.renewal_contract_list]
)
def test_renewals_scan_sales_once(plan, query):
    assert plan(query).count("/vendas.parquet") == 1


@pytest.mark.usefixtures("plan")
def test_payment_installment_join_reuses_exchange(spark, awkward_books):
    joined_df = star.payment_with_origin(spark, awkward_books)
    joined_df.collect()
    final_plan = plan_of(joined_df).partition("Initial Plan")[0]
    assert final_plan.count("/baixas.parquet") == 1 and "ReusedExchange" in final_plan


def test_response_bodies_are_shuffled_only_for_duplicate_calls(spark, awkward_books):
    plan_text = plan_of(
        deduplicate_stored_attempts(RawTables(spark, awkward_books)["respostas_api"])
    )
    unique_calls_plan = plan_text[: plan_text.index("FileScan")]
    assert "LeftAnti" in unique_calls_plan and "Exchange" not in unique_calls_plan


def test_company_filter_is_pushed_down_to_every_scan(plan):
    options = ReportOptions(categories=("Aluguel",), companies=(2,))
    scans = re.findall(
        r"\.parquet\].*", plan(scenarios.scenario_monthly_series, options)
    )
    assert len(scans) > 8 and all("EqualTo(empresa_id,2)" in scan for scan in scans)


def test_runway_prunes_installment_columns_and_pushes_down_due_date_filter(plan):
    scans = [
        line for line in plan(reports.cash_runway).splitlines() if "/contas_" in line
    ]
    assert len(scans) == 2
    for scan in scans:
        assert "GreaterThanOrEqual(data_vencimento,2026-06-15)" in scan
        read_columns = re.findall(r"(\w+):", scan.partition("ReadSchema:")[2])
        assert read_columns == ["empresa_id", "status", "data_vencimento", "nao_pago"]


def test_unfiltered_series_prunes_array_and_description_columns(plan):
    read_schemas = " ".join(
        re.findall("ReadSchema: .*", plan(reports.daily_cash_series))
    )
    assert "nao_pago" in read_schemas
    assert not re.search("categorias|centros_de_custo|descricao", read_schemas)


def test_materialized_daily_rows_are_shuffled_once_per_table(spark, awkward_books):
    report = CashReport(RawWorkingSet(RawTables(spark, awkward_books), DEFAULT_TODAY))
    report.read_books_once()

    for df in (
        report.daily_series(),
        report.monthly_series(),
        report.monthly_figures("liquido"),
    ):
        assert plan_of(df).count("Exchange") == 1


def test_unfiltered_daily_rows_are_materialized_without_derivable_amounts(plan):
    read_schemas = " ".join(
        re.findall("ReadSchema: .*", plan(jobs.cash_summary_report))
    )
    assert "pending_in" in read_schemas and "book_" not in read_schemas


def test_headline_and_cards_share_monthly_aggregates(plan):
    windows = re.findall(r"Window \[.*", plan(jobs.cash_summary_report))
    assert sum("max(balance" in window for window in windows) == 1


def test_edit_cycle_computes_summary_series_and_row_numbers_once(plan):
    windows = re.findall(r"Window \[.*", plan(jobs.scenario_edit_cycle))
    for expression in ("max(balance", "sum(net_flow", "sum(copies", "[_year"):
        assert sum(expression in window for window in windows) == 1, expression


def count_rows_per_partition(df) -> list[int]:
    counts_df = df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    return [count for _, count in counts_df.collect()]


def test_gap_filled_months_are_distributed_across_partitions(spark):
    accounts_df = spark.range(400).selectExpr(
        "id % 200 AS empresa_id", "id AS saldo_atual"
    )
    movements_df = spark.range(0).selectExpr(
        "id AS empresa_id", "DATE '2026-06-01' AS data"
    )
    days = month_starts(range(2023, 2030))

    counts = count_rows_per_partition(
        with_required_days(movements_df, company_balances(accounts_df), days)
    )
    assert sum(counts) == 200 * 84 and max(counts) < sum(counts) / 4


def test_materialized_daily_rows_preserve_write_parallelism(spark, books, with_conf):
    accounts = [
        {"empresa_id": company_id, "saldo_atual": 1} for company_id in range(200)
    ]
    raw = RawTables(spark, books(saldos_contas_financeiras=accounts))
    report = CashReport(RawWorkingSet(raw, DEFAULT_TODAY))
    with_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    report.read_books_once()
    with_conf({"spark.sql.adaptive.coalescePartitions.enabled": "true"})

    counts = count_rows_per_partition(report.monthly_series())
    assert sum(counts) == 200 * 84 and max(counts) < sum(counts) / 4


def test_per_run_calendars_are_distributed_across_partitions(spark):
    ledger_df = spark.range(400).selectExpr(
        "id % 200 AS empresa_id",
        "date_add(DATE '2026-06-01', int(id % 2)) AS data_execucao",
        "DATE '2025-01-01' AS data_competencia",
        "DATE '2025-06-01' AS data_vencimento",
        "DATE '2025-12-31' AS data_pagamento",
    )

    counts = count_rows_per_partition(
        calendar_dimension(ledger_df, ledger_df, RUN_KEYS)
    )
    assert sum(counts) == 200 * 365 and max(counts) < sum(counts) / 4
