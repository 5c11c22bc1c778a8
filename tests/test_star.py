"""Tests for the star schema tables, using handwritten rows, and the job that builds them."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cashloom.plans.star_build import BUILT_TABLES, build_star
from cashloom.settings import DEFAULT_TODAY
from cashloom.sources import files
from cashloom.sources.schemas import TABLE_COLUMNS
from cashloom.sources.store import Store
from cashloom.sources.tables import RawTables
from cashloom.star import queries
from cashloom.star.installments import recent_installments
from cashloom.star.schema import StarSchema
from cashloom.star.scope import build_company_scope
from tests.comparison import assert_matches_sql_definition, assert_same_rows, plan_of


def test_unparseable_amount_does_not_fall_back_to_later_columns(spark, books):
    payables = [
        {"id": "blocked", "valor_bruto": "abc", "valor": "10", "total": "99"},
        {"id": "later", "valor": "10"},
    ]
    fact_df = queries.payable_fact(spark, books(contas_pagar=payables))
    assert_same_rows(
        fact_df.select("id", "valor_documento", "valor_documento_sinal"),
        [("blocked", None, Decimal(0)), ("later", Decimal(10), Decimal(-10))],
    )


def test_acquitted_installment_is_both_overdue_and_payment_candidate(spark, books):
    statuses = ("acquitted", "PAGO", "PAGO ", None)
    input_dir = books(
        contas_receber=[
            {"id": str(status), "status": status, "data_vencimento": "2026-06-14"}
            for status in statuses
        ]
    )
    overdue_df = queries.receivable_fact(spark, input_dir).where("esta_vencido")
    candidates_df = queries.payment_candidates(spark, input_dir)

    assert {row.id for row in overdue_df.collect()} == {"acquitted", "PAGO ", "None"}
    assert {row.id_parcela for row in candidates_df.collect()} == {"acquitted", "PAGO"}


def test_billing_history_includes_months_without_sales(spark, books):
    sales = [("a", "2026-01-31", 100), ("b", "2026-04-01", 50), ("c", "2026-04-01", 30)]
    input_dir = books(
        vendas=[
            {"id": sale_id, "id_contrato": "k", "data": sale_date, "total": total}
            for sale_id, sale_date, total in [*sales, ("undated", None, 999)]
        ]
    )
    (contract,) = queries.contract_sales_metrics(spark, input_dir).collect()

    assert (contract.quantidade_vendas_vinculadas, contract.meses_faturados) == (3, 4)
    assert contract.valor_medio_ultimos_3_meses == Decimal("26.67")
    assert contract.valor_ultima_venda == 30
    assert not contract.possui_historico_recorrente


@pytest.mark.parametrize(("months", "mean"), [(4, 1110), (5, 11100), (6, 111000)])
def test_trailing_three_month_average_spans_quarters_and_years(
    spark, books, months, mean
):
    dates = (
        "2025-10-31",
        "2025-11-01",
        "2025-12-31",
        "2026-01-01",
        "2026-02-28",
        "2026-03-31",
    )
    sales = [
        {"id": None, "id_contrato": "k", "data": sale_date, "total": 10**i}
        for i, sale_date in enumerate(dates[:months])
    ]
    (contract,) = queries.contract_sales_metrics(
        spark, books(vendas=sales * 3)
    ).collect()

    assert contract.valor_medio_ultimos_3_meses == mean
    assert contract.valor_ultima_venda == 10 ** (months - 1)
    assert contract.quantidade_vendas_vinculadas == 3 * months


def test_backfill_uses_client_from_undated_sale_and_logs_warning(spark, books, caplog):
    sales = [
        {"id": "a", "id_contrato": "k", "data": "2026-06-15", "cliente_nome": "dated"},
        {"id": "b", "id_contrato": "k", "cliente_nome": "undated"},
    ]
    other_company_contracts = [{"id": "k", "empresa_id": 2}]
    contracts_df = queries.contract_backfill(
        spark, books(vendas=sales, contratos=other_company_contracts)
    )

    (backfilled_contract,) = contracts_df.where("backfilled").collect()
    assert (backfilled_contract.status, backfilled_contract.cliente_nome) == (
        "ATIVO",
        "undated",
    )
    assert backfilled_contract.proximo_vencimento == date(2026, 6, 15)
    assert "Added 1 contracts" in caplog.text


@pytest.mark.parametrize(
    "present",
    [("id_parcela", "id", "parcela_id"), ("id", "parcela_id"), ("parcela_id",)],
)
def test_installment_id_uses_first_available_column(spark, present):
    df = spark.range(1).selectExpr(
        "1 AS empresa_id",
        "1 AS atualizado_em",
        "DATE '2025-06-20' AS data_vencimento",
        *(f"'{name}' AS {name}" for name in reversed(present)),
    )
    (row,) = recent_installments(
        df, df, build_company_scope(DEFAULT_TODAY), 360
    ).collect()
    assert (row.id_parcela, row.tipo_evento_financeiro) == (present[0], "RECEITA")


def test_missing_columns_are_null_and_missing_optional_sources_are_empty(
    spark, tmp_path
):
    pq.write_table(
        pa.table({"empresa_id": [1], "id": ["a"]}), tmp_path / "contas_pagar.parquet"
    )

    (payable,) = queries.payable_fact(spark, str(tmp_path)).collect()
    assert (payable.valor_documento, payable.status_normalizado) == (None, "NONE")
    assert queries.payment_fact(spark, str(tmp_path)).isEmpty()


def test_build_overwrites_previous_build(spark, awkward_books, tmp_path, caplog):
    build_star(RawTables(spark, awkward_books), tmp_path, DEFAULT_TODAY)
    assert not Store(spark, tmp_path).read("fato_vendas").isEmpty()

    raw_without_sales = RawTables(spark, awkward_books, switched_off=["vendas"])
    summary_df = build_star(raw_without_sales, tmp_path, DEFAULT_TODAY)

    store = Store(spark, tmp_path)
    counts = {row.table_name: row.row_count for row in summary_df.collect()}
    assert counts == {table: store.read(table).count() for table in BUILT_TABLES}
    assert counts["fato_vendas"] == 0
    assert "Table fato_vendas has no rows" in caplog.text
    assert set(TABLE_COLUMNS["baixas"]) < set(store.read("fato_baixas").columns)
    assert set(TABLE_COLUMNS["contas_pagar"]) < set(
        store.read("fato_contas_a_pagar").columns
    )


def test_build_reuses_written_tables(spark, awkward_books, tmp_path, monkeypatch):
    written_dfs = {}
    original_write = files.write_parquet

    def spy_write(df, folder):
        written_dfs[folder.rpartition("/")[2]] = df
        return original_write(df, folder)

    monkeypatch.setattr(files, "write_parquet", spy_write)
    raw = RawTables(spark, awkward_books)
    store = Store(spark, tmp_path)
    summary_df = build_star(raw, tmp_path, DEFAULT_TODAY)

    star = StarSchema(raw, build_company_scope(DEFAULT_TODAY))
    assert_matches_sql_definition(summary_df, "star_schema_build", awkward_books)
    assert_matches_sql_definition(
        store.read("dim_calendario"), "calendar_dim", awkward_books
    )
    assert "FileScan" not in plan_of(written_dfs["dim_calendario"]) + plan_of(
        written_dfs["build_summary"]
    )
    for table in ("fato_financeiro_consolidado", "fato_fluxo_caixa_compromissado"):
        source_tables = {
            path.split("/")[-2] for path in written_dfs[table].inputFiles()
        }
        assert source_tables == {"fato_contas_a_receber", "fato_contas_a_pagar"}
        assert store.read(table).dtypes == star[table].dtypes
        assert_same_rows(store.read(table), star[table])


@pytest.mark.parametrize(
    ("tables", "days"),
    [
        ({}, 0),
        (
            {
                "contas_pagar": [
                    {"id": "undated"},
                    {"id": "undated"},
                    {"empresa_id": None},
                ]
            },
            0,
        ),
        (
            {
                "baixas": [
                    {"id_parcela": None, "data_baixa": "2026-01-05", "valor": "-0.01"}
                ]
                * 2
            },
            1,
        ),
        (
            {
                "contas_receber": [
                    {"data_competencia": "2026-01-01", "total": "9" * 16}
                ]
                * 2,
                "baixas": [{"id_parcela": "unknown", "data_pagamento": "2026-01-31"}],
            },
            31,
        ),
    ],
)
def test_build_handles_empty_input_and_undated_or_duplicate_rows(
    spark, books, tmp_path, tables, days
):
    input_dir = books(**tables)
    summary_df = build_star(RawTables(spark, input_dir), tmp_path, DEFAULT_TODAY)

    assert_matches_sql_definition(summary_df, "star_schema_build", input_dir)
    assert Store(spark, tmp_path).read("dim_calendario").count() == days
