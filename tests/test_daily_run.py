"""Tests for the extraction jobs and daily batch. All responses, valid or malformed, are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest

from cashloom.ingest.audits import build_transfer_windows
from cashloom.ingest.queries import raw_schema_profile
from cashloom.plans import daily_run, queries
from cashloom.plans.extract import (
    CONTENTS,
    FAILED_RESPONSES,
    LatestRuns,
    extract_tables,
    read_runs,
)
from cashloom.plans.publish import check_freshness, publish_stored_runs
from cashloom.settings import ExtractionSettings
from cashloom.sources.serving import ParquetServingStore
from cashloom.sources.store import Store
from cashloom.sources.tables import RawTables
from tests.comparison import assert_same_rows
from tests.tables import make_response

FIRST_DAY = date(2026, 6, 1)
SECOND_DAY = date(2026, 6, 2)


def listing(resource: str, *ids: str, **columns) -> dict:
    return make_response(
        resource, {"itens": [{"id": item_id} for item_id in ids]}, **columns
    )


@pytest.fixture
def landed(spark, books):
    return lambda *rows: RawTables(spark, books(respostas_api=rows))["respostas_api"]


def test_rerun_overwrites_only_its_own_rows_even_when_empty(spark, landed, tmp_path):
    initial_responses = [
        listing("vendas", "old", empresa_id=company_id) for company_id in (1, 2, 3)
    ]
    extract_tables(landed(*initial_responses), tmp_path, ["vendas"])
    rerun_df = landed(
        listing("vendas", "new", empresa_id=1), listing("vendas", empresa_id=2)
    )
    extract_tables(rerun_df, tmp_path, ["vendas"])
    extract_tables(landed(listing("pessoas", "p", empresa_id=3)), tmp_path, ["pessoas"])

    sales_df = read_runs(Store(spark, tmp_path), "vendas")
    assert_same_rows(sales_df.select("empresa_id", "id"), [(1, "new"), (3, "old")])


def test_malformed_page_rejects_entire_listing(spark, books, tmp_path, caplog):
    pages = [
        listing("notas_fiscais", "n"),
        make_response("notas_fiscais", "<html>", pagina=2),
    ]
    invoices_df = queries.ingest_invoices(spark, books(respostas_api=pages), tmp_path)

    assert invoices_df.isEmpty()
    failed_df = read_runs(Store(spark, tmp_path), FAILED_RESPONSES)
    assert_same_rows(
        failed_df.select("pagina", "status_http", "corpo"), [(2, 200, "<html>")]
    )
    assert "1 calls for notas_fiscais failed" in caplog.text


def test_stringified_nested_fields_are_parsed_or_logged(spark, books, caplog):
    serialized_subgroups = str(
        [{"descricao": "D'água", "categorias_financeiras": [None, {"id": "c"}]}]
    )
    groups = [
        {"descricao": "Broken", "subitens": "[{'x"},
        {"descricao": "G", "subitens": serialized_subgroups},
    ]
    folder = books(respostas_api=[make_response("categorias_dre", groups)])

    tree_df = queries.ingest_statement_tree(spark, folder)
    assert_same_rows(tree_df, [(1, FIRST_DAY, "c", "G", "D'água")])
    assert "1 statement groups hold nested text that cannot be read" in caplog.text


def test_logs_accounts_with_missing_balance(spark, books, tmp_path, caplog):
    responses = [
        listing("contas_financeiras", "answered", "lost"),
        make_response(
            "saldos_contas_financeiras", {"saldo_atual": 5}, parametro="answered"
        ),
    ]
    queries.ingest_account_balances(spark, books(respostas_api=responses), tmp_path)

    balances_df = read_runs(Store(spark, tmp_path), "saldos_contas_financeiras")
    assert [row.id_conta_financeira for row in balances_df.collect()] == ["answered"]
    assert "1 accounts have no balance: request missing" in caplog.text


def test_schema_profile_handles_deep_nesting_and_counts_items_once_per_path(
    spark, books
):
    nested = 1
    for _ in range(150):
        nested = {"n": nested}
    items = [
        nested,
        {"a.b": 1, "a": {"b": [{"inside": 1}], "null": None, "empty": {}}},
        {},
    ]
    profile_df = raw_schema_profile(
        spark, books(respostas_api=[make_response("novo", {"itens": items})])
    )
    assert_same_rows(
        profile_df.select("column_path", "item_count"),
        [("a.b", 1), (".".join("n" * 150), 1)],
    )


def test_transfer_windows_around_a_leap_day(spark):
    runs_df = spark.sql("SELECT 1 AS empresa_id, DATE '2024-02-29' AS data_execucao")
    windows_df = build_transfer_windows(
        runs_df, ExtractionSettings(lookback_years=1, lookahead_years=2)
    )
    assert [
        (str(row.window_start), str(row.window_end)) for row in windows_df.collect()
    ] == [
        ("2023-02-28", "2024-02-28"),
        ("2024-02-29", "2025-02-28"),
        ("2025-03-01", "2026-02-28"),
    ]


def test_only_optional_sources_can_be_disabled():
    settings = ExtractionSettings(switched_off=frozenset({"parcelas"}))
    assert settings.disabled == {"parcelas", "baixas"}
    with pytest.raises(ValueError, match="contas_pagar"):
        ExtractionSettings(switched_off=frozenset({"contas_pagar"}))


def test_consecutive_daily_batches_handle_aborted_run_and_interrupt(
    spark, landed, tmp_path, monkeypatch
):
    run_store = Store(spark, tmp_path / "runs")
    serving_store = ParquetServingStore(spark, tmp_path / "serving")
    first_day_df = landed(
        listing("vendas", "v1"),
        listing("pessoas", "p1"),
        listing("vendas", "w1", empresa_id=2),
    )
    second_day_df = landed(
        listing("vendas", "v2", "v3", data_execucao=SECOND_DAY),
        listing("pessoas", data_execucao=SECOND_DAY),
        listing("vendas", "w2", empresa_id=2, data_execucao=SECOND_DAY),
        listing("categorias", empresa_id=2, data_execucao=SECOND_DAY, status_http=500),
    )
    daily_run.run_daily(first_day_df, run_store.folder, serving=serving_store)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(daily_run.files, "write_json", raise_interrupt)
        daily_run.run_daily(second_day_df, run_store.folder, serving=serving_store)
    assert read_runs(run_store, "fato_vendas").count() == 2

    daily_run.run_daily(second_day_df, run_store.folder, serving=serving_store)

    stored_df = read_runs(run_store, "fato_vendas")
    assert sorted(row.id for row in stored_df.collect()) == ["v1", "v2", "v3", "w1"]
    assert sorted(row.id for row in serving_store.read("fato_vendas").collect()) == [
        "v2",
        "v3",
        "w1",
    ]
    expected_freshness = [
        (1, "fato_vendas", SECOND_DAY, 2, False),
        (1, "dim_pessoa", FIRST_DAY, 1, True),
        (2, "fato_vendas", FIRST_DAY, 1, False),
    ]
    assert_same_rows(
        check_freshness(serving_store, read_runs(run_store, CONTENTS)),
        expected_freshness,
    )

    assert [
        row.recurso for row in read_runs(run_store, FAILED_RESPONSES).collect()
    ] == ["categorias"]
    load_dir = Path(run_store.loads()[-1].path())
    summary = json.loads((load_dir / "summary.json").read_text())
    assert summary["aborted_runs"] == 1 and summary["duration_seconds"] > 0
    assert "dim_pessoa has no rows in 1 of 1 runs" in summary["zero_row_warnings"]
    (run_summary,) = spark.read.json(str(load_dir / "run_summaries")).collect()
    assert "pessoas" in run_summary.zero_row_warnings

    publish_result = publish_stored_runs(run_store, serving_store)
    assert set(publish_result.written) == {"fato_vendas", "dim_pessoa"}
    assert len(publish_result.skipped) == 14
    assert_same_rows(
        check_freshness(serving_store, read_runs(run_store, CONTENTS)),
        expected_freshness,
    )
    assert serving_store.read("fato_vendas").count() == 3


def test_failed_contract_listing_is_not_backfilled_from_sales(spark, books):
    contracts_body = {"itens": [{"id": "k", "status": "SUSPENSO", "numero": 7}]}
    sales_body = {"itens": [{"id": "v", "id_contrato": "k", "data": "2026-07-01"}]}
    responses = [
        make_response("contratos", contracts_body),
        make_response("contratos", None, pagina=2, status_http=500),
        listing("contratos", empresa_id=2),
        *(
            make_response("vendas", sales_body, empresa_id=company_id)
            for company_id in (1, 2)
        ),
    ]
    contracts_df = queries.ingest_contracts(spark, books(respostas_api=responses))
    assert_same_rows(
        contracts_df.select("empresa_id", "id", "backfilled"), [(2, "k", True)]
    )


def test_contracts_can_be_filtered_by_extraction_window(spark, landed, tmp_path):
    start_dates = ["1999-01-01", "2029-06-01", "2029-06-02", "unknown"]
    response = make_response(
        "contratos", {"itens": [{"id": day, "data_inicio": day} for day in start_dates]}
    )
    settings = ExtractionSettings(window_contracts=True)
    contracts_df = extract_tables(
        landed(response), tmp_path, ["contratos"], settings
    ).tables["contratos"]
    assert set(start_dates) - {row.id for row in contracts_df.collect()} == {
        "2029-06-02"
    }


def test_parses_stringified_lists_with_python_booleans_and_none(spark, books):
    name = "True, False or None"
    subgroup = dict(
        a=True, b=[False, None], descricao=name, categorias_financeiras={"id": "c"}
    )
    groups = [{"descricao": "G", "subitens": str([subgroup])}]
    folder = books(respostas_api=[make_response("categorias_dre", groups)])
    tree_df = queries.ingest_statement_tree(spark, folder)
    assert_same_rows(tree_df, [(1, FIRST_DAY, "c", "G", name)])


def test_preserves_fields_not_declared_in_schema(spark, books):
    items = [
        {
            "id": "v",
            "total": {"below": 1},
            "cliente.id": "c",
            "nothing": None,
            "empty": {},
        },
        7,
        {
            "cliente": {"nome": "n", "vip": False},
            "anexos": {"itens": [{"a": None}], "n": 1.5},
        },
        {"cliente": 'a "name"', "ID": "7"},
    ]
    responses = [
        make_response("vendas", {"itens": items}),
        make_response("novo", {"itens": [{"id": 1}]}),
    ]
    retained_df = queries.raw_field_retention(spark, books(respostas_api=responses))
    assert_same_rows(
        retained_df.select("recurso", "place", "column_path", "kind", "value_json"),
        [
            ("vendas", 2, "cliente.vip", "boolean", "false"),
            ("vendas", 2, "anexos.itens", "list", '[{"a":null}]'),
            ("vendas", 2, "anexos.n", "number", "1.5"),
            ("vendas", 3, "cliente", "text", json.dumps('a "name"')),
            ("vendas", 3, "ID", "text", '"7"'),
            ("novo", 1, "id", "number", "1"),
        ],
    )


def test_later_run_reports_incomplete_listings_and_supersedes_earlier_run(
    spark, landed, tmp_path, caplog
):
    run_store = Store(spark, tmp_path / "runs")
    serving_store = ParquetServingStore(spark, tmp_path / "serving")
    daily_run.run_daily(
        landed(listing("vendas", "old"), listing("contratos", "k")), run_store.folder
    )
    incomplete_body = {"itens": [{"id": "new", "canal": "web"}], "itens_totais": 150}
    second_day_df = landed(
        make_response("vendas", incomplete_body, data_execucao=SECOND_DAY)
    )
    daily_run.run_daily(second_day_df, run_store.folder)

    earlier_dir, later_dir = (Path(load.path()) for load in run_store.loads())
    (batch_entry,) = json.loads((later_dir / "summary.json").read_text())[
        "incomplete_listings"
    ]
    assert (batch_entry["recurso"], batch_entry["verdict"]) == (
        "vendas",
        "missing_pages",
    )
    assert (
        "vendas[] of company 1 on 2026-06-02 is incomplete: missing_pages"
        in caplog.text
    )
    (run_entry,) = (
        spark.read.json(str(later_dir / "run_summaries")).first().incomplete_listings
    )
    assert (run_entry.item_count, run_entry.declared_total) == (1, 150)

    # Corrupt the superseded files so that any attempt to read them fails.
    for part_file in earlier_dir.glob("analytics/fato_vendas/*.parquet"):
        part_file.write_bytes(b"spoilt")
    publish_stored_runs(run_store, serving_store)
    published_df = serving_store.read("fato_vendas").select("id", "outros_campos")
    assert_same_rows(published_df, [("new", '{"canal":"web"}')])
    assert serving_store.read("fato_contratos").count() == 1

    latest_runs = LatestRuns(run_store)
    assert [row.id for row in latest_runs.read("fato_vendas").collect()] == ["new"]
    assert latest_runs.read("fato_contratos").isEmpty()
