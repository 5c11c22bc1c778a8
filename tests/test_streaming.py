"""Tests for the streaming jobs across micro-batches, restarts and failures."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from cashloom.sources import store
from cashloom.sources.layout import get_company_bucket
from cashloom.sources.tables import RawTables
from cashloom.streaming.installments import (
    InstallmentUpsert,
    PaymentMatching,
    RealisedCash,
)
from cashloom.streaming.responses import ResponseIngest
from cashloom.streaming.sales import ContractMetrics, RevenueFigures
from cashloom.streaming.scenarios import ScenarioTotals
from cashloom.streaming.sides import InstallmentSides
from tests.awkward_books import generate_edge_case_tables
from tests.comparison import assert_matches_sql_definition
from tests.tables import append_rows, make_response, save

JOBS = {
    "stream_response_ingest": (ResponseIngest, ["respostas_api"]),
    "stream_installment_upsert": (
        InstallmentUpsert,
        ["contas_receber", "contas_pagar"],
    ),
    "stream_realised_cash": (RealisedCash, ["baixas"]),
    "stream_payment_matching": (PaymentMatching, ["contas_receber", "baixas"]),
    "stream_revenue_kpis": (RevenueFigures, ["vendas"]),
    "stream_contract_metrics": (ContractMetrics, ["vendas"]),
    "stream_scenario_totals": (ScenarioTotals, ["cenarios"]),
}


def fail_after_commit(job) -> None:
    """Run one micro-batch and fail after the upsert commits but before Spark checkpoints it."""
    upsert = job.tables.upsert

    def upsert_and_fail(changes):
        upsert(changes)
        raise RuntimeError("stopped on purpose")

    job.tables.upsert = upsert_and_fail
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.catch_up()


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql_after_out_of_order_batches_failure_and_restarts(
    spark, books, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(store, "LOADS_BETWEEN_SNAPSHOTS", 2)
    job_class, sources = JOBS[name]
    tables = generate_edge_case_tables(seed=3)
    data_dir = books(**tables | {table: tables[table][0::4] for table in sources})

    def append_and_create_job(*chunks: int):
        for table in sources:
            for chunk in chunks:
                append_rows(data_dir, table, tables[table][chunk::4])
        return job_class(RawTables(spark, data_dir), tmp_path, files_per_batch=1)

    append_and_create_job().catch_up()
    fail_after_commit(append_and_create_job(1))
    assert_matches_sql_definition(
        append_and_create_job(2, 3).catch_up(), name, data_dir
    )


def test_payment_is_matched_when_receivable_arrives_late(spark, books, tmp_path):
    payment = {"id_parcela": "r", "valor": "40"}
    data_dir = books(baixas=[payment])
    job = PaymentMatching(RawTables(spark, data_dir), tmp_path)
    assert job.catch_up().isEmpty()

    append_rows(data_dir, "baixas", [payment])
    append_rows(data_dir, "contas_receber", [{"id": "r", "total": 50}])
    (match,) = job.catch_up().collect()
    assert (match.payment_count, match.received, match.settlement) == (1, 40, "partial")


def test_empty_save_clears_totals_and_stale_save_is_ignored(spark, books, tmp_path):
    projection = {"data_ini": "2026-06-01", "data_fim": "2026-07-01", "valor_mensal": 5}
    data_dir = books(cenarios=[save(1, [projection])])
    job = ScenarioTotals(RawTables(spark, data_dir), tmp_path)
    assert job.catch_up().count() == 2

    for scenario_save in (save(3), save(2, [projection])):
        append_rows(data_dir, "cenarios", [scenario_save])
        assert job.catch_up().isEmpty()


def test_start_fails_when_tables_exist_without_checkpoint(spark, books, tmp_path):
    job = RevenueFigures(RawTables(spark, books()), tmp_path)
    job.tables.upsert({"months": spark.range(1)})
    with pytest.raises(store.FolderInUseError, match="checkpoint is gone"):
        job.start()


def test_invalid_rows_are_quarantined(spark, books, tmp_path):
    # The unparseable date and the error page are synthetic test data.
    error_response = make_response("vendas", "<html>", status_http=503)
    data_dir = books(
        baixas=[{"id": "b", "id_parcela": "r", "data_pagamento": "soon"}],
        respostas_api=[
            error_response,
            error_response,
            make_response("vendas", {"itens": [{"id": "v"}, 1]}),
        ],
    )
    cash_job = RealisedCash(RawTables(spark, data_dir), tmp_path / "cash")
    ingest_job = ResponseIngest(RawTables(spark, data_dir), tmp_path / "ingest")

    assert cash_job.catch_up().isEmpty()
    assert [row.id for row in cash_job.tables.read("undated_payments").collect()] == [
        "b"
    ]
    assert ingest_job.catch_up().first().attempts == 2
    assert ingest_job.tables.read("calls").first()["items"] == ['{"id":"v"}']
    assert [row.corpo for row in ingest_job.tables.read("bad_responses").collect()] == [
        "<html>"
    ]


def files_read_by_next_batch(job, monkeypatch) -> set[str]:
    input_files, upsert = set(), job.tables.upsert

    def record_inputs_and_upsert(changes):
        input_files.update(file for df in changes.values() for file in df.inputFiles())
        upsert(changes)

    monkeypatch.setattr(job.tables, "upsert", record_inputs_and_upsert)
    job.catch_up()
    return input_files


def test_new_sale_updates_metrics_without_scanning_history(
    spark, books, tmp_path, monkeypatch
):
    def make_sale(month: int, amount: int) -> dict:
        return {
            "id": "v",
            "id_contrato": "k",
            "data": f"2026-0{month}-10",
            "total": amount,
        }

    data_dir = books(vendas=[make_sale(1, 1000), make_sale(3, 100), make_sale(4, 20)])
    job = ContractMetrics(RawTables(spark, data_dir), tmp_path)
    job.catch_up()
    append_rows(data_dir, "vendas", [make_sale(6, 10)])

    assert not files_read_by_next_batch(job, monkeypatch)
    (row,) = job.result().collect()
    assert row[2:] == (4, 6, date(2026, 1, 10), date(2026, 6, 10), 10)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_new_payment_reads_only_one_installment_bucket(
    spark, books, tmp_path, monkeypatch
):
    def make_payment(installment_id: str) -> dict:
        return dict(
            id_parcela=installment_id,
            data_pagamento="2026-06-01",
            valor_composicao_valor_liquido=5,
        )

    receivables = [{"empresa_id": company_id, "id": "r"} for company_id in range(100)]
    data_dir = books(contas_receber=receivables, baixas=[make_payment("r")])
    job = RealisedCash(RawTables(spark, data_dir), tmp_path)
    job.catch_up()
    append_rows(data_dir, "contas_pagar", [{"id": "late"}])
    append_rows(data_dir, "baixas", [make_payment("late")])

    input_files = files_read_by_next_batch(job, monkeypatch)
    assert len(input_files) == 2 and all(
        f"/bucket={get_company_bucket(1, 16)}/" in file for file in input_files
    )
    assert len(list(tmp_path.glob("sides/loads/*/sides/bucket=*"))) == 16 + 1
    assert job.result().select("entradas", "saidas", "unmatched").first() == (5, 5, 0)


def test_installment_lookup_refreshes_when_source_tables_are_replaced(
    spark, books, tmp_path
):
    payments_df = spark.sql("SELECT 1L AS empresa_id")
    for installment_id in ("old", "new"):
        lookup = InstallmentSides(
            RawTables(spark, books(contas_pagar=[{"id": installment_id}])), tmp_path
        )
        assert [row.id for row in lookup.around(payments_df).collect()] == [
            installment_id
        ]
