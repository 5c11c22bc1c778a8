"""Tests for contract renewals and the stored scenario tables."""

from datetime import date

import pytest

from cashloom.plans import queries as jobs
from cashloom.scenarios import queries
from cashloom.sources.store import Store
from tests.awkward_books import generate_edge_case_tables
from tests.comparison import assert_matches_sql_definition, assert_same_rows
from tests.tables import save

JULY_PROJECTION = {
    "nome": "p",
    "tipo": "entrada",
    "data_ini": "2026-07-01",
    "data_fim": "2026-07-01",
}


def make_projection_save(day: int, amount: int) -> dict:
    projection = {"id": "p", **JULY_PROJECTION, "valor_mensal": amount}
    return save(day, [projection], atualizado_em=f"2026-06-0{day}")


def make_edit(
    edit_id: int, action: str, target_id: str, day: int = 2, **form_fields
) -> dict:
    metadata = {"edicao_id": edit_id, "editado_em": f"2026-06-0{day}"}
    return {**metadata, "acao": action, "alvo_id": target_id, **form_fields}


def test_renewal_starts_when_invoices_drop_by_more_than_half_its_value(spark, books):
    monthly_unpaid_from_june = {
        "nothing open": [0, 100],
        "drop": [100, 100, 49.99],
        "exactly half twice": [100, 50],
        "missing month": [100, None, 100],
    }
    sales = [
        {"id": "v", "id_contrato": key, "cliente_id": key, "data": day, "total": 100}
        for key in monthly_unpaid_from_june
        for day in ("2026-03-20", "2026-04-20", "2026-05-20", "2026-06-20")
    ]
    receivables = [
        {
            "id": "r",
            "cliente_id": key,
            "data_vencimento": f"2026-0{month}-10",
            "nao_pago": unpaid,
        }
        for key, amounts in monthly_unpaid_from_june.items()
        for month, unpaid in enumerate(amounts, 6)
    ]
    gaps_df = queries.renewal_gap_scan(
        spark, books(vendas=sales, contas_receber=receivables)
    )
    assert_same_rows(
        gaps_df.select("id", "add_from", "reason"),
        [
            ("nothing open", date(2026, 7, 1), "not_invoiced"),
            ("drop", date(2026, 8, 1), "drop"),
            ("exactly half twice", None, "still_invoiced"),
            ("missing month", date(2026, 7, 1), "drop"),
        ],
    )


def test_malformed_save_falls_back_to_defaults_not_older_save(
    spark, books, tmp_path, caplog
):
    # The truncated JSON document is synthetic test data.
    malformed_save = save(2, projecoes='[{"id"', renovacao_ativa=False)
    jobs.scenario_store_upsert(spark, books(cenarios=[malformed_save]), tmp_path)

    late_arriving_batch = books(cenarios=[save(1, [{"id": "p"}], ["k"])])
    stored_df = jobs.scenario_store_upsert(spark, late_arriving_batch, tmp_path)

    assert_same_rows(stored_df, [(1, 2, True, True, 0, [])])
    assert "1 companies have a broken scenario" in caplog.text


@pytest.mark.parametrize(
    "job",
    [
        jobs.scenario_store_upsert,
        jobs.projection_edits_merge,
        jobs.contract_exclusions_merge,
    ],
)
def test_incremental_merge_with_replay_matches_single_batch_merge(
    spark, books, tmp_path, job
):
    tables = generate_edge_case_tables(seed=2)
    inputs = {name: tables[name] for name in ("cenarios", "cenario_edicoes")}
    # The second batch has newer saves, so it resends the first batch's edits to preserve them.
    batches = [
        books(**{name: rows[0::2] for name, rows in inputs.items()}),
        books(**inputs | {"cenarios": inputs["cenarios"][1::2]}),
    ]
    for batch in (*batches, batches[0]):
        merged_df = job(spark, batch, tmp_path)
    assert_matches_sql_definition(merged_df, job.__name__, books(**inputs))


def test_invalid_form_is_quarantined_and_not_applied(spark, books, tmp_path):
    reversed_dates_form = {
        "edicao_id": 1,
        "acao": "salvar",
        "alvo_id": "p",
        "nome": "new",
        "tipo": "entrada",
        "data_ini": "2026-08-01",
        "data_fim": "2026-07-31",
        "valor_mensal": 5,
    }
    saved_scenario = save(1, [{"id": "p", "nome": "old"}])
    input_dir = books(cenarios=[saved_scenario], cenario_edicoes=[reversed_dates_form])

    assert jobs.projection_edits_merge(spark, input_dir, tmp_path).first().nome == "old"
    assert Store(spark, tmp_path).read("invalid_forms").first().reason == "reversed"


def test_newer_save_supersedes_stored_edits_missing_from_input(spark, books, tmp_path):
    def merge_batch(input_dir: str) -> tuple:
        amount = (
            jobs.projection_edits_merge(spark, input_dir, tmp_path / "p")
            .first()
            .valor_mensal
        )
        exclusions = jobs.contract_exclusions_merge(
            spark, input_dir, tmp_path / "e"
        ).collect()
        return amount, {row.id_contrato for row in exclusions}

    replayed_edit = make_edit(3, "excluir_contrato", "listed again")
    first_batch = books(
        cenarios=[make_projection_save(1, 100)],
        cenario_edicoes=[
            make_edit(1, "salvar", "p", **JULY_PROJECTION, valor_mensal=200),
            make_edit(2, "excluir_contrato", "k"),
            replayed_edit,
            make_edit(4, "excluir_contrato", "made after the save", day=9),
        ],
    )
    second_batch = books(
        cenarios=[make_projection_save(3, 300)], cenario_edicoes=[replayed_edit]
    )
    retained_exclusions = {"listed again", "made after the save"}
    assert merge_batch(first_batch) == (200, {"k", *retained_exclusions})
    assert (
        merge_batch(second_batch)
        == merge_batch(first_batch)
        == (300, retained_exclusions)
    )


def test_edits_merge_regardless_of_arrival_order_without_newer_save(
    spark, books, tmp_path
):
    later_edit, earlier_edit = (
        make_edit(n, "salvar", "p", day=n, **JULY_PROJECTION, valor_mensal=n)
        for n in (3, 2)
    )
    latest_save = make_projection_save(5, 100)
    older_save = make_projection_save(4, 9)
    for saves, edits in ([latest_save], [later_edit]), (
        [latest_save, older_save],
        [earlier_edit],
    ):
        input_dir = books(cenarios=saves, cenario_edicoes=edits)
        assert (
            jobs.projection_edits_merge(spark, input_dir, tmp_path).first().valor_mensal
            == 3
        )


def test_edits_propagate_to_report_projection_list_and_forecast_base(
    spark, books, tmp_path
):
    projections = [
        {"id": key, **JULY_PROJECTION, "valor_mensal": 100}
        for key in ("gone", "p", None)
    ]
    input_dir = books(
        saldos_contas_financeiras=[
            {"id_conta_financeira": "bank", "saldo_atual": 1000}
        ],
        cenarios=[save(1, projections)],
        cenario_edicoes=[
            make_edit(1, "salvar", "added", **JULY_PROJECTION, valor_mensal=7),
            make_edit(2, "salvar", "p", **JULY_PROJECTION, valor_mensal=200),
            make_edit(3, "remover", "gone"),
        ],
    )
    july_df = jobs.scenario_edit_cycle(spark, input_dir, tmp_path).where(
        "month_start = '2026-07-01'"
    )
    assert july_df.select("extra_ent", "saldo").first() == (307, 1307)

    report_store = Store(spark, tmp_path / "report")
    expected = {1: 200, 2: 100, 3: 7}
    assert (
        dict(
            report_store.read("scenario_projections").select("place", "total").collect()
        )
        == expected
    )
    assert (
        dict(
            report_store.read("forecast_month_base").select("place", "valor").collect()
        )
        == expected
    )


def test_edit_cycle_handles_null_company_duplicates_and_inactive_months(
    spark, books, tmp_path
):
    receivable = {
        "id": "r",
        "status": "PENDING",
        "data_vencimento": "2026-08-20",
        "nao_pago": 5,
    }
    input_dir = books(
        saldos_contas_financeiras=[
            {"saldo_atual": 100},
            {"empresa_id": None, "saldo_atual": None},
        ],
        contas_receber=[
            receivable,
            receivable,
            {"id": None, "status": "PENDING", "nao_pago": 999},
        ],
    )
    edited_df = jobs.scenario_edit_cycle(spark, input_dir, tmp_path)

    assert_same_rows(
        edited_df.where("year(month_start) = 2026").selectExpr(
            "month(month_start)", "int(saldo)"
        ),
        [(month, 100 if month < 8 else 110) for month in range(1, 13)],
    )
    report_store = Store(spark, tmp_path / "report")
    assert_same_rows(report_store.read("scenario_report"), edited_df.drop("saldo"))
    assert (
        report_store.read("scenario_monthly_series").where("empresa_id IS NULL").count()
        == 84
    )


def test_boolean_amount_is_flagged_as_invalid(spark, books):
    projections = [
        {**JULY_PROJECTION, "valor_mensal": value} for value in (True, False)
    ]
    validated_df = queries.scenario_projections(
        spark, books(cenarios=[save(1, projections)])
    )
    assert_same_rows(
        validated_df.select("valor_mensal", "problem"), [(None, "unreadable")] * 2
    )
