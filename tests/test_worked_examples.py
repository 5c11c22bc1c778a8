"""Query tests on small datasets with hand-calculated expected values, as of 15 June 2026."""

from datetime import date
from decimal import Decimal

import pytest

from cashloom.ingest import queries as ingest
from cashloom.insights import queries as insights
from cashloom.plans import queries as jobs
from cashloom.reports import queries as reports
from cashloom.scenarios import queries as scenarios
from cashloom.star import queries as star
from tests.comparison import assert_same_rows
from tests.tables import make_entries, make_response, save

APRIL, MAY, JUNE, JULY, AUGUST, SEPTEMBER = (
    date(2026, month, 1) for month in range(4, 10)
)
MAY_TO_JULY_FILTER = "month_start BETWEEN '2026-05-01' AND '2026-07-01'"


def to_decimals(*amounts) -> tuple[Decimal, ...]:
    return tuple(map(Decimal, amounts))


def due(due_date: str, amount, *categories: str, **overrides) -> dict:
    """Build a pending installment with the same due date and accrual date."""
    base_fields = {
        "data_vencimento": due_date,
        "data_competencia": due_date,
        "total": amount,
        "nao_pago": amount,
    }
    return {
        "id": due_date,
        "status": "PENDING",
        "categorias": make_entries(*categories),
        **base_fields,
        **overrides,
    }


def paid(installment_id: str, payment_date: str, amount) -> dict:
    return dict(
        id_parcela=installment_id,
        data_pagamento=payment_date,
        valor_composicao_valor_liquido=amount,
    )


def make_category_tree(*branches: tuple[str, ...]) -> list[dict]:
    """Build a category tree with one group per (group, subgroup, *category_ids) tuple."""
    return [
        {
            "posicao": position,
            "descricao": group,
            "subitens": [
                {
                    "descricao": subgroup,
                    "categorias_financeiras": [
                        {"id": category_id} for category_id in category_ids
                    ],
                }
            ],
        }
        for position, (group, subgroup, *category_ids) in enumerate(branches)
    ]


@pytest.fixture
def what_if(books) -> str:
    """Scenario data: 300 monthly inflow May-July, 62 outflow in July, renewals of 31 from July."""

    def make_projection(flow_type: str, start_date: date, amount: int) -> dict:
        return {
            "tipo": flow_type,
            "data_ini": str(start_date),
            "data_fim": str(JULY),
            "valor_mensal": amount,
        }

    return books(
        saldos_contas_financeiras=[
            {"id_conta_financeira": "bank", "saldo_atual": 1000}
        ],
        contas_pagar=[due("2026-06-20", 400)],
        baixas=[paid("unknown", "2026-06-01", 0)],
        vendas=[
            {"id": "v", "id_contrato": "k", "data": f"2026-0{month}-25", "total": 31}
            for month in (3, 4, 5, 6)
        ],
        cenarios=[
            save(
                1,
                [
                    make_projection("entrada", MAY, 300),
                    make_projection("saida", JULY, 62),
                ],
            )
        ],
    )


def test_scenario_report(spark, what_if):
    assert_same_rows(
        jobs.scenario_report(spark, what_if).where(MAY_TO_JULY_FILTER),
        [
            (1, MAY, *to_decimals(1000, 300, 0, 300, 0, 300), 999, None),
            (1, JUNE, *to_decimals(1000, 300, 0, 300, 400, -100), 999, None),
            (1, JULY, *to_decimals(1000, 331, 62, 331, 62, 269), 999, None),
        ],
    )


def test_past_month_adjustments_are_reported_without_affecting_balance(spark, what_if):
    series_df = scenarios.scenario_monthly_series(spark, what_if)
    assert_same_rows(
        series_df.where(
            f"{MAY_TO_JULY_FILTER} OR month_start IN ('2026-08-01', '2027-01-01')"
        ),
        [
            (1, MAY, *to_decimals(300, 0, 1000)),
            (1, JUNE, *to_decimals(300, 400, 900)),
            (1, JULY, *to_decimals(331, 62, 1169)),
            (1, AUGUST, *to_decimals(31, 0, 1200)),
            (1, date(2027, 1, 1), *to_decimals(31, 0, 631)),
        ],
    )


def test_scenario_four_month_projection(spark, what_if):
    assert_same_rows(
        scenarios.scenario_four_month_projection(spark, what_if),
        [
            (1, JUNE, *to_decimals(-400, 300, 0, -100)),
            (1, JULY, *to_decimals(0, 238, 31, 269)),
            (1, AUGUST, *to_decimals(0, 0, 31, 31)),
            (1, SEPTEMBER, *to_decimals(0, 0, 31, 31)),
        ],
    )


def test_adjustments_are_prorated_over_future_days(spark, what_if):
    series_df = scenarios.scenario_daily_series(spark, what_if)
    values_by_date = {str(row.data): row[2:] for row in series_df.collect()}
    assert values_by_date["2026-06-15"] == (0, 0, 1000)
    assert values_by_date["2026-06-16"] == (20, 0, 1020)
    assert values_by_date["2026-06-20"] == (20, 400, 700)
    assert values_by_date["2026-07-01"] == pytest.approx((331 / 31, 2, 600 + 269 / 31))


@pytest.fixture
def two_years(books) -> str:
    return books(
        categorias=make_entries(
            "Mensalidades", "Aluguel", "Salários", "Fretes", "Juros"
        ),
        categorias_dre=make_category_tree(
            ("Receitas Operacionais", "Vendas", "Mensalidades"),
            ("Despesas Operacionais", "Sede", "Aluguel", "Salários"),
            ("Custos Operacionais", "Entrega", "Fretes"),
            ("Receitas e Despesas Financeiras", "Banco", "Juros"),
        ),
        contas_receber=[due("2026-05-01", 200, "Mensalidades", id="r")],
        contas_pagar=[
            due("2026-05-02", 90, "Aluguel", "Salários", "Fretes"),
            due("2026-05-03", 120, "Fretes", "Juros", "Unlisted"),
            due("2025-05-01", 5, "Fretes"),
        ],
        baixas=[paid("r", "2026-05-09", 160)],
        vendas=[
            {"id": "v", "data": "2025-12-31", "total": 200},
            {"id": "w", "data": "2026-01-01", "total": 210},
        ],
    )


def test_rule_of_40_is_met_at_exact_threshold(spark, two_years):
    assert_same_rows(
        reports.rule_of_40(spark, two_years),
        [
            (1, 2025, None, 0.0, None, None, 0.0),
            (1, 2026, 5.0, 35.0, 40.0, True, -40.0),
        ],
    )


def test_filtered_income_statement_allocates_full_installments_and_keeps_empty_years(
    spark, two_years
):
    line_items = (200.0, 0.0, 200.0, 30.0, 170.0, 60.0, 110.0, 0.0, 0.0, 110.0)
    assert_same_rows(
        reports.income_statement_filtered(spark, two_years),
        [
            (1, 2025, *[0.0] * 10, None, 0.0, None),
            (1, 2026, *line_items, 5.0, 55.0, 60.0),
        ],
    )


def test_expense_structure(spark, two_years):
    assert_same_rows(
        reports.expense_structure(spark, two_years),
        [
            (1, date(2025, 5, 1), 5.0, 0.0, Decimal(0), None, None),
            (1, MAY, 130.0, 80.0, Decimal(160), 81.25, 50.0),
        ],
    )


def test_tied_clients_rank_in_code_point_order(spark, books):
    clients = [("b", "1", 20), ("B", "2", 20), ("á", "3", 5), ("z", "4", 5)]
    clients += [("", "id", 25), (None, None, 25)]
    receivables = [
        due("2026-06-01", total, cliente_nome=name, cliente_id=client_id)
        for name, client_id, total in clients
    ]
    expected = [("(Sem cliente)", 25), ("id", 25), ("B", 20), ("b", 20), ("z", 5)]
    assert_same_rows(
        reports.top_clients(spark, books(contas_receber=receivables)),
        [
            (1, JUNE, rank, name, Decimal(total), float(total))
            for rank, (name, total) in enumerate(expected, 1)
        ],
    )


def test_expense_categories_with_equal_split_and_unsplit_totals_tie(spark, books):
    payables = [due("2026-06-01", 10, "a", "c", "c")] * 3
    payables += [due("2026-06-02", 10, "b"), due("2026-06-03", 10)]
    data_dir = books(contas_pagar=payables, contas_receber=[due("2026-06-30", 200)])
    assert_same_rows(
        reports.top_expense_categories(spark, data_dir),
        [
            (1, JUNE, 1, "c", 20.0, 40.0, 10.0),
            (1, JUNE, 2, "(Sem categoria)", 10.0, 20.0, 5.0),
            (1, JUNE, 3, "a", 10.0, 20.0, 5.0),
            (1, JUNE, 4, "b", 10.0, 20.0, 5.0),
        ],
    )


def test_outstanding_amounts_cover_today_through_each_month_end(spark, books):
    data_dir = books(
        saldos_contas_financeiras=[{"id_conta_financeira": "bank"}],
        contas_receber=[
            due("2026-06-14", 1, status=None),
            due("2026-06-15", 20, status="PAGO"),
            due("2026-07-31", 300),
            due("2026-07-01", 9999, status="acquitted"),
        ],
        contas_pagar=[due("2020-01-01", 7), due("2026-07-01", 80)],
        baixas=[
            paid("2026-06-15", "2026-06-29", 4),
            paid("2020-01-01", "2026-05-01", 5),
        ],
    )
    assert_same_rows(
        reports.cash_detail_cards(spark, data_dir).where(MAY_TO_JULY_FILTER),
        [
            (1, MAY, *to_decimals(0, 0, 1, 0, 5, 7)),
            (1, JUNE, *to_decimals(20, 4, 1, 0, 0, 7)),
            (1, JULY, *to_decimals(320, 0, 1, 80, 0, 7)),
        ],
    )


def test_missing_entry_code_falls_back_to_subgroup_minimum_then_default(spark, books):
    entry_codes = {
        "own": "Z",
        "small": "A",
        "sibling": None,
        "standard": None,
        "outside": None,
    }
    data_dir = books(
        categorias=[
            {"id": category_id, "entrada_dre": code}
            for category_id, code in entry_codes.items()
        ],
        categorias_dre=make_category_tree(
            ("G", "Despesas Financeiras", "own", "small", "sibling"),
            ("H", "Impostos Sobre Vendas", "standard", "own"),
        ),
    )
    assert_same_rows(
        star.category_dim(spark, data_dir).drop("empresa_id", "nome"),
        [
            ("own", "G", "Despesas Financeiras", "Z"),
            ("small", "G", "Despesas Financeiras", "A"),
            ("sibling", "G", "Despesas Financeiras", "A"),
            ("standard", "H", "Impostos Sobre Vendas", "DEDUCOES_RECEITA_BRUTA"),
            ("outside", None, None, None),
        ],
    )


def test_page_completeness_audit_reports_each_status(spark, books):
    def make_page(
        request_param: str, page_number: int, item_count: int, **total_fields
    ) -> dict:
        body = {"itens": [{}] * item_count, **total_fields}
        return make_response(
            "vendas", body, parametro=request_param, pagina=page_number
        )

    # The error page is synthetic test data.
    pages = [
        make_page("whole", 1, 100, itens_totais=999),
        make_page("whole", 2, 1, paginacao={"total_itens": "101"}),
        make_page("gap", 1, 100, total_itens=201),
        make_page("gap", 3, 1),
        make_page("short", 1, 2, itens_totais=3),
        make_page("silent", 1, 2, itens_totais="many"),
        make_page("broken", 1, 5, itens_totais=5),
        make_response("vendas", "<html>", parametro="broken"),
    ]
    audit_df = ingest.page_completeness_audit(spark, books(respostas_api=pages))
    assert_same_rows(
        audit_df.drop("empresa_id", "data_execucao", "recurso"),
        [
            ("whole", 2, 101, 101, 2, "complete"),
            ("gap", 2, 101, 201, 3, "missing_pages"),
            ("short", 1, 2, 3, 1, "count_mismatch"),
            ("silent", 1, 2, None, 1, "no_total"),
            ("broken", 0, 0, None, 1, "failed"),
        ],
    )


def test_run_to_run_changes_skip_aborted_run(spark, books):
    def make_run_response(run_date: date, **unpaid_by_id: int) -> dict:
        items = [
            {"id": installment_id, "nao_pago": amount}
            for installment_id, amount in unpaid_by_id.items()
        ]
        return make_response("contas_pagar", {"itens": items}, data_execucao=run_date)

    responses = [
        make_run_response(APRIL, same=1, paid=50, gone=8),
        make_run_response(MAY) | {"status_http": 500},
        make_run_response(JUNE, same=1, paid=20, new=3),
    ]
    assert_same_rows(
        ingest.run_to_run_changes(spark, books(respostas_api=responses)),
        [
            (1, JUNE, "DESPESA", "paid", APRIL, "changed", Decimal(-30)),
            (1, JUNE, "DESPESA", "gone", APRIL, "removed", Decimal(-8)),
            (1, JUNE, "DESPESA", "new", APRIL, "added", Decimal(3)),
        ],
    )


def test_backtest_compares_past_forecast_with_actual_cash_flow(spark, books):
    run_date = date(2026, 4, 10)
    receivables = [
        due("2026-04-02", 30, status="ACQUITTED"),
        due("2026-04-09", 7),
        due("2026-05-20", 100),
    ]
    payment = {
        "data_pagamento": "2026-04-03",
        "valor_composicao": {"valor_liquido": 30},
    }
    data_dir = books(
        respostas_api=[
            make_response(
                "contas_receber", {"itens": receivables}, data_execucao=run_date
            ),
            make_response(
                "baixas", [payment], parametro="2026-04-02", data_execucao=run_date
            ),
        ],
        contas_receber=receivables,
        baixas=[
            paid("2026-04-02", "2026-04-03", 30),
            paid("2026-05-20", "2026-05-31", 60),
        ],
    )
    assert_same_rows(
        insights.cash_forecast_backtest(spark, data_dir),
        [
            (1, run_date, APRIL, 0, *to_decimals(30, 0, 30, 0, 0)),
            (1, run_date, MAY, 1, *to_decimals(100, 0, 60, 0, -40)),
        ],
    )
