"""Tests for the reports on small, hand-checkable datasets and across periods and filters."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from cashloom.reports import queries
from cashloom.reports.cash import CARD_METRICS, HEADLINE_METRICS, CashReport
from cashloom.reports.revenue import RevenueReport
from cashloom.reports.statement import OPERATING_REVENUE, StatementReport
from cashloom.reports.working_set import WORKING_TABLES, RawWorkingSet, WorkingSet
from cashloom.settings import DEFAULT_TODAY, ReportOptions
from cashloom.sources.tables import RawTables
from tests.comparison import assert_same_rows
from tests.tables import make_entries


def installment(
    installment_id: str, due_date: str, unpaid: int, status="PENDING", centre="Sede"
) -> dict:
    return {
        "id": installment_id,
        "status": status,
        "data_vencimento": due_date,
        "nao_pago": unpaid,
        "centros_de_custo": make_entries(centre),
    }


def make_payment(installment_id: str, payment_date: str, amount: int) -> dict:
    return {
        "id_parcela": installment_id,
        "data_pagamento": payment_date,
        "valor_composicao_valor_liquido": amount,
    }


@pytest.fixture
def small_company(books):
    return books(
        saldos_contas_financeiras=[
            {"id_conta_financeira": "bank", "saldo_atual": 1000}
        ],
        centros_custo=make_entries("Sede", "Loja"),
        contas_receber=[
            installment("may", "2026-05-10", 0, "ACQUITTED"),
            installment("overtaken", "2026-06-05", 70, centre="Loja"),
            installment("july", "2026-07-20", 300),
        ],
        contas_pagar=[
            installment("june", "2026-06-10", 0, "ACQUITTED"),
            installment("soon", "2026-06-20", 400),
            installment("no status", "2026-07-05", 601, None),
        ],
        baixas=[
            make_payment("may", "2026-05-10", 500),
            make_payment("june", "2026-06-10", 200),
        ],
    )


def test_runway_includes_all_open_installments_except_overdue(spark, small_company):
    assert_same_rows(
        queries.cash_runway(spark, small_company),
        [(1, Decimal(1000), 20, date(2026, 7, 5), "05/07/2026")],
    )


def test_negative_balance_without_due_dates_has_no_funding_date(spark, books):
    input_dir = books(
        saldos_contas_financeiras=[{"id_conta_financeira": "a", "saldo_atual": -5}]
    )
    expected = [(1, Decimal(-5), 999, None, "Sem previsao")]
    assert_same_rows(queries.cash_runway(spark, input_dir), expected)


def test_balance_anchors_roll_back_by_payments_and_forward_by_pending_amounts(
    spark, small_company
):
    anchors_df = queries.balance_anchors(spark, small_company, ReportOptions(year=2026))
    anchor_by_month = {
        row.month_start.month: row.month_anchor for row in anchors_df.collect()
    }
    assert [anchor_by_month[month] for month in (4, 5, 6, 7, 8)] == [
        700,
        1200,
        1000,
        600,
        900,
    ]


def test_daily_balance_equals_anchor_on_last_payment_date(spark, small_company):
    june_df = queries.daily_cash_series(spark, small_company, ReportOptions(month=6))
    assert [row.saldo for row in sorted(june_df.collect())] == [1200] * 9 + [
        1000
    ] * 10 + [600] * 11


def test_filter_preserves_anchor_but_recomputes_last_payment_date(spark, small_company):
    options = ReportOptions(month=6, cost_centres=("Loja",))
    june_df = queries.daily_cash_series(spark, small_company, options)
    assert [row.saldo for row in sorted(june_df.collect())] == [1000] * 4 + [1070] * 26


def test_selecting_all_categories_keeps_uncategorised_rows(spark, books):
    categories_by_id = {
        "a": make_entries("A"),
        "quoted": make_entries("d'água"),
        "none": None,
    }
    input_dir = books(
        contas_pagar=[
            {"id": key, "categorias": value} for key, value in categories_by_id.items()
        ]
    )

    def get_matching_ids(*categories):
        df = queries.filter_working_set(
            spark, input_dir, ReportOptions(categories=categories)
        )
        return {row.id for row in df.collect()}

    assert get_matching_ids("d'água") == {"quoted"}
    assert (
        get_matching_ids("A", "d'água") == get_matching_ids() == set(categories_by_id)
    )


def test_category_filter_is_evaluated_independently_per_company(spark, books):
    input_dir = books(
        contas_pagar=[
            {"id": "chosen", "categorias": make_entries("A")},
            {"id": "kept"},
            {"empresa_id": 2, "id": "other", "categorias": make_entries("B")},
            {"empresa_id": 2, "id": "uncategorised"},
            {"empresa_id": 3, "id": "no options at all"},
        ],
        baixas=[{"id": "paid", "id_parcela": "kept"}],
    )
    for companies in ((), (1,)):
        options = ReportOptions(categories=("A",), companies=companies)
        rows = queries.filter_working_set(spark, input_dir, options).collect()
        assert {row.id for row in rows} == {"chosen", "kept", "paid"}


def test_filters_keep_full_installment_amount_and_do_not_apply_to_sales(spark, books):
    date_fields = {"data_vencimento": "2026-06-01", "data_competencia": "2026-06-01"}
    subgroup = {"categorias_financeiras": [{"id": "B"}]}
    input_dir = books(
        contas_receber=[
            {
                "id": "both",
                "total": 90,
                "categorias": make_entries("A", "B"),
                **date_fields,
            },
            {
                "id": "other",
                "total": 500,
                "categorias": make_entries("B"),
                **date_fields,
            },
        ],
        vendas=[{"id": "v", "data": "2026-06-02", "total": 20}],
        categorias=make_entries("A", "B"),
        categorias_dre=[
            {"posicao": 1, "descricao": OPERATING_REVENUE, "subitens": [subgroup]}
        ],
    )
    working_set = RawWorkingSet(RawTables(spark, input_dir), DEFAULT_TODAY)
    options = ReportOptions(categories=("A",))

    (june_row,) = (
        RevenueReport(working_set, options).tables()["revenue_report"].collect()
    )
    assert (june_row.mrr, june_row.nao_recorrente) == (20, 70)
    assert StatementReport(working_set, options).statement.first().receita_bruta == 45


def test_many_to_many_payment_join_counts_duplicates_without_row_explosion(
    spark, books
):
    duplicate_count = 40_000
    input_dir = books(
        saldos_contas_financeiras=[{"id_conta_financeira": "bank"}],
        contas_receber=[installment("hot", "2026-06-01", 0, "ACQUITTED")]
        * duplicate_count,
        baixas=[make_payment("hot", "2026-06-01", 1)] * duplicate_count,
    )
    june_row = min(queries.four_month_projection(spark, input_dir).collect())
    assert june_row.liquido == duplicate_count**2


@pytest.fixture(scope="module")
def awkward(spark, awkward_books):
    return RawWorkingSet(RawTables(spark, awkward_books), DEFAULT_TODAY)


@pytest.mark.parametrize("report", [CashReport, RevenueReport, StatementReport])
def test_selected_period_matches_same_period_of_full_report(awkward, report):
    period_filters = {
        "daily_cash_series": "month(data) = 7",
        "monthly_cash_series": "year(month_start) = 2026",
        "four_month_projection": "true",
    }
    options = ReportOptions(cost_centres=("Comercial", "Obras"))
    full_tables = report(awkward, options).tables()
    for name, period_df in (
        report(awkward, replace(options, year=2026, month=7)).tables().items()
    ):
        default_filter = (
            "ano = 2026" if "ano" in period_df.columns else "month_start = '2026-07-01'"
        )
        rows = period_df.collect()
        assert rows, name
        assert_same_rows(
            rows, full_tables[name].where(period_filters.get(name, default_filter))
        )


@pytest.mark.parametrize("year", [2025, 2027])
def test_cost_centre_series_matches_monthly_series_filtered_by_centre(awkward, year):
    all_centres_df = CashReport(awkward, ReportOptions(year=year)).cost_centre_series()
    filtered_report = CashReport(
        awkward, ReportOptions(year=year, cost_centres=("Comercial",))
    )
    matching_centres_df = awkward.cost_centres.where("nome = 'Comercial'")
    assert_same_rows(
        all_centres_df.where("centro = 'Comercial'").drop("centro"),
        filtered_report.monthly_series().join(
            matching_centres_df, "empresa_id", "left_semi"
        ),
    )


def test_cash_series_from_stored_fact_matches_raw_tables(awkward):
    stored_set = WorkingSet(
        {table: awkward.table(table) for table in WORKING_TABLES.values()}
    )
    options = ReportOptions(categories=("Aluguel", "Água"))
    assert_same_rows(
        CashReport(stored_set, options).daily_series(),
        CashReport(awkward, options).daily_series(),
    )


@pytest.mark.parametrize(
    "options",
    [
        ReportOptions(),
        ReportOptions(today=date(2025, 11, 20), year=2026, cost_centres=("Comercial",)),
        ReportOptions(year=2025, month=12),
    ],
)
def test_cash_report_tables_match_individually_computed_tables(awkward, options):
    reference_report = CashReport(awkward, options)
    expected = {
        "cash_summary_report": reference_report.monthly_figures(*HEADLINE_METRICS),
        "cash_detail_cards": reference_report.monthly_figures(*CARD_METRICS),
        "expense_structure": reference_report.expense_structure(),
        "daily_cash_series": reference_report.daily_series(),
        "monthly_cash_series": reference_report.monthly_series(),
        "four_month_projection": reference_report.horizon_projection(),
        "top_expense_categories": reference_report.top_expense_categories(),
    }
    for name, df in CashReport(awkward, options).tables().items():
        assert df.dtypes == expected[name].dtypes
        assert_same_rows(df, expected[name])


def test_null_company_has_cards_but_no_headline(spark, books):
    receivables = [
        installment("r", "2026-06-20", 5),
        installment(None, "2026-06-20", None),
    ] * 2
    input_dir = books(
        saldos_contas_financeiras=[
            {"saldo_atual": 100},
            {"empresa_id": None, "saldo_atual": 1},
        ],
        contas_receber=[*receivables, {**receivables[0], "empresa_id": None}],
    )
    options = ReportOptions(year=2026, month=6)
    tables = CashReport(
        RawWorkingSet(RawTables(spark, input_dir), DEFAULT_TODAY), options
    ).tables()

    headline_df = tables["cash_summary_report"]
    cards_df = tables["cash_detail_cards"]
    assert dict(headline_df.select("empresa_id", "entradas").collect()) == {1: 10}
    assert dict(cards_df.select("empresa_id", "rec_aberto").collect()) == {
        1: 10,
        None: 5,
    }


def test_empty_input_produces_empty_cash_report(spark, books):
    tables = CashReport(
        RawWorkingSet(RawTables(spark, books()), DEFAULT_TODAY)
    ).tables()
    assert len(tables) == 7 and all(df.isEmpty() for df in tables.values())


def test_report_options_reject_invalid_month():
    with pytest.raises(ValueError, match="between 1 and 12"):
        ReportOptions(month=13)
