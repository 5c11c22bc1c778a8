"""End-to-end CLI tests, from landed files to report tables."""

from datetime import date

import pytest

from cashloom.cli import main
from cashloom.plans.extract import CONTENTS, read_runs
from cashloom.sources.store import Store
from tests.awkward_books import generate_edge_case_tables
from tests.comparison import assert_matches_sql_definition, assert_same_rows
from tests.tables import make_response

TODAY_ARG = "--today 2026-06-15"


def run(command: str) -> None:
    assert main(command.split()) == 0


def test_builds_reports_from_api_responses_via_serving_store_and_runs(
    spark, books, tmp_path
):
    payables = [
        {
            "id": due_date,
            "status": "PENDING",
            "data_vencimento": due_date,
            "nao_pago": 80,
        }
        | {"centros_de_custo": [{"nome": "Sede"}]}
        for due_date in ("2026-06-20", "2028-01-01")
    ]
    input_dir = books(
        respostas_api=[
            make_response("contas_pagar", {"itens": payables}),
            make_response("contas_financeiras", {"itens": [{"id": "bank"}]}),
            make_response(
                "saldos_contas_financeiras", {"saldo_atual": 50}, parametro="bank"
            ),
            make_response("pessoas", None, status_http=500),
            make_response("vendas", {"itens": []}, empresa_id=2),
        ]
    )
    serving_arg = f"--serving {tmp_path}/serving"
    run(
        f"daily-run --input {input_dir} --output {tmp_path}/runs {serving_arg} "
        "--lookahead-years 1 --without pessoas parcelas --company 1"
    )
    run(
        f"report cash {serving_arg} --output {tmp_path}/cash "
        "--today 2026-06-01 --year 2026 --month 6 --cost-centre Sede"
    )

    raw_contents_df = read_runs(Store(spark, tmp_path / "runs"), CONTENTS).where(
        "layer = 'raw'"
    )
    assert {row.table_name: row.row_count for row in raw_contents_df.collect()} == {
        "contas_pagar": 1,
        "contas_financeiras": 1,
        "saldos_contas_financeiras": 1,
    }
    (june_summary,) = (
        Store(spark, tmp_path / "cash").read("cash_summary_report").collect()
    )
    assert (june_summary.saidas, june_summary.runway, june_summary.funding_date) == (
        80,
        19,
        date(2026, 6, 20),
    )

    filter_args = (
        "--today 2026-06-01 --year 2026 --month 6 --cost-centre Sede --company 1"
    )
    run(f"report cash --runs {tmp_path}/runs --output {tmp_path}/direct {filter_args}")
    assert Store(spark, tmp_path / "direct").read("cash_summary_report").collect() == [
        june_summary
    ]
    run(f"overview --runs {tmp_path}/runs --output {tmp_path}/overview {filter_args}")
    (row,) = Store(spark, tmp_path / "overview").read("latest_run_report").collect()
    assert (row.saldo_atual, row.saidas, row.runway, row.incomplete_listings) == (
        50,
        80,
        19,
        2,
    )


def test_builds_scenario_report_from_raw_tables_via_star_schema(
    spark, books, awkward_books, tmp_path
):
    def update_and_report(folder: str) -> Store:
        run(f"update-scenarios --input {folder} --output {tmp_path}/scenarios")
        run(
            f"report scenario --star {tmp_path}/star --scenarios {tmp_path}/scenarios "
            f"--output {tmp_path}/report {TODAY_ARG}"
        )
        return Store(spark, tmp_path / "report")

    run(f"build-star --input {awkward_books} --output {tmp_path}/star {TODAY_ARG}")
    unedited_store = update_and_report(
        books(cenarios=generate_edge_case_tables(seed=1)["cenarios"])
    )
    for table in (
        "scenario_report",
        "scenario_projections",
        "renewal_contract_list",
        "scenario_daily_series",
        "scenario_monthly_series",
        "scenario_four_month_projection",
    ):
        assert_matches_sql_definition(unedited_store.read(table), table, awkward_books)

    edited_store = update_and_report(awkward_books)
    assert_matches_sql_definition(
        edited_store.read("edited_scenario"), "scenario_edit_cycle", awkward_books
    )
    forecast_store = Store(spark, tmp_path / "scenarios" / "forecast")
    assert_same_rows(
        forecast_store.read("forecast_month_base"),
        edited_store.read("forecast_month_base"),
    )


def test_analyse_extract_and_stream_commands(spark, awkward_books, tmp_path):
    input_arg = f"--input {awkward_books}"
    run(
        f"analyse key_audit revenue_trend_forecast {input_arg} --output {tmp_path}/analyses {TODAY_ARG}"
    )
    run(
        f"extract {input_arg} --output {tmp_path}/raw --table vendas --run-date 2026-06-14"
    )
    run(f"stream revenue {input_arg} --output {tmp_path}/stream")

    for table in ("key_audit", "revenue_trend_forecast"):
        output_df = Store(spark, tmp_path / "analyses" / table).read(table)
        assert_matches_sql_definition(output_df, table, awkward_books)
    sales_df = read_runs(Store(spark, tmp_path / "raw"), "vendas")
    assert {row.data_execucao for row in sales_df.collect()} == {date(2026, 6, 14)}
    assert not Store(spark, tmp_path / "stream").read("months").isEmpty()


@pytest.mark.usefixtures("spark")
def test_reports_fail_with_clear_error_when_upstream_output_is_missing(
    tmp_path, caplog
):
    assert (
        main(
            f"report revenue --star {tmp_path}/absent --output {tmp_path} {TODAY_ARG}".split()
        )
        == 1
    )
    assert "run the star build first" in caplog.text
    assert (
        main(
            f"overview --runs {tmp_path}/absent --output {tmp_path} {TODAY_ARG}".split()
        )
        == 1
    )
    assert "run the daily batch first" in caplog.text


def test_build_star_rejects_disabling_an_unused_source(capsys):
    with pytest.raises(SystemExit):
        main(
            f"build-star --input in --output out {TODAY_ARG} --without parcelas".split()
        )
    assert "invalid choice: 'parcelas'" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_missing_input_folder_is_not_treated_as_disabled_sources(tmp_path, caplog):
    path_args = f"--input {tmp_path}/absent --output {tmp_path}"
    assert main(f"analyse revenue_churn_movements {path_args} {TODAY_ARG}".split()) == 1
    assert "No raw table at" in caplog.text


@pytest.mark.usefixtures("spark")
def test_today_argument_is_required(awkward_books, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(f"analyse cash_runway --input {awkward_books} --output {tmp_path}".split())
    assert "--today is required" in capsys.readouterr().err
