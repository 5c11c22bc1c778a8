"""Command-line interface with one subcommand per job."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashloom.audits import queries as table_audits
from cashloom.ingest import queries as response_audits
from cashloom.ingest.raw_layer import RAW_TABLES
from cashloom.insights import queries as insights
from cashloom.plans import extract, publish
from cashloom.plans.daily_run import RUNS, run_daily
from cashloom.plans.reporting import write_latest_run_report, write_report
from cashloom.plans.scenario_store import ScenarioStore
from cashloom.plans.star_build import OPTIONAL_INPUTS, build_star
from cashloom.reports import queries as reports
from cashloom.reports.cash import CashReport
from cashloom.reports.revenue import RevenueReport
from cashloom.reports.statement import StatementReport
from cashloom.reports.working_set import (
    RawWorkingSet,
    WorkingSet,
    load_working_set,
    read_working_set,
)
from cashloom.scenarios.report import EditedScenarioReport, ScenarioReport
from cashloom.session import build_session, run_concurrently
from cashloom.settings import (
    DEFAULT_SETTINGS,
    DEFAULT_TODAY,
    OPTIONAL_SOURCES,
    ExtractionSettings,
    ReportOptions,
)
from cashloom.sources import files
from cashloom.sources.jdbc import DatabaseServingStore, JdbcDatabase
from cashloom.sources.layout import COMPANY_BUCKETS
from cashloom.sources.serving import DEFAULT_SCHEMA, ParquetServingStore, ServingStore
from cashloom.sources.store import FolderInUseError, MissingTableError, Store
from cashloom.sources.tables import RawTables, empty_table
from cashloom.streaming.installments import (
    InstallmentUpsert,
    PaymentMatching,
    RealisedCash,
)
from cashloom.streaming.responses import ResponseIngest
from cashloom.streaming.sales import ContractMetrics, RevenueFigures
from cashloom.streaming.scenarios import ScenarioTotals

log = logging.getLogger("cashloom")

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser

CREDENTIAL_VARIABLES = {
    "user": "CASHLOOM_JDBC_USER",
    "password": "CASHLOOM_JDBC_PASSWORD",
}

REPORTS = {"cash": CashReport, "revenue": RevenueReport, "statement": StatementReport}
DATED_REPORTS = ("cash", "scenario")
STREAMS = {
    "responses": ResponseIngest,
    "installments": InstallmentUpsert,
    "realised-cash": RealisedCash,
    "payment-matching": PaymentMatching,
    "revenue": RevenueFigures,
    "contracts": ContractMetrics,
    "scenarios": ScenarioTotals,
}
UNDATED_ANALYSES = (
    reports.balance_headline,
    reports.monthly_due_totals,
    reports.category_split,
    reports.statement_drilldown,
    reports.cost_center_income_statement,
    reports.filter_options,
    response_audits.raw_schema_profile,
    response_audits.page_completeness_audit,
    response_audits.transfer_window_audit,
    response_audits.payment_fetch_audit,
    response_audits.run_to_run_changes,
    table_audits.key_audit,
    table_audits.reference_audit,
    insights.category_ancestry,
    insights.category_subtree_totals,
    insights.client_identity_groups,
    insights.approx_active_clients,
    insights.approx_payment_delay,
    insights.revenue_churn_movements,
)
DATED_ANALYSES = (
    reports.cash_runway,
    reports.projected_balance,
    reports.runway_month_balances,
    reports.overdue_aging,
    table_audits.payment_reconciliation,
    insights.revenue_trend_forecast,
    insights.cash_forecast_backtest,
    insights.late_payment_risk,
    insights.contract_lapse_risk,
    insights.category_suggestion,
)
ANALYSES = {query.__name__: query for query in (*UNDATED_ANALYSES, *DATED_ANALYSES)}


def _today(args: Arguments) -> date:
    if args.today is None:
        raise argparse.ArgumentError(
            None, "this result depends on the day, so --today is required"
        )
    return args.today


def _build_extraction_settings(args: Arguments) -> ExtractionSettings:
    return ExtractionSettings(
        lookback_years=args.lookback_years,
        lookahead_years=args.lookahead_years,
        follow_up_months=args.follow_up_months,
        switched_off=frozenset(args.without),
        window_contracts=args.window_contracts,
    )


def _read_responses(spark: SparkSession, args: Arguments) -> DataFrame:
    responses_df = RawTables(spark, args.input)["respostas_api"]
    if args.run_date:
        responses_df = responses_df.where(
            responses_df.data_execucao.isin(args.run_date)
        )
    if args.company:
        responses_df = responses_df.where(responses_df.empresa_id.isin(args.company))
    return responses_df


def _create_serving_store(spark: SparkSession, args: Arguments) -> ServingStore | None:
    if args.serving is None:
        return None
    if not args.serving.startswith("jdbc:"):
        return ParquetServingStore(spark, args.serving, args.schema, args.buckets)
    credentials = {
        name: os.environ[env_var]
        for name, env_var in CREDENTIAL_VARIABLES.items()
        if env_var in os.environ
    }
    return DatabaseServingStore(
        JdbcDatabase(spark, args.serving, credentials), args.schema
    )


def _daily_run(spark: SparkSession, args: Arguments) -> None:
    """Turn landed responses into raw tables, star tables and a summary, and publish them."""
    run_daily(
        _read_responses(spark, args),
        args.output,
        _build_extraction_settings(args),
        _create_serving_store(spark, args),
    )


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Write the selected raw tables or, by default, the unprocessed items of every resource."""
    if args.table:
        extract.extract_tables(
            _read_responses(spark, args),
            args.output,
            args.table,
            _build_extraction_settings(args),
        )
    else:
        extract.extract_items(
            _read_responses(spark, args), args.output, _build_extraction_settings(args)
        )


def _build_star(spark: SparkSession, args: Arguments) -> None:
    """Build the star schema from raw tables."""
    summary_df = build_star(
        RawTables(spark, args.input, args.without), args.output, _today(args)
    )
    summary_df.orderBy("table_name").show(truncate=False)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the star tables that earlier daily runs have stored."""
    publish.publish_stored_runs(
        Store(spark, args.runs), _create_serving_store(spark, args)
    )


def _build_report_options(args: Arguments, today: date) -> ReportOptions:
    filters = (
        tuple(values or ())
        for values in (args.cost_centre, args.category, args.company)
    )
    return ReportOptions(today, args.year, args.month, *filters)


def _books(spark: SparkSession, args: Arguments, options: ReportOptions) -> WorkingSet:
    if args.input:
        return RawWorkingSet(RawTables(spark, args.input), options.today)
    if args.star and any(
        load.content == RUNS for load in Store(spark, args.star).loads()
    ):
        return read_working_set(
            extract.LatestRuns(Store(spark, args.star), options.companies).read
        )
    return load_working_set(
        spark, args.star, _create_serving_store(spark, args), options.companies
    )


def _report(spark: SparkSession, args: Arguments) -> None:
    """Write a report's tables, from raw tables, a star build, daily runs or a serving store."""
    options = _build_report_options(
        args, _today(args) if args.name in DATED_REPORTS else DEFAULT_TODAY
    )
    working_set = _books(spark, args, options)
    if args.name in REPORTS:
        report = REPORTS[args.name](working_set, options)
    elif args.scenarios:
        store = ScenarioStore(spark, args.scenarios)
        report = EditedScenarioReport(
            working_set, store.saves(), store.edits(), options
        )
    elif args.input:
        report = ScenarioReport(
            working_set, RawTables(spark, args.input)["cenarios"], options
        )
    else:
        report = ScenarioReport(working_set, empty_table(spark, "cenarios"), options)
    write_report(spark, report, args.output)


def _overview(spark: SparkSession, args: Arguments) -> None:
    """Write each company's key metrics from its latest completed daily run."""
    write_latest_run_report(
        spark, args.runs, args.output, _build_report_options(args, _today(args))
    )


def _update_scenarios(spark: SparkSession, args: Arguments) -> None:
    """Merge scenario saves and edits, then write the projections, exclusions and forecast base."""
    raw_tables = RawTables(spark, args.input)
    store = ScenarioStore(spark, args.output)
    store.merge(raw_tables["cenarios"], raw_tables["cenario_edicoes"])
    run_concurrently(
        spark,
        store.write_projections,
        store.write_exclusions,
        store.write_forecast_base,
    )


def _analyse(spark: SparkSession, args: Arguments) -> None:
    """Write the result of each audit, analysis or model to a subfolder named after it."""
    for name in args.names:
        date_kwargs = (
            {"today": _today(args)} if ANALYSES[name] in DATED_ANALYSES else {}
        )
        result_df = ANALYSES[name](spark, args.input, **date_kwargs)
        Store(spark, files.join(args.output, name)).replace(name, {name: result_df})


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a table up to date with the files that land in the raw tables."""
    job = STREAMS[args.name](
        RawTables(spark, args.input), args.output, args.files_per_batch
    )
    job.start(args.every).awaitTermination()


def _length(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(
            f"expected a whole number from 0, not {text!r}"
        )
    return int(text)


def _count(text: str) -> int:
    if not _length(text):
        raise argparse.ArgumentTypeError("expected a whole number from 1")
    return int(text)


def _add_folders(parser: Parser) -> None:
    parser.add_argument(
        "--input", required=True, help="folder of <table>.parquet raw tables"
    )
    parser.add_argument(
        "--output", required=True, help="folder that receives the results"
    )


def _add_today(parser: Parser) -> None:
    parser.add_argument(
        "--today", type=date.fromisoformat, help="day of extraction, yyyy-MM-dd"
    )


def _add_switches(parser: Parser) -> None:
    parser.add_argument(
        "--without",
        nargs="+",
        default=[],
        choices=OPTIONAL_SOURCES,
        help="sources to switch off",
    )


def _add_extraction(parser: Parser) -> None:
    parser.add_argument(
        "--lookback-years", type=_length, default=DEFAULT_SETTINGS.lookback_years
    )
    parser.add_argument(
        "--lookahead-years", type=_length, default=DEFAULT_SETTINGS.lookahead_years
    )
    parser.add_argument(
        "--follow-up-months",
        type=_length,
        default=DEFAULT_SETTINGS.follow_up_months,
        help="how long after its due date an installment's payments are fetched",
    )
    parser.add_argument(
        "--window-contracts",
        action="store_true",
        help="skip contracts that start after the window",
    )
    parser.add_argument(
        "--run-date", nargs="+", type=date.fromisoformat, help="default: all"
    )
    parser.add_argument("--company", nargs="+", type=int, help="default: all")


def _add_report_options(parser: Parser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder that receives the tables"
    )
    parser.add_argument("--year", type=int)
    parser.add_argument("--month", type=int, choices=range(1, 13), metavar="1..12")
    parser.add_argument("--cost-centre", action="append", help="may be repeated")
    parser.add_argument("--category", action="append", help="may be repeated")
    parser.add_argument("--company", nargs="+", type=int, help="default: all")


def _add_schema(parser: Parser) -> None:
    parser.add_argument(
        "--schema", default=DEFAULT_SCHEMA, help="schema in the serving store"
    )
    parser.add_argument(
        "--buckets",
        type=_count,
        default=COMPANY_BUCKETS,
        help="number of company buckets of a new serving folder",
    )


def build_parser() -> Parser:
    """Build the argument parser with all subcommands."""
    parser = Parser(
        prog="cashloom", description="Cash-flow and revenue analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master; default: that of spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True)
    serving_help = "serving store: a folder or a jdbc: URL"

    def add_command(
        name: str, handler: Callable, *arg_adders: Callable[[Parser], None]
    ) -> Parser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_args in arg_adders:
            add_args(subparser)
        return subparser

    extraction_arg_adders = (_add_folders, _add_extraction, _add_switches)
    daily_parser = add_command(
        "daily-run", _daily_run, *extraction_arg_adders, _add_schema
    )
    daily_parser.add_argument("--serving", help=serving_help)

    add_command("extract", _extract, *extraction_arg_adders).add_argument(
        "--table", nargs="+", choices=RAW_TABLES
    )
    add_command("build-star", _build_star, _add_folders, _add_today).add_argument(
        "--without",
        nargs="+",
        default=[],
        choices=OPTIONAL_INPUTS,
        help="raw tables to take as empty; contracts that sales name are backfilled all the same",
    )

    publish_parser = add_command("publish", _publish, _add_schema)
    publish_parser.add_argument(
        "--runs", required=True, help="output folder of daily-run"
    )
    publish_parser.add_argument("--serving", required=True, help=serving_help)

    report_parser = add_command(
        "report", _report, _add_today, _add_report_options, _add_schema
    )
    report_parser.add_argument("name", choices=[*REPORTS, "scenario"])
    source_group = report_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help="folder of <table>.parquet raw tables")
    source_group.add_argument(
        "--star", "--runs", help="output folder of build-star or of daily-run"
    )
    source_group.add_argument("--serving", help=serving_help)
    report_parser.add_argument("--scenarios", help="output folder of update-scenarios")

    overview_parser = add_command(
        "overview", _overview, _add_today, _add_report_options
    )
    overview_parser.add_argument(
        "--runs", required=True, help="output folder of daily-run"
    )

    add_command("update-scenarios", _update_scenarios, _add_folders)

    analyse_parser = add_command("analyse", _analyse, _add_folders, _add_today)
    analyse_parser.add_argument(
        "names", nargs="+", choices=ANALYSES, metavar="name", help="%(choices)s"
    )

    stream_parser = add_command("stream", _stream, _add_folders)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="interval such as '1 minute'; default: catch up and stop"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except argparse.ArgumentError as exc:
        parser.error(str(exc))
    except (FileNotFoundError, FolderInUseError, MissingTableError) as exc:
        log.error("%s", exc)
        return 1
    return 0
