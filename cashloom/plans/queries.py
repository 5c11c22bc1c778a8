"""Entry points for the batch jobs, which run on a folder of raw tables.

Each function runs a job end to end and returns its main result. Tables are written to ``output``,
which defaults to a scratch folder that exists until the application ends.
"""

from pyspark.sql import DataFrame, SparkSession

from cashloom.ingest.extraction import get_resource_outcomes
from cashloom.ingest.profile import find_undeclared_values
from cashloom.ingest.raw_layer import get_account_balances
from cashloom.plans import extract, publish
from cashloom.plans.daily_run import run_daily
from cashloom.plans.reporting import write_latest_run_report, write_report
from cashloom.plans.scenario_store import ScenarioStore, write_forecast_base
from cashloom.plans.star_build import build_star
from cashloom.reports.cash import CashReport
from cashloom.reports.filters import Selection, apply_selection
from cashloom.reports.revenue import RevenueReport
from cashloom.reports.statement import StatementReport
from cashloom.reports.working_set import WORKING_TABLES, RawWorkingSet, load_working_set
from cashloom.scenarios.documents import current_scenarios
from cashloom.scenarios.projections import saved_projections
from cashloom.scenarios.report import EditedScenarioReport, ScenarioReport
from cashloom.session import create_scratch_folder
from cashloom.settings import DEFAULT_TODAY, RUN_KEYS, UNFILTERED, ReportOptions
from cashloom.sources import files
from cashloom.sources.schemas import OTHER_FIELDS, item_columns
from cashloom.sources.serving import ParquetServingStore
from cashloom.sources.tables import open_job_input
from cashloom.star.categories import flatten_tree
from cashloom.star.installments import union_receivables_and_payables
from cashloom.star.payments import payment_fact
from cashloom.star.schema import StarSchema
from cashloom.star.scope import RUN_SCOPE, build_company_scope


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_job_input(spark, data_dir)["respostas_api"]


def _extract(
    spark: SparkSession, data_dir: str, output: str | None, *tables: str
) -> extract.ExtractionResult:
    output = output or create_scratch_folder(spark)
    return extract.extract_tables(_read_responses(spark, data_dir), output, tables)


def _merged_scenarios(
    spark: SparkSession, data_dir: str, output: str | None
) -> ScenarioStore:
    raw_tables = open_job_input(spark, data_dir)
    store = ScenarioStore(spark, output or create_scratch_folder(spark))
    store.merge(raw_tables["cenarios"], raw_tables["cenario_edicoes"])
    return store


def daily_etl_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the daily batch; return the row count of each run's raw and star tables."""
    return run_daily(
        _read_responses(spark, data_dir), output or create_scratch_folder(spark)
    )


def warehouse_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run and publish the daily batch; return the serving store's contents and their freshness."""
    output = output or create_scratch_folder(spark)
    serving = ParquetServingStore(spark, files.join(output, "serving"))
    contents = run_daily(
        _read_responses(spark, data_dir), files.join(output, "runs"), serving=serving
    )
    return publish.check_freshness(serving, contents)


def raw_layer_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the items of all resources; return each run's request, failure and item counts."""
    result = extract.extract_items(
        _read_responses(spark, data_dir), output or create_scratch_folder(spark)
    )
    return get_resource_outcomes(result.extraction.pages)


def raw_field_retention(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the items of all resources; return the stored values not declared in any schema."""
    result = extract.extract_items(
        _read_responses(spark, data_dir), output or create_scratch_folder(spark)
    )
    return find_undeclared_values(result.tables)


def latest_run_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: ReportOptions = UNFILTERED,
) -> DataFrame:
    """Run the daily batch; write and return each company's key metrics from its latest run."""
    output = output or create_scratch_folder(spark)
    runs_folder = files.join(output, "runs")
    run_daily(_read_responses(spark, data_dir), runs_folder)
    return write_latest_run_report(
        spark, runs_folder, files.join(output, "report"), options
    )


def payments_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each run's followed-up installments and their payments; return the payments."""
    payments = _extract(spark, data_dir, output, "baixas").tables["baixas"]
    return payment_fact(payments).select(
        *RUN_KEYS,
        "id_parcela",
        "id",
        "tipo_evento_financeiro",
        "data_pagamento",
        "valor_baixa",
        "valor_liquido",
    )


def ingest_installments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each run's receivables and payables; return their union."""
    tables = _extract(spark, data_dir, output, "contas_receber", "contas_pagar").tables
    return union_receivables_and_payables(
        tables["contas_receber"], tables["contas_pagar"]
    ).select(
        *RUN_KEYS,
        "tipo_evento",
        "id",
        "status",
        "data_vencimento",
        "data_competencia",
        "data_pagamento",
        "total",
        "pago",
        "nao_pago",
        "cliente_id",
        "cliente_nome",
        "fornecedor_id",
        "fornecedor_nome",
        "categorias",
    )


def ingest_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each run's sales."""
    sales = _extract(spark, data_dir, output, "vendas").tables["vendas"]
    return sales.select(
        *RUN_KEYS, "id", "id_contrato", "data", "total", "cliente_id", "cliente_nome"
    )


def ingest_contracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each run's contracts, backfilling those referenced only by its sales."""
    contracts = _extract(spark, data_dir, output, "contratos").tables["contratos"]
    return contracts.select(*RUN_KEYS, *item_columns("contratos"), "backfilled")


def ingest_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each run's categories, including parent categories."""
    categories = _extract(spark, data_dir, output, "categorias").tables["categorias"]
    return categories.select(*RUN_KEYS, *item_columns("categorias"))


def ingest_cost_centers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each run's cost centers, including inactive ones."""
    cost_centers = _extract(spark, data_dir, output, "centros_custo").tables[
        "centros_custo"
    ]
    return cost_centers.select(*RUN_KEYS, *item_columns("centros_custo"))


def ingest_people(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each run's clients and suppliers; also write the people dimension."""
    people = _extract(spark, data_dir, output, "dim_pessoa").tables["pessoas"]
    return people.select(*RUN_KEYS, *item_columns("pessoas"))


def ingest_invoices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each run's invoices."""
    invoices = _extract(spark, data_dir, output, "notas_fiscais").tables[
        "notas_fiscais"
    ]
    return invoices.select(*RUN_KEYS, *item_columns("notas_fiscais"))


def ingest_transfers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each run's deduplicated transfers; also write the transfers fact table."""
    result = _extract(spark, data_dir, output, "fato_transferencias")
    return result.tables["transferencias"].drop(OTHER_FIELDS)


def ingest_account_balances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each run's accounts and balances; return every account with its balance, if any."""
    result = _extract(spark, data_dir, output, "saldos_contas_financeiras")
    return get_account_balances(
        result.extraction, result.tables["contas_financeiras"]
    ).drop(OTHER_FIELDS)


def ingest_statement_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each run's income-statement hierarchy; return each category's group and subgroup."""
    tree = _extract(spark, data_dir, output, "categorias_dre").tables["categorias_dre"]
    return flatten_tree(tree, RUN_SCOPE)


def star_schema_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the star schema; return each table's row count and control total."""
    return build_star(
        open_job_input(spark, data_dir),
        output or create_scratch_folder(spark),
        DEFAULT_TODAY,
    )


def working_set_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and reload the working set; return the rows that carry array columns."""
    serving = ParquetServingStore(spark, output or create_scratch_folder(spark))
    star = StarSchema(
        open_job_input(spark, data_dir), build_company_scope(DEFAULT_TODAY)
    )
    publish.publish_star(star, WORKING_TABLES.values(), DEFAULT_TODAY, serving)
    working_set = load_working_set(spark, serving=serving)
    return apply_selection(
        working_set, Selection(), extra=["categorias", "centros_de_custo"]
    )


def cash_summary_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: ReportOptions = UNFILTERED,
) -> DataFrame:
    """Write the cash report; return the monthly balance, inflows, outflows and runway."""
    report = CashReport(
        RawWorkingSet(open_job_input(spark, data_dir), options.today), options
    )
    return write_report(spark, report, output or create_scratch_folder(spark))


def revenue_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: ReportOptions = UNFILTERED,
) -> DataFrame:
    """Write the revenue report; return the monthly recurring revenue, clients and ticket size."""
    report = RevenueReport(
        RawWorkingSet(open_job_input(spark, data_dir), options.today), options
    )
    return write_report(spark, report, output or create_scratch_folder(spark))


def income_statement_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: ReportOptions = UNFILTERED,
) -> DataFrame:
    """Write the income-statement report; return the statement for each company and year."""
    report = StatementReport(
        RawWorkingSet(open_job_input(spark, data_dir), options.today), options
    )
    return write_report(spark, report, output or create_scratch_folder(spark))


def scenario_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: ReportOptions = UNFILTERED,
) -> DataFrame:
    """Write the scenario report; return the monthly cash summary with scenario adjustments."""
    raw_tables = open_job_input(spark, data_dir)
    report = ScenarioReport(
        RawWorkingSet(raw_tables, options.today), raw_tables["cenarios"], options
    )
    return write_report(spark, report, output or create_scratch_folder(spark))


def scenario_edit_cycle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: ReportOptions = UNFILTERED,
) -> DataFrame:
    """Upsert saved scenarios and edits, then write their report; return its monthly balances."""
    output = output or create_scratch_folder(spark)
    store = _merged_scenarios(spark, data_dir, files.join(output, "scenarios"))
    working_set = RawWorkingSet(open_job_input(spark, data_dir), options.today)
    report = EditedScenarioReport(working_set, store.saves(), store.edits(), options)
    return write_report(spark, report, files.join(output, "report"))


def forecast_month_base(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the forecast base: one row per manual projection and month."""
    scenarios = current_scenarios(open_job_input(spark, data_dir)["cenarios"])
    return write_forecast_base(
        saved_projections(scenarios), output or create_scratch_folder(spark)
    )


def scenario_store_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert saved scenarios into the store; return a summary of each company's current scenario."""
    store = ScenarioStore(spark, output or create_scratch_folder(spark))
    store.merge(open_job_input(spark, data_dir)["cenarios"])
    return store.scenarios().selectExpr(
        "empresa_id",
        "versao_id",
        "defaulted",
        "renovacao_ativa",
        "array_size(projections) AS projection_count",
        "contratos_excluidos",
    )


def projection_edits_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the submitted edits into the saved projections; return the resulting projections."""
    return _merged_scenarios(spark, data_dir, output).write_projections()


def contract_exclusions_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the submitted edits into the saved exclusions; return the excluded contracts."""
    return _merged_scenarios(spark, data_dir, output).write_exclusions()
