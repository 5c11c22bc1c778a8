"""Queries that compute the main columns of individual star tables directly from raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashloom.settings import COMPANY_KEYS, DEFAULT_SETTINGS, DEFAULT_TODAY
from cashloom.sources.tables import open_job_input
from cashloom.star import categories, contracts, installments
from cashloom.star.schema import StarSchema
from cashloom.star.scope import build_company_scope

INSTALLMENT_FACT_COLUMNS = (
    "empresa_id",
    "id",
    "tipo_evento",
    "data_vencimento",
    *installments.AMOUNT_FIELDS,
    "valor_documento_sinal",
    "valor_pago_sinal",
    "status_normalizado",
    "esta_vencido",
)


def _star(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> StarSchema:
    return StarSchema(open_job_input(spark, data_dir), build_company_scope(today))


def statement_tree_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the income-statement group and subgroup of each category in the tree."""
    tree = open_job_input(spark, data_dir)["categorias_dre"]
    return categories.flatten_tree(tree, build_company_scope(DEFAULT_TODAY))


def category_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category with its income-statement group, subgroup and resolved entry code."""
    return _star(spark, data_dir)["dim_categoria"].select(
        "empresa_id", "id", "nome", "dre_grupo", "dre_subgrupo", "entrada_dre"
    )


def calendar_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day from the earliest to the latest ledger or payment date."""
    return _star(spark, data_dir)["dim_calendario"]


def receivable_fact(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return receivables with their coalesced amounts, normalised status and overdue flag."""
    return _star(spark, data_dir, today).receivables.select(*INSTALLMENT_FACT_COLUMNS)


def payable_fact(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return payables with their coalesced amounts, normalised status and overdue flag."""
    return _star(spark, data_dir, today).payables.select(*INSTALLMENT_FACT_COLUMNS)


def payment_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with their resolved payment date and signed amount."""
    return _star(spark, data_dir).payments.select(
        "empresa_id",
        "id",
        "id_parcela",
        "tipo_evento_financeiro",
        "data_pagamento",
        "valor_baixa",
        "valor_baixa_sinal",
        "valor_liquido",
    )


def payment_with_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with their installments' details, first category and first cost centre."""
    return _star(spark, data_dir)["fato_baixas"].select(
        "empresa_id",
        "id",
        "id_parcela",
        "data_pagamento",
        "valor_baixa",
        "tipo_evento_origem",
        "descricao_origem",
        "status_origem",
        "data_vencimento_origem",
        "data_competencia_origem",
        "cliente_id_origem",
        "cliente_nome_origem",
        "fornecedor_id_origem",
        "fornecedor_nome_origem",
        "categoria_id",
        "categoria_nome",
        "quantidade_categorias",
        "centro_custo_id",
        "centro_custo_nome",
        "quantidade_centros_custo",
    )


def realised_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cash flows by payment date, with installment event type, category and cost centre."""
    return _star(spark, data_dir)["fato_fluxo_caixa_realizado"].select(
        "empresa_id",
        "id",
        "id_parcela",
        "data_fluxo",
        "valor_fluxo",
        "valor_liquido",
        "tipo_evento_origem",
        "categoria_nome",
        "centro_custo_nome",
    )


def committed_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every installment as a signed cash flow on its due date."""
    return _star(spark, data_dir)["fato_fluxo_caixa_compromissado"].select(
        "empresa_id",
        "id",
        "tipo_evento",
        "status_normalizado",
        "data_fluxo",
        "valor_fluxo",
    )


def consolidated_ledger(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the union of receivables and payables, with their accrual and due months."""
    return _star(spark, data_dir, today)["fato_financeiro_consolidado"].select(
        "empresa_id",
        "id",
        "tipo_evento",
        "cliente_id",
        "fornecedor_id",
        "total",
        "nao_pago",
        "valor_documento_sinal",
        "esta_vencido",
        "ano_mes_competencia",
        "ano_mes_vencimento",
    )


def recent_installments(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the installments selected for follow-up, detecting the id column from the files."""
    raw_tables = open_job_input(spark, data_dir)
    recent = installments.recent_installments(
        raw_tables.as_stored("contas_receber"),
        raw_tables.as_stored("contas_pagar"),
        build_company_scope(today),
        DEFAULT_SETTINGS.follow_up_days,
    )
    return recent.select(
        "empresa_id",
        "id_parcela",
        "tipo_evento_financeiro",
        *installments.FOLLOW_UP_COLUMNS
    )


def payment_candidates(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the recent installments whose payments need to be fetched."""
    candidates = installments.payment_candidates(
        recent_installments(spark, data_dir, today)
    )
    return candidates.select("empresa_id", "id_parcela", "tipo_evento_financeiro")


def contract_backfill(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return source contracts plus those backfilled from sales, warning if any were backfilled."""
    all_contracts = _star(spark, data_dir, today).contracts
    contracts.warn_about_backfill(all_contracts)
    return all_contracts


def contract_sales_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing history metrics of each contract."""
    star = _star(spark, data_dir)
    return contracts.with_sales_metrics(
        star.contracts, star.contract_sales, COMPANY_KEYS
    ).select(
        "empresa_id",
        "id",
        "quantidade_vendas_vinculadas",
        "meses_faturados",
        "possui_historico_recorrente",
        "primeira_venda",
        "ultima_venda",
        "competencia_ultima_venda",
        "valor_ultima_venda",
        "valor_medio_ultimos_3_meses",
    )


def contract_renewal_terms(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Return the period, value and eligibility of each contract's assumed renewal."""
    return _star(spark, data_dir, today)["fato_contratos"].select(
        "empresa_id",
        "id",
        "cliente_id",
        "cliente_nome",
        "valor_base_renovacao",
        "possui_venda_apos_vencimento",
        "competencia_inicio_renovacao",
        "competencia_fim_renovacao",
        "meses_renovacao_automatica",
        "elegivel_renovacao_sem_churn",
    )
