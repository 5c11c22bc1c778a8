"""Manual projections: a fixed monthly inflow or outflow over a range of months."""

from pyspark.sql import DataFrame

from cashloom.functions import variants
from cashloom.functions.dates import (
    month_name,
    month_range,
    month_span,
    month_start,
    read_date,
    year_month,
)
from cashloom.functions.expressions import columns, named
from cashloom.functions.money import TOTAL_TYPE, total
from cashloom.scenarios.documents import SAVE_VERSION_KEYS

INFLOW = "entrada"
OUTFLOW = "saida"

FORM_FIELDS = ("nome", "tipo", "data_ini", "data_fim", "valor_mensal")

# The first validation rule that a projection fails; null if it is valid.
VALIDATION_ERROR_EXPR = f"""CASE
    WHEN data_ini IS NULL OR data_fim IS NULL OR valor_mensal IS NULL THEN 'unreadable'
    WHEN data_ini > data_fim THEN 'reversed'
    WHEN valor_mensal < 0.01 THEN 'amount'
    WHEN tipo IS NULL OR tipo NOT IN ('{INFLOW}', '{OUTFLOW}') THEN 'type'
    WHEN nome IS NULL OR nome = '' THEN 'name'
END"""


def saved_projections(scenarios: DataFrame) -> DataFrame:
    """Return one typed row per projection, valid or not, with dates truncated to the month."""
    return scenarios.selectExpr(
        *SAVE_VERSION_KEYS, "posexplode(projections) AS (index, saved)"
    ).select(
        *SAVE_VERSION_KEYS,
        *named(
            place="index + 1",
            id="saved.id",
            nome="saved.nome",
            tipo="saved.tipo",
            data_ini=month_start(read_date("saved.data_ini")),
            data_fim=month_start(read_date("saved.data_fim")),
            valor_mensal=variants.amount("saved.valor_mensal"),
            end_left_blank="coalesce(saved.data_fim, '') = ''",
        ),
    )


def validate_projections(projections: DataFrame) -> DataFrame:
    """Return saved projections with their validation error (if any), month count and total."""
    month_count = month_span("data_ini", "data_fim")
    return projections.select(
        "empresa_id",
        "place",
        "id",
        *FORM_FIELDS,
        *named(
            problem=VALIDATION_ERROR_EXPR,
            n_meses=f"if(data_ini <= data_fim AND valor_mensal IS NOT NULL, {month_count}, NULL)",
            total=f"CAST(n_meses * valor_mensal AS {TOTAL_TYPE})",
        ),
    )


def manual_series(projections: DataFrame) -> DataFrame:
    """Sum monthly inflows and outflows over all parseable projections, including invalid ones."""
    return (
        projections.where("valor_mensal IS NOT NULL")
        .selectExpr(
            "*", f"explode({month_range('data_ini', 'data_fim')}) AS month_start"
        )
        .groupBy("empresa_id", "month_start")
        .agg(
            *named(
                entradas=total("valor_mensal", where=f"tipo = '{INFLOW}'"),
                saidas=total("valor_mensal", where=f"tipo IS DISTINCT FROM '{INFLOW}'"),
            )
        )
    )


def forecast_base(projections: DataFrame) -> DataFrame:
    """Explode named projections into one row per month. A blank end date means a single month."""
    return (
        projections.where("nome <> ''")
        .withColumns(columns(data_fim="if(end_left_blank, data_ini, data_fim)"))
        .selectExpr("*", f"explode({month_range('data_ini', 'data_fim')}) AS data_mes")
        .select(
            "empresa_id",
            "place",
            "data_mes",
            *named(
                ano="year(data_mes)",
                mes_num="month(data_mes)",
                mes_nome=month_name("month(data_mes)"),
                ano_mes=year_month("data_mes"),
                tipo_fluxo="tipo",
                valor="valor_mensal",
            ),
        )
    )
