"""Saved scenario documents. Each save is a full snapshot; only a company's latest one applies."""

from pyspark.sql import DataFrame

from cashloom.functions import variants
from cashloom.functions.expressions import named
from cashloom.operators.frames import with_pushdown_barrier
from cashloom.operators.ranking import first_per_key
from cashloom.settings import COMPANY_KEYS

SAVE_VERSION_KEYS = ("empresa_id", "atualizado_em", "versao_id")
NEWEST_SAVE_FIRST = ("atualizado_em DESC", "versao_id DESC")

SAVED_PROJECTION_SCHEMA = (
    "STRUCT<id: STRING, nome: STRING, tipo: STRING, data_ini: STRING, data_fim: STRING, "
    "valor_mensal: VARIANT>"
)


def latest_saves(saves: DataFrame) -> DataFrame:
    """Return the latest save for each company, breaking timestamp ties by highest version."""
    return first_per_key(saves, COMPANY_KEYS, NEWEST_SAVE_FIRST)


def _parse_saved_list(json_col: str) -> str:
    return variants.parse_strict(f"if({json_col} = '', '[]', {json_col})")


def parse_documents(saves: DataFrame) -> DataFrame:
    """Parse each save into ``projections``, ``renovacao_ativa`` and ``contratos_excluidos``.

    If either JSON array is malformed, the whole save is flagged as ``defaulted`` and falls back
    to no projections, no exclusions and renewal enabled.
    """
    parsed = with_pushdown_barrier(
        saves,
        listed=_parse_saved_list("projecoes"),
        excluded=_parse_saved_list("contratos_excluidos"),
    )
    projections = variants.extract_objects("listed", SAVED_PROJECTION_SCHEMA)
    exclusions = f"sort_array(array_distinct({variants.extract_strings('excluded')}))"
    return parsed.select(
        *SAVE_VERSION_KEYS,
        *named(
            defaulted=f"NOT ({variants.is_list('listed')} AND {variants.is_list('excluded')})",
            renovacao_ativa="defaulted OR renovacao_ativa",
            projections=f"if(defaulted, array(), {projections})",
            contratos_excluidos=f"if(defaulted, array(), {exclusions})",
        ),
    )


def current_scenarios(saves: DataFrame) -> DataFrame:
    """Return the latest parsed scenario for each company that has saved one."""
    return parse_documents(latest_saves(saves))


def excluded_contracts(scenarios: DataFrame) -> DataFrame:
    """Return one row per company and ``id_contrato`` that its scenario excludes from renewal."""
    return scenarios.selectExpr(
        *SAVE_VERSION_KEYS, "explode(contratos_excluidos) AS id_contrato"
    )
