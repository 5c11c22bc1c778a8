"""Apply edits to a saved scenario, keeping only the latest edit for each target."""

from pyspark.sql import DataFrame

from cashloom.functions.dates import month_start
from cashloom.functions.expressions import columns, named
from cashloom.operators.frames import join_lookup, union_by_name
from cashloom.operators.ranking import first_per_key, number_rows
from cashloom.scenarios.projections import FORM_FIELDS, VALIDATION_ERROR_EXPR
from cashloom.settings import COMPANY_KEYS

SAVE = "salvar"
REMOVE = "remover"
EXCLUDE = "excluir_contrato"
INCLUDE = "incluir_contrato"

PROJECTION_KEYS = ("empresa_id", "id")
CONTRACT_KEYS = ("empresa_id", "id_contrato")


def _validate_forms(edits: DataFrame) -> DataFrame:
    truncated_dates = columns(
        data_ini=month_start("data_ini"), data_fim=month_start("data_fim")
    )
    return edits.withColumns(truncated_dates).withColumns(
        columns(reason=VALIDATION_ERROR_EXPR)
    )


def _latest_edit_per_target(edits: DataFrame, target_col: str) -> DataFrame:
    latest_edits = first_per_key(
        edits, ["empresa_id", "alvo_id"], ["editado_em DESC", "edicao_id DESC"]
    )
    return latest_edits.withColumnRenamed("alvo_id", target_col)


def invalid_forms(edits: DataFrame) -> DataFrame:
    """Return the submitted projections that fail validation, with the failed rule as ``reason``."""
    return _validate_forms(edits).where(f"acao = '{SAVE}' AND reason IS NOT NULL")


def apply_projection_edits(projections: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply valid upserts and deletes to saved projections. Upserted rows carry an ``edicao_id``.

    An edit replaces all saved projections with its id. Projections with no matching edit are
    kept, even with a null or duplicate id. Newly inserted projections have a null ``place``.
    """
    is_valid_edit = f"acao = '{REMOVE}' OR (acao = '{SAVE}' AND reason IS NULL)"
    latest_edits = _latest_edit_per_target(
        _validate_forms(edits).where(is_valid_edit), "id"
    )
    positions = projections.groupBy(*PROJECTION_KEYS).agg(*named(place="max(place)"))
    upserts = latest_edits.where(f"acao = '{SAVE}'").join(
        positions, list(PROJECTION_KEYS), "left"
    )
    return union_by_name(
        join_lookup(projections, latest_edits, PROJECTION_KEYS, "left_anti"),
        upserts.select(
            *PROJECTION_KEYS, "place", *FORM_FIELDS, "editado_em", "edicao_id"
        ),
    )


def deduplicate_projections(projections: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by company and id, keeping the highest ``place``."""
    deduplicated = first_per_key(
        projections.where("id IS NOT NULL"), PROJECTION_KEYS, ["place DESC"]
    )
    return deduplicated.select(*PROJECTION_KEYS, *FORM_FIELDS, "edicao_id")


def renumber_projections(projections: DataFrame) -> DataFrame:
    """Reassign consecutive ``place`` values after edits: saved projections first, then new ones."""
    order_by = ["is_added", "saved_place", "editado_em", "edicao_id"]
    flagged_projections = projections.withColumnRenamed(
        "place", "saved_place"
    ).withColumns(columns(is_added="saved_place IS NULL", copies="1"))
    return number_rows(flagged_projections, COMPANY_KEYS, order_by).withColumns(
        columns(place="CAST(place AS INT)")
    )


def apply_exclusion_edits(exclusions: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each ``id_contrato`` excluded after the edits, with its latest ``edicao_id``, if any."""
    latest_edits = _latest_edit_per_target(
        edits.where(f"acao IN ('{EXCLUDE}', '{INCLUDE}')"), "id_contrato"
    )
    unchanged = join_lookup(exclusions, latest_edits, CONTRACT_KEYS, "left_anti")
    return union_by_name(unchanged, latest_edits.where(f"acao = '{EXCLUDE}'")).select(
        *CONTRACT_KEYS, "edicao_id"
    )
