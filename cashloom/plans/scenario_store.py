"""Job that upserts saved scenarios and their edits into stored tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cashloom.operators.frames import join_lookup, union_by_name
from cashloom.operators.ranking import first_per_key
from cashloom.scenarios import edits as editing
from cashloom.scenarios.documents import (
    excluded_contracts,
    latest_saves,
    parse_documents,
)
from cashloom.scenarios.projections import forecast_base, saved_projections
from cashloom.settings import COMPANY_KEYS
from cashloom.sources import files
from cashloom.sources.store import MergedTables, Store
from cashloom.sources.tables import empty_table

log = logging.getLogger(__name__)

SAVES = "saves"
EDITS = "edits"
INVALID_FORMS = "invalid_forms"


def _deduplicate_edits(edits: DataFrame) -> DataFrame:
    return first_per_key(edits, ["edicao_id"], ["retired DESC"])


class ScenarioStore:
    """Stores each company's latest scenario save and all submitted edits in a folder.

    A save is a full snapshot of the document, so it supersedes earlier stored edits unless the same
    input still includes them. Superseded edits stay marked ``retired`` even if they are redelivered.
    Merges are therefore idempotent: replaying the same input or an older one has no effect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._merges = {
            SAVES: latest_saves,
            EDITS: _deduplicate_edits,
            INVALID_FORMS: DataFrame.distinct,
        }
        self._tables = MergedTables(spark, folder, "scenarios", self._merges)

    def merge(self, saves: DataFrame, edits: DataFrame | None = None) -> None:
        """Upsert saves and edits in one step. Invalid forms are also written to ``invalid_forms``."""
        incoming_edits = (
            empty_table(self._spark, "cenario_edicoes") if edits is None else edits
        )
        flagged_edits = incoming_edits.selectExpr("*", "false AS retired")
        if self._tables.upsert_count():
            superseded = self._made_before(saves).join(
                incoming_edits, "edicao_id", "left_anti"
            )
            flagged_edits = union_by_name(
                flagged_edits, superseded.selectExpr("*", "true AS retired")
            )
        changes = {
            SAVES: saves,
            EDITS: flagged_edits,
            INVALID_FORMS: editing.invalid_forms(incoming_edits),
        }
        self._tables.upsert(
            {name: self._merges[name](df) for name, df in changes.items()}
        )
        if defaulted_count := self.scenarios().where("defaulted").count():
            log.warning(
                "%d companies have a broken scenario and get the default one",
                defaulted_count,
            )

    def saves(self) -> DataFrame:
        """Return the latest save for each company."""
        return self._tables.read(SAVES)

    def edits(self) -> DataFrame:
        """Return the active edits to apply on top of the latest saves."""
        return self._tables.read(EDITS).where("NOT retired").drop("retired")

    def scenarios(self) -> DataFrame:
        """Return the latest saves as parsed documents, without applying edits."""
        return parse_documents(self.saves())

    def write_projections(self) -> DataFrame:
        """Overwrite ``projections/`` with the edited projections, deduplicated by id; return them."""
        return self._write(
            "projections", editing.deduplicate_projections(self._edited())
        )

    def write_exclusions(self) -> DataFrame:
        """Overwrite ``exclusions/`` with the contracts excluded after applying edits; return them."""
        excluded = editing.apply_exclusion_edits(
            excluded_contracts(self.scenarios()), self.edits()
        )
        return self._write("exclusions", excluded)

    def write_forecast_base(self) -> DataFrame:
        """Overwrite ``forecast/`` with the edited projections expanded by month; return them."""
        output = files.join(self._folder, "forecast")
        return write_forecast_base(editing.renumber_projections(self._edited()), output)

    def _edited(self) -> DataFrame:
        return editing.apply_projection_edits(
            saved_projections(self.scenarios()), self.edits()
        )

    def _made_before(self, saves: DataFrame) -> DataFrame:
        """Return the stored edits that predate an incoming save replacing their company's current one."""
        stored_saves = self.saves()
        new_saves = latest_saves(union_by_name(stored_saves, saves)).join(
            stored_saves, "versao_id", "left_anti"
        )
        save_timestamps = new_saves.selectExpr(
            "empresa_id", "atualizado_em AS saved_at"
        )
        older_edits = join_lookup(
            self.edits(), save_timestamps, COMPANY_KEYS, "inner"
        ).where("editado_em < saved_at")
        return older_edits.drop("saved_at")

    def _write(self, table: str, df: DataFrame) -> DataFrame:
        store = Store(self._spark, files.join(self._folder, table))
        return store.replace(table, {table: df})[table]


def write_forecast_base(projections: DataFrame, output: str) -> DataFrame:
    """Overwrite ``output`` with the forecast base for ``projections`` and return it."""
    tables = {"forecast_month_base": forecast_base(projections)}
    written = Store(projections.sparkSession, output).replace("forecast", tables)
    return written["forecast_month_base"]
