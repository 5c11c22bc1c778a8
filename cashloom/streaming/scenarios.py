"""Streaming job for saved scenario versions."""

from pyspark.sql import DataFrame

from cashloom.scenarios.documents import (
    NEWEST_SAVE_FIRST,
    SAVE_VERSION_KEYS,
    latest_saves,
    parse_documents,
)
from cashloom.scenarios.projections import manual_series, saved_projections
from cashloom.streaming.job import BATCH_ID_KEY, StreamJob


def _filter_to_latest_save(months: DataFrame) -> DataFrame:
    window_spec = f"PARTITION BY empresa_id ORDER BY {', '.join(NEWEST_SAVE_FIRST)}, {BATCH_ID_KEY}"
    return (
        months.selectExpr("*", f"rank() OVER ({window_spec}) AS age")
        .where("age = 1")
        .drop("age")
    )


class ScenarioTotals(StreamJob):
    """Maintains the monthly totals of each company's latest saved manual projections."""

    merges = {"months": _filter_to_latest_save}

    def changes(self) -> DataFrame:
        """Stream the saved scenario versions."""
        return self.stream("cenarios")

    def upserts(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        """Return the monthly totals of each company's latest save in the batch.

        A save with no projected months emits a tombstone row (null month) that supersedes the
        earlier totals.
        """
        saves = latest_saves(batch_df)
        series = manual_series(saved_projections(parse_documents(saves)))
        return {
            "months": saves.select(*SAVE_VERSION_KEYS, BATCH_ID_KEY).join(
                series, "empresa_id", "left"
            )
        }

    def result(self) -> DataFrame:
        """Return one row per company and month covered by a projection."""
        monthly_totals = self.tables.read("months").where("month_start IS NOT NULL")
        return monthly_totals.select(
            "empresa_id", "month_start", "versao_id", "entradas", "saidas"
        )
