"""Streaming ingestion of API responses."""

from pyspark.sql import DataFrame

from cashloom.functions.expressions import columns, named
from cashloom.ingest.responses import (
    CALL_KEY,
    items_to_json,
    latest_attempts,
    parse_pages,
)
from cashloom.operators.ranking import first_per_key
from cashloom.streaming.job import StreamJob


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    return first_per_key(responses, ["resposta_id"], ["resposta_id"])


class ResponseIngest(StreamJob):
    """Stores the outcome and JSON-encoded items of each API call's latest attempt."""

    merges = {
        "calls": latest_attempts,
        "attempts": _deduplicate_responses,
        "bad_responses": _deduplicate_responses,
    }

    def changes(self) -> DataFrame:
        """Stream the raw API responses."""
        return self.stream("respostas_api")

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate and parse responses, retaining the raw body only for bad responses."""
        payload_cols = columns(
            items=items_to_json("listing"), corpo="if(good, NULL, corpo)"
        )
        return (
            parse_pages(_deduplicate_responses(batch_df))
            .withColumns(payload_cols)
            .drop("body", "listing")
        )

    def upserts(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        """Return the batch's latest attempt per call, all its attempts, and its bad responses."""
        attempt_keys = [*CALL_KEY, "resposta_id"]
        return {
            "calls": latest_attempts(
                batch_df.select(*attempt_keys, "good", "item_count", "items")
            ),
            "attempts": batch_df.select(*attempt_keys),
            "bad_responses": batch_df.where("NOT good").select(
                *attempt_keys, "status_http", "corpo"
            ),
        }

    def result(self) -> DataFrame:
        """Return one row per API call, with its latest outcome and attempt count."""
        attempt_counts = (
            self.tables.read("attempts")
            .groupBy(*CALL_KEY)
            .agg(*named(attempts="count(*)"))
        )
        calls = self.tables.read("calls").join(attempt_counts, list(CALL_KEY))
        return calls.select(*CALL_KEY, "resposta_id", "attempts", "good", "item_count")
