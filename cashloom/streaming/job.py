"""Base class for streaming jobs that upsert a change stream into tables exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cashloom.functions.expressions import named
from cashloom.session import passing_defaults
from cashloom.sources import files
from cashloom.sources.store import FolderInUseError, Merge, MergedTables
from cashloom.sources.tables import RawTables

BATCH_ID_KEY = "batch_id"

# The streams accept arbitrarily late data, so their state is unbounded and must be stored on disk.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the batch where it first arrives.

    The state store holds a digest of each row. Rows are first deduplicated per input partition, so
    each task contributes at most one copy of a row to the global deduplication.
    """
    json_expr = (
        "to_json(struct(*), map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS'))"
    )
    return (
        df.select("*", *named(_digest=f"unhex(sha2({json_expr}, 256))"))
        .selectExpr("*", "spark_partition_id() AS _task")
        .dropDuplicates(["_digest", "_task"])
        .dropDuplicates(["_digest"])
        .drop("_digest", "_task")
    )


class StreamJob(ABC):
    """Incrementally maintains the tables named in ``merges`` in an output folder.

    Micro-batch n is committed as load n in that folder, which also holds the stream's checkpoint.
    If the job stops between committing a load and checkpointing its batch, the batch is replayed
    and recognised by its id. There are no watermarks, because accounting records can be corrected
    months later.
    """

    merges: ClassVar[Mapping[str, Merge]]

    def __init__(self, raw: RawTables, output: str, files_per_batch: int | None = None):
        self.raw = raw
        self.tables = MergedTables(raw.spark, output, type(self).__name__, self.merges)
        self._files_per_batch = files_per_batch

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the change stream whose micro-batches are passed to ``upserts``."""

    @abstractmethod
    def upserts(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        """Return each table's upserts for one micro-batch, which includes a ``batch_id`` column."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the stored tables."""

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Apply preprocessing shared by all tables, once per micro-batch before ``upserts``."""
        return batch_df

    def stream(self, table: str) -> DataFrame:
        """Read a raw table as a stream."""
        return self.raw.stream(table, self._files_per_batch)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or ``availableNow`` if omitted."""
        checkpoint_dir = files.join(self.tables.store.folder, "checkpoint")
        if self.tables.upsert_count() and not files.exists(
            self.raw.spark, checkpoint_dir
        ):
            raise FolderInUseError(
                f"{checkpoint_dir} is gone; start again in a new output folder"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.changes().writeStream.option("checkpointLocation", checkpoint_dir)
        # A streaming query copies the session configuration when it starts.
        with passing_defaults(self.raw.spark, ROCKSDB_STATE_STORE_CONF):
            return writer.foreachBatch(self._apply).trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all files that have arrived since the last run and return the result."""
        self.start().awaitTermination()
        return self.result()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < self.tables.upsert_count():
            # This batch is already committed, but must still be computed to advance Spark's state.
            batch_df.write.format("noop").mode("append").save()
            return
        batch_df = self.prepare(batch_df).selectExpr(
            "*", f"{batch_id}L AS {BATCH_ID_KEY}"
        )
        try:
            if len(self.merges) > 1:
                # Populate the cache first so that concurrent table writes don't race to compute it.
                batch_df.persist().count()
            self.tables.upsert(self.upserts(batch_df))
        finally:
            batch_df.unpersist()
