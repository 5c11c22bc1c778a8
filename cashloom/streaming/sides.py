"""A narrow installment lookup table for classifying small batches of streamed payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from cashloom.sources import files, layout
from cashloom.sources.layout import BUCKET, COMPANY_BUCKETS
from cashloom.sources.store import Load, Store
from cashloom.sources.tables import RawTables
from cashloom.star.installments import union_receivables_and_payables

SIDES_TABLE = "sides"
SCHEMA = "empresa_id BIGINT, id STRING, tipo_evento STRING"
SOURCE_MANIFEST_FILE = "sources.json"
SOURCE_TABLES = ("contas_receber", "contas_pagar")


class InstallmentSides:
    """Lookup of every installment row's company, id and type (receivable or payable).

    Rows are bucketed and sorted by company. Each load records its source files in a manifest. New
    files are loaded incrementally; the lookup is rebuilt only if a recorded file was modified or
    deleted.
    """

    def __init__(self, raw: RawTables, folder: str):
        self._raw = raw
        self._store = Store(raw.spark, folder)

    def around(self, payments: DataFrame) -> DataFrame:
        """Refresh and read the lookup, pruned to the payments' buckets and company id range."""
        self.refresh()
        buckets, min_company_id, max_company_id = (
            layout.with_bucket(payments.select("empresa_id"), COMPANY_BUCKETS)
            .agg(collect_set(BUCKET), F.min("empresa_id"), F.max("empresa_id"))
            .first()
        )
        bucket_paths = [
            path
            for load in self._store.loads()
            for bucket, path in load.buckets(SIDES_TABLE).items()
            if bucket in buckets
        ]
        lookup_df = payments.sparkSession.read.schema(SCHEMA).parquet(*bucket_paths)
        return lookup_df.where(
            col("empresa_id").between(min_company_id, max_company_id)
        )

    def refresh(self) -> None:
        """Sync the lookup with the current files of the installment tables."""
        current_files = {
            table: self._raw.file_versions(table).items() for table in SOURCE_TABLES
        }
        manifests = [self._sources(load) for load in self._store.loads()]
        loaded_files = {
            version for manifest in manifests for version in manifest.items()
        }
        full_refresh = not loaded_files or not loaded_files <= set().union(
            *current_files.values()
        )
        pending_files = {
            table: dict(
                current_files[table]
                if full_refresh
                else current_files[table] - loaded_files
            )
            for table in SOURCE_TABLES
        }
        if not any(pending_files.values()) and not (full_refresh and loaded_files):
            return
        installments = union_receivables_and_payables(
            *(
                self._raw.from_files(table, pending_files[table])
                for table in SOURCE_TABLES
            )
        )
        lookup_df = installments.select("empresa_id", "id", "tipo_evento")
        with self._store.new_load(SIDES_TABLE, full=full_refresh) as load:
            load.write(
                SIDES_TABLE,
                layout.prepare_bucketed_write(
                    lookup_df, COMPANY_BUCKETS, ["empresa_id"]
                ),
                BUCKET,
            )
            manifest = {
                path: mtime
                for table in SOURCE_TABLES
                for path, mtime in pending_files[table].items()
            }
            files.write_json(
                self._store.spark, load.path(SOURCE_MANIFEST_FILE), manifest
            )

    def _sources(self, load: Load) -> dict[str, int]:
        return files.read_json(self._store.spark, load.path(SOURCE_MANIFEST_FILE))
