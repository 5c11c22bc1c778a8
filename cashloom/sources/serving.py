"""The serving store: published star schema tables, each holding one run per company."""

from collections.abc import Collection, Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, MapType, StringType, StructType, TimestampType

from cashloom.functions.dates import read_date
from cashloom.functions.expressions import columns, literal, named
from cashloom.operators.frames import filter_by_companies, union_by_name
from cashloom.session import run_concurrently_by_name, materialize, release
from cashloom.sources import files, layout
from cashloom.sources.layout import BUCKET, COMPANY_BUCKETS
from cashloom.sources.schemas import COLUMN_TYPES, FieldType
from cashloom.sources.store import FolderInUseError, MissingTableError, Store

DEFAULT_SCHEMA = "bi_analytics"
CONTENTS = "contents"
LOAD_KIND = "serving_buckets"
LAYOUT_FILE = "layout.json"
COMPRESSION = "zstd"
COMPANY_TABLE_KEYS = ("empresa_id", "table_name")
CONTENT_COLUMNS = (*COMPANY_TABLE_KEYS, "data_execucao", "row_count")
CONTENT_SCHEMA = (
    "empresa_id BIGINT, table_name STRING, data_execucao DATE, row_count BIGINT"
)

# Array columns that are published as JSON strings, mapped to their original types.
LIST_COLUMNS = {
    "categorias": COLUMN_TYPES[FieldType.NAMED_LIST],
    "centros_de_custo": COLUMN_TYPES[FieldType.NAMED_LIST],
    "subitens": COLUMN_TYPES[FieldType.SUBGROUP_LIST],
    "categorias_financeiras": COLUMN_TYPES[FieldType.ID_LIST],
    "perfis": COLUMN_TYPES[FieldType.TEXT_LIST],
}
# Columns that the reports use as dates, but that a store may return as strings or timestamps.
DAY_COLUMNS = (
    "data",
    "data_vencimento",
    "data_competencia",
    "data_pagamento",
    "data_fluxo",
    "competencia_inicio_renovacao",
    "competencia_fim_renovacao",
)


def to_serving_types(df: DataFrame) -> DataFrame:
    """Convert to portable SQL types: nested values to JSON, timestamps to UTC ``TIMESTAMP_NTZ``."""
    conversions = {}
    for field in df.schema:
        name = field.name
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            conversions[name] = f"to_json({name}, map('ignoreNullFields', 'false'))"
        elif isinstance(field.dataType, TimestampType):
            conversions[name] = (
                f"timestampadd(MICROSECOND, unix_micros({name}), TIMESTAMP_NTZ '1970-01-01')"
            )
    return df.withColumns(columns(**conversions)) if conversions else df


def from_serving_types(df: DataFrame) -> DataFrame:
    """Restore array and date types. Columns that already have the right type are unchanged."""
    conversions = {}
    for field in df.schema:
        name = field.name
        is_string = isinstance(field.dataType, StringType)
        if name in LIST_COLUMNS and is_string:
            conversions[name] = f"from_json({name}, '{LIST_COLUMNS[name]}')"
        elif name in DAY_COLUMNS:
            conversions[name] = (
                read_date(name) if is_string else f"CAST({name} AS DATE)"
            )
    return df.withColumns(columns(**conversions)) if conversions else df


class ServingStore(Protocol):
    """A target for published tables."""

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """In each table, replace all rows of the companies present in the incoming data.

        Incoming data must have one ``data_execucao`` per company. It never overwrites a newer run,
        and an empty table replaces nothing.
        """

    def contents(self) -> DataFrame:
        """Return ``data_execucao`` and ``row_count`` per company and ``table_name`` with rows."""

    def read(self, table: str, companies: Collection[int] = ()) -> DataFrame:
        """Read a published table (all companies by default), or raise ``MissingTableError``."""


class ParquetServingStore:
    """A Parquet serving store, partitioned by company into a fixed number of buckets.

    Each publish rewrites all tables of the affected buckets in a single load and leaves the other
    buckets untouched, so a bucket's current rows are in the latest load that contains it.
    The first publish fixes ``n_buckets``; choose it so that one bucket is cheap to rewrite.
    A table with many new rows is written without a shuffle, unless too many buckets are affected.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str = DEFAULT_SCHEMA,
        n_buckets: int = COMPANY_BUCKETS,
    ):
        self._store = Store(spark, files.join(folder, schema))
        self._n_buckets = n_buckets

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """See ``ServingStore``."""
        spark = self._store.spark
        snapshot = _ServingSnapshot(self._store, self._n_buckets)
        incoming = {name: to_serving_types(df) for name, df in tables.items()}
        accepted_runs = materialize(
            snapshot.unless_later(_count_rows_per_run(incoming))
        )
        buckets_df = (
            layout.with_bucket(accepted_runs, snapshot.n_buckets)
            .select(BUCKET)
            .distinct()
        )
        affected_buckets = {bucket for (bucket,) in buckets_df.collect()}
        new_row_counts = dict(
            accepted_runs.groupBy("table_name").sum("row_count").collect()
        )

        def merge_table(name: str) -> DataFrame:
            table_runs = accepted_runs.where(accepted_runs.table_name == name)
            parts = (
                [incoming[name].join(table_runs, "empresa_id", "left_semi")]
                if name in incoming
                else []
            )
            if name in snapshot.schemas:
                parts.append(
                    snapshot.read(name, affected_buckets).join(
                        table_runs, "empresa_id", "left_anti"
                    )
                )
            return union_by_name(*parts)

        merged = {
            name: merge_table(name)
            for name in {*incoming, *snapshot.schemas} - {CONTENTS}
        }
        unchanged_runs = snapshot.read(CONTENTS, affected_buckets).join(
            accepted_runs, list(COMPANY_TABLE_KEYS), "left_anti"
        )
        merged[CONTENTS] = union_by_name(accepted_runs, unchanged_runs)

        def write_table(name: str) -> None:
            sort_columns = layout.get_sort_columns(name, merged[name])
            rebalance = layout.should_rebalance(
                new_row_counts.get(name, 0), len(affected_buckets)
            )
            df = layout.prepare_bucketed_write(
                merged[name], snapshot.n_buckets, sort_columns, rebalance
            )
            load.write(name, df, BUCKET, compression=COMPRESSION)

        with self._store.new_load(
            LOAD_KIND, full=affected_buckets >= set(snapshot.homes)
        ) as load:
            if load.number != snapshot.next_number:
                raise FolderInUseError(
                    f"Another job has published to {self._store.folder}"
                )
            run_concurrently_by_name(spark, write_table, merged)
            schemas = {name: df.schema.jsonValue() for name, df in merged.items()}
            metadata = {"buckets": snapshot.n_buckets, "tables": schemas}
            files.write_json(spark, load.path(LAYOUT_FILE), metadata)
        release(accepted_runs)

    def contents(self) -> DataFrame:
        """See ``ServingStore``."""
        return self.read(CONTENTS)

    def read(self, table: str, companies: Collection[int] = ()) -> DataFrame:
        """See ``ServingStore``. Only the buckets of the requested companies are scanned."""
        snapshot = _ServingSnapshot(self._store, self._n_buckets)
        if not snapshot.next_number or table not in snapshot.schemas:
            raise MissingTableError(f"No table {table} in {self._store.folder}")
        buckets = {
            layout.get_company_bucket(company_id, snapshot.n_buckets)
            for company_id in companies
        }
        return filter_by_companies(
            snapshot.read(table, buckets or snapshot.homes), companies
        )


class _ServingSnapshot:
    """A point-in-time view of a serving folder: its table schemas and each bucket's latest load."""

    def __init__(self, store: Store, n_buckets: int):
        self._spark, loads = store.spark, store.loads()
        self.homes = {
            bucket: load for load in loads for bucket in load.buckets(CONTENTS)
        }
        self.n_buckets = n_buckets
        self.next_number = store.next_number(LOAD_KIND)
        self.schemas = {CONTENTS: StructType.fromDDL(CONTENT_SCHEMA)}
        if loads:
            metadata = files.read_json(store.spark, loads[-1].path(LAYOUT_FILE))
            self.n_buckets = metadata["buckets"]
            self.schemas = {
                name: StructType.fromJson(s) for name, s in metadata["tables"].items()
            }

    def read(self, table: str, buckets: Collection[int]) -> DataFrame:
        """Read the given buckets of a table. Columns added after a bucket was written are null."""
        load_by_bucket = {
            bucket: load for bucket, load in self.homes.items() if bucket in buckets
        }
        folders = [
            folder
            for load in set(load_by_bucket.values())
            for bucket, folder in load.buckets(table).items()
            if load_by_bucket.get(bucket) == load
        ]
        return self._spark.read.schema(self.schemas[table]).parquet(*folders)

    def unless_later(self, incoming_runs: DataFrame) -> DataFrame:
        """Filter out incoming runs older than the stored run for the same company and table."""
        stored_runs = self.read(CONTENTS, self.homes).selectExpr(
            *COMPANY_TABLE_KEYS, "data_execucao AS held"
        )
        return (
            incoming_runs.join(stored_runs, list(COMPANY_TABLE_KEYS), "left")
            .where("held IS NULL OR held <= data_execucao")
            .drop("held")
        )


def _count_rows_per_run(tables: Mapping[str, DataFrame]) -> DataFrame:
    run_keys_df = union_by_name(
        *(
            df.selectExpr(
                "empresa_id", f"{literal(name)} AS table_name", "data_execucao"
            )
            for name, df in tables.items()
        )
    )
    return run_keys_df.groupBy(*run_keys_df.columns).agg(*named(row_count="count(*)"))
