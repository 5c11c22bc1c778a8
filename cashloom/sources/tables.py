"""Readers for raw tables, each stored at ``<folder>/<table>.parquet`` as a file or a directory."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from cashloom.operators.frames import filter_by_companies, with_missing_columns
from cashloom.session import with_defaults
from cashloom.settings import OPTIONAL_SOURCES
from cashloom.sources import files
from cashloom.sources.schemas import TABLE_COLUMNS, get_schema_ddl

log = logging.getLogger(__name__)

OPTIONAL_TABLES = (*OPTIONAL_SOURCES, "cenarios", "cenario_edicoes")
FILES_PER_BATCH = 1000


class Tables(Protocol):
    """A lookup of DataFrames by table name, such as a dict, ``RawTables`` or a star schema."""

    def __getitem__(self, table: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class CompanyTables:
    """A view of ``tables`` filtered to the given companies."""

    tables: Tables
    companies: Collection[int]

    def __getitem__(self, table: str) -> DataFrame:
        return filter_by_companies(self.tables[table], self.companies)


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with the raw table's schema."""
    return with_missing_columns(spark.range(0).drop("id"), TABLE_COLUMNS[table])


class RawTables:
    """Reads raw tables with their declared schemas, so columns missing from the files are null."""

    def __init__(
        self, spark: SparkSession, folder: str, switched_off: Collection[str] = ()
    ):
        self.spark = spark
        self._folder = folder
        self._switched_off = switched_off

    def __getitem__(self, table: str) -> DataFrame:
        """Read the table in batch mode. A disabled or missing optional source is empty."""
        if table in self._switched_off:
            return empty_table(self.spark, table)
        path = self._path(table)
        if files.exists(self.spark, path):
            return self.from_files(table, [path])
        if table not in OPTIONAL_TABLES or not files.exists(self.spark, self._folder):
            raise FileNotFoundError(f"No raw table at {path}")
        log.warning("Optional source %s is absent and counts as empty", table)
        return empty_table(self.spark, table)

    def as_stored(self, table: str) -> DataFrame:
        """Read the table with the schema inferred from its files, including undeclared columns."""
        return self.spark.read.parquet(self._path(table))

    def file_versions(self, table: str) -> dict[str, int]:
        """Map each of a table's files to a version that changes if the file is replaced.

        A single-file table uses its modification time. Files in a directory are assumed immutable.
        """
        input_files = self[table].inputFiles()
        file_system, path = files.resolve_path(self.spark, self._path(table))
        status = file_system.getFileStatus(path)
        return dict.fromkeys(
            input_files, status.getModificationTime() if status.isFile() else 0
        )

    def from_files(self, table: str, paths: Collection[str]) -> DataFrame:
        """Read the given files with the table's declared schema."""
        return self.spark.read.schema(get_schema_ddl(table)).parquet(*paths)

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that processes each file once, as it arrives."""
        reader = self.spark.readStream.schema(get_schema_ddl(table))
        reader = reader.option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)
        # A plain streaming path must be a directory, whereas a glob also matches a single file.
        return reader.parquet(files.join(self._folder, f"{{{table}}}.parquet"))

    def _path(self, table: str) -> str:
        return files.join(self._folder, f"{table}.parquet")


def open_job_input(spark: SparkSession, folder: str) -> RawTables:
    """Apply the session defaults that jobs and queries rely on, and return a raw table reader."""
    return RawTables(with_defaults(spark), folder)
