"""Output directories with atomic commits, so that a job can be safely interrupted at any time.

Each execution of a job writes plain Parquet tables into a new *load* and writes a commit marker
as its last step::

    <folder>/loads/00000007-part-runs-5f3a9c1e/<table>/part-*.parquet
    <folder>/commits/00000007        (contains the load name)

Readers see only committed loads, so the tables of a load become visible atomically, and an
interrupted job is resumed by rerunning it. A *full* load supersedes all earlier loads; a
*part* load is incremental. Nothing is overwritten or deleted. A directory holds one content type,
recorded in its load names. If two writers open a load concurrently, only one can commit.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cashloom.functions.expressions import named
from cashloom.session import run_concurrently_by_name
from cashloom.settings import RUN_KEYS
from cashloom.sources import files
from cashloom.sources.layout import BUCKET

LOAD_NUMBER = "load_number"
LOADS_BETWEEN_SNAPSHOTS = 64

Merge = Callable[[DataFrame], DataFrame]


class MissingTableError(LookupError):
    """Raised when no committed load contains the table."""


class FolderInUseError(ValueError):
    """Raised when the existing contents of an output directory conflict with the job."""


@dataclass(frozen=True)
class Load:
    """The tables written by one execution of a job."""

    store: "Store"
    name: str

    @property
    def number(self) -> int:
        """The zero-based sequence number of the load in its store."""
        return int(self.name.split("-")[0])

    @property
    def full(self) -> bool:
        """Whether the load supersedes all earlier loads."""
        return self.name.split("-")[1] == "full"

    @property
    def content(self) -> str:
        """The content type of the load."""
        return self.name.split("-")[2]

    def path(self, *parts: str) -> str:
        """Return the load directory, or a path inside it."""
        return files.join(self.store.folder, "loads", self.name, *parts)

    def write(
        self, table: str, rows: DataFrame, *partition_by: str, **options: str
    ) -> DataFrame:
        """Write one table and return the written rows."""
        self.store.schemas[table] = rows.schema
        return files.write_parquet(rows, self.path(table), *partition_by, **options)

    def buckets(self, table: str) -> dict[int, str]:
        """Map each non-empty bucket of a bucket-partitioned table to its directory."""
        names = files.iter_names_descending(self.store.spark, self.path(table))
        return {
            int(name.removeprefix(f"{BUCKET}=")): self.path(table, name)
            for name in names
            if name.startswith(f"{BUCKET}=")
        }

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently and return the written rows by table name."""
        return run_concurrently_by_name(
            self.store.spark, lambda name: self.write(name, tables[name]), tables
        )

    def count_runs(self, tables: Iterable[str]) -> DataFrame:
        """Return the ``row_count`` per run and ``table_name`` in one scan of the written tables."""
        table_name_expr = (
            "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
        )
        return (
            self.store.spark.read.schema("empresa_id BIGINT, data_execucao DATE")
            .parquet(*map(self.path, tables))
            .groupBy(*RUN_KEYS, *named(table_name=table_name_expr))
            .agg(*named(row_count="count(*)"))
        )


class Store:
    """A directory of loads and their commit markers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self.schemas: dict[str, StructType] = {}
        self._commits = files.join(self.folder, "commits")
        self._read_mark = cache(partial(files.read_text, spark))

    def loads(self) -> list[Load]:
        """Return the active loads, oldest first: those committed from the last full load onward."""
        loads = []
        for marker in files.iter_names_descending(self.spark, self._commits):
            # Version 0.1 wrote empty commit markers whose file name is the load name.
            loads.append(
                Load(self, self._read_mark(files.join(self._commits, marker)) or marker)
            )
            if loads[-1].full:
                break
        return loads[::-1]

    def next_number(self, content: str) -> int:
        """Return the next load number, raising if the store holds a different content type."""
        loads = self.loads()
        if loads and loads[-1].content != content:
            raise FolderInUseError(
                f"{self.folder} holds {loads[-1].content}, not {content}"
            )
        return loads[-1].number + 1 if loads else 0

    @contextmanager
    def new_load(self, content: str, full: bool = False) -> Iterator[Load]:
        """Open a load and commit it if the block exits without an exception."""
        number = self.next_number(content)
        load_type = "full" if full else "part"
        load = Load(self, f"{number:08d}-{load_type}-{content}-{uuid.uuid4().hex[:8]}")
        yield load
        try:
            marker_path = files.join(self._commits, f"{number:08d}")
            files.write_text_atomically(
                self.spark, load.path("_commit"), marker_path, load.name
            )
        except FileExistsError:
            raise FolderInUseError(
                f"Another job has written to {self.folder} meanwhile"
            ) from None

    def replace(
        self, content: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Replace the store's contents with ``tables`` and return the written tables."""
        with self.new_load(content, full=True) as load:
            return load.write_all(tables)

    def loads_with(self, table: str) -> list[Load]:
        """Return the active loads that contain the table, raising if there are none."""
        loads = [
            load for load in self.loads() if files.exists(self.spark, load.path(table))
        ]
        if not loads:
            raise MissingTableError(f"No table {table} in {self.folder}")
        return loads

    def read(self, table: str, loads: Sequence[Load] = ()) -> DataFrame:
        """Read a table from the given loads, or from all active loads by default."""
        paths = [load.path(table) for load in loads or self.loads_with(table)]
        # Use the latest load's schema, so that columns added later are null in earlier rows.
        schema = self.schemas.get(table) or self.spark.read.parquet(paths[-1]).schema
        return self.spark.read.schema(schema).parquet(*paths)

    def read_numbered(self, table: str, loads: Sequence[Load] = ()) -> DataFrame:
        """Read a table like ``read``, adding each row's source ``load_number``."""
        number_expr = "substring_index(substring_index(_metadata.file_path, '/loads/', -1), '-', 1)"
        return self.read(table, loads).selectExpr(
            "*", f"CAST({number_expr} AS INT) AS {LOAD_NUMBER}"
        )


class MergedTables:
    """Merge-on-read tables whose upsert cost is proportional to the size of the changes.

    An upsert writes only its own rows. Each table has a *merge* function, applied on read, that
    reduces rows from any number of upserts to the current state. Periodically an upsert compacts
    the tables into a full snapshot, which bounds the number of loads that a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        content: str,
        merges: Mapping[str, Merge],
    ):
        self.store = Store(spark, folder)
        self._content = content
        self._merges = merges

    def read(self, table: str) -> DataFrame:
        """Read the current, merged state of a table."""
        loads = self.store.loads_with(table)
        df = self.store.read(table, loads)
        return self._merges[table](df) if len(loads) > 1 else df

    def upsert_count(self) -> int:
        """Return the number of upserts applied so far."""
        return self.store.next_number(self._content)

    def upsert(self, changes: Mapping[str, DataFrame]) -> None:
        """Apply changes to all tables atomically. Each table's changes must already be merged."""
        if set(changes) != set(self._merges):
            raise ValueError(
                f"An upsert needs changes for exactly {sorted(self._merges)}"
            )
        needs_snapshot = len(self.store.loads()) >= LOADS_BETWEEN_SNAPSHOTS
        if needs_snapshot:
            changes = {
                table: self._merges[table](self.store.read(table).unionByName(df))
                for table, df in changes.items()
            }
        with self.store.new_load(self._content, full=needs_snapshot) as load:
            load.write_all(changes)
