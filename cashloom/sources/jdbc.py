"""A serving store backed by a PostgreSQL-compatible database, accessed through JDBC."""

import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from cashloom.functions.expressions import sql_literals
from cashloom.operators.frames import filter_by_companies
from cashloom.session import materialize, release
from cashloom.sources.serving import DEFAULT_SCHEMA, to_serving_types
from cashloom.sources.store import MissingTableError

STAGE_PREFIX = "stage_"

# Key columns that identify rows in the published tables.
ROW_KEYS = ("empresa_id", "id", "id_parcela", "id_conta_financeira", "posicao", "data")


class Database(Protocol):
    """The database operations required by the serving store."""

    def execute(self, statements: Sequence[str]) -> None:
        """Run statements in one transaction."""

    def query(self, statement: str) -> DataFrame:
        """Run a query in the database and return its result."""

    def create(self, table: str, df: DataFrame) -> None:
        """Create a table with the rows of ``df``."""

    def read(self, table: str) -> DataFrame:
        """Read a full table or aliased subquery, which must have an ``empresa_id`` column."""


class JdbcDatabase:
    """A database whose JDBC driver is on Spark's classpath.

    ``properties`` are the connection properties, including credentials. Executors read and write
    rows directly, using at most ``connections`` concurrent connections.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 16,
        batch_size: int = 500,
    ):
        self._spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._connections = connections
        self._batch_size = batch_size

    def execute(self, statements: Sequence[str]) -> None:
        """See ``Database``."""
        java = self._spark.sparkContext._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._properties)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def query(self, statement: str) -> DataFrame:
        """See ``Database``."""
        subquery = f"({statement}) answer"
        return self._spark.read.jdbc(self._url, subquery, properties=self._properties)

    def create(self, table: str, df: DataFrame) -> None:
        """See ``Database``."""
        writer = df.write.options(
            batchsize=self._batch_size, numPartitions=self._connections
        )
        writer.jdbc(self._url, table, mode="errorifexists", properties=self._properties)

    def read(self, table: str) -> DataFrame:
        """See ``Database``. Rows are spread evenly across connections, even for a large company."""
        column_names = self.query(f"SELECT * FROM {table}").columns
        predicates = hash_partition_predicates(column_names, self._connections)
        reader = self._spark.read
        return reader.jdbc(
            self._url, table, predicates=predicates, properties=self._properties
        )


def hash_partition_predicates(
    column_names: Collection[str], n_partitions: int
) -> list[str]:
    """Build JDBC predicates that hash-partition a table by the key columns in ``column_names``."""
    keys = ", ".join(f'"{name}"' for name in ROW_KEYS if name in column_names)
    prefixes = [f"{byte:02x}" for byte in range(256)]
    return [
        f"substr(md5(concat({keys})), 1, 2) IN ({sql_literals(prefixes[partition::n_partitions])})"
        for partition in range(min(n_partitions, len(prefixes)))
    ]


class DatabaseServingStore:
    """A serving store with one database table per star schema table.

    New rows are loaded into a staging table, then swapped in within a single transaction. Readers
    see either a company's old rows or its new ones, even if the job fails midway.
    """

    def __init__(self, database: Database, schema: str = DEFAULT_SCHEMA):
        if not re.fullmatch(r"[a-z_][a-z0-9_]*", schema):
            raise ValueError(f"Not a plain lower-case schema name: {schema!r}")
        self._database = database
        self._schema = schema

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """See ``ServingStore``."""
        self._database.execute([f"CREATE SCHEMA IF NOT EXISTS {self._schema}"])
        for name, df in tables.items():
            serving_df = materialize(to_serving_types(df))
            self._swap_in(f"{self._schema}.{name}", serving_df)
            release(serving_df)

    def contents(self) -> DataFrame:
        """See ``ServingStore``."""
        count_queries = [
            f"SELECT empresa_id, CAST('{table}' AS VARCHAR(63)) AS table_name, data_execucao, "
            f"count(*) AS row_count FROM {self._schema}.{table} GROUP BY empresa_id, data_execucao"
            for table in self._tables()
        ]
        if not count_queries:
            raise MissingTableError(f"Nothing is published in schema {self._schema}")
        return self._database.read(f"({' UNION ALL '.join(count_queries)}) contents")

    def read(self, table: str, companies: Collection[int] = ()) -> DataFrame:
        """See ``ServingStore``."""
        if table not in self._tables():
            raise MissingTableError(f"No table {table} in schema {self._schema}")
        return filter_by_companies(
            self._database.read(f"{self._schema}.{table}"), companies
        )

    def _tables(self) -> list[str]:
        tables_df = self._database.query(
            "SELECT CAST(table_name AS VARCHAR(63)) AS name FROM information_schema.columns "
            f"WHERE table_schema = '{self._schema}' AND column_name = 'data_execucao'"
        )
        return [
            row.name
            for row in tables_df.collect()
            if not row.name.startswith(STAGE_PREFIX)
        ]

    def _column_types(self, table: str) -> dict[str, str]:
        columns_df = self._database.query(
            "SELECT CAST(column_name AS VARCHAR(63)) AS name, CAST(data_type AS TEXT) AS kind "
            f"FROM information_schema.columns WHERE table_schema || '.' || table_name = '{table}'"
        )
        return dict(columns_df.collect())

    def _new_columns(self, target: str, staging: str) -> list[str]:
        """Build statements that add the staging table's new columns to the target, if it exists."""
        target_columns = self._column_types(target)
        return [
            f'ALTER TABLE {target} ADD COLUMN "{name}" {data_type}'
            for name, data_type in self._column_types(staging).items()
            if target_columns and name not in target_columns
        ]

    def _swap_in(self, target: str, df: DataFrame) -> None:
        expected_count = df.count()
        if not expected_count:
            return
        staging = f"{self._schema}.{STAGE_PREFIX}{uuid.uuid4().hex}"
        column_list = ", ".join(f'"{name}"' for name in df.columns)
        try:
            self._database.create(staging, df)
            # Check for duplicates: a task lost after committing is retried and inserts its rows again.
            staged_count = (
                self._database.query(f"SELECT count(*) AS staged FROM {staging}")
                .first()
                .staged
            )
            if staged_count != expected_count:
                raise RuntimeError(
                    f"Staged {staged_count} rows for {target} instead of {expected_count}"
                )
            create_sql = f"CREATE TABLE IF NOT EXISTS {target} AS SELECT * FROM {staging} WHERE 1 = 0"
            self._database.execute([*self._new_columns(target, staging), create_sql])
            self._database.execute(
                [
                    f"""DELETE FROM {staging} AS staged USING (
                        SELECT empresa_id, max(data_execucao) AS run FROM {target} GROUP BY 1
                    ) AS held
                    WHERE held.empresa_id = staged.empresa_id
                        AND held.run > staged.data_execucao""",
                    f"DELETE FROM {target} WHERE empresa_id IN (SELECT empresa_id FROM {staging})",
                    f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {staging}",
                ]
            )
        finally:
            self._database.execute([f"DROP TABLE IF EXISTS {staging}"])
