"""Tests for output folders, scratch space, and the Parquet and database serving stores."""

from datetime import date, datetime
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from cashloom.ingest.audits import INSTALLMENT_TABLES
from cashloom.plans.star_build import write_star
from cashloom.reports.working_set import load_working_set
from cashloom.session import materialize, get_shared_folder
from cashloom.settings import DEFAULT_TODAY
from cashloom.sources import files
from cashloom.sources import store as stores
from cashloom.sources.jdbc import (
    DatabaseServingStore,
    JdbcDatabase,
    hash_partition_predicates,
)
from cashloom.sources.serving import (
    ParquetServingStore,
    from_serving_types,
    to_serving_types,
)
from cashloom.sources.store import (
    FolderInUseError,
    MergedTables,
    MissingTableError,
    Store,
)
from cashloom.sources.tables import RawTables, empty_table
from cashloom.star.schema import StarSchema
from cashloom.star.scope import build_company_scope
from tests.comparison import assert_same_rows, plan_of


class InMemoryDatabase:
    """Fake JDBC database that executes the store's SQL against in-memory DuckDB."""

    def __init__(self, spark):
        self.spark = spark
        self.connection = duckdb.connect()

    def execute(self, statements):
        self.connection.execute(f"BEGIN; {'; '.join(statements)}; COMMIT")

    def query(self, statement):
        return self.spark.createDataFrame(
            self.connection.sql(statement).to_arrow_table()
        )

    def create(self, table, df):
        self.connection.register("incoming", df.toArrow())
        self.connection.execute(f"CREATE TABLE {table} AS SELECT * FROM incoming")

    def read(self, table):
        return self.query(f"SELECT * FROM {table}")


def sales(spark, *rows: tuple[int, int, str]) -> dict:
    values = ", ".join("({}L, DATE '2026-06-0{}', '{}')".format(*row) for row in rows)
    return {
        "fato_vendas": spark.sql(
            f"VALUES {values} AS sales(empresa_id, data_execucao, id)"
        )
    }


def test_interrupted_load_is_not_visible_to_readers(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace("numbers", {"numbers": spark.range(2)})
    with pytest.raises(KeyboardInterrupt), store.new_load("numbers", full=True) as load:
        load.write("numbers", spark.range(50))
        raise KeyboardInterrupt
    assert store.read("numbers").count() == 2

    store.replace("numbers", {"numbers": spark.range(3)})
    assert Store(spark, tmp_path).read("numbers").count() == 3


def test_job_cannot_overwrite_output_of_another_job(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace("star", {"numbers": spark.range(2)})
    with pytest.raises(FolderInUseError, match="holds star, not report"):
        store.replace("report", {"other": spark.range(1)})
    assert store.read("numbers").count() == 2


def test_snapshots_limit_number_of_loads_merged_on_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "LOADS_BETWEEN_SNAPSHOTS", 2)
    merge_functions = {"sum": lambda df: df.selectExpr("sum(id) AS id")}
    tables = MergedTables(spark, tmp_path, "sums", merge_functions)
    for number in range(1, 7):
        tables.upsert({"sum": spark.range(number, number + 1)})
        assert len(tables.store.loads()) <= 2
        assert_same_rows(tables.read("sum"), [(sum(range(number + 1)),)])


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    scratch_dir = get_shared_folder(spark).removeprefix("file:")
    assert all(scratch_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("kind", ["folder", "database"])
def test_publish_overwrites_per_company_and_ignores_older_runs(spark, tmp_path, kind):
    if kind == "folder":
        store = ParquetServingStore(spark, tmp_path)
    else:
        store = DatabaseServingStore(InMemoryDatabase(spark))
    with pytest.raises(MissingTableError):
        store.read("fato_vendas")

    store.replace(
        sales(spark, (1, 2, "a"), (1, 2, "b"), (2, 2, "c"), (3, 2, "d"), (4, 2, "e"))
    )
    update = sales(spark, (1, 3, "newer"), (2, 1, "older"), (3, 2, "corrected"))
    store.replace(update)
    store.replace(update)
    store.replace({"fato_vendas": update["fato_vendas"].limit(0)})
    store.replace({"dim_pessoa": update["fato_vendas"].limit(0)})

    expected = [(1, 3, "newer"), (2, 2, "c"), (3, 2, "corrected"), (4, 2, "e")]
    assert_same_rows(store.read("fato_vendas"), sales(spark, *expected)["fato_vendas"])
    assert_same_rows(
        store.contents(),
        [
            (company_id, "fato_vendas", date(2026, 6, day), 1)
            for company_id, day, _ in expected
        ],
    )


def test_rows_duplicated_during_staging_are_not_published(spark):
    database = InMemoryDatabase(spark)
    store = DatabaseServingStore(database)
    store.replace(sales(spark, (1, 1, "kept")))

    original_create = database.create
    database.create = lambda table, df: original_create(table, df.union(df))
    with pytest.raises(RuntimeError, match="Staged 2 rows"):
        store.replace(sales(spark, (1, 2, "doubled")))

    assert [row.id for row in store.read("fato_vendas").collect()] == ["kept"]
    assert database.connection.sql(
        "SELECT table_name FROM duckdb_tables()"
    ).fetchall() == [("fato_vendas",)]


def test_missing_jdbc_driver_fails_before_writing_rows(spark):
    # The JDBC URL and user are dummy test values.
    database = JdbcDatabase(spark, "jdbc:unknown:books", {"user": "nobody"})
    with pytest.raises(Py4JJavaError, match="No suitable .* for jdbc:unknown:books"):
        DatabaseServingStore(database).replace(sales(spark, (1, 1, "a")))


def test_conversion_to_and_from_serving_types(spark, with_conf):
    with_conf({"spark.sql.session.timeZone": "America/Sao_Paulo"})
    df = spark.sql(
        "SELECT TIMESTAMP '2026-06-01 12:00:00.000001Z' AS seen, "
        "array('a\"', NULL) AS perfis, '2026-06-01T10:00' AS data"
    )
    serving_df = to_serving_types(df)

    assert serving_df.first()[:2] == (
        datetime(2026, 6, 1, 12, microsecond=1),
        '["a\\"",null]',
    )
    assert from_serving_types(serving_df).first()[1:] == (
        ['a"', None],
        date(2026, 6, 1),
    )


def test_missing_table_is_reported_and_other_tables_still_load(spark, tmp_path, caplog):
    Store(spark, tmp_path).replace("star", sales(spark, (1, 1, "a")))
    working_set = load_working_set(spark, str(tmp_path))

    assert working_set.sales.count() == 1
    assert "Table fato_contratos is missing" in caplog.text
    with pytest.raises(MissingTableError, match="fato_contratos"):
        working_set.contracts.count()


def test_missing_star_folder_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="run the star build first"):
        load_working_set(spark, str(tmp_path / "absent"))


def test_concurrent_write_fails_if_another_writer_commits_first(spark, tmp_path):
    with pytest.raises(FolderInUseError, match="Another job"):
        with Store(spark, tmp_path).new_load("numbers") as pending_load:
            pending_load.write("numbers", spark.range(50))
            Store(spark, tmp_path).replace("numbers", {"numbers": spark.range(2)})
    assert Store(spark, tmp_path).read("numbers").count() == 2


def test_reading_tables_does_not_modify_session_config(spark, awkward_books):
    session = spark.newSession()
    conf_before = session.conf.getAll
    RawTables(session, awkward_books)["vendas"].count()
    assert session.conf.getAll == conf_before


def make_skewed_sales(spark, run_day: int):
    """Generate sales with a third of the rows in company 1 and all companies in each partition."""
    return spark.range(0, 60_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 1, id % 100) AS empresa_id",
        f"DATE '2026-06-0{run_day}' AS data_execucao",
        "md5(string(id)) AS id",
        "date_add(DATE '2024-01-01', int(id % 997)) AS data",
    )


def test_republishing_one_company_rewrites_only_its_bucket(spark, tmp_path, with_conf):
    with_conf({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "300k"})
    store = ParquetServingStore(spark, tmp_path)
    store.replace({"fato_vendas": make_skewed_sales(spark, 1)})
    files_before = set(store.read("fato_vendas").inputFiles())
    bucket_files = set(store.read("fato_vendas", companies=[1]).inputFiles())
    assert (
        len(bucket_files) > 1
        and len({file.split("/")[-2] for file in files_before - bucket_files}) == 15
    )

    # The bucket count is fixed by the first publish, so n_buckets has no effect here.
    ParquetServingStore(spark, tmp_path, n_buckets=3).replace(
        sales(spark, (1, 2, "only"))
    )
    updated_df = store.read("fato_vendas")
    assert files_before - set(updated_df.inputFiles()) == bucket_files
    assert len(set(updated_df.inputFiles()) - files_before) == 1
    assert (
        updated_df.count()
        == make_skewed_sales(spark, 1).where("empresa_id <> 1").count() + 1
    )


@pytest.mark.parametrize(("n_buckets", "shuffled"), [(16, False), (64, True)])
def test_large_table_is_shuffled_only_for_high_bucket_counts(
    spark, tmp_path, monkeypatch, n_buckets, shuffled
):
    written_dfs = {}
    original_write = files.write_parquet

    def spy_write(df, folder, *partition_by, **options):
        written_dfs[folder.rpartition("/")[2]] = df
        return original_write(df, folder, *partition_by, **options)

    monkeypatch.setattr(files, "write_parquet", spy_write)
    store = ParquetServingStore(spark, tmp_path, n_buckets=n_buckets)
    store.replace(sales(spark, (1, 1, "replaced"), (2, 3, "later"), (500, 1, "other")))
    sales_df = make_skewed_sales(spark, 2).union(make_skewed_sales(spark, 2))
    store.replace({"fato_vendas": sales_df})

    retained_rows = [
        (2, date(2026, 6, 3), "later", None),
        (500, date(2026, 6, 1), "other", None),
    ]
    assert_same_rows(
        store.read("fato_vendas"),
        sales_df.where("empresa_id <> 2").collect() + retained_rows,
    )
    assert_same_rows(
        store.read("fato_vendas", companies=[50]), sales_df.where("empresa_id = 50")
    )
    assert (
        "Exchange hashpartitioning" in plan_of(written_dfs["fato_vendas"])
    ) == shuffled


def test_company_filter_on_stored_fact_skips_most_row_groups(
    spark, tmp_path, monkeypatch, with_conf
):
    with_conf({"spark.sql.maxMetadataStringLength": "999"})
    monkeypatch.setattr(files, "ROW_GROUP_BYTES", 20_000)
    raw = {"vendas": make_skewed_sales(spark, 1)}
    raw |= {table: empty_table(spark, table) for table in INSTALLMENT_TABLES}
    star = StarSchema(raw, build_company_scope(DEFAULT_TODAY))
    with Store(spark, tmp_path).new_load("star", full=True) as load:
        write_star(star, ["fato_vendas"], load.write)

    footers = [pq.ParquetFile(path).metadata for path in tmp_path.rglob("*.parquet")]
    row_group_stats = [
        f.row_group(i).column(0).statistics
        for f in footers
        for i in range(f.num_row_groups)
    ]
    assert len(footers) == 4
    assert (
        sum(stats.min <= 50 <= stats.max for stats in row_group_stats)
        < len(row_group_stats) / 10
    )
    filtered_df = load_working_set(spark, str(tmp_path), companies=[50]).sales
    assert (
        "EqualTo(empresa_id,50)" in plan_of(filtered_df).partition("PushedFilters")[2]
    )


@pytest.mark.parametrize("kind", ["folder", "database"])
def test_schema_evolution_adds_new_column_to_published_table(spark, tmp_path, kind):
    if kind == "folder":
        store = ParquetServingStore(spark, tmp_path)
    else:
        store = DatabaseServingStore(InMemoryDatabase(spark))
    store.replace(sales(spark, (1, 1, "a")))
    evolved_df = sales(spark, (2, 1, "b"))["fato_vendas"].selectExpr(
        "*", "'web' AS canal"
    )
    store.replace({"fato_vendas": evolved_df})
    assert_same_rows(
        store.read("fato_vendas").select("id", "canal"), [("a", None), ("b", "web")]
    )


def test_hash_partition_predicates_split_single_company_evenly():
    source_query = (
        "SELECT 1 AS empresa_id, nullif(range, 0)::TEXT AS id FROM range(16000)"
    )
    counts = [
        duckdb.sql(
            f"SELECT count(*) FROM ({source_query}) WHERE {predicate}"
        ).fetchall()[0][0]
        for predicate in hash_partition_predicates(["empresa_id", "id"], 16)
    ]
    assert sum(counts) == 16_000 and max(counts) < 1200
