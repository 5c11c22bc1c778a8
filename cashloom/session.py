"""Spark session configuration, shared scratch space and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from threading import Lock
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cashloom.sources import files

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

RUNTIME_DEFAULTS = {
    # Optimize skewed joins even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join if every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Duplicate JSON keys are valid; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Staged JSON is always read back in full, so variant shredding would only add overhead.
    "spark.sql.variant.inferShreddingSchema": "false",
    # Let AQE coalesce the partitions of a small cached micro-batch, so it writes fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Maps each DataFrame returned by ``materialize`` to its scratch folder.
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_settings_lock = Lock()


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("cashloom").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A job's tables share more stages than the default codegen cache can hold.
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.ui.explainMode": "simple",
            **(conf or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return with_defaults(builder.getOrCreate())


def with_defaults(spark: SparkSession) -> SparkSession:
    """Apply the defaults that the jobs rely on, without overriding values set by the caller."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def passing_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are not already set. Holds a lock, so keep the block short."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor reaches, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may do without the setting and use a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cashloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a unique subfolder of the shared folder that is deleted when the application exits."""
    folder = files.join(get_shared_folder(spark), f"cashloom-{uuid.uuid4().hex}")
    file_system, path = files.resolve_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to a shared scratch table and return a DataFrame that reads from it.

    This truncates the lineage, survives executor loss and gives later joins accurate size estimates.
    """
    folder = create_scratch_folder(df.sparkSession)
    table = files.write_parquet(df, files.join(folder, "rows"), *partition_by)
    _scratch_tables[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete the scratch folders of ``materialize`` results, which must not be read afterwards."""
    for table in tables:
        file_system, path = files.resolve_path(
            table.sparkSession, _scratch_tables.pop(table)
        )
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run Spark actions concurrently, so that small ones do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_concurrently_by_name(
    spark: SparkSession, action: Callable[[str], Result], names: Collection[str]
) -> dict[str, Result]:
    """Run ``action`` concurrently for each name and return the results keyed by name."""
    return dict(
        zip(names, run_concurrently(spark, *(partial(action, name) for name in names)))
    )
