"""Ship this package to the executors so that their Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame

from cashloom.session import create_scratch_folder
from cashloom.sources import files

PACKAGE = Path(__file__).parents[1]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = threading.Lock()


def ship_package_to_executors(df: DataFrame) -> DataFrame:
    """Ship this package to the executors, once per SparkContext, and return ``df`` unchanged.

    Skipped when running from an archive, which ``--py-files`` has already distributed.
    """
    spark = df.sparkSession
    with _lock:
        if spark.sparkContext not in _shipped_contexts and PACKAGE.is_dir():
            archive_path = files.join(
                create_scratch_folder(spark), f"{PACKAGE.name}-workers.zip"
            )
            files.write_bytes(spark, archive_path, _build_package_archive())
            spark.sparkContext.addPyFile(files.to_qualified_uri(spark, archive_path))
            _shipped_contexts.add(spark.sparkContext)
    return df


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(PACKAGE.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
