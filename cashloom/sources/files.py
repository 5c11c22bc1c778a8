"""File utilities for any Hadoop-compatible file system that Spark can access."""

import json
from collections.abc import Iterator
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Write several row groups per file, so that readers can skip most of a sorted file.
ROW_GROUP_BYTES = 32 << 20


def join(folder: str, *parts: str) -> str:
    """Append path segments to the path or URI ``folder``."""
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop file system and path for a location, using the session's credentials."""
    sc = spark.sparkContext
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI that resolves to the same location outside this session."""
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def iter_names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield a folder's entry names in descending order, or nothing if it does not exist."""
    file_system, pattern = resolve_path(spark, join(folder, "*"))
    for status in reversed(file_system.globStatus(pattern) or []):
        yield status.getPath().getName()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small binary file, failing if it already exists."""
    file_system, path = resolve_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    write_bytes(spark, location, text.encode())


def write_text_atomically(
    spark: SparkSession, temp_location: str, location: str, text: str
) -> None:
    """Write a small file atomically by renaming a new temporary file, failing if the target exists."""
    write_text(spark, temp_location, text)
    sc = spark.sparkContext
    (file_system, source), (_, target) = resolve_path(
        spark, temp_location
    ), resolve_path(spark, location)
    file_system.mkdirs(target.getParent())
    fs_package = sc._jvm.org.apache.hadoop.fs
    # Unlike FileSystem.rename, this FileContext rename never overwrites its target.
    file_context = fs_package.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    try:
        file_context.rename(
            source, target, sc._gateway.new_array(fs_package.Options.Rename, 0)
        )
    except Py4JJavaError as error:
        if file_system.exists(target):
            raise FileExistsError(location) from error
        raise


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file."""
    file_system, path = resolve_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, location: str) -> dict[str, Any]:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, location))


def write_json(spark: SparkSession, location: str, document: dict[str, Any]) -> None:
    """Create a small JSON file, serializing dates and decimals as strings."""
    write_text(
        spark, location, json.dumps(document, indent=2, ensure_ascii=False, default=str)
    )


def write_parquet(
    df: DataFrame, folder: str, *partition_by: str, **options: str
) -> DataFrame:
    """Write a new Parquet table with the writer ``options`` and return a DataFrame that reads it."""
    writer = df.write.option("parquet.block.size", ROW_GROUP_BYTES).options(**options)
    writer.parquet(folder, mode="errorifexists", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
