"""Column expressions and helpers shared by the document operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

# Words are delimited by ASCII whitespace only, consistent with ``bytes.split``.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: str) -> str:
    """Return a SQL expression that lowercases A-Z and leaves all other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a non-null join key from the id and a hash of ``content_columns``.

    Used to join results back to their input rows, including rows with null or duplicate ids.
    """
    # Match the type after a Parquet round trip. Casting inside a join would add a shuffle.
    return struct(id_column, xxhash64(*content_columns)).cast(
        "struct<id: bigint, content: bigint>"
    )


def pack_row_struct(df: DataFrame, key: Column) -> DataFrame:
    """Pack each row into a ``row`` struct alongside its ``key`` to avoid name clashes in joins."""
    return df.select(key.alias("key"), struct("*").alias("row"))


def unpack_row_struct(df: DataFrame, **overrides: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, adding or replacing those in ``overrides``."""
    row = col("row")
    for name, value in overrides.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")
