"""Bucketing and sort order for stored tables, enabling data skipping by company or period."""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame

BUCKET = "bucket"
COMPANY_BUCKETS = 16

SMALL_TABLE_ROWS = 100_000
FILES_PER_TASK = 32

# The date column most often used to filter each fact table.
BUSINESS_DATES = {
    "fato_contas_a_receber": "data_vencimento",
    "fato_contas_a_pagar": "data_vencimento",
    "fato_financeiro_consolidado": "data_competencia",
    "fato_fluxo_caixa_compromissado": "data_fluxo",
    "fato_fluxo_caixa_realizado": "data_fluxo",
    "fato_baixas": "data_pagamento",
    "fato_vendas": "data",
    "fato_transferencias": "data",
}


def get_sort_columns(table: str, df: DataFrame) -> list[str]:
    """Return the table's company and business date columns, omitting any missing from ``df``."""
    return [
        name for name in ("empresa_id", BUSINESS_DATES.get(table)) if name in df.columns
    ]


def sort_for_write(table: str, df: DataFrame) -> DataFrame:
    """Sort within partitions, so that Parquet statistics can prune most row groups and pages.

    There is no shuffle, so a large company stays spread across its existing partitions.
    """
    sort_columns = get_sort_columns(table, df)
    return df.sortWithinPartitions(*sort_columns) if sort_columns else df


def get_company_bucket(company_id: int, n_buckets: int) -> int:
    """Return the bucket that ``with_bucket`` assigns to a company."""
    return zlib.crc32(str(company_id).encode()) % n_buckets


def with_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    """Add a ``bucket`` column by hashing the company ID."""
    return df.selectExpr(
        "*", f"int(crc32(string(empresa_id)) % {n_buckets}) AS {BUCKET}"
    )


def should_rebalance(row_count: int, buckets_written: int) -> bool:
    """Return whether one file per task and bucket would produce undersized or too many files."""
    return row_count <= SMALL_TABLE_ROWS or buckets_written > FILES_PER_TASK


def prepare_bucketed_write(
    df: DataFrame, n_buckets: int, sort_columns: Sequence[str], rebalance: bool = True
) -> DataFrame:
    """Assign buckets and sort rows for a write partitioned by ``bucket``.

    ``rebalance`` adds a shuffle in which Spark coalesces small buckets into one task and splits
    large ones across tasks. Otherwise each task writes its own rows, one file per bucket.
    """
    df = with_bucket(df, n_buckets)
    if rebalance:
        df = df.hint("rebalance", BUCKET)
    return df.sortWithinPartitions(BUCKET, *sort_columns)
