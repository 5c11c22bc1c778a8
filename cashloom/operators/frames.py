"""Helpers for combining and reshaping DataFrames."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cashloom.functions.expressions import columns

MAX_PARTITIONS = 1 << 24


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to an aggregate with one row per key.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if it is small at runtime. Otherwise it
    splits skewed partitions, but only when both sides come directly from a shuffle, which an
    aggregate already partitioned by ``keys`` does not. The no-op ``coalesce`` hides that
    partitioning from the planner, so skew join optimization still applies.
    """
    return df.join(lookup_df.coalesce(MAX_PARTITIONS), list(keys), how)


def skew_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left outer join two DataFrames whose join keys may be skewed on either side.

    Spark splits skewed partitions only on the left side of a left join, but on both sides of an
    inner join. This therefore unions an inner join with an anti join against the distinct keys.
    Both joins reuse one shuffle of ``left``, because null-safe equality stops Spark from adding a
    not-null filter to only one of them.

    Neither side is ever broadcast. Spark greatly underestimates the size of a narrow projection of
    a compressed table, and would send all its rows through the driver to every task.
    """
    key_aliases = {key: f"_matched_{key}" for key in keys}
    right = right.where(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    right = right.withColumnsRenamed(key_aliases)
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    right_keys = right.select(*key_aliases.values()).distinct().coalesce(MAX_PARTITIONS)
    joined = union_by_name(
        left.join(right.hint("merge"), condition),
        left.join(right_keys.hint("merge"), condition, "left_anti"),
    )
    return joined.select(*keys, *joined.drop(*keys, *key_aliases.values()).columns)


def filter_by_companies(df: DataFrame, companies: Collection[int]) -> DataFrame:
    """Filter to the given companies, or return all rows if ``companies`` is empty."""
    return df.where(col("empresa_id").isin(*companies)) if companies else df


def repartition_for_fanout(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Repartition a small DataFrame by ``keys`` across all shuffle partitions before a fan-out.

    AQE sizes tasks by their input and would run the fan-out on only a few of them. Without
    ``keys``, partitioning is round-robin. Aggregates require round-robin: Spark eliminates a
    shuffle on the keys that were just grouped by, and then coalesces the partitions.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, *keys)


def with_pushdown_barrier(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns behind a pushdown barrier so later filters do not recompute them.

    Predicate pushdown inlines a projected expression into each filter, but the optimizer never
    pushes a filter below the generator that produces the filter's input.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def with_missing_columns(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Add any columns in ``schema`` that are missing from ``df`` as typed nulls."""
    existing = set(df.columns)
    missing = {
        name: f"CAST(NULL AS {dtype})"
        for name, dtype in schema.items()
        if name not in existing
    }
    return df.withColumns(columns(**missing)) if missing else df
