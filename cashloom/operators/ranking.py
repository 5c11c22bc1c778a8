"""Top-N selection and row numbering within arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cashloom.functions.expressions import columns, named
from cashloom.operators.frames import join_lookup
from cashloom.session import materialize

COPIES_PER_BLOCK = 10_000


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based rank in column ``place``.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most ``n`` rows
    of a hot key.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{rank_expr} AS {place}").where(f"{place} <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def number_rows(
    row_counts: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number ``place`` within each key, in ascending ``order_by`` order.

    ``row_counts`` holds distinct rows with their count in ``copies``; each copy gets its own row
    number. No single task has to process a whole key: rows are range-partitioned, numbered within
    each partition, and offset by the sizes of the preceding partitions. The partitions are
    materialized first, because range boundaries are sampled and could change on a task retry.
    """
    blocks = row_counts.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {COPIES_PER_BLOCK})) AS _block"
    ).withColumns(columns(copies=f"least(copies - _block, {COPIES_PER_BLOCK})"))
    partitioned = materialize(
        blocks.repartitionByRange(*keys, *order_by, "_block").selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )

    key_list = ", ".join(keys)
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*named(size="sum(copies)"))
        .selectExpr(
            *keys,
            "_slice",
            f"sum(size) OVER (PARTITION BY {key_list} ORDER BY _slice) - size AS _offset",
        )
    )
    window_spec = (
        f"PARTITION BY {key_list}, _slice ORDER BY {', '.join(order_by)}, _block"
    )
    return (
        join_lookup(partitioned, offsets, [*keys, "_slice"], "inner")
        .selectExpr("*", f"_offset + sum(copies) OVER ({window_spec}) AS _last")
        .selectExpr("*", "explode(sequence(_last - copies + 1, _last)) AS place")
        .drop("copies", "_block", "_slice", "_offset", "_last")
    )
