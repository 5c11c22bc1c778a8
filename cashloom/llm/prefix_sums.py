"""Distributed prefix sums within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

from cashloom.operators.frames import join_lookup

SLICES_PER_PARTITION = 4


def add_start_offset(
    df: DataFrame, keys: Sequence[str], size_expr: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``start``: the exclusive prefix sum of ``size_expr`` over rows with the same ``keys``.

    The first column of ``order_by`` must be a 64-bit hash, and no key may be null. The leading bits
    of the hash split every group into even slices. Each slice computes a local prefix sum and adds
    the totals of the preceding slices. Those totals are summed the same way, in bands of slices, so
    a task that spans a whole group processes at most one row per band: about the square root of the
    number of slices. The result does not depend on the number of slices.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = (n_partitions * SLICES_PER_PARTITION - 1).bit_length()
    sliced_df = df.withColumns(
        {
            "_band": shiftright(order_by[0], 64 - slice_bits // 2),
            "_slice": shiftright(order_by[0], 64 - slice_bits),
        }
    )
    band_keys = [*keys, "_band"]
    slice_totals = sliced_df.groupBy(*band_keys, "_slice").agg(
        F.sum(expr(size_expr)).alias("_total")
    )
    band_totals = slice_totals.groupBy(*band_keys).agg(F.sum("_total").alias("_total"))

    band_offsets = band_totals.select(
        *band_keys, _exclusive_prefix_sum("_total", keys, ["_band"]).alias("_base")
    )
    slice_offsets = join_lookup(slice_totals, band_offsets, band_keys, "inner").select(
        *band_keys,
        "_slice",
        (col("_base") + _exclusive_prefix_sum("_total", band_keys, ["_slice"])).alias(
            "_base"
        )
    )
    return (
        join_lookup(sliced_df, slice_offsets, [*band_keys, "_slice"], "inner")
        .withColumn(
            "start",
            col("_base")
            + _exclusive_prefix_sum(size_expr, [*band_keys, "_slice"], order_by),
        )
        .drop("_band", "_slice", "_base")
    )


def _exclusive_prefix_sum(
    size_expr: str, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(expr(size_expr)).over(cumulative_window) - expr(size_expr)
