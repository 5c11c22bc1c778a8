"""Gap filling for monthly time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cashloom.functions.expressions import named
from cashloom.functions.money import cast_to_total


def fill_missing_months(
    monthly_df: DataFrame, keys: Sequence[str], amount_cols: Sequence[str]
) -> DataFrame:
    """Return all twelve months of each year in which a key has data, zero-filling missing months.

    ``monthly_df`` has one row per key and ``month_start``, so each group collects at most twelve.
    The result also includes ``ano`` (year) and ``mes`` (month).
    """
    map_entry = f"struct(month(month_start), struct({', '.join(amount_cols)}))"
    filled_amounts = {
        name: cast_to_total(f"try_element_at(by_month, mes).{name}")
        for name in amount_cols
    }
    return (
        monthly_df.groupBy(*keys, *named(ano="year(month_start)"))
        .agg(*named(by_month=f"map_from_entries(collect_list({map_entry}))"))
        .selectExpr("*", "explode(sequence(1, 12)) AS mes")
        .select(
            *keys,
            "ano",
            "mes",
            *named(month_start="make_date(ano, mes, 1)", **filled_amounts),
        )
    )
