"""The daily calendar dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cashloom.functions.dates import year_month
from cashloom.functions.expressions import columns, named
from cashloom.operators.frames import repartition_for_fanout, union_by_name

INSTALLMENT_DATES = "data_vencimento, data_competencia, data_pagamento"


def calendar_dimension(
    ledger: DataFrame, payments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build one row per day across the ledger and payment date range of each ``keys`` group."""
    date_ranges = union_by_name(
        ledger.selectExpr(
            *keys,
            f"least({INSTALLMENT_DATES}) AS since",
            f"greatest({INSTALLMENT_DATES}) AS until",
        ),
        payments.selectExpr(
            *keys, "data_pagamento AS since", "data_pagamento AS until"
        ),
    )
    bounds = date_ranges.groupBy(*keys).agg(
        *named(since="min(since)", until="max(until)")
    )
    if keys:
        bounds = repartition_for_fanout(bounds)
    return bounds.selectExpr(
        *keys, "explode(sequence(since, until)) AS data"
    ).withColumns(
        columns(
            ano="year(data)",
            mes="month(data)",
            ano_mes=year_month("data"),
            trimestre="quarter(data)",
            semana_ano="weekofyear(data)",
            dia="day(data)",
            dia_semana="date_format(data, 'EEEE')",
        )
    )
