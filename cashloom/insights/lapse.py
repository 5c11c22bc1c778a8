"""Predict which contracts will lapse (churn). The scenarios assume that all contracts renew.

A contract is active at a cutoff month (``cut``) if it was billed in the previous three months. It
lapses if it is not billed in the third to fifth month after the cutoff.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cashloom.functions.dates import month_index
from cashloom.functions.expressions import literal, named
from cashloom.session import materialize
from cashloom.star.contracts import IS_BILLED_SALE

CONTRACT_KEY = ("empresa_id", "id_contrato")

ACTIVE_WINDOW_MONTHS = 3
OUTCOME_FROM, OUTCOME_TO = 3, 5
# Months after a cutoff until its outcome is known.
OUTCOME_DELAY_MONTHS = OUTCOME_TO + 1

# Categorical features of pre-cutoff billing: (SQL expression, number of zero-based levels).
FEATURE_SPECS = {
    "silent_months": ("cut - array_max(before) - 1", ACTIVE_WINDOW_MONTHS),
    "month_of_term": ("(cut - array_min(before)) % 12", 12),
    "past_terms": ("least((cut - array_min(before)) DIV 12, 2)", 3),
    "billed_lately": ("size(filter(before, billed -> billed >= cut - 6)) - 1", 6),
    "months_per_bill": (
        "least(round((array_max(before) - array_min(before)) / greatest(size(before) - 1, 1)), 3)",
        4,
    ),
}


def _get_active_contracts_at_cutoffs(
    contracts: DataFrame, cutoff_filter: str
) -> DataFrame:
    """Return features and outcome for each contract at each selected cutoff where it is active."""
    active_cutoffs = f"flatten(transform(months, billed -> sequence(billed + 1, billed + {ACTIVE_WINDOW_MONTHS})))"
    in_outcome_window = f"billed BETWEEN cut + {OUTCOME_FROM} AND cut + {OUTCOME_TO}"
    return (
        contracts.selectExpr("*", f"explode(array_distinct({active_cutoffs})) AS cut")
        .where(cutoff_filter)
        .selectExpr("*", "filter(months, billed -> billed < cut) AS before")
        .select(
            *CONTRACT_KEY,
            *named(lapsed=f"NOT exists(months, billed -> {in_outcome_window})"),
            *named(**{name: expr for name, (expr, _) in FEATURE_SPECS.items()}),
        )
    )


def _add_feature_vector(df: DataFrame) -> DataFrame:
    flags = [
        f"{name} = {level}"
        for name, (_, count) in FEATURE_SPECS.items()
        for level in range(count)
    ]
    flags.append("silent_months >= greatest(months_per_bill, 1)")
    features = F.expr(f"CAST(array({', '.join(flags)}) AS ARRAY<DOUBLE>)")
    return df.withColumn("features", array_to_vector(features))


def score_lapse_risk(sales: DataFrame, today: date) -> DataFrame:
    """Return lapse risk and outcome for contracts active at the latest cutoff with known outcomes.

    A logistic regression is trained on cutoffs whose outcomes were known by the scoring cutoff, so
    no sales from that cutoff onward leak into training. Identical examples are aggregated, so the
    optimizer iterates over a few thousand weighted rows regardless of input size.
    """
    scoring_cutoff = f"{month_index(literal(today))} - {OUTCOME_DELAY_MONTHS}"
    contracts = materialize(
        sales.where(IS_BILLED_SALE)
        .groupBy(*CONTRACT_KEY)
        .agg(*named(months=f"collect_set({month_index('data')})"))
    )
    training = materialize(
        _get_active_contracts_at_cutoffs(
            contracts, f"cut <= {scoring_cutoff} - {OUTCOME_DELAY_MONTHS}"
        )
        .groupBy(*FEATURE_SPECS, *named(label="CAST(lapsed AS DOUBLE)"))
        .agg(*named(weight="count(*)"))
    )
    holdout = _get_active_contracts_at_cutoffs(contracts, f"cut = {scoring_cutoff}")

    lapse_count, total_count = (
        training.selectExpr("sum(label * weight)", "sum(weight)").fillna(0).first()
    )
    if lapse_count in (0, total_count):
        base_rate = lit((lapse_count + 1) / (total_count + 2))
        return holdout.select(*CONTRACT_KEY, "lapsed", base_rate.alias("risk"))

    regression = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4)
    predictions = regression.fit(_add_feature_vector(training)).transform(
        _add_feature_vector(holdout)
    )
    return predictions.select(
        *CONTRACT_KEY, "lapsed", vector_to_array("probability")[1].alias("risk")
    )
