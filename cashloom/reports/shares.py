"""Equal allocation of installment amounts across their categories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cashloom.functions.expressions import named
from cashloom.functions.lists import non_empty_values
from cashloom.functions.money import equal_share, zero_if_null, ratio
from cashloom.functions.statuses import IS_EXPENSE, IS_REVENUE
from cashloom.operators.frames import join_lookup

CATEGORY_KEYS = ("empresa_id", "categoria_id")


def split_equally(
    installments: DataFrame, field: str, output_col: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode installments into one row per category with a non-empty ``field``.

    The field's value goes in ``output_col``, and each row represents ``total`` divided by
    ``parts``. An installment with no such category keeps its full total with a null ``output_col``.
    """
    return installments.selectExpr(
        *keep_cols, "total", f"{non_empty_values('categorias', field)} AS filled"
    ).selectExpr(
        *keep_cols,
        "total",
        "greatest(array_size(filled), 1) AS parts",
        f"explode_outer(filled) AS {output_col}",
    )


def with_statement_hierarchy(
    allocations: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add the group, subgroup and entry code of each ``categoria_id``; null if it is unknown."""
    hierarchy = categories.groupBy("empresa_id", *named(categoria_id="id")).agg(
        *named(
            **{
                name: f"min({name})"
                for name in ("dre_grupo", "dre_subgrupo", "entrada_dre")
            }
        )
    )
    return join_lookup(allocations, hierarchy, CATEGORY_KEYS)


def allocate_to_categories(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Allocate each installment equally to its categories and add their statement hierarchy."""
    allocations = split_equally(
        ledger, "id", "categoria_id", ["empresa_id", "tipo_evento", "id"]
    )
    return with_statement_hierarchy(allocations, categories).selectExpr(
        "empresa_id",
        "tipo_evento",
        "id",
        "categoria_id",
        f"{ratio(zero_if_null('total'), 'parts')} AS valor",
        "dre_grupo",
        "dre_subgrupo",
        "entrada_dre",
    )


def category_totals(ledger: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return partial sums of ``revenue`` and ``expense`` by category and ``group_cols``.

    A group can have several rows. Totals with the same number of parts are summed first and
    divided once, which is both faster and more precise than summing individual allocations.
    """
    return (
        split_equally(
            ledger, "id", "categoria_id", ["empresa_id", "tipo_evento", *group_cols]
        )
        .groupBy(*CATEGORY_KEYS, *group_cols, "tipo_evento", "parts")
        .agg(*named(share=equal_share("sum(total)", "parts")))
        .select(
            *CATEGORY_KEYS,
            *group_cols,
            *named(
                revenue=f"if({IS_REVENUE}, share, 0)",
                expense=f"if({IS_EXPENSE}, share, 0)",
            ),
        )
    )


def with_accrual_year(ledger: DataFrame) -> DataFrame:
    """Filter to installments with an accrual date and add its year as ``ano``."""
    dated_installments = ledger.where("data_competencia IS NOT NULL")
    return dated_installments.selectExpr("*", "year(data_competencia) AS ano")
