"""Resolve the category hierarchy, which may be deep or contain orphans and cycles."""

from pyspark.sql import DataFrame

from cashloom.functions.expressions import named
from cashloom.functions.money import shares_to_double
from cashloom.operators.frames import join_lookup
from cashloom.operators.graphs import resolve_ancestor_chains
from cashloom.reports.shares import CATEGORY_KEYS, category_totals, with_accrual_year
from cashloom.settings import COMPANY_KEYS


def build_parent_chains(categories: DataFrame) -> DataFrame:
    """Build each category's ancestor chain. A category with an unknown parent is treated as a root.

    If a category's rows have conflicting parents, the smallest parent id is used.
    """
    parents = categories.groupBy("empresa_id", "id").agg(
        *named(parent="min(categoria_pai)")
    )
    known_ids = parents.selectExpr("empresa_id", "id AS parent", "true AS known")
    edges = join_lookup(parents, known_ids, ["empresa_id", "parent"]).selectExpr(
        "empresa_id", "id", "if(known, parent, NULL) AS parent"
    )
    return resolve_ancestor_chains(edges, COMPANY_KEYS)


def get_category_ancestry(chains: DataFrame) -> DataFrame:
    """Return each category's root, depth and path from the root; all are null in or below a cycle."""
    return chains.select(
        "empresa_id",
        "id",
        *named(
            root_id="if(looped, NULL, element_at(chain, -1))",
            depth="if(looped, NULL, array_size(chain) - 1)",
            path="if(looped, NULL, reverse(chain))",
        ),
        "looped",
    )


def compute_subtree_totals(ledger: DataFrame, chains: DataFrame) -> DataFrame:
    """Compute each category's yearly revenue and expense, including all of its descendants.

    Shares are pre-aggregated by category and year, so only those totals are rolled up to ancestors.
    """
    return (
        category_totals(with_accrual_year(ledger), ["ano"])
        .join(chains.withColumnRenamed("id", "categoria_id"), list(CATEGORY_KEYS))
        .selectExpr(
            "empresa_id", "explode(chain) AS categoria_id", "ano", "revenue", "expense"
        )
        .groupBy(*CATEGORY_KEYS, "ano")
        .agg(
            *named(
                receitas=shares_to_double("sum(revenue)"),
                despesas=shares_to_double("sum(expense)"),
            )
        )
    )
