"""The income-statement tree and the category dimension."""

from pyspark.sql import DataFrame

from cashloom.functions.expressions import columns, sql_literals, named
from cashloom.operators.frames import join_lookup
from cashloom.operators.ranking import first_per_key
from cashloom.star.scope import Scope

# Default entry code for each standard subgroup, used when none of its categories in scope has one.
STANDARD_ENTRY_CODES = {
    "Impostos Sobre Vendas": "DEDUCOES_RECEITA_BRUTA",
    "Descontos Incondicionais": "DEDUCOES_RECEITA_BRUTA",
    "Receitas e Rendimentos Financeiros": "RECEITAS_RENDIMENTOS_FINANCEIROS",
    "Despesas Financeiras": "DESPESAS_FINANCEIRAS",
    "Outras Despesas Não Operacionais": "OUTRAS_DESPESAS_NAO_OPERACIONAIS",
    "Impostos sobre Resultado": "IMPOSTOS_SOBRE_RESULTADO",
    "Atividades de Investimento (Saídas) – Imobilizado": "ATIVIDADES_DE_INVESTIMENTO",
    "Atividades de Financiamento (Entradas)": "ATIVIDADES_DE_FINANCIAMENTO",
    "Atividades de Financiamento (Saídas) - Empréstimos": "ATIVIDADES_DE_FINANCIAMENTO",
    "Atividades de Financiamento (Saídas) - Parcelamentos": "ATIVIDADES_DE_FINANCIAMENTO",
}


def explode_tree_categories(tree: DataFrame) -> DataFrame:
    """Explode the tree to one row per ``categoria_id`` entry in a subgroup, keeping group columns.

    Categories listed directly under a group have no subgroup and are excluded from the statement.
    """
    return (
        tree.selectExpr("*", "posexplode(subitens) AS (subgroup_place, subgroup)")
        .withColumns(columns(dre_grupo="descricao", dre_subgrupo="subgroup.descricao"))
        .selectExpr("*", "explode(subgroup.categorias_financeiras.id) AS categoria_id")
        .where("categoria_id IS NOT NULL")
    )


def flatten_tree(tree: DataFrame, scope: Scope) -> DataFrame:
    """Return the group and subgroup in which each category id first appears."""
    category_keys = [*scope.keys, "categoria_id"]
    deduplicated = first_per_key(
        explode_tree_categories(tree),
        category_keys,
        [*scope.tree_order, "subgroup_place"],
    )
    return deduplicated.select(*category_keys, "dre_grupo", "dre_subgrupo")


def category_dimension(
    categories: DataFrame, tree: DataFrame, scope: Scope
) -> DataFrame:
    """Add the income-statement group and subgroup to each category and fill missing entry codes.

    A missing code falls back to the minimum code in the subgroup, then to the standard code.
    """
    hierarchy = flatten_tree(tree, scope).withColumnRenamed("categoria_id", "id")
    enriched = join_lookup(categories, hierarchy, [*scope.keys, "id"])

    subgroup_keys = [*scope.keys, "dre_subgrupo"]
    subgroup_codes = (
        enriched.where("entrada_dre IS NOT NULL AND dre_subgrupo IS NOT NULL")
        .groupBy(*subgroup_keys)
        .agg(*named(subgroup_code="min(entrada_dre)"))
    )
    map_entries = ", ".join(
        sql_literals(entry) for entry in STANDARD_ENTRY_CODES.items()
    )
    standard_code = f"try_element_at(map({map_entries}), dre_subgrupo)"
    return (
        join_lookup(enriched, subgroup_codes, subgroup_keys)
        .withColumns(
            columns(
                entrada_dre=f"coalesce(entrada_dre, subgroup_code, {standard_code})"
            )
        )
        .select(*categories.columns, "dre_grupo", "dre_subgrupo")
    )
