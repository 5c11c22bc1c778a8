"""Referential integrity checks for the raw tables."""

from pyspark.sql import DataFrame

from cashloom.functions.expressions import named
from cashloom.operators.frames import union_by_name
from cashloom.sources.tables import Tables
from cashloom.star.categories import explode_tree_categories
from cashloom.star.installments import union_receivables_and_payables


def count_orphaned_references(raw_tables: Tables) -> DataFrame:
    """Count references, orphaned references and distinct orphaned IDs per company and relationship.

    Foreign keys and target keys of all relationships are unioned and aggregated by ID. This avoids
    a join, so hot keys cannot cause skew and duplicate targets cannot cause fan-out.
    """
    installments_df = union_receivables_and_payables(
        raw_tables["contas_receber"], raw_tables["contas_pagar"]
    )
    categories_df = raw_tables["categorias"]
    relationships = {
        "payment_installment": (raw_tables["baixas"], "id_parcela", installments_df),
        "sale_contract": (raw_tables["vendas"], "id_contrato", raw_tables["contratos"]),
        "installment_category": (
            installments_df,
            "explode(categorias.id)",
            categories_df,
        ),
        "installment_centre": (
            installments_df,
            "explode(centros_de_custo.id)",
            raw_tables["centros_custo"],
        ),
        "category_tree": (
            categories_df,
            "id",
            explode_tree_categories(raw_tables["categorias_dre"]).withColumnRenamed(
                "categoria_id", "id"
            ),
        ),
    }
    key_dfs = []
    for name, (source_df, foreign_key_expr, target_df) in relationships.items():
        common_exprs = ["empresa_id", f"'{name}' AS link"]
        key_dfs.append(
            source_df.selectExpr(
                *common_exprs, f"{foreign_key_expr} AS id", "false AS is_target"
            )
        )
        key_dfs.append(target_df.selectExpr(*common_exprs, "id", "true AS is_target"))

    return (
        union_by_name(*key_dfs)
        .where("id <> ''")
        .groupBy("empresa_id", "link", "id")
        .agg(*named(uses="count_if(NOT is_target)", found="bool_or(is_target)"))
        .where("uses > 0")
        .groupBy("empresa_id", "link")
        .agg(
            *named(
                reference_count="sum(uses)",
                orphan_count="sum(if(found, 0, uses))",
                orphan_ids="count_if(NOT found)",
            )
        )
    )
