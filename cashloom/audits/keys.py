"""Detect duplicate IDs, which cause double counting and join fan-out."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cashloom.functions.expressions import named
from cashloom.operators.frames import union_by_name
from cashloom.session import materialize

KEYED_TABLES = (
    "contas_receber",
    "contas_pagar",
    "baixas",
    "vendas",
    "contratos",
    "categorias",
    "centros_custo",
)

# Serialize rows to JSON for comparison. Timestamps keep microseconds so distinct rows never match.
ROW_JSON_EXPR = (
    "to_json(struct(*), map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS'))"
)


def find_duplicate_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's duplicate IDs with their row count and number of distinct ``versions``.

    The first pass reads only the key columns, so full rows are compared only for duplicate IDs.
    """
    key_cols = ["empresa_id", "id"]
    id_dfs = (
        df.selectExpr(f"'{name}' AS table_name", *key_cols)
        for name, df in tables.items()
    )
    duplicate_keys_df = materialize(
        union_by_name(*id_dfs)
        .where("id IS NOT NULL")
        .groupBy("table_name", *key_cols)
        .count()
        .where("count > 1")
    )
    duplicate_row_dfs = (
        df.join(
            duplicate_keys_df.where(f"table_name = '{name}'"), key_cols, "left_semi"
        ).selectExpr(
            f"'{name}' AS table_name", *key_cols, f"{ROW_JSON_EXPR} AS content"
        )
        for name, df in tables.items()
    )
    return (
        union_by_name(*duplicate_row_dfs)
        .groupBy("table_name", *key_cols)
        .agg(*named(row_count="count(*)", versions="count(DISTINCT content)"))
    )
