"""Top clients and expense categories per company and due month."""

from pyspark.sql import DataFrame

from cashloom.functions.expressions import named
from cashloom.functions.money import (
    equal_share,
    percent_of_positive,
    shares_to_double,
    total,
)
from cashloom.operators.frames import union_by_name
from cashloom.operators.ranking import top_n_per_key
from cashloom.reports.dues import MONTH_KEYS, due_totals, with_due_month
from cashloom.reports.shares import split_equally

# Fallback labels for receivables without a client and payables without a category.
NO_CLIENT = "(Sem cliente)"
NO_CATEGORY = "(Sem categoria)"


def top_clients(receivables: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top clients by receivables due each month, with their share of the total."""
    client_label = (
        f"coalesce(nullif(cliente_nome, ''), nullif(cliente_id, ''), '{NO_CLIENT}')"
    )
    client_totals_df = (
        with_due_month(receivables)
        .groupBy(*MONTH_KEYS, *named(cliente=client_label))
        .agg(*named(valor=total("total")))
    )
    return (
        top_n_per_key(client_totals_df, MONTH_KEYS, ["valor DESC", "cliente"], top_n)
        .join(due_totals(receivables), list(MONTH_KEYS))
        .select(
            *MONTH_KEYS,
            "place",
            "cliente",
            "valor",
            *named(pct_cr=percent_of_positive("valor", "receivable")),
        )
    )


def top_expense_categories(
    receivables: DataFrame, payables: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top category names by payables due each month.

    Each amount is also expressed as a percentage of the month's total expenses and revenue.
    """
    allocated_total = f"sum({equal_share('total', 'parts')})"
    category_totals_df = (
        split_equally(with_due_month(payables), "nome", "nome", MONTH_KEYS)
        .groupBy(*MONTH_KEYS, *named(categoria=f"coalesce(nome, '{NO_CATEGORY}')"))
        .agg(
            *named(
                valor=shares_to_double(allocated_total),
                compared=f"round({allocated_total}, 6)",
            )
        )
    )
    return (
        top_n_per_key(
            category_totals_df, MONTH_KEYS, ["compared DESC", "categoria"], top_n
        )
        .join(due_totals(union_by_name(receivables, payables)), list(MONTH_KEYS))
        .select(
            *MONTH_KEYS,
            "place",
            "categoria",
            "valor",
            *named(
                pct_despesa=percent_of_positive("valor", "payable"),
                pct_receita=percent_of_positive("valor", "receivable"),
            ),
        )
    )
