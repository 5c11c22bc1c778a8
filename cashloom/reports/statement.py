"""The accrual-basis income statement and the metrics derived from its groups."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from cashloom.functions.dates import month_start
from cashloom.functions.expressions import columns, literal, sql_literals, named
from cashloom.functions.lists import non_null_values
from cashloom.functions.money import (
    cast_to_total,
    zero_if_null,
    percent,
    format_percent,
    percent_of_positive,
    shares_to_double,
    total,
    format_whole_reais,
)
from cashloom.reports.dues import MONTH_KEYS, with_due_month
from cashloom.reports.filters import Selection, in_period, in_years
from cashloom.reports.shares import (
    category_totals,
    with_accrual_year,
    with_statement_hierarchy,
)
from cashloom.reports.working_set import WorkingSet
from cashloom.session import materialize
from cashloom.settings import UNFILTERED, ReportOptions

# Income statement groups in the chart of accounts, matched by exact name.
OPERATING_REVENUE = "Receitas Operacionais"
DEDUCTIONS = "Deduções da Receita Bruta"
OPERATING_COSTS = "Custos Operacionais"
OPERATING_EXPENSES = "Despesas Operacionais"
FINANCIAL = "Receitas e Despesas Financeiras"
NON_OPERATING = "Outras Receitas e Despesas Não Operacionais"

OPERATIONAL_SPENDING = (OPERATING_COSTS, OPERATING_EXPENSES, DEDUCTIONS)

# Line items that aggregate a single group: (group name, amount to sum over its categories).
GROUP_LINES = {
    "receita_bruta": (OPERATING_REVENUE, "revenue"),
    "deducoes": (DEDUCTIONS, "expense"),
    "custos_operacionais": (OPERATING_COSTS, "expense"),
    "despesas_operacionais": (OPERATING_EXPENSES, "expense"),
    "resultado_financeiro": (FINANCIAL, "revenue - expense"),
    "outras_nao_oper": (NON_OPERATING, "revenue - expense"),
}
RESULT_LINES = {
    "receita_liquida": "receita_bruta - deducoes",
    "lucro_bruto": "receita_liquida - custos_operacionais",
    "ebitda": "lucro_bruto - despesas_operacionais",
    "lucro_liquido": "ebitda + resultado_financeiro + outras_nao_oper",
}
LINES = (
    "receita_bruta",
    "deducoes",
    "receita_liquida",
    "custos_operacionais",
    "lucro_bruto",
    "despesas_operacionais",
    "ebitda",
    "resultado_financeiro",
    "outras_nao_oper",
    "lucro_liquido",
)
SUBTOTALS = ("receita_bruta", *RESULT_LINES)

HEALTHY_SCORE = 40

# Card labels: the placeholder for metrics with no prior-year data, and the score status.
NOT_AVAILABLE = "N/D"
SCORE_STATUS = """CASE WHEN meets_40 THEN 'Acima de 40%' WHEN NOT meets_40 THEN 'Abaixo de 40%'
    ELSE 'Sem dados do ano anterior' END"""

# Denominator for percentages: gross revenue, or 1 in a year when it is zero.
SHARE_BASE = "if(receita_bruta = 0, 1, receita_bruta)"


def income_statement(
    ledger: DataFrame, categories: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ten line items, grouped by company, the ``by`` columns and accrual year."""
    group_keys = ["empresa_id", *by, "ano"]
    totals = category_totals(with_accrual_year(ledger), [*by, "ano"])
    agg_exprs = {
        line: zero_if_null(
            f"sum(CASE WHEN dre_grupo = {literal(group)} THEN {amount} END)"
        )
        for line, (group, amount) in GROUP_LINES.items()
    }
    return (
        with_statement_hierarchy(totals, categories)
        .groupBy(*group_keys)
        .agg(*named(**agg_exprs))
        .select("*", *named(**RESULT_LINES))
        .select(*group_keys, *named(**{line: shares_to_double(line) for line in LINES}))
    )


def cost_centre_statement(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute the statement by cost-centre name, counting installments in full in each centre."""
    centre_expr = f"explode(array_distinct({non_null_values('centros_de_custo', 'nome')})) AS centro"
    return income_statement(
        ledger.selectExpr("*", centre_expr), categories, by=["centro"]
    )


def statement_lines(statement: DataFrame) -> DataFrame:
    """Unpivot a statement into ten numbered rows with formatted amounts and % of gross revenue."""
    stack_args = ", ".join(
        f"{number}, '{line}', {line in SUBTOTALS}, {line}"
        for number, line in enumerate(LINES, 1)
    )
    return (
        statement.selectExpr(
            "empresa_id",
            "ano",
            f"{SHARE_BASE} AS base",
            f"stack({len(LINES)}, {stack_args}) AS (line_number, line_name, subtotal, valor)",
        )
        .withColumns(
            columns(
                pct_receita_bruta=percent("valor", "base"),
                valor_label=format_whole_reais("valor"),
            )
        )
        .drop("base")
    )


def with_rule_of_40(statement: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the Rule of 40 score (sales growth plus EBITDA margin); null without prior-year sales."""
    yearly_sales = (
        sales.where("data IS NOT NULL")
        .selectExpr("empresa_id", "total", "year(data) AS sold_in")
        .selectExpr("*", "explode(array(sold_in, sold_in + 1)) AS ano")
        .groupBy("empresa_id", "ano")
        .agg(
            *named(
                sold=total("total", where="sold_in = ano"),
                sold_before=total("total", where="sold_in < ano"),
            )
        )
    )
    growth = percent("sold - sold_before", "sold_before")
    score_cols = named(
        crescimento_mrr=f"CASE WHEN sold_before > 0 THEN {growth} END",
        margem_ebitda=percent_of_positive("ebitda", "receita_bruta"),
        score_r40="crescimento_mrr + margem_ebitda",
        meets_40=f"score_r40 >= {HEALTHY_SCORE}",
        despesa_nao_oper="resultado_financeiro + outras_nao_oper",
    )
    return statement.join(yearly_sales, ["empresa_id", "ano"], "left").select(
        *statement.columns, *score_cols
    )


def statement_cards(scored_statement: DataFrame) -> DataFrame:
    """Format card labels for the Rule of 40 and operating and other expenses vs. gross revenue."""
    labels = {
        "crescimento_label": format_percent(
            "crescimento_mrr", 1, NOT_AVAILABLE, plus="+"
        ),
        "margem_label": format_percent("margem_ebitda", 1, NOT_AVAILABLE, plus="+"),
        "score_label": format_percent("score_r40", 0, NOT_AVAILABLE),
    }
    for card, amount_col in {
        "oper": "despesas_operacionais",
        "nao_oper": "despesa_nao_oper",
    }.items():
        revenue_pct = percent(amount_col, SHARE_BASE)
        labels[f"{card}_label"] = format_whole_reais(amount_col)
        labels[f"{card}_pct_label"] = format_percent(revenue_pct, 1, NOT_AVAILABLE)
    return scored_statement.select(
        "empresa_id", "ano", *named(**labels, r40_status=SCORE_STATUS)
    )


def drilldown(ledger: DataFrame, categories: DataFrame) -> DataFrame:
    """Roll up totals by accrual year (depth 0), group, subgroup and category (depths 1 to 3)."""
    year_keys = ["empresa_id", "ano"]
    levels = ["dre_grupo", "dre_subgrupo", "categoria_id"]
    depth_expr = " + ".join(f"1 - grouping({level})" for level in levels)
    totals = category_totals(with_accrual_year(ledger), ["ano"])
    return (
        with_statement_hierarchy(totals, categories)
        .groupingSets(
            [year_keys + levels[:depth] for depth in range(len(levels) + 1)],
            *year_keys,
            *levels,
        )
        .agg(
            *named(
                depth=depth_expr,
                receitas=shares_to_double("sum(revenue)"),
                despesas=shares_to_double("sum(expense)"),
            )
        )
        .select(*year_keys, "depth", *levels, "receitas", "despesas")
    )


def expense_structure(
    payables: DataFrame, categories: DataFrame, realised: DataFrame
) -> DataFrame:
    """Sum operating and other payables by due month, as amounts and as % of realised revenue.

    ``realised`` holds ``realised_in`` by company and ``data``.
    """
    totals = category_totals(with_due_month(payables), ["month_start"])
    is_operational = f"dre_grupo IN ({sql_literals(OPERATIONAL_SPENDING)})"
    monthly_expenses = (
        with_statement_hierarchy(totals, categories)
        .groupBy(*MONTH_KEYS)
        .agg(
            *named(
                desp_oper_real=shares_to_double(
                    f"sum(if({is_operational}, expense, 0))"
                ),
                desp_nao_oper_real=shares_to_double(
                    f"sum(if({is_operational}, 0, expense))"
                ),
            )
        )
    )
    monthly_revenue = realised.groupBy(
        "empresa_id", *named(month_start=month_start("data"))
    ).agg(*named(rec_realizado="sum(realised_in)"))
    return monthly_expenses.join(monthly_revenue, list(MONTH_KEYS), "left").withColumns(
        columns(
            rec_realizado=cast_to_total("rec_realizado"),
            oper_pct=percent("desp_oper_real", "rec_realizado"),
            nao_oper_pct=percent("desp_nao_oper_real", "rec_realizado"),
        )
    )


class StatementReport:
    """Income statement report. Filters apply to whole installments, before category allocation."""

    def __init__(self, working_set: WorkingSet, options: ReportOptions = UNFILTERED):
        self._books = working_set.only(options.companies)
        self._options = options

    @cached_property
    def statement(self) -> DataFrame:
        """The statement for each company and year, even if no installment matches the filters."""
        ledger = self._books.ledger.where(
            in_period("data_competencia", self._options.year)
        )
        flagged_ledger = Selection.of(self._books, self._options).mark_installments(
            ledger
        )
        masked_ledger = flagged_ledger.withColumns(
            columns(total="if(selected, total, NULL)")
        )
        return income_statement(masked_ledger, self._books.categories)

    @cached_property
    def scored(self) -> DataFrame:
        """The statement with its Rule of 40 score.

        Sales growth is unfiltered because sales lack the array columns that the filters use.
        """
        sales = self._books.sales
        year = self._options.year
        if year is not None:
            sales = sales.where(in_years("data", year - 1, year))
        return with_rule_of_40(self.statement, sales)

    def tables(self) -> dict[str, DataFrame]:
        """Return all report tables, materializing their shared input so it is computed once."""
        scored_statement = materialize(self.scored)
        return {
            "income_statement_report": scored_statement.select(
                "empresa_id", "ano", *LINES
            ),
            "income_statement_lines": statement_lines(scored_statement),
            "rule_of_40": scored_statement.drop(*LINES),
            "income_statement_cards": statement_cards(scored_statement),
        }
