"""Cost-centre, category and period filters for reports, and the available filter options."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, lit, lower

from cashloom.functions.expressions import named
from cashloom.functions.lists import names_any
from cashloom.operators.frames import union_by_name
from cashloom.operators.ranking import number_rows
from cashloom.reports.working_set import WorkingSet
from cashloom.session import materialize
from cashloom.settings import ReportOptions

NamePredicate = Callable[[str, Sequence[str]], Column]


@dataclass(frozen=True)
class Selection:
    """Cost-centre and category names to filter by. An empty selection matches all rows.

    A company whose categories in use are all selected is ``exempt`` from the category filter, so
    its uncategorised rows are also retained.
    """

    cost_centres: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()
    exempt: DataFrame | None = None

    @classmethod
    def of(cls, working_set: WorkingSet, options: ReportOptions) -> "Selection":
        """Build a selection from ``options``, evaluating the category exemption per company."""
        cost_centres = tuple(options.cost_centres)
        categories = tuple(options.categories)
        if not categories:
            return cls(cost_centres)
        all_selected = bool_and(col("nome").isin(*categories)).alias("exempt")
        exempt_df = materialize(
            category_names(working_set.ledger)
            .groupBy("empresa_id")
            .agg(all_selected)
            .where("exempt")
        )
        return cls(cost_centres, categories, exempt_df)

    @property
    def realised_columns(self) -> list[str]:
        """The realised cash flow columns required by the active filters."""
        names_by_column = {
            "centro_custo_nome": self.cost_centres,
            "categoria_nome": self.categories,
        }
        return [column for column, names in names_by_column.items() if names]

    def mark_installments(self, installments: DataFrame) -> DataFrame:
        """Flag an entire installment as ``selected`` if each filtered array has a matching name."""
        return self._mark(installments, names_any, "centros_de_custo", "categorias")

    def mark_realised(self, realised: DataFrame) -> DataFrame:
        """Flag realised cash as ``selected`` by its installment's first cost centre and category."""
        return self._mark(realised, _is_in, "centro_custo_nome", "categoria_nome")

    def installments(self, installments: DataFrame) -> DataFrame:
        """Return the installments that match the filters."""
        return self.mark_installments(installments).where("selected").drop("selected")

    def _mark(
        self,
        df: DataFrame,
        predicate: NamePredicate,
        centre_col: str,
        category_col: str,
    ) -> DataFrame:
        condition = (
            predicate(category_col, self.categories) if self.categories else lit(True)
        )
        if self.exempt is not None:
            df = df.join(self.exempt, "empresa_id", "left")
            condition = condition | col("exempt")
        if self.cost_centres:
            condition &= predicate(centre_col, self.cost_centres)
        return df.withColumn("selected", condition).drop("exempt")


def _is_in(column: str, names: Sequence[str]) -> Column:
    return col(column).isin(*names)


def in_years(date_col: str, start_year: int, end_year: int) -> str:
    """Build a SQL predicate for an inclusive year range that supports Parquet pushdown."""
    return f"{date_col} BETWEEN make_date({start_year}, 1, 1) AND make_date({end_year}, 12, 31)"


def in_period(date_col: str, year: int | None, month: int | None = None) -> str:
    """Build a SQL predicate matching non-null dates in the given year and month (both optional)."""
    if year is None:
        return (
            f"{date_col} IS NOT NULL"
            if month is None
            else f"month({date_col}) = {month}"
        )
    if month is None:
        return in_years(date_col, year, year)
    start_date = f"make_date({year}, {month}, 1)"
    return f"{date_col} BETWEEN {start_date} AND last_day({start_date})"


def apply_selection(
    working_set: WorkingSet, selection: Selection, extra: Sequence[str] = ()
) -> DataFrame:
    """Union the matching receivables, payables and realised cash, with their dates and amounts."""

    def align_schema(
        df: DataFrame, source: str, date_col: str, amount_col: str
    ) -> DataFrame:
        output_cols = named(
            source=f"'{source}'", id="id", data=date_col, valor=amount_col
        )
        return df.select("empresa_id", *output_cols, *extra)

    realised_df = selection.mark_realised(working_set.realised).where("selected")
    return union_by_name(
        align_schema(
            selection.installments(working_set.receivables),
            "cr",
            "data_vencimento",
            "total",
        ),
        align_schema(
            selection.installments(working_set.payables),
            "cp",
            "data_vencimento",
            "total",
        ),
        align_schema(realised_df, "realizado", "data_fluxo", "valor_liquido"),
    )


def category_names(ledger: DataFrame) -> DataFrame:
    """Explode installments into their non-empty category names, without deduplicating."""
    return ledger.selectExpr("empresa_id", "explode(categorias.nome) AS nome").where(
        "nome <> ''"
    )


def search_categories(ledger: DataFrame, term: str) -> DataFrame:
    """Return each company's distinct category names in use that contain ``term``, ignoring case."""
    return (
        category_names(ledger)
        .distinct()
        .where(lower("nome").contains(lower(lit(term))))
    )


def filter_options(working_set: WorkingSet) -> DataFrame:
    """List each company's due years (descending), and cost centres and categories (by name)."""
    years_df = working_set.receivables.where("data_vencimento IS NOT NULL").selectExpr(
        "empresa_id",
        "'ano' AS kind",
        "CAST(year(data_vencimento) AS STRING) AS label",
        "-year(data_vencimento) AS latest_first",
    )
    cost_centres_df = working_set.cost_centres.where("nome IS NOT NULL").selectExpr(
        "empresa_id", "'centro' AS kind", "nome AS label"
    )
    categories_df = category_names(working_set.ledger).selectExpr(
        "empresa_id", "'categoria' AS kind", "nome AS label"
    )
    option_counts_df = (
        union_by_name(years_df, cost_centres_df, categories_df)
        .groupBy("empresa_id", "kind", "latest_first", "label")
        .agg(*named(copies="if(kind = 'centro', count(*), 1)"))
    )
    return number_rows(
        option_counts_df, ["empresa_id", "kind"], ["latest_first", "label"]
    ).selectExpr("empresa_id", "kind", "CAST(place AS INT) AS place", "label")
