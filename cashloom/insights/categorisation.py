"""Suggest categories for payables so uncategorised expenses can appear in the income statement."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, lit

from cashloom.functions.expressions import literal, named
from cashloom.functions.lists import non_empty_values
from cashloom.operators.frames import join_lookup
from cashloom.operators.ranking import first_per_key
from cashloom.session import materialize
from cashloom.star.installments import get_latest_versions

PAYABLE_KEY = ("empresa_id", "id")

# Pseudo-count of misclassifications added to every rule, so rare features get lower confidence.
CONFIDENCE_SMOOTHING = 2


def _tokenize_description(separator: str) -> str:
    tokens = f"split(lower(coalesce(descricao, '')), r'{separator}')"
    return (
        f"array_remove(array_distinct(transform({tokens}, piece -> trim(piece))), '')"
    )


def _extract_features(payables: DataFrame) -> DataFrame:
    """Return one row per payable and hashed feature (``clue``), which is null if there are none.

    The features are the supplier and the phrases and words of the full description. Supplier
    features are scoped to one company, while text features are shared across companies.
    """
    supplier_feature = (
        "if(fornecedor_id IS NULL, array(), array(xxhash64(empresa_id, fornecedor_id)))"
    )
    phrases = _tokenize_description(r"[^\p{L}\p{M} ]+")
    words = _tokenize_description(r"[^\p{L}\p{M}]+")
    text_features = (
        f"transform(array_union({phrases}, {words}), piece -> xxhash64(piece))"
    )
    return payables.selectExpr(
        *PAYABLE_KEY,
        "categoria",
        f"explode_outer({supplier_feature} || {text_features}) AS clue",
    )


def learn_rules(training: DataFrame) -> DataFrame:
    """Return each feature's most frequent category and that category's smoothed share of examples."""
    return (
        _extract_features(training)
        .groupBy("clue", "categoria")
        .agg(*named(cases="count(*)"))
        .groupBy("clue")
        .agg(
            *named(
                suggested="min(struct(-cases, categoria)).categoria",
                reliability=f"max(cases) / (sum(cases) + {CONFIDENCE_SMOOTHING})",
            )
        )
    )


def suggest_categories(payables: DataFrame, today: date) -> DataFrame:
    """Suggest a category name for each payable that is uncategorised or held out for evaluation.

    The model is a decision list (Yarowsky, 1994): the most reliable rule matching a payable's
    features is applied. It is trained on payables with one category name that accrued before this
    year. With one rule per feature, the cost does not grow with the number of categories.
    """
    category_names = f"array_distinct({non_empty_values('categorias', 'nome')})"
    examples = materialize(
        get_latest_versions(payables)
        .selectExpr("*", f"{category_names} AS names")
        .where("coalesce(array_size(names), 0) <= 1")
        .selectExpr(
            *PAYABLE_KEY,
            "fornecedor_id",
            "descricao",
            "get(names, 0) AS categoria",
            f"categoria IS NOT NULL AND (data_competencia < {literal(date(today.year, 1, 1))}) "
            "IS TRUE AS trains",
        )
    )
    training = examples.where("trains")
    most_frequent = (
        training.groupBy("categoria")
        .count()
        .orderBy(desc("count"), "categoria")
        .first()
    )
    fallback = lit(most_frequent.categoria if most_frequent else None)

    matched = join_lookup(
        _extract_features(examples.where("NOT trains")), learn_rules(training), ["clue"]
    )
    best_match = first_per_key(
        matched, PAYABLE_KEY, ["reliability DESC NULLS LAST", "suggested"]
    )
    return best_match.select(
        *PAYABLE_KEY, "categoria", coalesce("suggested", fallback).alias("suggested")
    )
