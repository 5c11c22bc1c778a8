"""Small synthetic corpora for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "start",
    "size",
    "chunk",
    "serial",
    "lot",
    "words",
    "kept",
    "a.b c",
)
UNUSUAL_TYPE_EXPRS = (
    "TIMESTAMP '2026-01-01 10:00:00.000001' AS seen",
    "map('a', array(1.5)) AS tags",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_text(rng: random.Random, n_words: int) -> str:
    syllables = [
        "an",
        "be",
        "ché",
        "do",
        "el",
        "fü",
        "ga",
        "hi",
        "ka",
        "lo",
        "mu",
        "ñe",
        "ra",
        "語",
    ]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls in each column, blank and long texts, and duplicate texts, rows and ids."""
    rng = random.Random(7)
    base_text = generate_random_text(rng, 300)
    passage = generate_random_text(rng, 60)
    return [
        (1, base_text, "a"),
        (2, base_text, "b"),
        (2, base_text, "b"),
        (3, None, "a"),
        (4, "", None),
        (5, " \t\r\n\x0b\x0c ", "b"),
        (6, "One", None),
        (6, f"{generate_random_text(rng, 40)}\n{passage}", "é"),
        (
            7,
            f"{passage}\u00a0ÀB 😀 \x00<|endoftext|> it's  {generate_random_text(rng, 30)}\n\n",
            "Z",
        ),
        (-8, generate_random_text(rng, 30_000), "a"),
        (None, f"{base_text} {generate_random_text(rng, 2)}", None),
    ]


def create_test_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows, adding columns with conflicting names or unusual types."""
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(3)
        .selectExpr("*", *extra_columns, *UNUSUAL_TYPE_EXPRS)
    )


def make_document_rows(texts: list[str], source: str = "a") -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]
