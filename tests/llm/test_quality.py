"""Tests for quality metrics and per-host boilerplate line removal."""

import random
import re

import duckdb
import pytest

from cashloom.llm import definitions, quality, queries
from tests.comparison import assert_same_rows, connect, plan_of
from tests.llm.corpora import (
    create_test_df,
    make_document_rows,
    make_edge_case_documents,
    generate_random_text,
)

BASE_COLUMNS = ("doc_id", *quality.METRIC_COLUMNS, "base_failed")
NAV_MENU_TEXT = "Home | News | Page 12 of 40"


@pytest.fixture(scope="module")
def site() -> list[tuple]:
    rng = random.Random(5)
    footer = generate_random_text(rng, 90)
    duplicate_text = generate_random_text(rng, 40)
    return [
        (
            0,
            f"{NAV_MENU_TEXT}\n{generate_random_text(rng, 50)}\n\n{generate_random_text(rng, 5)}\n{footer}",
            "site",
        ),
        (
            1,
            f"  HOME |\tnews | page 7 of 9\r\n{generate_random_text(rng, 50)}\n{footer}",
            "site",
        ),
        (2, f"{NAV_MENU_TEXT}\n{generate_random_text(rng, 19)}\n{footer}", "site"),
        (3, f"{NAV_MENU_TEXT}\n{generate_random_text(rng, 25)}\n{footer}", "site"),
        (4, f"{NAV_MENU_TEXT}\n{generate_random_text(rng, 25)}", "elsewhere"),
        *((doc_id, duplicate_text, "site") for doc_id in range(5, 11)),
    ]


def test_metrics_match_hand_computed_values(spark):
    ngram = "a b c d e f g h"
    texts = [
        f"{ngram} x {ngram} i\n{ngram} i",
        "é# *\n\né# *\n \n \né# * ",
        "z " * 9,
        ngram,
    ]
    assert_same_rows(
        quality.evaluate_documents(
            create_test_df(spark, make_document_rows(texts))
        ).select(*BASE_COLUMNS),
        [
            (0, 27, 27, 0, 0, 26, True),
            (1, 6, 9, 6, 1, 0, True),
            (2, 9, 9, 0, 0, 9, True),
            (3, 8, 8, 0, 0, 0, True),
        ],
    )


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(
    spark, site
):
    result = quality.evaluate_documents(create_test_df(spark, site))
    assert_same_rows(
        result.select(
            "doc_id", "base_failed", "kept", "removed_lines", "n_removed_words"
        ),
        [
            (0, False, True, [0, 4], 98),
            (1, False, True, [0, 2], 98),
            (2, False, False, [0, 2], 98),
            (3, False, False, [0, 2], 98),
            *((doc_id, False, True, [], 0) for doc_id in range(4, 11)),
        ],
    )


def test_cleaning_rewrites_only_documents_with_removed_lines(spark, site):
    docs = create_test_df(spark, site)
    cleaned_df = quality.clean_documents(docs)
    stripped_rows = [
        (doc_id, "\n".join(text.split("\n")[1:-1]), host)
        for doc_id, text, host in site[:2]
    ]
    assert cleaned_df.columns == docs.columns
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "source"), stripped_rows + site[4:]
    )


def test_line_frequency_threshold_scales_with_host_size(spark, site):
    lenient_thresholds = quality.QualityThresholds(max_line_percent=80)
    assert (
        quality.evaluate_documents(
            create_test_df(spark, site), limits=lenient_thresholds
        )
        .where("NOT kept")
        .isEmpty()
    )


def test_removes_rare_footer_and_keeps_one_near_duplicate_on_large_host(spark):
    rng = random.Random(6)
    footer = generate_random_text(rng, 8)
    quote = generate_random_text(rng, 8)
    rare_body, common_body = (
        "\n".join(generate_random_text(rng, 20) for _ in range(4)) for _ in range(2)
    )
    pages = [generate_random_text(rng, 25) for _ in range(5000)]
    texts = [
        *(f"{rare_body}\n{generate_random_text(rng, 3)}\n{footer}" for _ in range(30)),
        *(f"{common_body}\n{generate_random_text(rng, 3)}" for _ in range(300)),
        *(f"{page}\n{footer}" for page in pages[:5]),
        *(f"{NAV_MENU_TEXT}\n{page}" for page in pages[5:15]),
        *(f"{page}\n{quote}" for page in pages[15:24]),
        *pages[24:],
    ]
    cleaned_df = quality.clean_documents(
        create_test_df(spark, make_document_rows(texts))
    )
    expected = [
        texts[0].removesuffix(f"\n{footer}"),
        texts[30],
        *pages[:15],
        *texts[345:],
    ]
    assert_same_rows(cleaned_df.select("text"), [(text,) for text in expected])


@pytest.mark.parametrize(
    ("lengths", "n_groups"),
    [([10] * 10, 1), ([50] * 3, 1), ([60, 20, 20, 20], 1), ([15, 15], 2)],
)
def test_keeps_one_near_duplicate_intact_regardless_of_edit_position(
    spark, lengths, n_groups
):
    """Two-line near-duplicates with one edited line form two groups with no line in common."""
    rng = random.Random(9)
    lines = [generate_random_text(rng, length) for length in lengths]
    texts = []
    for i in range(40):
        edited_lines = lines.copy()
        edited_lines[i % len(lines)] += f" {generate_random_text(rng, 1)}"
        texts.append("\n".join(edited_lines))
    text_with_quote = f"{generate_random_text(rng, 200)}\n{lines[0]}"
    cleaned_df = quality.clean_documents(
        create_test_df(spark, make_document_rows([text_with_quote, *texts]))
    )
    assert len({row.text for row in cleaned_df.collect()} & set(texts)) == n_groups


def test_edge_cases_match_reference_sql(spark):
    docs = create_test_df(spark, make_edge_case_documents())
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        expected = connection.sql(definitions.QUALITY_METRICS_SQL).fetchall()
    assert_same_rows(quality.evaluate_documents(docs).select(*BASE_COLUMNS), expected)
    passing_ids = [row[:1] for row in expected if not row[-1]]
    assert_same_rows(quality.clean_documents(docs).select("doc_id"), passing_ids)
    assert quality.clean_documents(create_test_df(spark, [])).isEmpty()


def test_sample_matches_reference_sql_without_python_udfs(spark, sample, monkeypatch):
    with connect(sample) as connection:
        expected = connection.sql(definitions.QUALITY_METRICS_SQL).fetchall()
    assert_same_rows(
        queries.quality_verdicts(spark, sample).select(*BASE_COLUMNS), expected
    )
    monkeypatch.setattr(quality, "materialize", lambda df: df)
    full_plan = plan_of(queries.quality_verdicts(spark, sample))
    assert not re.search("Python|Pandas|Arrow|RDD", full_plan)
