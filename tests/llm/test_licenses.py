"""Tests for fuzzy matching of license notices. The misspelled notices are synthetic."""

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cashloom.llm import definitions, queries
from cashloom.llm.licenses import Notice, NoticeScanner, find_notices
from tests.comparison import assert_same_rows, connect
from tests.llm.corpora import (
    create_test_df,
    make_document_rows,
    make_edge_case_documents,
)

TEXTS = [
    "😀 Under the GNU Genral  Public\nLicence, v3.",
    "CC-BY cc_by, CC BY-NC 4.0; MIT License",
    "A permit license, acc by, cc bye, mit\u00a0\u00a0license, MİT LİCENSE.",
    "apachelicense",
]

words = st.lists(st.text("abc", min_size=1, max_size=3), min_size=1, max_size=12)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


@settings(max_examples=1000)
@given(
    words, st.sampled_from(["ab ca", "abc ab c", "a a a", "cabc"]), st.integers(0, 3)
)
def test_seeded_search_matches_brute_force(tokens, phrase, max_edits):
    spans = [
        (start, end)
        for start in range(len(tokens))
        for end in range(start + 1, len(tokens) + 1)
    ]
    candidates = sorted(
        (edit_distance(" ".join(tokens[a:b]), phrase), a, b) for a, b in spans
    )
    expected = []
    for edits, start, end in candidates:
        is_disjoint = all(
            end <= other_start or start >= other_end
            for _, other_start, other_end in expected
        )
        if edits == 0 or edits <= max_edits and is_disjoint:
            expected.append((edits, start, end))
    _, matches = NoticeScanner([Notice(phrase, "x", max_edits)]).scan(
        " ".join(tokens).encode()
    )
    assert sorted(match[2:4] for match in matches) == [
        candidate[:2] for candidate in expected
    ]


def test_matches_report_edit_distance_and_original_text_spans(spark):
    rows = sorted(
        find_notices(create_test_df(spark, make_document_rows(TEXTS))).collect()
    )
    spans = [
        [
            (match.label, match.edits, match.word, text[match.start : match.end])
            for match in row.matches
        ]
        for row, text in zip(rows, TEXTS)
    ]
    assert spans == [
        [("gpl", 2, 3, "GNU Genral  Public\nLicence")],
        [
            ("cc-by", 0, 0, "CC-BY"),
            ("cc-by", 0, 2, "cc_by"),
            ("cc-by", 0, 4, "CC BY"),
            ("cc-by-nc", 0, 4, "CC BY-NC"),
            ("mit", 0, 9, "MIT License"),
        ],
        [],
        [("apache", 1, 0, "apachelicense")],
    ]
    assert [row.score for row in rows] == pytest.approx([24 / 26, 1, 0, 13 / 14])
    assert rows[1].labels == ["cc-by", "cc-by-nc", "mit"]


def test_rejects_phrase_shorter_than_seed_count():
    with pytest.raises(ValueError):
        NoticeScanner([Notice("cc", "x", 2)])


def test_edge_cases_match_reference_sql(spark, tmp_path):
    docs = create_test_df(
        spark,
        make_edge_case_documents()
        + make_document_rows([*TEXTS, "mit license " * 5000]),
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        expected = connection.sql(definitions.EXACT_LICENSE_MENTIONS_SQL).fetchall()
    actual = queries.license_notices(spark, str(tmp_path)).collect()
    assert_same_rows([row[:6] for row in actual], expected)
    assert find_notices(create_test_df(spark, [])).isEmpty()


def test_sample_matches_reference_sql(spark, sample):
    with connect(sample) as connection:
        expected = connection.sql(definitions.EXACT_LICENSE_MENTIONS_SQL).fetchall()
    actual = queries.license_notices(spark, sample).collect()
    assert_same_rows([row[:6] for row in actual], expected)
    base_match_rows = [row for row in actual if row.n_base]
    assert base_match_rows
    assert all(
        {*row.base_labels.split(",")} <= {*row.labels.split(",")}
        for row in base_match_rows
    )
