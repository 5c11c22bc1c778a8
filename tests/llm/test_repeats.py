"""Tests for deep-shallow suffix sorting and the substring deduplication built on it."""

import hashlib
import math
import random
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cashloom.llm import queries
from cashloom.llm.anchors import find_passages
from cashloom.llm.arrays import sizes_to_offsets, concat_ranges
from cashloom.llm.repeats import deduplicate_substrings
from cashloom.llm.suffix_sort import sort_suffixes
from tests.comparison import assert_same_rows, plan_of
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    create_test_df,
    make_document_rows,
    make_edge_case_documents,
    generate_random_text,
)

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"ab" * 9, b"a" * 21, b"abc" * 15]),
    max_size=40,
).map(b"".join)


def brute_force_repeats(rows, min_length=50):
    """Yield each row's id, byte counts, removed spans and remaining bytes by checking every window."""
    texts = [
        (math.inf if row[0] is None else row[0], (row[1] or "").encode())
        for row in rows
    ]
    first_seen = {}
    for sort_key, data in sorted(texts):
        for start in range(len(data) - min_length + 1):
            first_seen.setdefault(data[start : start + min_length], sort_key)
    for row, (sort_key, data) in zip(rows, texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if first_seen[data[start : start + min_length]] < sort_key:
                removal_mask[start : start + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield row[0], len(data), len(data) - len(kept_bytes), spans, kept_bytes


def assert_matches_brute_force(spark, rows, min_length=50, **options):
    result = deduplicate_substrings(create_test_df(spark, rows), min_length, **options)
    actual = result.select("doc_id", "n_bytes", "n_removed", "spans", "kept_bytes")
    assert_same_rows(actual, brute_force_repeats(rows, min_length))


@given(repetitive_bytes, st.integers(8, 70), st.integers(8, 40))
def test_suffix_order_matches_naive_sort(text, depth, shallow_depth):
    text += b"a" * depth
    starts = np.arange(len(text) - depth + 1)
    data = np.frombuffer(text, np.uint8)
    order, ties = sort_suffixes(
        data, starts, np.array([len(starts)]), depth, shallow_depth
    )
    windows = [text[start : start + depth] for start in order]
    assert sorted(order) == list(starts)
    assert windows == sorted(windows)
    assert list(ties) == [
        False,
        *(previous == current for previous, current in pairwise(windows)),
    ]


@given(st.lists(repetitive_bytes, min_size=1, max_size=4), st.integers(8, 60))
def test_passages_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, length
):
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    passage_starts, counts, hashes = find_passages(
        np.frombuffer(data, np.uint8), offsets, length
    )
    window_starts = list(concat_ranges(passage_starts, counts))
    assert window_starts == [
        i for offset, end in pairwise(offsets) for i in range(offset, end - length + 1)
    ]
    anchors = {}
    for start, anchor in zip(window_starts, np.repeat(hashes, counts)):
        assert anchors.setdefault(data[start : start + length], anchor) == anchor


def test_removes_only_repeats_of_at_least_50_bytes(spark):
    shared = "".join(chr(48 + i) for i in range(50))
    texts = [
        f"!{shared}!",
        f"#{shared}#",
        f"${shared[:49]}$",
        shared[:25],
        shared[25:],
        shared * 2,
    ]
    result = deduplicate_substrings(
        create_test_df(spark, make_document_rows(texts))
    ).select("doc_id", "spans", "text")
    unchanged_rows = [(doc_id, [], texts[doc_id]) for doc_id in (0, 2, 3, 4)]
    assert_same_rows(
        result, [*unchanged_rows, (1, [(1, 51)], "##"), (5, [(0, 100)], "")]
    )


def test_partial_utf8_characters_are_dropped_from_text_but_kept_in_bytes(spark):
    shared = "x" * 25 + "y" * 25
    rows = make_document_rows([f"é{shared}語", f"a©{shared}誠b"])
    deduplicated_row = (
        deduplicate_substrings(create_test_df(spark, rows)).where("doc_id = 1").first()
    )
    assert (deduplicated_row.kept_bytes, deduplicated_row.text) == (b"a\xc2\xa0b", "ab")


def test_handles_edge_cases_and_preserves_extra_columns(spark):
    assert_matches_brute_force(spark, make_edge_case_documents())
    result = deduplicate_substrings(create_test_df(spark, make_edge_case_documents()))
    assert set(CONFLICTING_COLUMN_NAMES) < set(result.columns)
    assert_same_rows(
        result.select("doc_id", "source"),
        [row[::2] for row in make_edge_case_documents()],
    )
    assert deduplicate_substrings(create_test_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "min_length, chunk_bytes", [(50, 4096), (50, 1 << 20), (13, 2048)]
)
def test_anchor_skew_and_chunk_size_do_not_affect_results(
    spark, min_length, chunk_bytes
):
    rng = random.Random(min_length)
    fragments = [generate_random_text(rng, n) for n in (3, 6, 7, 12, 30)] + [
        "=" * 90,
        "ab" * 40,
        "=" * 49,
    ]
    texts = [
        "".join(
            rng.choice([*fragments, generate_random_text(rng, 2)])
            for _ in range(rng.randrange(7))
        )
        for _ in range(150)
    ]
    assert_matches_brute_force(
        spark, make_document_rows(texts), min_length, chunk_bytes=chunk_bytes
    )


def test_sample_matches_brute_force_and_shuffles_text_once(spark, sample):
    result = queries.repeated_passages(spark, sample)
    docs = queries.read_table(spark, sample, "documents").collect()
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, spans, kept_bytes in brute_force_repeats(docs)
    ]
    assert_same_rows(result, expected)
    assert plan_of(result).partition("Initial Plan")[0].count("ReusedExchange") == 2
