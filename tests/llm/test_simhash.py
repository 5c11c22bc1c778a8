"""Tests for SimHash fingerprints and clustering against an all-pairs reference implementation."""

import random
import re

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from cashloom.llm import queries, simhash
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    create_test_df,
    make_document_rows,
    make_edge_case_documents,
    generate_random_text,
    split_words,
)

UINT64_MASK = (1 << 64) - 1


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(nodes, has_edge) -> set[frozenset]:
    components = set()
    for node in set(nodes):
        adjacent = {
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        }
        components = components - adjacent | {frozenset([node]).union(*adjacent)}
    return components


def is_close(fingerprint: int, other: int) -> bool:
    return ((fingerprint ^ other) & UINT64_MASK).bit_count() <= 4


def brute_force_clusters(rows):
    fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    for component in find_connected_components(
        [fingerprint for _, fingerprint in fingerprints], is_close
    ):
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in fingerprints
            if fingerprint in component
        ]
        cluster_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from (
            (doc_id, f"{fingerprint:016x}", cluster_id)
            for doc_id, fingerprint in members
        )


def assert_matches_brute_force(spark, rows):
    actual = simhash.find_near_duplicate_groups(create_test_df(spark, rows)).collect()
    actual_hex = [
        (doc_id, f"{fingerprint & UINT64_MASK:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in actual
    ]
    assert_same_rows(actual_hex, brute_force_clusters(rows))


@given(
    st.sampled_from([0, 10**7, 10**10, 10**12]), st.sets(st.integers(0, 63), max_size=4)
)
def test_at_least_one_block_mask_excludes_any_four_flipped_bits(n_fingerprints, bits):
    flip_mask = sum(1 << bit for bit in bits)
    assert any(
        not mask & flip_mask for mask in simhash.build_block_masks(n_fingerprints, 4)
    )


def test_block_mask_count_grows_with_corpus_size():
    assert [
        len(simhash.build_block_masks(10**exponent, 4)) for exponent in (3, 8, 10)
    ] == [5, 15, 35]


@pytest.mark.parametrize("slice_size", [16, 1024])
def test_skewed_buckets_preserve_connected_components(spark, slice_size):
    rng = random.Random(2)
    fingerprints = [0, -1, -(1 << 63)]
    for _ in range(500):
        flipped_bits = rng.sample(range(63), rng.choice([1, 3, 4, 4, 5]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    distinct_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in set(fingerprints)], "fingerprint long"
    )
    edges_df = simhash.build_fingerprint_edges(
        distinct_df, simhash.SimHashSettings(slice_size=slice_size)
    )
    edges = {frozenset(edge) for edge in edges_df.collect()}
    components = find_connected_components(
        fingerprints, lambda *pair: frozenset(pair) in edges
    )
    assert components == find_connected_components(fingerprints, is_close)


def test_chain_of_small_edits_is_clustered_transitively(spark):
    rng = random.Random(4)
    words = generate_random_text(rng, 600).split()
    texts = []
    for i in range(0, 600, 12):
        words[i] = "Changed"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    assert_matches_brute_force(
        spark, make_document_rows([*texts, texts[0].upper(), "a b", "A\tB", "a b c d"])
    )


def test_deduplication_handles_edge_cases(spark):
    rows = make_edge_case_documents()
    assert_matches_brute_force(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(create_test_df(spark, rows + rows))
    components = find_connected_components(
        [reference_simhash(row[1]) for row in rows], is_close
    )
    assert deduplicated_df.columns == create_test_df(spark, rows).columns
    assert deduplicated_df.count() == len(components)
    assert {row.doc_id for row in deduplicated_df.collect()} == {
        cluster_id for *_, cluster_id in brute_force_clusters(rows)
    }
    assert simhash.drop_near_duplicates(create_test_df(spark, [])).isEmpty()


def test_sample_matches_brute_force(spark, sample):
    docs = queries.read_table(spark, sample, "documents").collect()
    assert_same_rows(queries.simhash_groups(spark, sample), brute_force_clusters(docs))
