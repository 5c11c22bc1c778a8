"""Tests for cover trees and exact top-k inner product search."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from cashloom.llm import cover_tree, definitions, queries
from cashloom.llm.arrays import sizes_to_offsets
from cashloom.llm.search import quantize, find_top_inner_products
from tests.comparison import assert_same_rows, connect, plan_of
from tests.llm.corpora import create_test_df

VECTOR_SCHEMA = "vec_id long, vector array<long>"

small_points = arrays(
    np.int64,
    st.tuples(st.integers(1, 60), st.integers(0, 4)),
    elements=st.integers(-5, 5),
)


def brute_force_top_k(query_vectors: dict, candidates: dict, k: int):
    for query_id, query in query_vectors.items():
        scores = [
            (-sum(int(a) * int(b) for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def build_strided_tree(
    points: np.ndarray, start: int, stride: int
) -> cover_tree.CoverTree:
    return cover_tree.build_tree(
        np.arange(start, len(points), stride), points[start::stride]
    )


def make_clustered_points() -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.integers(-1000, 1000, (40, 16))
    return centres[rng.integers(0, 40, 4000)] + rng.integers(-30, 30, (4000, 16))


def run_tree_search(
    points: np.ndarray, query_stride: int, k: int, n_trees: int = 1
) -> cover_tree.Matches:
    trees = [
        build_strided_tree(points, start, n_trees)
        for start in range(min(n_trees, len(points)))
    ]
    matches = cover_tree.search(
        build_strided_tree(points, 0, query_stride), trees, k, skip_own_id=True
    )
    candidates = dict(enumerate(points.tolist()))
    expected = brute_force_top_k(
        {i: candidates[i] for i in range(0, len(points), query_stride)}, candidates, k
    )
    assert sorted(zip(*matches[:3])) == sorted(
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    )
    return matches


@given(small_points)
def test_tree_satisfies_nesting_covering_and_separation_invariants(points):
    tree = cover_tree.build_tree(np.arange(len(points)), points)
    assert (points[tree.ids] == tree.points).all()
    for node, first_child in enumerate(sizes_to_offsets(tree.n_children)[:-1] + 1):
        subtree_points = tree.points[tree.centre[node] :][: tree.size[node]]
        assert (
            np.linalg.norm(subtree_points - subtree_points[0], axis=1).max()
            == tree.radius[node]
        )
        children = np.arange(first_child, first_child + tree.n_children[node])
        if tree.radius[node]:
            assert tree.centre[first_child] == tree.centre[node]
            assert tree.size[children].sum() == tree.size[node]
            centres = tree.points[tree.centre[children]]
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)
            assert (
                distances[np.triu_indices(len(children), 1)].min()
                > tree.radius[children].max()
            )


@settings(max_examples=200)
@given(small_points, st.integers(1, 3), st.integers(1, 5), st.integers(1, 4))
def test_search_is_exact_with_ties_and_duplicates(points, query_stride, k, n_trees):
    run_tree_search(points, query_stride, k)
    run_tree_search(points, query_stride, k, n_trees)


@pytest.mark.parametrize("bits", [10, 13, 24, 28, 30])
def test_scores_are_exact_at_any_magnitude(bits):
    run_tree_search(
        np.random.default_rng(bits).integers(-(2**bits), 2**bits, (200, 7)), 20, 3
    )


def test_clustered_points_are_mostly_pruned():
    assert (
        run_tree_search(make_clustered_points(), 10, 5).n_products < 0.25 * 400 * 4000
    )


def test_scores_from_earlier_trees_prune_later_trees():
    points = make_clustered_points()
    query_tree = build_strided_tree(points, 0, 10)
    independent_search_cost = sum(
        cover_tree.search(
            query_tree, [build_strided_tree(points, start, 20)], 10, True
        ).n_products
        for start in range(20)
    )
    assert (
        run_tree_search(points, 10, 10, n_trees=20).n_products
        < 0.6 * independent_search_cost
    )


def test_merged_block_results_match_brute_force(spark):
    points = np.random.default_rng(1).integers(-9, 9, (240, 5))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    result = find_top_inner_products(
        create_test_df(spark, rows[::4], VECTOR_SCHEMA),
        create_test_df(spark, rows, VECTOR_SCHEMA),
        k=4,
        block_size=25,
    )
    assert_same_rows(result, brute_force_top_k(dict(rows[::4]), dict(rows), 4))
    assert "Cartesian" not in plan_of(result) and "NestedLoop" not in plan_of(result)


def test_search_handles_edge_case_vectors(spark):
    valid_vectors = {
        0: [1.0, -0.0001],
        1: [0.5],
        2: [],
        3: [0.5, 0.0, 9.0],
        4: [2.0**40, 1.0],
    }
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e38, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 5),
        (None, [1.0]),
        (1, [0.5]),
        (1, [0.75]),
    ]
    vectors_df = create_test_df(
        spark, rows, "vec_id long, embedding array<float>"
    ).withColumn("vector", quantize("embedding"))
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    assert_same_rows(
        find_top_inner_products(vectors_df, vectors_df),
        brute_force_top_k(quantized, quantized, 10),
    )
    assert find_top_inner_products(vectors_df.limit(0), vectors_df).isEmpty()
    assert find_top_inner_products(vectors_df, vectors_df.limit(0)).isEmpty()


def test_sample_matches_reference_sql(spark, sample):
    with connect(sample) as connection:
        expected = connection.sql(definitions.TOP_NEIGHBOURS_SQL).fetchall()
    assert len(expected) == 50
    assert_same_rows(queries.top_neighbours(spark, sample), expected)
