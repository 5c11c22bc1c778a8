"""Cover trees over blocks of integer vectors, with dual-tree maximum inner product search.

See Beygelzimer et al., "Cover Trees for Nearest Neighbor" (2006), and Curtin and Ram, "Dual-tree
Fast Exact Max-Kernel Search" (2014).
"""

import math
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from cashloom.llm.arrays import (
    sizes_to_offsets,
    iter_batch_slices,
    concat_ranges,
    find_run_offsets,
)

SCALE_BASE = 1.3
PAIRS_PER_BATCH = 8192
# Tolerance for floating-point rounding in the bounds. The scores themselves are exact.
BOUND_MARGIN = 1e-9
LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


class CoverTree(NamedTuple):
    """An array-backed cover tree, with points in tree order and nodes in breadth-first order.

    A node covers ``size`` consecutive points starting at index ``centre``, all within ``radius``
    of the centre point. Its first child has the same centre. Each leaf holds one point.
    """

    ids: np.ndarray
    points: np.ndarray
    centre: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    n_children: np.ndarray


class Matches(NamedTuple):
    """The top-k matches for each query, and the number of inner products computed."""

    query_ids: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    n_products: int


def build_tree(ids: np.ndarray, points: np.ndarray) -> CoverTree:
    """Build a cover tree top-down. A node's children cover it at the next power of ``SCALE_BASE``
    below its radius, with centres further apart than that. Duplicate points become siblings.
    """
    coordinates = points.astype(float)
    order = np.empty(len(points), np.int64)
    nodes = []
    pending = deque([(0, np.arange(len(points)))])
    while pending:
        centre, members = pending.popleft()
        if len(members) == 1:
            order[centre] = members[0]
            nodes.append((centre, 1, 0.0, 0))
            continue
        radius = _distances_from_first(coordinates[members]).max()
        children = list(
            _partition_into_balls(coordinates, members, radius)
            if radius
            else members[:, None]
        )
        nodes.append((centre, len(members), radius, len(children)))
        pending.extend(
            zip(centre + sizes_to_offsets([len(child) for child in children]), children)
        )
    return CoverTree(ids[order], points[order], *map(np.array, zip(*nodes)))


def search(
    queries: CoverTree, trees: Iterable[CoverTree], k: int, skip_own_id: bool
) -> Matches:
    """Find each query's top ``k`` inner products across ``trees``, breaking ties by smaller id.

    Trees are searched sequentially, and each is pruned using the scores from earlier trees.
    """
    top_k = _Best(len(queries.ids), k)
    n_products = sum(_search_tree(queries, tree, top_k, skip_own_id) for tree in trees)
    query_idx, ids, scores = top_k.settle()
    return Matches(queries.ids[query_idx], ids, scores, n_products)


def _search_tree(
    queries: CoverTree, data: CoverTree, top_k: "_Best", skip_own_id: bool
) -> int:
    """Update ``top_k`` with candidates from one tree and return the number of products computed.

    For nodes with centres q and p and radii a and b, inner products have the upper bound
    ``<q, p> + a|p| + b|q| + ab``. A node pair is pruned if its bound is below the lowest k-th
    score in the query node. Otherwise the node with the larger radius is expanded. Pairs are
    processed in batches, highest score first.
    """
    n_dims = min(queries.points.shape[1], data.points.shape[1])
    query_meta = _TreeSearchData(queries)
    data_meta = _TreeSearchData(data)
    dtype = _select_exact_dtype(query_meta.norm.max() * data_meta.norm.max())
    query_points, data_points = (
        tree.points[:, :n_dims].astype(dtype) for tree in (queries, data)
    )
    stack, n_products = [], 0

    def visit(left: np.ndarray, right: np.ndarray, is_new: np.ndarray) -> int:
        query_idx = queries.centre[left]
        data_idx = data.centre[right]
        scores = _inner_products(
            query_points.take(query_idx, 0), data_points.take(data_idx, 0)
        )
        if skip_own_id:
            is_new = is_new & (queries.ids[query_idx] != data.ids[data_idx])
        top_k.offer(query_idx[is_new], data.ids[data_idx[is_new]], scores[is_new])

        expandable = np.flatnonzero(queries.n_children[left] + data.n_children[right])
        expandable = expandable[np.argsort(~scores[expandable])]
        left, right = left[expandable], right[expandable]
        max_norm_product = query_meta.reach[left] * data_meta.reach[right]
        slack = (
            max_norm_product * (1 + BOUND_MARGIN)
            - query_meta.norm[left] * data_meta.norm[right]
        )
        stack.append((left, right, scores[expandable] + slack))
        return len(scores)

    n_products += visit(np.zeros(1, np.int64), np.zeros(1, np.int64), np.ones(1, bool))
    while stack:
        left, right, bounds = stack.pop()
        unpruned = bounds >= top_k.worst_within(queries.centre, queries.size)[left]
        left, right, bounds = left[unpruned], right[unpruned], bounds[unpruned]
        if not len(left):
            continue
        expand_left = (queries.radius[left] > data.radius[right]) | (
            data.n_children[right] == 0
        )
        fanouts = np.where(
            expand_left, queries.n_children[left], data.n_children[right]
        )
        batch = next(iter_batch_slices(fanouts, PAIRS_PER_BATCH))
        stack.append((left[batch.stop :], right[batch.stop :], bounds[batch.stop :]))

        child_idx = concat_ranges(np.zeros(batch.stop, np.int64), fanouts[batch])
        left, right, expand_left = (
            np.repeat(x[batch], fanouts[batch]) for x in (left, right, expand_left)
        )
        n_products += visit(
            np.where(expand_left, query_meta.first_child[left] + child_idx, left),
            np.where(expand_left, right, data_meta.first_child[right] + child_idx),
            child_idx > 0,
        )
    return n_products


class _TreeSearchData:
    """Per-node metadata precomputed for the search."""

    def __init__(self, tree: CoverTree):
        self.first_child = sizes_to_offsets(tree.n_children)[:-1] + 1
        self.norm = np.linalg.norm(tree.points.astype(float), axis=1)[tree.centre]
        self.reach = self.norm + tree.radius


class _Best:
    """Tracks the top ``k`` points per query. Candidates are buffered and merged in batches."""

    def __init__(self, n_queries: int, k: int):
        self._k = k
        self._kth = np.full(n_queries + 1, LOWEST)
        self._offers = [np.zeros((3, 0), np.int64)]
        self._unmerged = 0

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        eligible = np.flatnonzero(scores >= self._kth[queries])
        self._offers.append(
            np.stack([queries[eligible], ids[eligible], scores[eligible]])
        )
        self._unmerged += len(eligible)
        if self._unmerged >= len(self._kth):
            self.settle()

    def settle(self) -> np.ndarray:
        queries, ids, scores = candidates = np.concatenate(self._offers, axis=1)
        queries, _, scores = candidates = candidates[
            :, np.lexsort((ids, ~scores, queries))
        ]
        offsets = find_run_offsets(queries)
        rank = concat_ranges(np.ones(len(offsets) - 1, np.int64), np.diff(offsets))
        self._kth[queries[rank == self._k]] = scores[rank == self._k]
        self._offers, self._unmerged = [candidates[:, rank <= self._k]], 0
        return self._offers[0]

    def worst_within(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(
            self._kth, np.stack([starts, starts + sizes], 1).ravel()
        )[::2]


def _select_exact_dtype(max_sum: float) -> type:
    """Return the fastest dtype that represents integer sums up to ``max_sum`` exactly."""
    for dtype, bits in (np.float32, 23), (np.float64, 52), (np.int64, 62):
        if max_sum < 2**bits:
            return dtype
    return object


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    if left.dtype == object:
        return (left * right).sum(axis=1).clip(LOWEST, HIGHEST).astype(np.int64)
    return np.einsum("ij,ij->i", left, right).astype(np.int64)


def _distances_from_first(coordinates: np.ndarray) -> np.ndarray:
    deltas = coordinates - coordinates[0]
    return np.sqrt(np.einsum("ij,ij->i", deltas, deltas))


def _partition_into_balls(
    coordinates: np.ndarray, members: np.ndarray, radius: float
) -> Iterator[np.ndarray]:
    """Greedily partition ``members`` into balls, each with its centre as the first element."""
    scale = SCALE_BASE ** math.ceil(math.log(radius, SCALE_BASE))
    while scale >= radius:
        scale /= SCALE_BASE
    while len(members):
        covered = _distances_from_first(coordinates.take(members, 0)) <= scale
        yield members[covered]
        members = members[~covered]
