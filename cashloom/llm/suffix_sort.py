"""Deep-shallow suffix sorting within a single task.

See Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm" (2004).
Multikey quicksort orders the suffixes by their leading bytes. Suffixes that remain tied share a
long prefix and are sorted with blind tries, which read each suffix only once more.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from cashloom.llm.arrays import (
    WORD_BYTES,
    sliding_uint64_view,
    sizes_to_offsets,
    concat_ranges,
)

SHALLOW_DEPTH = 32


class SuffixArray(NamedTuple):
    """Suffix indices in ascending ``order``, with ``ties`` marking those equal to the previous."""

    order: np.ndarray
    ties: np.ndarray


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    bucket_sizes: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> SuffixArray:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes, per bucket.

    Buckets are consecutive, non-empty runs of ``starts``, and the returned order indexes ``starts``.
    Every suffix must have at least ``depth`` bytes, and both depths must be at least eight.
    """
    shallow_depth = min(shallow_depth, depth)
    suffixes = _multikey_quicksort(
        sliding_uint64_view(data), starts, bucket_sizes, shallow_depth
    )
    if shallow_depth < depth:
        _sort_tied_groups(suffixes, data, starts + shallow_depth, depth - shallow_depth)
    return suffixes


def _multikey_quicksort(
    uint64_view: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
) -> SuffixArray:
    """Run three-way quicksort on eight-byte keys, partitioning all unsorted groups in each pass.

    Suffixes equal to the pivot advance to their next key. ``output_offsets`` holds each group's
    position in the sorted output.
    """
    order = np.empty(len(starts), np.int64)
    ties = np.ones(len(starts), bool)
    suffix_idx, output_offsets, prefix_lengths = (
        np.arange(len(starts)),
        sizes_to_offsets(sizes)[:-1],
        np.zeros_like(sizes),
    )
    rng = np.random.default_rng(0)
    while True:
        is_sorted = (sizes == 1) | (prefix_lengths >= depth)
        if is_sorted.any():
            in_sorted_group = np.repeat(is_sorted, sizes)
            order[concat_ranges(output_offsets[is_sorted], sizes[is_sorted])] = (
                suffix_idx[in_sorted_group]
            )
            ties[output_offsets[is_sorted]] = False
            suffix_idx = suffix_idx[~in_sorted_group]
            output_offsets = output_offsets[~is_sorted]
            sizes = sizes[~is_sorted]
            prefix_lengths = prefix_lengths[~is_sorted]
        if not len(suffix_idx):
            return SuffixArray(order, ties)

        group_starts = sizes_to_offsets(sizes)[:-1]
        key_offsets = starts[suffix_idx] + np.repeat(
            np.minimum(prefix_lengths, depth - WORD_BYTES), sizes
        )
        keys = uint64_view[key_offsets].byteswap(inplace=True)
        pivot_idx = group_starts + (rng.random(len(sizes)) * sizes).astype(np.int64)
        pivots = np.repeat(keys[pivot_idx], sizes)
        is_less, is_greater = keys < pivots, keys > pivots
        n_less = np.add.reduceat(is_less, group_starts)
        n_greater = np.add.reduceat(is_greater, group_starts)

        suffix_idx = np.concatenate(
            [
                suffix_idx.compress(mask)
                for mask in (is_less, is_less == is_greater, is_greater)
            ]
        )
        output_offsets = np.concatenate(
            [
                output_offsets,
                output_offsets + n_less,
                output_offsets + sizes - n_greater,
            ]
        )
        prefix_lengths = np.concatenate(
            [prefix_lengths, prefix_lengths + WORD_BYTES, prefix_lengths]
        )
        sizes = np.concatenate([n_less, sizes - n_less - n_greater, n_greater])
        non_empty = np.flatnonzero(sizes)
        output_offsets = output_offsets[non_empty]
        prefix_lengths = prefix_lengths[non_empty]
        sizes = sizes[non_empty]


def _sort_tied_groups(
    suffixes: SuffixArray, data: np.ndarray, tail_starts: np.ndarray, length: int
) -> None:
    """Sort each group of tied suffixes in place by the ``length`` bytes at ``tail_starts``."""
    order, ties = suffixes
    group_offsets = np.append(np.flatnonzero(~ties), len(ties))

    # Skip groups whose tails are all equal: their trie is a single leaf, so the order is unchanged.
    tied_idx = np.flatnonzero(ties)
    uint64_view = sliding_uint64_view(data)
    current_starts = tail_starts[order[tied_idx]]
    previous_starts = tail_starts[order[tied_idx - 1]]
    differs = np.zeros(len(tied_idx), bool)
    for offset in range(0, length, WORD_BYTES):
        offset = min(offset, length - WORD_BYTES)
        differs |= (
            uint64_view[current_starts + offset]
            != uint64_view[previous_starts + offset]
        )
    unsorted_groups = np.unique(
        np.searchsorted(group_offsets, tied_idx[differs], "right") - 1
    )

    sizes = np.diff(group_offsets)[unsorted_groups]
    positions = concat_ranges(group_offsets[unsorted_groups], sizes)
    buffer = memoryview(data)
    keys = [
        buffer[start : start + length].tobytes()
        for start in tail_starts[order[positions]].tolist()
    ]
    sorted_idx: list[int] = []
    leaf_starts: list[int] = []
    for size in sizes.tolist():
        for leaf in _leaves(
            _build_blind_trie(keys, range(len(sorted_idx), len(sorted_idx) + size))
        ):
            leaf_starts.append(len(sorted_idx))
            sorted_idx += leaf
    order[positions] = order[positions[sorted_idx]]
    ties[positions[leaf_starts]] = False


class _Branch(NamedTuple):
    """An internal trie node that records only where its keys first differ. Leaves list equal keys."""

    depth: int
    children: dict[int, "_Branch | list[int]"]


def _build_blind_trie(keys: Sequence[bytes], key_indices: range) -> _Branch | list[int]:
    """Build a blind trie from equal-length keys.

    Each insertion follows only the branching bytes to a leaf with the longest common prefix. A
    single comparison with that leaf then determines the insertion point.
    """
    sentinel: dict[int, _Branch | list[int]] = {0: [key_indices[0]]}
    for key_idx in key_indices[1:]:
        key, node = keys[key_idx], sentinel[0]
        while type(node) is _Branch:
            node = node.children.get(key[node.depth]) or next(
                iter(node.children.values())
            )
        leaf_key = keys[node[0]]
        if key == leaf_key:
            node.append(key_idx)
            continue
        diff_bits = int.from_bytes(key) ^ int.from_bytes(leaf_key)
        depth = len(key) - (diff_bits.bit_length() + 7) // 8

        siblings, edge, node = sentinel, 0, sentinel[0]
        while type(node) is _Branch and node.depth < depth:
            siblings, edge = node.children, key[node.depth]
            node = siblings[edge]
        if type(node) is _Branch and node.depth == depth:
            node.children[key[depth]] = [key_idx]
        else:
            siblings[edge] = _Branch(
                depth, {leaf_key[depth]: node, key[depth]: [key_idx]}
            )
    return sentinel[0]


def _leaves(root: _Branch | list[int]) -> Iterator[list[int]]:
    stack = [root]
    while stack:
        node = stack.pop()
        if type(node) is _Branch:
            stack += [
                node.children[edge] for edge in sorted(node.children, reverse=True)
            ]
        else:
            yield node
