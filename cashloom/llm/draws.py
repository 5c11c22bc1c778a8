"""Sampling for dataset mixing. Draws are deterministic per seed, so tasks need no coordination."""

from collections.abc import Iterator

import numpy as np

from cashloom.llm.arrays import concat_ranges, hash_uint64

SHARDS_PER_GROUP = 64
FEISTEL_ROUNDS = 6


def count_groups(n_draws: int, shard_size: int) -> int:
    """Return the number of shard groups needed to hold all draws."""
    return -(-n_draws // (shard_size * SHARDS_PER_GROUP))


def get_source_group_pairs(
    quotas: np.ndarray, starts: np.ndarray, n_draws: int, shard_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return source and group indices for every pair where the group draws from the source."""
    n_full_groups = count_groups(n_draws, shard_size) - 1
    first_draw = _count_draws_in_full_groups(starts, n_draws, shard_size)
    n_assigned = (
        _count_draws_in_full_groups(starts + quotas, n_draws, shard_size) - first_draw
    )
    group_counts = np.minimum(n_assigned, n_full_groups)
    last_group_sources = np.flatnonzero(n_assigned < quotas)
    return (
        np.append(np.repeat(np.arange(len(quotas)), group_counts), last_group_sources),
        np.append(
            concat_ranges(first_draw, group_counts) % max(n_full_groups, 1),
            np.full(len(last_group_sources), n_full_groups),
        ),
    )


def iter_shard_counts(
    quotas: np.ndarray,
    shard_size: int,
    group: int,
    seed: int,
    starts: np.ndarray | None = None,
    n_draws: int | None = None,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the index, per-source draw offsets and per-source counts of each shard in a group.

    A shard's counts are sampled from a multinomial over the group's remaining quota for each
    source, and draws over quota are resampled. Individual shards vary randomly, but their totals
    match the quotas exactly. Every shard of the mix except the last holds ``shard_size`` draws.

    Sources that the group does not draw from may be omitted. In that case, ``starts`` must give
    each quota's offset within the full sequence of ``n_draws`` draws.
    """
    if starts is None:
        starts, n_draws = quotas.cumsum() - quotas, int(quotas.sum())
    offsets, end_offsets = (
        _count_draws_before_group(starts + quotas, n_draws, shard_size, boundary)
        - _count_draws_before_group(starts, n_draws, shard_size, boundary)
        for boundary in (group, group + 1)
    )
    remaining = end_offsets - offsets
    rng = np.random.default_rng([seed, group])
    shard = group * SHARDS_PER_GROUP
    while size := min(shard_size, remaining.sum()):
        counts = np.zeros_like(remaining)
        while shortfall := size - counts.sum():
            available = remaining - counts
            counts = np.minimum(
                counts + rng.multinomial(shortfall, available / available.sum()),
                remaining,
            )
        yield shard, offsets, counts
        shard = shard + 1
        offsets = offsets + counts
        remaining = remaining - counts


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over the smallest even bit width that fits, with cycle walking: the
    network is reapplied until the value is in range. No permutation table is materialised.
    """
    half_bits = (np.frexp(sizes - 1)[1].astype(np.uint64) + 1) // 2
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        key = keys[pending].astype(np.uint64)
        mask = (1 << bits) - 1
        high = values[pending] >> bits
        low = values[pending] & mask
        for _ in range(FEISTEL_ROUNDS):
            key = hash_uint64(key + 1)
            high, low = low, high ^ (hash_uint64(low ^ key) & mask)
        values[pending] = high << bits | low
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _count_draws_before_group(
    ends: np.ndarray, n_draws: int, shard_size: int, group: int
) -> np.ndarray:
    """Count the draws up to each end offset that are assigned to groups before ``group``.

    The last group takes evenly spaced draws, and the rest are assigned round-robin to the others.
    """
    n_full_groups = count_groups(n_draws, shard_size) - 1
    if group > n_full_groups:
        return ends
    rounds, remainder = np.divmod(
        _count_draws_in_full_groups(ends, n_draws, shard_size), max(n_full_groups, 1)
    )
    return rounds * group + np.minimum(remainder, group)


def _count_draws_in_full_groups(
    ends: np.ndarray, n_draws: int, shard_size: int
) -> np.ndarray:
    """Count the draws up to each end offset that are not assigned to the last group."""
    last_group_size = (n_draws - 1) % (shard_size * SHARDS_PER_GROUP) + 1
    # Use Python integers because the products can overflow 64 bits.
    return ends - (ends.astype(object) * last_group_size // n_draws).astype(np.int64)
