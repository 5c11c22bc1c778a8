"""Tests for mixing sources to target weights."""

import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cashloom.llm import draws, queries
from cashloom.llm.mixing import MixSettings, mix_sources, compute_source_targets
from cashloom.llm.prefix_sums import add_start_offset
from tests.comparison import assert_same_rows
from tests.llm.corpora import create_test_df, make_edge_case_documents, split_words

SMALL_MIX_SETTINGS = MixSettings(block_length=8, blocks_per_shard=4)


def make_traceable_documents() -> list[tuple]:
    """Return documents, skewed toward one source, whose words encode their doc id and position."""
    rng = random.Random(3)
    sources = rng.choices(["hot", "b", "c", None], [9, 1, 3, 2], k=200)
    return [
        (doc_id, " ".join(f"{doc_id}:{i}" for i in range(rng.randrange(40))), source)
        for doc_id, source in enumerate(sources)
    ]


def assert_near_targets(usage, block_length):
    sampled_counts = Counter()
    for row in usage:
        assert 0 <= row.taken <= 3 * row.size
        sampled_counts[row.source, row.target] += row.taken
    assert all(
        abs(n_words - target) <= block_length / 2
        for (_, target), n_words in sampled_counts.items()
    )


def test_excess_from_capped_sources_is_redistributed_iteratively():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert compute_source_targets(sizes, weights) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
    }
    assert compute_source_targets(sizes, {"b": 1}) == {"a": 0, "b": 300, "c": 0, "d": 0}
    assert compute_source_targets({"a": 40, "b": 40}, weights, share=0.875) == {
        "a": 50,
        "b": 20,
    }


@given(st.integers(1, 3000), st.integers(0, 2**63 - 1))
def test_permute_returns_permutation_for_any_key(size, key):
    shuffled = draws.permute(np.arange(size), np.full(size, size), np.full(size, key))
    assert sorted(shuffled) == list(range(size))
    assert size < 50 or (shuffled == np.arange(size)).mean() < 0.3


def test_shard_counts_have_multinomial_variance_and_meet_quotas():
    quotas = np.array([50_003, 0, 20_000, 7, 30_000])
    allocated = np.zeros(5, np.int64)
    shard_sizes = []
    first_source_counts = []
    for group in range(draws.count_groups(int(quotas.sum()), 100)):
        for shard, offsets, counts in draws.iter_shard_counts(
            quotas, 100, group, seed=1
        ):
            assert (shard, list(offsets)) == (len(shard_sizes), list(allocated))
            allocated += counts
            shard_sizes.append(counts.sum())
            first_source_counts.append(counts[0])
    assert list(allocated) == list(quotas)
    assert shard_sizes == [100] * 1000 + [10]
    assert 20 < np.var(first_source_counts[:-1]) < 40


@given(st.lists(st.integers(1, 4) | st.integers(1, 300), min_size=1, max_size=30))
def test_groups_meet_quotas_using_only_assigned_sources(quota_list):
    quotas = np.array(quota_list)
    total = sum(quota_list)
    allocated = np.zeros(len(quota_list), np.int64)
    shard_sizes = []
    starts = quotas.cumsum() - quotas
    sources, groups = draws.get_source_group_pairs(quotas, starts, total, 3)
    for group in range(draws.count_groups(total, 3)):
        group_sources = sources[groups == group]
        shards = draws.iter_shard_counts(
            quotas[group_sources], 3, group, 1, starts[group_sources], total
        )
        for shard, offsets, counts in shards:
            assert (shard, list(offsets)) == (
                len(shard_sizes),
                list(allocated[group_sources]),
            )
            allocated[group_sources] += counts
            shard_sizes.append(counts.sum())
    assert list(allocated) == quota_list
    assert set(shard_sizes[:-1]) <= {3}


def test_prefix_sums_are_independent_of_partition_count(spark, with_conf):
    df = spark.range(300).selectExpr(
        "id % 2 AS side", "id AS size", "xxhash64(id) AS lot"
    )
    totals, expected = Counter(), []
    for group_key, size, sort_key in sorted(df.collect(), key=lambda row: row.lot):
        expected.append((group_key, size, sort_key, totals[group_key]))
        totals[group_key] += size
    for n_partitions in ("1", "13"):
        with_conf({"spark.sql.shuffle.partitions": n_partitions})
        assert_same_rows(add_start_offset(df, ["side"], "size", ["lot"]), expected)


def test_blocks_documents_and_usage_are_consistent(spark):
    rows = make_traceable_documents()
    mix = mix_sources(
        create_test_df(spark, rows), queries.weights_in_turn, SMALL_MIX_SETTINGS
    )
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()
    assert_near_targets(usage, 8)

    assert sorted(row[:2] for row in blocks) == [
        divmod(i, 4) for i in range(len(blocks))
    ]
    assert all(
        rows[doc_id][2] == row.source for row in blocks for doc_id in row.doc_ids
    )
    partial_blocks = {
        (row.source, tuple(row.words)) for row in blocks if len(row.words) != 8
    }
    assert len(partial_blocks) == len(dict(partial_blocks))

    word_counts = Counter(word for row in blocks for word in row.words)
    assert word_counts == Counter(
        w for row in mix.documents().collect() for w in split_words(row.text)
    )
    counts_by_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert counts_by_doc == {row.doc_id: row.taken for row in usage if row.taken}
    for source in ("hot", "b", "c", None):
        repeat_counts = [
            word_counts[word]
            for row in rows
            if row[2] == source
            for word in split_words(row[1])
        ]
        assert max(repeat_counts) - min(repeat_counts) <= 1


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, with_conf):
    def collect_blocks(rows, settings):
        mix = mix_sources(create_test_df(spark, rows), {"hot": 1, "c": 1}, settings)
        return sorted(mix.blocks().collect())

    baseline = collect_blocks(make_traceable_documents(), SMALL_MIX_SETTINGS)
    with_conf({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_blocks(make_traceable_documents()[::-1], SMALL_MIX_SETTINGS) == baseline
    )
    assert (
        collect_blocks(make_traceable_documents(), MixSettings(1, 3, 8, 4, seed=1))
        != baseline
    )


def test_targets_are_met_with_high_source_cardinality(spark, with_conf):
    with_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sizes = {str(i): 1 + i % 7 for i in range(100_001)}
    docs = spark.range(len(sizes)).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(1 + id % 7)) AS text",
        "string(id) AS source",
    )
    settings = MixSettings(block_length=2, blocks_per_shard=512)
    usage = mix_sources(docs, queries.weights_in_turn, settings).usage().collect()
    targets = compute_source_targets(sizes, dict(zip(sorted(sizes), cycle((5, 2, 1)))))
    assert len(usage) == len(sizes)
    assert all(row.target == float(targets[row.source]) for row in usage)
    assert_near_targets(usage, 2)


def test_mixing_handles_edge_cases(spark):
    docs = create_test_df(spark, make_edge_case_documents())
    mix = mix_sources(docs, queries.weights_in_turn)
    usage = mix.usage().collect()
    assert_same_rows(
        [row[:2] for row in usage],
        [(row[0], len(split_words(row[1]))) for row in make_edge_case_documents()],
    )
    assert_near_targets(usage, 128)
    assert_same_rows(
        mix.documents().where("doc_id = 2"), 3 * docs.where("doc_id = 2").collect()
    )
    assert mix_sources(create_test_df(spark, []), {}).usage().isEmpty()
    assert mix_sources(
        create_test_df(spark, [(1, None, None)]), {None: 1}
    ).usage().first()[3:5] == (0.0, 0)


def test_sample_source_weights_are_assigned_in_code_point_order(spark, sample):
    usage = queries.source_mix(spark, sample).collect()
    assert_near_targets(usage, 128)
    targets = {row.source: (row.target, row.source_size) for row in usage}
    uncapped_ratios = {
        round(targets[source][0] / (5, 2, 1)[i % 3], 6)
        for i, source in enumerate(sorted(targets))
        if targets[source][0] < 3 * targets[source][1]
    }
    assert len(uncapped_ratios) == 1
    assert sum(target - size for target, size in targets.values()) == pytest.approx(
        0, abs=1e-6
    )
