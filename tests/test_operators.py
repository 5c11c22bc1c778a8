"""Tests for the generic operators: comparisons with brute-force results and skew handling."""

import random
from collections import Counter
from pathlib import Path

import pytest

from cashloom.operators import ranking
from cashloom.operators.frames import (
    with_pushdown_barrier,
    skew_safe_left_join,
    join_lookup,
)
from cashloom.operators.graphs import connected_components, resolve_ancestor_chains
from cashloom.session import materialize, get_shared_folder
from tests.comparison import assert_same_rows, plan_of

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_lookup_join_splits_skewed_partition(spark, with_conf):
    with_conf(AGGRESSIVE_SKEW_JOIN_CONF)
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])

    assert Counter(row["count"] for row in joined_df.collect()) == {
        10_000: 10_000,
        1: 20_000,
    }
    assert "skew=true" in plan_of(joined_df)


def test_left_join_handles_skew_on_right_side(spark, with_conf):
    with_conf(AGGRESSIVE_SKEW_JOIN_CONF)
    left_df = spark.range(-1, 9).selectExpr("nullif(id, -1) AS key", "id AS own")
    right_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = skew_safe_left_join(left_df, right_df, ["key"])

    assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))
    assert "skew=true" in plan_of(joined_df)


def test_left_join_does_not_broadcast_highly_compressed_table(spark):
    left_df = materialize(
        spark.range(3000).selectExpr("id AS key", "repeat('a', 5000) AS note")
    )
    right_df = materialize(
        spark.range(2000).selectExpr("id % 1500 AS key", "id AS copy")
    )
    joined_df = skew_safe_left_join(left_df, right_df, ["key"])

    assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))
    assert "Broadcast" not in plan_of(joined_df)


def test_top_n_per_key_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    top_df = ranking.top_n_per_key(df, ["key"], ["id DESC"], 2)

    assert_same_rows(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    assert "row_number(), 2, Partial" in plan_of(top_df)


def test_pushdown_barrier_prevents_filter_from_reevaluating_column(spark):
    filtered_df = with_pushdown_barrier(spark.range(9), digest="md5(string(id))").where(
        "digest > 'a'"
    )
    assert plan_of(filtered_df).count("md5(") == 1


def test_number_rows_is_consecutive_across_partitions_and_blocks(
    spark, with_conf, monkeypatch
):
    with_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(ranking, "COPIES_PER_BLOCK", 4)
    label_counts = [(0, f"name {i}", 1 + i % 11) for i in range(200)] + [(1, "only", 1)]

    numbered_df = ranking.number_rows(
        spark.createDataFrame(label_counts, "key INT, label STRING, copies BIGINT"),
        ["key"],
        ["label"],
    )

    labels = sorted(
        label for key, label, count in label_counts if key == 0 for _ in range(count)
    )
    expected = [(0, label, row_number) for row_number, label in enumerate(labels, 1)]
    assert_same_rows(numbered_df, [*expected, (1, "only", 1)])


def test_resolve_ancestor_chains_handles_long_paths_and_cycles(spark):
    parents = {node: node - 1 if node else None for node in range(70)}
    parents |= {100 + offset: 100 + (offset + 1) % 21 for offset in range(21)}
    parents |= {200: 200, 201: 200, 300: 301, 301: 105}

    def walk_ancestors(node):
        chain = []
        while node is not None and node not in chain:
            chain.append(node)
            node = parents[node]
        return chain, node is not None

    edges = [(1, *edge) for edge in parents.items()] + [(2, 69, None)]
    chains_df = resolve_ancestor_chains(
        spark.createDataFrame(edges, "key INT, id INT, parent INT"), ["key"]
    )
    assert_same_rows(
        chains_df,
        [(1, node, *walk_ancestors(node)) for node in parents] + [(2, 69, [69], False)],
    )


@pytest.mark.parametrize("shape", ["path", "sparse", "hub"])
def test_connected_components_match_brute_force(spark, shape):
    rng = random.Random(shape)
    nodes = rng.sample(range(1000), 150)
    pairs = {
        "path": list(zip(nodes, nodes[1:])),
        "sparse": [rng.sample(nodes, 2) for _ in range(90)],
        "hub": [(1000, node) for node in nodes],
    }[shape]
    components = {}
    for src, dst in pairs:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)

    edges = [(1, max(pair), min(pair)) for pair in pairs]
    actual_df = connected_components(
        spark.createDataFrame(edges, ["key", "node", "lower"]), ["key"]
    )
    expected = [
        (1, node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(actual_df, expected)


def test_graph_operators_clean_up_intermediate_scratch_tables(spark):
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.iterdir())
    connected_components(
        spark.range(1, 9).selectExpr("id AS node", "id - 1 AS lower"), []
    )
    resolve_ancestor_chains(
        spark.range(9).selectExpr("id", "nullif(id - 1, -1) AS parent"), []
    )
    assert len(set(scratch_dir.iterdir()) - paths_before) == 2
