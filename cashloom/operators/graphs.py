"""Graph algorithms as iterative joins. Each iteration is materialized and releases the last."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cashloom.functions.expressions import named
from cashloom.operators.frames import join_lookup, union_by_name
from cashloom.session import materialize, release


def resolve_ancestor_chains(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``id`` with the ``chain`` of itself and its distinct ancestors via ``parent``.

    ``edges`` has one row per id within ``keys``; ``parent`` is one of those ids, or null for a
    root. ``looped`` is true if the chain enters a cycle instead of reaching a root.

    Uses pointer jumping: each iteration extends an unresolved chain with the whole chain of its
    next ancestor. Chains double in length, so one of length n takes about log2(n) iterations.
    """
    chains = materialize(
        edges.selectExpr(
            *keys, "id", "array(id) AS chain", "parent AS next", "false AS looped"
        )
    )
    while not (unresolved := chains.where("next IS NOT NULL")).isEmpty():
        ancestors = chains.selectExpr(
            *keys,
            "id AS next",
            "chain AS rest",
            "next AS beyond",
            "looped AS rest_looped",
        )
        has_cycle = "rest_looped OR arrays_overlap(chain, rest)"
        extended_cols = named(
            chain="array_union(chain, rest)",
            next=f"if({has_cycle}, NULL, beyond)",
            looped=has_cycle,
        )
        extended = unresolved.join(ancestors, [*keys, "next"]).select(
            *keys, "id", *extended_cols
        )
        previous = chains
        chains = materialize(union_by_name(chains.where("next IS NULL"), extended))
        release(previous)
    return chains.drop("next")


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map each ``node`` to the minimum node of its connected component, in column ``lower``.

    ``edges`` connect a ``node`` to a ``lower`` one within ``keys``. The minimum node of a component
    has no output row. Iterations alternate the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and
    neighbours are aggregated with ``min`` instead of collected, so a huge component cannot overload
    a single task.
    """

    def with_min_neighbour(df: DataFrame, node_col: str) -> DataFrame:
        min_neighbours = df.groupBy(*keys, "node").agg(*named(lowest="min(lower)"))
        return join_lookup(
            df, min_neighbours.withColumnRenamed("node", node_col), [*keys, node_col]
        )

    edges = materialize(edges.distinct())
    while not _is_star_forest(edges, keys):
        large_star = materialize(
            with_min_neighbour(edges, node_col="lower").selectExpr(
                *keys, "node", "coalesce(lowest, lower) AS lower"
            )
        )
        small_star = with_min_neighbour(large_star, node_col="node").selectExpr(
            *keys, "if(lower = lowest, node, lower) AS node", "lowest AS lower"
        )
        previous = edges
        edges = materialize(small_star.distinct())
        release(previous, large_star)
    return edges


def _is_star_forest(edges: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every node with an edge to a lower node has degree one."""
    endpoints = edges.selectExpr(
        *keys, "stack(2, node, true, lower, false) AS (node, points_down)"
    )
    node_flags = endpoints.groupBy(*keys, "node").agg(
        *named(tangled="bool_or(points_down) AND count(*) > 1")
    )
    return node_flags.where("tangled").isEmpty()
