"""Exact top-k search by inner product, with cover trees over both the queries and the data."""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from cashloom.llm import cover_tree
from cashloom.llm.arrays import flatten_list_column, to_list_column
from cashloom.llm.cover_tree import CoverTree
from cashloom.llm.workers import ship_package_to_executors
from cashloom.operators.frames import repartition_for_fanout
from cashloom.operators.ranking import first_per_key, top_n_per_key

VECTORS_PER_BLOCK = 4096
TREE_SCHEMA = (
    "block long, ids array<long>, points array<long>, centre array<long>, size array<long>, "
    "radius array<double>, n_children array<long>"
)


def quantize(column: str, scale: int = 1024) -> Column:
    """Quantize each component x to the integer ``floor(scale * x)`` so that scores are exact.

    A component that is not finite or overflows 64 bits becomes null.
    """
    scaled_expr = f"{scale} * double(x)"
    quantized_expr = f"if(abs({scaled_expr}) < pow(2, 63), floor({scaled_expr}), NULL)"
    return expr(f"transform({column}, x -> {quantized_expr})")


def find_top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    block_size: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. Each is hash-partitioned by id into
    blocks of about ``block_size``, so duplicate vectors do not cause skew. Each block is indexed
    once, and the data trees are sharded into *lanes*, at most one per shuffle partition. Each query
    tree is replicated to every lane and searches its trees sequentially, so the pruning bounds keep
    tightening and each lane emits at most ``k`` rows per query. These candidates are then merged.

    Ties go to the smaller ``vec_id``, and a query with fewer than ``k`` candidates returns them all.
    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    smallest vector. Shorter vectors are zero-padded, and scores saturate at the 64-bit limits.
    Other columns are ignored. If either input is empty, the result is empty.
    """
    query_trees, n_query_blocks = _build_block_trees(queries, block_size)
    data_trees, n_data_blocks = _build_block_trees(data, block_size)
    n_partitions = int(data.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_lanes = min(n_data_blocks, n_partitions)

    join_keys = ["query_block", "lane"]
    tree_expr = f"struct({', '.join(CoverTree._fields)})"
    replicated_queries = query_trees.selectExpr(
        "block AS query_block",
        f"explode(sequence(0L, {n_lanes - 1}L)) AS lane",
        f"{tree_expr} AS queries",
    )
    replicated_data = data_trees.selectExpr(
        f"explode(sequence(0L, {n_query_blocks - 1}L)) AS query_block",
        f"block % {n_lanes} AS lane",
        f"{tree_expr} AS data",
    )
    # A sort-merge join streams its left side and emits rows with the same join key consecutively.
    tree_pairs = repartition_for_fanout(replicated_data, join_keys).join(
        repartition_for_fanout(replicated_queries, join_keys).hint("merge"), join_keys
    )
    candidates = tree_pairs.mapInArrow(
        partial(_search_batches, k=k, skip_own_id=skip_own_id),
        "query_id long, vec_id long, score long",
    )
    ranked = top_n_per_key(
        candidates, ["query_id"], ["score DESC", "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _build_block_trees(vectors: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    n_blocks = max(-(-vectors.count() // block_size), 1)
    valid_vectors = vectors.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", "CAST(vector AS ARRAY<BIGINT>) AS vector"
    ).where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    blocks = first_per_key(valid_vectors, ["vec_id"], ["vector"]).withColumn(
        "block", pmod(xxhash64("vec_id"), lit(n_blocks))
    )
    grouped = ship_package_to_executors(
        repartition_for_fanout(blocks, ["block"])
    ).groupBy("block")
    return grouped.applyInArrow(_index_block, TREE_SCHEMA), n_blocks


def _index_block(rows: pa.Table) -> pa.Table:
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    points = np.zeros((len(rows), lengths.max()), np.int64)
    points[np.arange(lengths.max()) < lengths[:, None]] = flatten_list_column(
        rows["vector"]
    )
    tree_fields = cover_tree.build_tree(rows["vec_id"].to_numpy(), points)._asdict()
    list_columns = {
        name: to_list_column(values.ravel(), [0, values.size])
        for name, values in tree_fields.items()
    }
    return pa.table({"block": rows["block"][:1], **list_columns})


def _deserialize_tree(row: pa.StructScalar) -> CoverTree:
    tree = CoverTree(*(row[name].values.to_numpy() for name in CoverTree._fields))
    return tree._replace(points=tree.points.reshape(len(tree.ids), -1))


def _search_batches(
    batches: Iterator[pa.RecordBatch], k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    tree_pairs = chain.from_iterable(batch.to_struct_array() for batch in batches)
    for _, block_pairs in groupby(tree_pairs, lambda pair: pair["query_block"]):
        first_pair = next(block_pairs)
        data_trees = (
            _deserialize_tree(pair["data"]) for pair in chain([first_pair], block_pairs)
        )
        matches = cover_tree.search(
            _deserialize_tree(first_pair["queries"]), data_trees, k, skip_own_id
        )
        yield pa.record_batch(
            {
                "query_id": matches.query_ids,
                "vec_id": matches.ids,
                "score": matches.scores,
            }
        )
