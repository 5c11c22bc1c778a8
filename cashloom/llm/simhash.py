"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

See Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007). If fingerprints are split
into n blocks, any two within Hamming distance d match on at least n - d blocks. Comparing only
fingerprints that share such a combination of blocks therefore finds every near-duplicate pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from cashloom.functions.expressions import named
from cashloom.llm.documents import pack_row_struct, row_key, unpack_row_struct
from cashloom.llm.workers import ship_package_to_executors
from cashloom.operators.frames import join_lookup
from cashloom.operators.graphs import connected_components
from cashloom.operators.ranking import first_per_key
from cashloom.session import materialize

BITS = 64
HASH_SEED = 42
# Blocks are added until the expected bucket size for unrelated fingerprints is within this limit.
MAX_EXPECTED_BUCKET_SIZE = 256
EDGES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash settings. ``slice_size`` roughly caps the fingerprints on each side of a comparison."""

    shingle_words: int = 4
    max_distance: int = 4
    slice_size: int = 1024


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash: the bits set in the XXH64 of more than half the word shingles.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words returns zero.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, signed ``fingerprint`` and ``component_id``.

    Rows are connected if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component.

    Null texts and texts without words have fingerprint zero, which is matched like any other.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the component is
    null. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_groups(docs, settings).selectExpr(
        "key.id AS doc_id", "fingerprint", "first.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest ``doc_id``, with all its columns."""
    canonical_keys = _assign_groups(docs, settings).where("key = first").select("key")
    canonical_rows = pack_row_struct(docs, row_key("doc_id", "text")).join(
        canonical_keys, "key", "left_semi"
    )
    return unpack_row_struct(first_per_key(canonical_rows, ["key"], ["key.content"]))


def build_block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that fingerprints within ``max_distance`` match under at least one.

    Larger inputs use more blocks, and thus more and wider masks. This does not affect which pairs
    are found.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must lie between 0 and {BITS - 1}")
    for n_blocks in range(max_distance + 1, BITS + 1):
        mask_width = BITS * (n_blocks - max_distance) // n_blocks
        if n_fingerprints >> mask_width <= MAX_EXPECTED_BUCKET_SIZE:
            break
    bounds = [1 << BITS * block // n_blocks for block in range(n_blocks + 1)]
    blocks = [end - start for start, end in zip(bounds, bounds[1:])]
    masks = [
        sum(combination)
        for combination in combinations(blocks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Build (``node``, ``lower``) edges that connect all near-duplicate ``fingerprint`` values.

    Skewed buckets are salted into slices, and each pair of slices is joined separately. Tasks emit
    a spanning forest of the verified pairs rather than the pairs themselves.
    """
    masks_sql = ", ".join(
        f"{mask}L"
        for mask in build_block_masks(
            distinct_fingerprints.count(), settings.max_distance
        )
    )
    bucket_keys = ["mask", "bits"]
    bucketed = distinct_fingerprints.selectExpr(
        "fingerprint", f"explode(array({masks_sql})) AS mask"
    ).selectExpr("*", "fingerprint & mask AS bits")
    skewed_buckets = (
        bucketed.groupBy(*bucket_keys)
        .agg(*named(n_slices=f"ceil(count(*) / {settings.slice_size})"))
        .where("n_slices > 1")
    )
    slices = (
        join_lookup(bucketed, skewed_buckets, bucket_keys)
        .groupBy(
            *bucket_keys,
            *named(slice="pmod(xxhash64(fingerprint), coalesce(n_slices, 1))"),
        )
        .agg(*named(own="collect_list(fingerprint)"))
    )
    replicated_slices = slices.selectExpr(
        *bucket_keys, "explode(sequence(0, slice)) AS slice", "own AS others"
    )
    return ship_package_to_executors(
        slices.join(replicated_slices, [*bucket_keys, "slice"]).select("own", "others")
    ).mapInArrow(
        partial(_verify_candidate_pairs, max_distance=settings.max_distance),
        "node long, lower long",
    )


def _assign_groups(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its group's canonical key as ``first``."""

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        fingerprints = [
            fingerprint(text.as_py() or b"", settings.shingle_words) for text in texts
        ]
        return pa.array(fingerprints, pa.int64())

    doc_fingerprints = materialize(
        ship_package_to_executors(docs).select(
            row_key("doc_id", "text").alias("key"),
            fingerprint_udf(col("text").cast("binary")).alias("fingerprint"),
        )
    )
    order_by = ["key.id NULLS LAST", "key.content"]
    distinct_fingerprints = materialize(
        first_per_key(doc_fingerprints, ["fingerprint"], order_by)
    )
    components = connected_components(
        build_fingerprint_edges(distinct_fingerprints, settings), []
    )
    fingerprint_roots = distinct_fingerprints.join(
        components, col("fingerprint") == col("node"), "left"
    ).selectExpr("fingerprint", "key", "coalesce(lower, fingerprint) AS root")
    canonical_keys = first_per_key(fingerprint_roots, ["root"], order_by).selectExpr(
        "root", "key AS first"
    )
    groups = join_lookup(fingerprint_roots, canonical_keys, ["root"], "inner").select(
        "fingerprint", "first"
    )
    return doc_fingerprints.join(groups, "fingerprint")


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    edges, n_edges = [], 0
    for batch in batches:
        for left, right in zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        ):
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_idx, right_idx = np.nonzero(
                (distances <= max_distance) & (distances > 0)
            )
            if len(left_idx):
                edges.append(np.stack([left[left_idx], right[right_idx]]))
                n_edges += len(left_idx)
            if n_edges >= EDGES_PER_BATCH:
                yield _build_spanning_forest(np.concatenate(edges, axis=1))
                edges, n_edges = [], 0
    if edges:
        yield _build_spanning_forest(np.concatenate(edges, axis=1))


def _build_spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Link each node directly to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "lower": nodes[roots[has_parent]]}
    )
