"""Remove substrings that already occur in an earlier document, using a distributed suffix array.

This is the exact-substring deduplication of Lee et al., "Deduplicating Training Data Makes
Language Models Better" (2022). A *window* is the first ``min_length`` bytes of a suffix. Documents
are hash-partitioned into *chunks* of a few megabytes, which are shuffled once and read three times:

1. Count the anchors in each chunk (see ``anchors``) and sum the counts across chunks. Suffixes
   whose anchor occurs only once in the corpus cannot match, so they are not shuffled.
2. Shuffle the passages around all other anchors to their anchor's *bucket* and deep-shallow sort
   their suffixes. Among equal windows, mark those outside the earliest document as duplicates.
3. Remove the bytes covered by duplicate windows from each chunk.

An anchor too frequent for one bucket is *hot*. To avoid skew, each chunk first sorts those suffixes
locally and emits each distinct window once, bucketed by a hash of the whole window. Hashes are used
only for partitioning. Every match is found by comparing bytes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from cashloom.llm import arrays
from cashloom.llm.anchors import Passages, find_passages, hash_windows
from cashloom.llm.arrays import (
    flatten_list_column,
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from cashloom.llm.documents import unpack_row_struct
from cashloom.llm.suffix_sort import sort_suffixes
from cashloom.llm.workers import ship_package_to_executors
from cashloom.operators.frames import repartition_for_fanout

MIN_LENGTH = 50
CHUNK_BYTES = 4 << 20
# Each chunk emits one row per bucket, and a few long rows compress better than many short ones.
# A bucket needs far less memory per byte than a chunk, so it can hold several chunks' worth of data.
CHUNKS_PER_BUCKET = 4
# An anchor is hot if its total count exceeds the chunk size in bytes divided by this value.
CHUNK_BYTES_PER_OCCURRENCE = 512
SUFFIXES_PER_BATCH = 1 << 16
MAX_DOC_ID = np.iinfo(np.int64).max

_INTS = pa.list_(pa.int32())
_LONGS = pa.list_(pa.int64())
_PARTITION_FIELDS = {"chunk": pa.int32(), "bucket": pa.int32()}
# Runs of duplicate windows. If ``leaders`` is set, a window is a duplicate only if its leader
# (its representative window in the same chunk) is.
_RUN_FIELDS = {"firsts": _INTS, "counts": _INTS, "leaders": _INTS}

ANCHOR_COUNTS_SCHEMA = pa.schema(_PARTITION_FIELDS | {"keys": _INTS, "counts": _INTS})
SHARED_ANCHORS_SCHEMA = pa.schema(
    _PARTITION_FIELDS | {"keys": _INTS, "hot": pa.list_(pa.bool_())}
)
PASSAGES_SCHEMA = pa.schema(
    _PARTITION_FIELDS
    | _RUN_FIELDS
    | {"keys": _INTS, "doc_ids": _LONGS, "text": pa.binary()}
)
DUPLICATE_RUNS_SCHEMA = pa.schema(_PARTITION_FIELDS | _RUN_FIELDS)
RESULT_SCHEMA = (
    "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, "
    "kept_bytes binary, text string"
)


def deduplicate_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes that also occur under a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes. Matches are computed on the original input and never cross
    document boundaries. All rows and columns are returned, with these columns added or replaced:

    - ``n_bytes`` and ``n_removed``: the size of the input text and the number of bytes removed.
    - ``spans``: the maximal removed runs, as byte offsets ``start`` and ``end`` (exclusive).
    - ``kept_bytes``: exactly the bytes that remain.
    - ``text``: the remaining text, without partial characters left at span boundaries.

    Null text is treated as empty. Texts shorter than ``min_length`` are kept, as are repeats within
    one document or between rows with the same ``doc_id``. A null id is treated as the largest.
    """
    if min_length < arrays.WORD_BYTES:
        raise ValueError(f"min_length must be at least {arrays.WORD_BYTES}")
    total_bytes = docs.select(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_chunks = max(-(-total_bytes // chunk_bytes), parallelism)
    n_buckets = max(n_chunks // CHUNKS_PER_BUCKET, parallelism)
    job = _SubstringDedupJob(
        min_length, n_buckets, hot_count=chunk_bytes // CHUNK_BYTES_PER_OCCURRENCE
    )

    chunked_docs = ship_package_to_executors(docs).select(
        pmod(xxhash64("doc_id", "text"), lit(n_chunks)).cast("int").alias("chunk"),
        coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)).alias("doc_id"),
        col("text").cast("binary").alias("text"),
        struct("*").withField("text", lit("")).alias("row"),
    )
    chunks = repartition_for_fanout(chunked_docs, ["chunk"])

    def cogroup_with_chunks(func, other_df: DataFrame, schema: StructType) -> DataFrame:
        # Timestamps arrive in the session time zone but must be returned in UTC.
        arrow_schema = to_arrow_schema(schema)
        cogrouped = chunks.groupBy("chunk").cogroup(other_df.groupBy("chunk"))
        return cogrouped.applyInArrow(
            lambda rows, other_rows: func(rows, other_rows).cast(arrow_schema), schema
        )

    def apply_per_group(
        key: str, func, rows: DataFrame, schema: pa.Schema
    ) -> DataFrame:
        return rows.groupBy(key).applyInArrow(
            lambda group: func(group), from_arrow_schema(schema)
        )

    def apply_per_bucket(func, rows: DataFrame, schema: pa.Schema) -> DataFrame:
        # Buckets are few and large, so hash partitioning would give some tasks several and others none.
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return apply_per_group(
            "bucket", func, rows.repartitionById(n_partitions, "bucket"), schema
        )

    anchor_counts = apply_per_group(
        "chunk", job.count_anchors, chunks, ANCHOR_COUNTS_SCHEMA
    )
    shared_anchors = apply_per_bucket(
        job.find_shared_anchors, anchor_counts, SHARED_ANCHORS_SCHEMA
    )
    passages = cogroup_with_chunks(
        job.send_passages, shared_anchors, from_arrow_schema(PASSAGES_SCHEMA)
    )
    duplicate_runs = apply_per_bucket(job.find_losers, passages, DUPLICATE_RUNS_SCHEMA)
    added_fields = StructType.fromDDL(RESULT_SCHEMA)
    result = cogroup_with_chunks(
        job.cut_out,
        duplicate_runs,
        StructType([chunked_docs.schema["row"], *added_fields]),
    )
    return unpack_row_struct(result, **{name: col(name) for name in added_fields.names})


class _Chunk:
    """A chunk's texts in one buffer, with a deterministic layout across steps and task retries."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["chunk"][0].as_py()
        self.data, self.offsets = arrays.get_bytes_and_offsets(self.rows["text"])

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def doc_ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self.rows["doc_id"].to_numpy()[self.rows_at(positions)]


@dataclass(frozen=True)
class _SubstringDedupJob:
    """The deduplication steps. Each intermediate row batches the data for a (chunk, bucket) pair.

    A hash is encoded as its bucket id and a 32-bit key within that bucket.
    """

    length: int
    n_buckets: int
    hot_count: int

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        chunk = _Chunk(rows)
        hashes = find_passages(chunk.data, chunk.offsets, self.length).hashes
        addresses, counts = np.unique(self._addresses(hashes), return_counts=True)
        columns = _collect_lists_by_key(
            "bucket", addresses >> 32, keys=addresses.astype(np.int32), counts=counts
        )
        return _build_table(ANCHOR_COUNTS_SCHEMA, columns, chunk=chunk.number)

    def find_shared_anchors(self, rows: pa.Table) -> pa.Table:
        keys = flatten_list_column(rows["keys"])
        anchor_idx = np.unique(keys, return_inverse=True)[1]
        totals = np.bincount(anchor_idx, flatten_list_column(rows["counts"]))[
            anchor_idx
        ]
        is_shared = totals > 1
        chunk_ids = _repeat_per_element(rows, "chunk", "keys")[is_shared]
        columns = _collect_lists_by_key(
            "chunk",
            chunk_ids,
            keys=keys[is_shared],
            hot=totals[is_shared] > self.hot_count,
        )
        return _build_table(
            SHARED_ANCHORS_SCHEMA, columns, bucket=rows["bucket"][0].as_py()
        )

    def send_passages(self, rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        chunk = _Chunk(rows)
        passages = find_passages(chunk.data, chunk.offsets, self.length)
        addresses = self._addresses(passages.hashes)
        keys = flatten_list_column(shared_anchors["keys"]).view(np.uint32)
        shared_addresses = (
            _repeat_per_element(shared_anchors, "bucket", "keys") << 32 | keys
        )
        is_hot = flatten_list_column(shared_anchors["hot"])
        cold_passages = passages.where(np.isin(addresses, shared_addresses[~is_hot]))
        hot_leaders, duplicate_runs = self._settle_hot(
            chunk, passages.where(np.isin(addresses, shared_addresses[is_hot]))
        )
        return pa.concat_tables(
            [
                self._packed(chunk, cold_passages),
                self._packed(chunk, hot_leaders),
                duplicate_runs,
            ]
        )

    def find_losers(self, rows: pa.Table) -> pa.Table:
        bucket = rows["bucket"][0].as_py()
        passthrough_runs = (
            rows.filter(rows["text"].is_null())
            .select(DUPLICATE_RUNS_SCHEMA.names)
            .cast(DUPLICATE_RUNS_SCHEMA)
        )
        rows = rows.filter(rows["text"].is_valid())
        decompress = zstandard.ZstdDecompressor().decompress
        data = np.frombuffer(
            b"".join(map(decompress, rows["text"].to_pylist())), np.uint8
        )
        counts = flatten_list_column(rows["counts"])
        passage_offsets = sizes_to_offsets(counts + self.length - 1)[:-1]

        is_duplicate = np.zeros(len(data), bool)
        passages = Passages(passage_offsets, counts, flatten_list_column(rows["keys"]))
        for windows, _, in_later_doc in self._matches(
            data, passages, flatten_list_column(rows["doc_ids"])
        ):
            is_duplicate[windows[in_later_doc]] = True
        starts, ends = _find_true_runs(is_duplicate)
        passage_idx = np.searchsorted(passage_offsets, starts, "right") - 1
        columns = _collect_lists_by_key(
            "chunk",
            _repeat_per_element(rows, "chunk", "counts")[passage_idx],
            firsts=flatten_list_column(rows["firsts"])[passage_idx]
            + starts
            - passage_offsets[passage_idx],
            counts=ends - starts,
        )
        return pa.concat_tables(
            [
                passthrough_runs,
                _build_table(DUPLICATE_RUNS_SCHEMA, columns, bucket=bucket),
            ]
        )

    def cut_out(self, rows: pa.Table, duplicate_runs: pa.Table) -> pa.Table:
        chunk = _Chunk(rows)
        confirmed_runs = duplicate_runs.filter(duplicate_runs["leaders"].is_null())
        run_starts = flatten_list_column(confirmed_runs["firsts"])
        is_duplicate = _build_range_mask(
            len(chunk.data),
            run_starts,
            run_starts + flatten_list_column(confirmed_runs["counts"]),
        )
        conditional_runs = duplicate_runs.filter(duplicate_runs["leaders"].is_valid())
        is_duplicate[flatten_list_column(conditional_runs["firsts"])] = is_duplicate[
            flatten_list_column(conditional_runs["leaders"])
        ]

        starts, ends = _find_true_runs(is_duplicate)
        ends = ends + self.length - 1
        row_idx = chunk.rows_at(starts)
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (row_idx[1:] != row_idx[:-1])
        return _remove_spans(chunk, starts[is_boundary[:-1]], ends[is_boundary[1:]])

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) % self.n_buckets << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )

    def _matches(self, data: np.ndarray, passages: Passages, doc_ids: np.ndarray):
        """Sort each anchor's suffixes and yield ``(windows, leaders, in_later_doc)`` in batches.

        Equal windows share a leader: a representative from the earliest document containing them.
        ``in_later_doc`` flags the windows that belong to a later document than their leader.
        """
        anchor_order = np.argsort(passages.hashes, kind="stable")
        (starts, counts, hashes), doc_ids = (
            passages.where(anchor_order),
            doc_ids[anchor_order],
        )
        anchor_offsets = find_run_offsets(hashes)
        sizes = np.diff(sizes_to_offsets(counts)[anchor_offsets])
        for anchor_slice in arrays.iter_batch_slices(sizes, SUFFIXES_PER_BATCH):
            passage_slice = slice(
                anchor_offsets[anchor_slice.start], anchor_offsets[anchor_slice.stop]
            )
            windows = concat_ranges(starts[passage_slice], counts[passage_slice])
            order, ties = sort_suffixes(data, windows, sizes[anchor_slice], self.length)
            windows = windows[order]
            window_doc_ids = np.repeat(doc_ids[passage_slice], counts[passage_slice])[
                order
            ]

            run_starts = np.flatnonzero(~ties)
            run_idx = np.cumsum(~ties) - 1
            in_later_doc = (
                window_doc_ids
                > np.minimum.reduceat(window_doc_ids, run_starts)[run_idx]
            )
            leaders = np.maximum.reduceat(
                np.where(in_later_doc, -1, windows), run_starts
            )[run_idx]
            yield windows, leaders, in_later_doc

    def _settle_hot(
        self, chunk: _Chunk, passages: Passages
    ) -> tuple[Passages, pa.Table]:
        """Deduplicate windows locally. Return the leaders and duplicate-run rows for the rest."""
        is_duplicate = np.zeros(len(chunk.data), bool)
        windows = [np.zeros(0, np.int64)]
        leaders = [np.zeros(0, np.int64)]
        doc_ids = chunk.doc_ids_at(passages.firsts)
        for batch_windows, batch_leaders, in_later_doc in self._matches(
            chunk.data, passages, doc_ids
        ):
            is_duplicate[batch_windows[in_later_doc]] = True
            windows.append(batch_windows[~in_later_doc])
            leaders.append(batch_leaders[~in_later_doc])
        windows = np.concatenate(windows)
        leaders = np.concatenate(leaders)

        starts, ends = _find_true_runs(is_duplicate)
        is_leader = windows == leaders
        run_columns = {
            "firsts": [starts, windows[~is_leader]],
            "counts": [ends - starts, None],
            "leaders": [None, leaders[~is_leader]],
        }
        distinct_windows = windows[is_leader]
        return (
            Passages(
                distinct_windows,
                np.ones_like(distinct_windows),
                hash_windows(chunk.data, distinct_windows, self.length),
            ),
            _build_table(
                PASSAGES_SCHEMA,
                run_columns,
                chunk=chunk.number,
                bucket=chunk.number % self.n_buckets,
            ),
        )

    def _packed(self, chunk: _Chunk, passages: Passages) -> pa.Table:
        """Serialize the passages and their compressed bytes into one row per bucket."""
        addresses = self._addresses(passages.hashes)
        address_order = np.argsort(addresses, kind="stable")
        (passage_starts, counts, _), addresses = (
            passages.where(address_order),
            addresses[address_order],
        )
        columns = _collect_lists_by_key(
            "bucket",
            addresses >> 32,
            firsts=passage_starts,
            counts=counts,
            keys=addresses.astype(np.int32),
            doc_ids=chunk.doc_ids_at(passage_starts),
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        sizes = counts + self.length - 1
        bucket_offsets = find_run_offsets(addresses >> 32)
        columns["text"] = [
            compress(
                chunk.data[concat_ranges(passage_starts[start:end], sizes[start:end])]
            )
            for start, end in zip(bucket_offsets, bucket_offsets[1:])
        ]
        return _build_table(PASSAGES_SCHEMA, columns, chunk=chunk.number)


def _remove_spans(chunk: _Chunk, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """Remove the spans, given in ascending order, and return the chunk's result rows."""
    data, offsets = chunk.data, chunk.offsets
    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = offsets[chunk.rows_at(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )

    def drop_bytes(mask: np.ndarray) -> pa.Array:
        removed_counts = [
            np.count_nonzero(mask[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        return arrays.to_binary_column(
            data[~mask], offsets - sizes_to_offsets(removed_counts)
        ).cast(pa.binary())

    is_removed = _build_range_mask(len(data), starts, ends)
    kept_bytes = drop_bytes(is_removed)
    is_continuation = data[1:] & 0xC0 == 0x80
    # A UTF-8 character has at most three continuation bytes.
    for _ in range(3):
        is_removed[:-1] |= is_removed[1:] & is_continuation
        is_removed[1:] |= is_removed[:-1] & is_continuation
    return pa.table(
        {
            "row": chunk.rows["row"],
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(sizes_to_offsets(ends - starts)[span_offsets]),
            "spans": arrays.to_list_column(spans, span_offsets),
            "kept_bytes": kept_bytes,
            "text": drop_bytes(is_removed).view(pa.string()),
        }
    )


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of true values."""
    changes = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return changes[::2], changes[1::2]


def _build_range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside the ranges, which must not overlap."""
    toggles = np.zeros(size + 1, bool)
    toggles[starts] = True
    toggles[ends] ^= True
    return np.logical_xor.accumulate(toggles[:-1])


def _collect_lists_by_key(
    key_column: str, group_keys: np.ndarray, **values: np.ndarray
) -> dict[str, Sequence]:
    """Group by ``group_keys`` and collect each of ``values`` into a list column, one row per key."""
    order = np.argsort(group_keys, kind="stable")
    group_offsets = find_run_offsets(group_keys[order])
    list_columns = {
        name: arrays.to_list_column(column[order], group_offsets)
        for name, column in values.items()
    }
    return {key_column: group_keys[order][group_offsets[:-1]], **list_columns}


def _repeat_per_element(rows: pa.Table, column: str, list_column: str) -> np.ndarray:
    """Repeat each row's ``column`` value once per element of its ``list_column``."""
    sizes = pc.list_value_length(rows[list_column]).to_numpy()
    return np.repeat(rows[column].to_numpy().astype(np.int64), sizes)


def _build_table(
    schema: pa.Schema, columns: dict[str, Sequence], **constants: int
) -> pa.Table:
    """Build a table with ``schema``. Fields in neither ``columns`` nor ``constants`` are null."""
    n_rows = len(next(iter(columns.values())))

    def build_column(field: pa.Field) -> pa.Array:
        if field.name in columns:
            return pa.array(columns[field.name]).cast(field.type)
        return pa.repeat(pa.scalar(constants.get(field.name), field.type), n_rows)

    return pa.Table.from_arrays(
        [build_column(field) for field in schema], schema=schema
    )
