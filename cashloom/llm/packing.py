"""Pack documents into training sequences by best-fit decreasing, without unnecessary splits.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Pieces of equal length are
interchangeable, so the packing of a whole corpus depends only on the histogram of piece lengths.
The plan is computed from that histogram, and each piece is then assigned by its rank within its
length. The result matches a single best-fit pass over all pieces, regardless of partitioning.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    when,
)

from cashloom.functions.expressions import named
from cashloom.llm.arrays import (
    to_binary_column,
    sizes_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
)
from cashloom.llm.documents import pack_row_struct, unpack_row_struct
from cashloom.llm.prefix_sums import add_start_offset
from cashloom.llm.tokenizer import TEXT_BYTES_PER_BATCH, Vocabulary
from cashloom.llm.workers import ship_package_to_executors
from cashloom.session import materialize

SEQUENCE_LENGTH = 1024


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document and split it only if it is longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). Only the first piece can be partial. A null
    or empty text yields one piece containing the end token. Every row is a separate document, even
    if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    return ship_package_to_executors(
        docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text")
    ).mapInArrow(
        partial(_chunk_batches, vocabulary=vocabulary, capacity=capacity),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, zero-based and without gaps.

    ``length`` must be between 1 and ``capacity``. Existing columns with those two names are
    replaced and all others are preserved. Rows of equal length are ordered by content hash, so the
    result is deterministic. Duplicate rows are placed separately. Empty input returns no rows.
    """
    keyed_pieces = materialize(
        pack_row_struct(pieces, monotonically_increasing_id()).select(
            "*", *named(length="CAST(row.length AS BIGINT)", lot="xxhash64(row)")
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(keyed_pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")

    # The plan is safe to broadcast: it has a few rows per length, regardless of corpus size.
    schema = pa.schema((name, pa.int64()) for name in Placement._fields)
    plan = pa.Table.from_pylist(
        [
            placement._asdict()
            for placement in pack_best_fit_decreasing(counts, capacity)
        ],
        schema,
    )
    assignments = (
        add_start_offset(keyed_pieces.drop("row"), ["length"], "1", ["lot", "key"])
        .join(broadcast(pieces.sparkSession.createDataFrame(plan)), "length")
        .withColumn("nth", expr("start - first_rank"))
        .where("nth >= 0 AND nth < n_pieces")
        .selectExpr(
            "key",
            "first_sequence + nth div per_sequence AS sequence_id",
            "first_offset + nth % per_sequence * length AS offset",
        )
    )
    assigned_pieces = keyed_pieces.join(assignments, "key")
    return unpack_row_struct(
        assigned_pieces, sequence_id=col("sequence_id"), offset=col("offset")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(*named(pieces="sort_array(collect_list(struct(offset, doc_id, ids)))"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


class Placement(NamedTuple):
    """An assignment of equal-length pieces with consecutive ranks to consecutive sequences."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class OpenSequences:
    """Runs of consecutive sequences, indexed by free space in a segment tree.

    Leaf ``r`` stores ``r`` if some sequence has that much free space; parents store the maximum.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, sequences: range) -> None:
        """Register sequences that can each fit ``free_space`` more tokens."""
        if free_space and sequences:
            self._runs[free_space].append(sequences)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a run with the least free space that fits ``length``, in logarithmic time."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        sequences = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, sequences

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._tree[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def pack_best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Assign ``counts[length]`` pieces of each length to their best-fit sequences, longest first.

    A sequence that receives a piece remains the best fit for that length until no more fit, followed
    by the next sequence with the same free space. A whole run can therefore be filled in one step.
    """
    open_sequences = OpenSequences(capacity)
    n_sequences = 0
    for length in sorted(counts, reverse=True):
        n_placed = 0
        while n_remaining := counts[length] - n_placed:
            best_fit = open_sequences.take_tightest(length)
            free_space, run = best_fit or (
                capacity,
                range(n_sequences, n_sequences + n_remaining),
            )
            per_sequence = min(free_space // length, n_remaining)
            used = run[: n_remaining // per_sequence]
            yield Placement(
                length,
                n_placed,
                per_sequence * len(used),
                used.start,
                per_sequence,
                capacity - free_space,
            )
            n_placed += per_sequence * len(used)
            open_sequences.add(free_space - per_sequence * length, used)
            if best_fit:
                open_sequences.add(free_space, run[len(used) :])
            else:
                n_sequences = used.stop


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, TEXT_BYTES_PER_BATCH):
        token_ids, doc_offsets = vocabulary.encode(batch["text"])
        n_full_pieces, remainders = np.divmod(np.diff(doc_offsets) - 1, capacity)
        doc_indices = np.repeat(np.arange(len(batch)), n_full_pieces + 1)
        piece_indices = concat_ranges(np.zeros_like(n_full_pieces), n_full_pieces + 1)
        lengths = np.where(piece_indices == 0, remainders[doc_indices] + 1, capacity)
        piece_offsets = sizes_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                "length": lengths,
                "ids": to_binary_column(token_ids, piece_offsets).cast(pa.binary()),
            }
        )
