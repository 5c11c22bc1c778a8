"""NumPy and Arrow array utilities shared by executor tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_BYTES = 8

# The multipliers of the SplitMix64 finaliser.
HASH_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
HASH_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * HASH_MULTIPLIER_1
    values = (values ^ (values >> 27)) * HASH_MULTIPLIER_2
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is ``data[i:i + 8]`` read as a little-endian uint64."""
    return np.ndarray((max(len(data) - WORD_BYTES + 1, 0),), "<u8", data, strides=(1,))


def get_bytes_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary column by splitting ``data`` at ``offsets`` (in elements, not bytes)."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_column(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` of ``text``, or a single row."""
    for batch in batches:
        for row_slice in iter_batch_slices(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
    # Python workers are reused across tasks and would otherwise retain the batches' memory.
    pa.default_memory_pool().release_unused()
