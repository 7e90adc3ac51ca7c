"""NumPy and Arrow utilities for ragged arrays, stored as flat values plus row offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Byte-level operations run fastest on slices that fit in the CPU cache.
SLICE_BYTES = 512 * 1024

# Fixed size added per row, so that batches of empty rows are also bounded.
_ROW_OVERHEAD_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each string to 64 bits by mixing and summing its position-salted 8-byte chunks."""
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = ranges(0, chunk_counts) << 3
    remaining = (np.repeat(lengths, chunk_counts) - chunk_offsets).view(np.uint64)
    values = sliding_uint64(data)[np.repeat(starts, chunk_counts) + chunk_offsets]
    values <<= 8 - np.minimum(remaining, 8) << 3
    return row_sums(mix64(values + mix64(remaining)), lengths_to_offsets(chunk_counts))


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def unpack_binary_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, which must not contain nulls."""
    array = combine_chunks(column).cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`unpack_binary_array`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list column, treating null lists as empty."""
    array = combine_chunks(column)
    return array.flatten(), lengths_to_offsets(
        array.value_lengths().fill_null(0).to_numpy()
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of :func:`unpack_list_array`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def gather_lists(
    indices: np.ndarray | pa.Array, offsets: np.ndarray, lookup: pa.Array
) -> pa.ListArray:
    """For each row, concatenate the lists ``lookup[i]`` selected by the row's indices."""
    values, value_offsets = unpack_list_array(lookup.take(indices))
    return build_list_array(values, value_offsets[offsets])


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, flushing once the total size of a string or list column reaches ``limit``."""
    buffer, remaining = [], limit

    def flush() -> pa.RecordBatch:
        combined = pa.concat_batches(buffer)
        buffer.clear()
        return combined

    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(
            length_fn(batch[column]).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining)), len(batch)
            )
            buffer.append(batch.slice(start, stop - start))
            remaining -= offsets[stop] - offsets[start]
            start = stop
            if remaining <= 0:
                yield flush()
                remaining = limit
    if buffer:
        yield flush()


def release_unused_memory() -> None:
    """Return freed buffers to the OS so that reused workers do not retain them between tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
