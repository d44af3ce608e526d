"""Arrow array conversion and batching utilities for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Approximate chunk size for processing task input, independent of the session's Arrow batch size.
SLICE_BYTES = 4 * 2**20
_ROWS_PER_BATCH = 10_000


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and value offsets of a string or binary array."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from a data buffer and offsets. Inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert a string or binary array to a NumPy array of `bytes` objects."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | pa.Array
) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(offsets, values)


def gather_and_concat(
    indices: pa.LargeListArray, lists: pa.LargeListArray
) -> pa.LargeListArray:
    """For each list in `indices`, concatenate the `lists` at those indices."""
    gathered = lists.take(indices.values)
    return to_list_array(gathered.values, gathered.offsets.take(indices.offsets))


def gather_and_sum(indices: pa.LargeListArray, counts: np.ndarray) -> np.ndarray:
    """For each list in `indices`, sum the `counts` at those indices."""
    return np.diff(
        lengths_to_offsets(counts[indices.values.to_numpy()])[
            indices.offsets.to_numpy()
        ]
    )


def iter_chunk_slices(offsets: np.ndarray, chunk_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices covering about `chunk_bytes` bytes each. An oversized value ends its chunk."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_bytes, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*starts.tolist(), len(offsets) - 1])
    )


def chunk_strings(strings: pa.Array, chunk_bytes: int = SLICE_BYTES) -> list[pa.Array]:
    """Split `strings` into chunks of about `chunk_bytes` bytes, always returning at least one chunk."""
    return [
        strings[span]
        for span in iter_chunk_slices(to_byte_buffer(strings)[1], chunk_bytes)
    ] or [strings]


def chunk_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split `batches` into chunks with about `SLICE_BYTES` of `text` each."""
    return (
        batch[span]
        for batch in batches
        for span in iter_chunk_slices(to_byte_buffer(batch["text"])[1], SLICE_BYTES)
    )


def batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def tuples_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer tuples into record batches, bounded by row count and by the total size of binary fields."""
    binary_indices = [
        i for i, dtype in enumerate(schema.types) if pa.types.is_binary(dtype)
    ]
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(len(row[i] or b"") for i in binary_indices)
        if len(buffer) == _ROWS_PER_BATCH or buffered_bytes >= SLICE_BYTES:
            yield _to_record_batch(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _to_record_batch(buffer, schema)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*rows, strict=True))), schema=schema)
