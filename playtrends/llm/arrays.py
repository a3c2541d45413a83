"""Helpers for converting between Arrow columns and flat NumPy buffers inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playtrends.tasks import Batches


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def iter_bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``, or of a single oversized item."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_bounded_slices(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Slice a string or binary column by size without splitting values. Nulls become empty."""
    values = values.fill_null("")
    return (
        values[row_range]
        for row_range in iter_bounded_ranges(
            pc.binary_length(values).to_numpy(), max_bytes
        )
    )


def iter_bounded_batches(
    batches: Batches, column: str | int, max_bytes: int
) -> Batches:
    """Split batches so each has at most ``max_bytes`` in ``column``, or a single oversized row."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column))
        for row_range in iter_bounded_ranges(sizes.fill_null(0).to_numpy(), max_bytes):
            yield batch[row_range]
            release_memory()


def release_memory() -> None:
    """Release unused memory, or Arrow and NumPy each stay at peak usage until the worker exits."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def unpack_binary(
    values: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column as a flat ``dtype`` array and its value offsets."""
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return content, (offsets - offsets[0]) // content.itemsize


def pack_binary(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the slices of ``content`` between consecutive offsets."""
    byte_offsets = pa.array(
        offsets.astype(np.int64, copy=False) * content.itemsize, pa.int32()
    )
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(content)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def decode_utf8(values: pa.Array) -> list[str]:
    """Decode a column without nulls to Python strings, replacing invalid UTF-8 with U+FFFD."""
    raw = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return [value.decode(errors="replace") for value in raw]
