"""Executor-side helpers for processing Arrow batches in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a chunk's working arrays to roughly fit in the CPU cache.
CHUNK_BYTES = 1 << 19


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the total length."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def values(batch: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    """Return a column as a NumPy array. The column must not contain nulls."""
    return batch[column].to_numpy(zero_copy_only=False)


def flatten_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary array. The array must not contain nulls."""
    large_array = array.cast(pa.large_binary())
    offsets = np.frombuffer(large_array.buffers()[1], np.int64)[
        large_array.offset : large_array.offset + len(large_array) + 1
    ]
    return (
        np.frombuffer(large_array.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array; the inverse of ``flatten_binary_array``. Offsets are in elements of ``data``, not bytes."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_list_array(elements: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``elements`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), elements
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks containing about ``size`` bytes or list elements of ``column``. Rows are never split."""
    for batch in batches:
        yield from _split_batch(batch, np.arange(len(batch) + 1), column, size)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``target_rows`` rows."""
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += len(batch)
        if num_rows >= target_rows:
            yield pa.Table.from_batches(buffered)
            buffered, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffered)


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    column: str,
    size: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Like ``iter_chunks``, for rows sorted by integer ``keys``. Groups are never split, so callers must limit their size."""
    buffered = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*buffered, batch]) if buffered else batch
        group_starts = find_run_boundaries(*(values(batch, key) for key in keys))[:-1]
        yield from _split_batch(batch, group_starts, column, size)
        buffered = [batch.slice(group_starts[-1])]
    yield from buffered


def _split_batch(
    batch: pa.RecordBatch, boundaries: np.ndarray, column: str, size: int
) -> Iterator[pa.RecordBatch]:
    length_fn = (
        pc.list_value_length
        if pa.types.is_list(batch[column].type)
        else pc.binary_length
    )
    start_offsets = lengths_to_offsets(length_fn(batch[column]).to_numpy())[
        boundaries[:-1]
    ]
    for start, end in pairwise(boundaries[find_run_boundaries(start_offsets // size)]):
        yield batch.slice(start, end - start)
