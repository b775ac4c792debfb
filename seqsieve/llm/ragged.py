"""NumPy helpers for ragged arrays: variable-length lists stored contiguously in a flat array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    result = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(counts, out=result[1:])
    return result


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)``."""
    bounds = offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each list, or 0 for an empty list."""
    result = np.zeros(
        len(counts), dtype=np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = counts > 0
    result[non_empty] = np.add.reduceat(
        values, offsets(counts)[:-1][non_empty], dtype=result.dtype
    )
    return result


def chunk_slices(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield contiguous slices whose total weight, excluding the first item, is within ``budget``."""
    starts = np.flatnonzero(np.diff(offsets(weights)[1:] // budget, prepend=-1))
    for start, end in pairwise([*starts.tolist(), len(weights)]):
        yield slice(start, end)


def to_lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), values)


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and lengths of a numeric Arrow list array. Null lists count as empty."""
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()


def join_lists(lists: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups whose sizes are given by ``counts``."""
    return to_lists(lists.flatten(), sums(lists.value_lengths().to_numpy(), counts))


def interleave(is_first: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Interleave arrays, taking the next value from ``first`` if ``is_first``, else ``second``."""
    indices = (
        np.where(is_first, is_first.cumsum(), len(first) + (~is_first).cumsum()) - 1
    )
    return pa.concat_arrays([first, second]).take(indices)


def to_binary(data: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array whose value ``i`` packs ``counts[i]`` items of ``data``."""
    bounds = pa.array(offsets(counts) * data.itemsize, pa.int32())
    buffers = [None, bounds.buffers()[1], pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def from_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and byte lengths of an Arrow string array, which must have no nulls."""
    _, bounds, data = strings.buffers()
    bounds = np.frombuffer(bounds, np.int32, len(strings) + 1, 4 * strings.offset)
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.record_batch(fields).to_struct_array()
