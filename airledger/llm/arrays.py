"""NumPy helpers for ragged arrays: many short lists stored contiguously in one flat array.

The ``bounds`` of such an array are each list's start offset, followed by the last one's end offset.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd multipliers of the SplitMix64 generator, which diffuse every input bit across the result.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)

_CACHE_LINE_BYTES = 64


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the bounds of lists with the given lengths."""
    bounds = np.concatenate([[0], lengths], dtype=np.int64, casting="unsafe")
    return np.cumsum(bounds, out=bounds)


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    if not lengths.all():
        starts = starts[lengths > 0]
        lengths = lengths[lengths > 0]
    bounds = lengths_to_bounds(lengths)
    # Consecutive values differ by one, except at the start of each range.
    deltas = np.ones(bounds[-1], np.int64)
    deltas[bounds[1:-1]] = starts[1:] - starts[:-1] - lengths[:-1] + 1
    deltas[:1] = starts[:1]
    return np.cumsum(deltas, out=deltas)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose weight, excluding the last row, is below ``limit``."""
    split_points = np.flatnonzero(np.diff(lengths_to_bounds(weights)[:-1] // limit)) + 1
    return itertools.starmap(
        slice, itertools.pairwise([0, *split_points.tolist(), len(weights)])
    )


def aligned_zeros(shape: tuple[int, ...], dtype: str) -> np.ndarray:
    """Return cache-line-aligned zeros, so a random row read touches as few lines as possible."""
    num_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.zeros(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return buffer[offset : offset + num_bytes].view(dtype).reshape(shape)


def add_rows(
    table: np.ndarray, row_indices: np.ndarray, increments: np.ndarray
) -> None:
    """Compute ``table[row_indices] += increments``, much faster by copying each row as one value."""
    row_dtype = np.dtype((np.void, table.shape[1] * table.itemsize))
    sums = table.take(row_indices, axis=0)
    sums += increments
    table.view(row_dtype).put(row_indices, sums.view(row_dtype))


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Update each 64-bit sequence hash with one more element."""
    mixed = (hashes * _STEP + np.asarray(values, np.uint64)) * _SCRAMBLE
    return mixed ^ (mixed >> np.uint64(29))


def pack_ints(values: np.ndarray) -> bytes:
    """Pack integers from 0 to 2 ** 31 - 1, using the smallest byte width that fits the largest."""
    byte_width = max(1, math.ceil(int(values.max()).bit_length() / 8))
    return b"".join(
        (values >> 8 * byte_index).astype(np.uint8).tobytes()
        for byte_index in range(byte_width)
    )


def unpack_ints(data: np.ndarray, count: int) -> np.ndarray:
    """Unpack ``count`` integers from the bytes produced by ``pack_ints``."""
    values = np.zeros(count, np.int32)
    for byte_plane in data.reshape(-1, count)[::-1]:
        values <<= 8
        values |= byte_plane
    return values


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return an Arrow binary array with one value per list, holding its elements' bytes."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def from_binary(column: pa.Array, dtype: str | type) -> tuple[np.ndarray, np.ndarray]:
    """Return the elements and bounds of a binary or string column that has no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    byte_bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_bounds[0] : byte_bounds[-1]
    ].view(dtype)
    return values, (byte_bounds - byte_bounds[0]) // values.itemsize
