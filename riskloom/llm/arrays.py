"""NumPy helpers for ragged and sorted arrays, and for serialising them to and from binary columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 mixing function, a fixed pseudo-random permutation."""
    mixed = values + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return one hash for each sliding window of `window_size` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += hashes[offset : offset + num_windows]
    return mix64(window_hashes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by their total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment sizes, return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows that are equal in all columns, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    is_boundary[[0, -1]] = True
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    is_duplicate = sorted_values[1:] == sorted_values[:-1]
    return (
        sorted_values[np.append(True, ~is_duplicate)]
        if is_duplicate.any()
        else sorted_values
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return their starts and ends in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose rows hold the raw bytes of `values` between consecutive offsets."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.tobytes())],
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a column built by `pack`."""
    rows = column.to_pylist()
    sizes = np.fromiter(map(len, rows), np.int64, len(rows)) // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(rows), dtype), sizes_to_offsets(sizes)


def build_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Build a list column by grouping values by row index. `row_indices` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def build_span_array(
    starts: np.ndarray, ends: np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Build a `SPANS_TYPE` column by grouping spans by row index."""
    return build_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        row_indices,
        num_rows,
    )


SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
