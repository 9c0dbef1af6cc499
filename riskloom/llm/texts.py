"""Store a batch of texts in one contiguous byte buffer for vectorised word splitting and hashing."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import (
    sizes_to_offsets,
    expand_segments,
    find_run_offsets,
    mix64,
)

Rows = TypeVar("Rows", pa.RecordBatch, pa.Table)

SPACE = ord(" ")
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Small enough for the arrays derived from a slice to fit in the CPU cache.
_SLICE_BYTES = 1 << 19
# Fixed per-row overhead, so that slices of empty texts are also bounded in size.
ROW_BYTES = 64


def _build_translation_table(separators: str) -> bytes:
    """Build a `bytes.translate` table that lowercases ASCII letters and maps separators to spaces."""
    source = string.ascii_uppercase + separators
    target = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(source.encode(), target.encode())


_ASCII = [chr(code) for code in range(128)]

# Translation tables that define the word characters. Non-ASCII characters always count as word characters.
NON_SPACE = _build_translation_table(string.whitespace)
ALPHANUMERIC = _build_translation_table(
    "".join(character for character in _ASCII if not character.isalnum())
)
ALPHABETIC = _build_translation_table(
    "".join(character for character in _ASCII if not character.isalpha())
)


def slice_by_bytes(
    rows: Rows, column: str | int, limit: int = _SLICE_BYTES
) -> Iterator[Rows]:
    """Yield consecutive row slices, each with at most `limit` bytes of text excluding its last row."""
    sizes = pc.binary_length(rows.column(column)).fill_null(0).to_numpy() + ROW_BYTES
    offsets = find_run_offsets(sizes_to_offsets(sizes)[:-1] // limit)
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield rows.slice(start, end - start)


def sliding_uint64_view(data: bytes | np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view of the uint64 starting at each byte offset, excluding the last seven offsets."""
    return np.ndarray(max(len(data) - 7, 0), f"{byte_order}u8", data, strides=(1,))


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated UTF-8 texts, with a space before each and at least eight after the last.

    Nulls are treated as empty strings.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        texts = [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(sizes + 1)
        return cls(b" ".join([b"", *texts, b" " * 8]), ends - sizes, ends)

    def __len__(self) -> int:
        return len(self.starts)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each buffer position. Padding maps to the preceding text."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return pa.array(
            [
                self.data[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
            pa.binary(),
        )

    def words(self, translation_table: bytes) -> Words:
        normalised = self.data.translate(translation_table)
        is_word_byte = np.frombuffer(normalised, np.uint8) != SPACE
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        return Words(
            normalised,
            edges,
            np.searchsorted(edges, np.append(self.starts, len(normalised))) // 2,
        )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively. Text `i` contains words `bounds[i]:bounds[i + 1]`."""

    data: bytes
    edges: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.edges) // 2

    @property
    def starts(self) -> np.ndarray:
        return self.edges[0::2]

    @property
    def lengths(self) -> np.ndarray:
        return self.edges[1::2] - self.starts

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices` as a binary array."""
        buffers = [None, pa.py_buffer(self.edges), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), max(len(self.edges) - 1, 0), buffers
        )
        return words_and_gaps.take(2 * indices)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lanes = sliding_uint64_view(self.data)
        starts = self.starts
        lengths = self.lengths
        hashes = mix64(
            lanes[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_lane_counts = (lengths[long_words] - 1) // 8
        word_idx, lane_idx = expand_segments(extra_lane_counts)
        word_idx = long_words[word_idx]
        offsets = 8 * (lane_idx + 1)
        extra_lanes = (
            lanes[starts[word_idx] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        lane_hashes = mix64(extra_lanes ^ mix64(offsets.view(np.uint64)))
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(lane_hashes, sizes_to_offsets(extra_lane_counts)[:-1])
        )
        return hashes
