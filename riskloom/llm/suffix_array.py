"""Suffix array construction within one task, using bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np

from riskloom.llm.arrays import find_run_offsets
from riskloom.llm.texts import sliding_uint64_view

_PREFIX_BYTES = 8
_CHUNK_SIZE = 1 << 15


class SuffixArray:
    """The suffixes of `data`, sorted by at least their first `depth` bytes.

    Suffixes with the same first eight bytes form the initial buckets. A suffix's bucket pointer is the array
    index at which its bucket starts. A bucket whose suffixes share their first `offset` bytes is split by sorting
    on the pointers of the suffixes that start `offset` bytes later. Buckets are refined in chunks and their
    pointers are updated immediately, so each chunk benefits from the refinement of earlier chunks.
    """

    def __init__(self, data: bytes, depth: int) -> None:
        self._depth = depth
        self._grams = sliding_uint64_view(data + bytes(_PREFIX_BYTES - 1), ">").astype(
            np.uint64
        )
        self.suffixes = np.argsort(self._grams).astype(np.int32)
        # The extra pointer is a sentinel for the empty suffix, which sorts first.
        self._pointers = np.full(len(data) + 1, -1, np.int32)
        unsorted = self._split(
            np.arange(len(data), dtype=np.int32),
            self.suffixes,
            self._grams[self.suffixes],
        )
        offset = _PREFIX_BYTES
        while offset < depth and len(unsorted):
            unsorted = np.concatenate(
                [self._refine(chunk, offset) for chunk in self._slabs(unsorted)]
            )
            offset *= 2

    def _slabs(self, indices: np.ndarray) -> list[np.ndarray]:
        """Split suffix array indices into chunks aligned to bucket boundaries."""
        bucket_starts = self._pointers[self.suffixes[indices[_CHUNK_SIZE::_CHUNK_SIZE]]]
        return np.split(indices, np.searchsorted(indices, bucket_starts))

    def _refine(self, indices: np.ndarray, offset: int) -> np.ndarray:
        suffixes = self.suffixes.take(indices)
        next_pointers = self._pointers.take(suffixes + offset, mode="clip")
        keys = (self._pointers.take(suffixes).astype(np.int64) << 32) + next_pointers
        order = np.argsort(keys, kind="stable")
        self.suffixes[indices] = suffixes = suffixes[order]
        return self._split(indices, suffixes, keys[order])

    def _split(
        self, indices: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Create a bucket for each run of equal keys and return the indices in buckets with multiple suffixes."""
        bucket_offsets = find_run_offsets(keys)
        sizes = np.diff(bucket_offsets)
        self._pointers[suffixes] = np.repeat(indices[bucket_offsets[:-1]], sizes)
        return np.delete(indices, bucket_offsets[:-1][sizes == 1])

    def equal_prefix_bounds(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the start offset of each run of suffixes sharing a `depth`-byte prefix, followed by `len(suffixes)`.

        The suffixes must be sorted and at least `depth` bytes long.
        """
        is_boundary = np.zeros(len(suffixes) + 1, bool)
        bucket_offsets = find_run_offsets(self._pointers.take(suffixes))
        is_boundary[bucket_offsets] = True
        # Merge adjacent buckets that differ only after the first `depth` bytes.
        merge_candidates = bucket_offsets[1:-1]
        unused_bits = 8 * max(_PREFIX_BYTES - self._depth, 0)
        for offset in (
            max(self._depth - _PREFIX_BYTES, 0),
            *range(0, self._depth - _PREFIX_BYTES, _PREFIX_BYTES),
        ):
            diff_bits = self._grams.take(
                suffixes[merge_candidates] + offset
            ) ^ self._grams.take(suffixes[merge_candidates - 1] + offset)
            merge_candidates = merge_candidates[diff_bits >> unused_bits == 0]
        is_boundary[merge_candidates] = False
        return np.flatnonzero(is_boundary)
