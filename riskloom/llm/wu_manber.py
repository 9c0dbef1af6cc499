"""Wu-Manber multi-pattern matching (Wu and Manber, 1994), applied to words instead of characters."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from riskloom.llm.arrays import GOLDEN_GAMMA, expand_segments, mix64
from riskloom.llm.texts import Words

_STRIPE_WORDS = 128
_SLOTS_PER_PATTERN_BITS = 4


def _hash_windows(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of `length` words beginning at each position in `starts`."""
    window_hashes = hashes.take(starts)
    for offset in range(1, length):
        window_hashes = window_hashes * GOLDEN_GAMMA + hashes.take(starts + offset)
    return mix64(window_hashes)


@dataclass(frozen=True)
class _BlockHasher:
    """Hashes windows of `length` words into `2 ** bits` slots by their last `block` words."""

    length: int
    block: int
    bits: int

    def slots(
        self, hashes: np.ndarray, starts: np.ndarray, shift: int = 0
    ) -> np.ndarray:
        """Return the hash slot of the block ending `shift` words before the end of each window."""
        block_hashes = _hash_windows(
            hashes, starts + (self.length - self.block - shift), self.block
        )
        return (block_hashes >> (64 - self.bits)).view(np.int64)

    def bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return sort keys that order windows by suffix bucket, then by the hash of the full window."""
        return self.slots(hashes, starts) << 32 | (
            _hash_windows(hashes, starts, self.length) >> 32
        ).view(np.int64)


class Matcher:
    """Searches for patterns of `length` words, defined by their word offsets `starts` in `source`."""

    def __init__(self, source: Words, starts: np.ndarray, length: int) -> None:
        hashes = source.hashes()
        bits = max(len(starts).bit_length() + _SLOTS_PER_PATTERN_BITS, 16)
        self.length = length
        self._source = source
        self._firsts = starts
        self._hashing = _BlockHasher(length, min(3, (length + 1) // 2), bits)
        max_shift = min(length - self._hashing.block + 1, 255)
        self._shifts = np.full(1 << bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._hashing.slots(hashes, starts, shift)] = shift
        keys = self._hashing.bucket_keys(hashes, starts)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return candidate match positions (zero shift). The scan is vectorized, with one cursor per stripe."""
        num_positions = max(len(hashes) - self.length + 1, 0)
        cursors = np.arange(0, num_positions, _STRIPE_WORDS)
        stripe_ends = np.minimum(cursors + _STRIPE_WORDS, num_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts.take(self._hashing.slots(hashes, cursors))
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, stripe_ends = (
                cursors[cursors < stripe_ends],
                stripe_ends[cursors < stripe_ends],
            )
        return np.concatenate(candidates)

    def search(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match that does not cross a text boundary."""
        candidates = self.stops(hashes)
        candidates = candidates[
            candidates + self.length
            <= words.bounds[np.searchsorted(words.bounds, candidates, "right")]
        ]
        keys = self._hashing.bucket_keys(hashes, candidates)
        key_starts = np.searchsorted(self._keys, keys)
        key_ends = np.searchsorted(self._keys, keys, "right")
        candidate_idx, key_offsets = expand_segments(key_ends - key_starts)
        positions = candidates[candidate_idx]
        pattern_ids = self._by_key[key_starts[candidate_idx] + key_offsets]
        for offset in range(self.length):
            is_equal = pc.equal(
                words.take(positions + offset),
                self._source.take(self._firsts[pattern_ids] + offset),
            )
            match_mask = is_equal.to_numpy(zero_copy_only=False)
            positions = positions[match_mask]
            pattern_ids = pattern_ids[match_mask]
        return positions, pattern_ids
