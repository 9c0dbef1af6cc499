"""Split texts into passages and encode each passage as a fixed-length feature vector."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    expand_segments,
    find_run_offsets,
    mix64,
)
from riskloom.llm.texts import NON_SPACE, TextBuffer

PASSAGE_WORDS = 64

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"()-",
    "!?",
)
_NUM_CHARACTER_CLASSES = len(_CHARACTER_CLASSES) + 1
_LENGTH_BINS = 12
_WORD_BUCKET_BITS = 6
_NUM_SCALAR_FEATURES = 5
NUM_FEATURES = (
    _NUM_CHARACTER_CLASSES**2
    + _LENGTH_BINS
    + 2**_WORD_BUCKET_BITS
    + _NUM_SCALAR_FEATURES
)


def _classify_byte(code: int) -> int:
    """Return a byte's character class. Non-ASCII bytes count as letters, and unlisted ASCII bytes as symbols."""
    matches = (
        class_id
        for class_id, chars in enumerate(_CHARACTER_CLASSES)
        if chr(code) in chars
    )
    return next(matches, len(_CHARACTER_CLASSES)) if code < 128 else 0


_BYTE_TO_CLASS = bytes(map(_classify_byte, range(256)))


def _compute_sqrt_histograms(
    sizes: np.ndarray, values: np.ndarray, num_bins: int
) -> np.ndarray:
    """Split `values` into segments of the given sizes and return the square root of each normalised histogram."""
    flat_indices = np.repeat(np.arange(0, len(sizes) * num_bins, num_bins), sizes)
    flat_indices += values
    return np.sqrt(
        np.bincount(flat_indices, minlength=len(sizes) * num_bins).reshape(-1, num_bins)
        / np.maximum(sizes, 1)[:, None]
    )


def _is_repeat_in_scope(hashes: np.ndarray, scopes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that already occurred earlier in the same scope."""
    index_bits = len(hashes).bit_length()
    keys = (hashes + mix64(scopes.view(np.uint64))) >> index_bits
    sorted_keys = np.sort(keys << index_bits | np.arange(len(hashes), dtype=np.uint64))
    is_repeat = np.ones(len(hashes), bool)
    is_repeat[
        (
            sorted_keys[find_run_offsets(sorted_keys >> index_bits)[:-1]]
            & ((1 << index_bits) - 1)
        ).view(np.int64)
    ] = False
    return is_repeat


def encode_passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with `NUM_FEATURES` features per passage, and the number of passages in each text.

    Each text is split evenly into passages of at most `PASSAGE_WORDS` words. A text with no words yields one passage.
    The features include histograms of character-class bigrams, word lengths and word hash buckets, along with
    repetition rates within the passage and against the preceding text.
    """
    texts = TextBuffer.of(column)
    words = texts.words(NON_SPACE)
    bag_sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_idx, passage_idx = expand_segments(bag_sizes)
    word_offsets = np.append(
        words.bounds[text_idx]
        + passage_idx * words.counts[text_idx] // bag_sizes[text_idx],
        len(words),
    )
    sizes = np.diff(word_offsets)
    hashes = words.hashes()

    # A passage's first character bigram starts at the byte just before the passage.
    byte_starts = texts.starts[text_idx]
    byte_starts[passage_idx > 0] = words.starts[word_offsets[:-1][passage_idx > 0]]
    char_classes = np.frombuffer(texts.data.translate(_BYTE_TO_CLASS), np.uint8)[
        : texts.ends[-1] + 1
    ]
    bigram_counts = np.diff(np.append(byte_starts - 1, texts.ends[-1]))

    word_rows = words.rows
    has_prev = np.append(False, word_rows[1:] == word_rows[:-1])[: len(words)]
    prev_hashes = np.roll(hashes, 1) * has_prev
    trigram_hashes = (
        np.roll(prev_hashes, 1) * has_prev * GOLDEN_GAMMA + prev_hashes
    ) * GOLDEN_GAMMA + hashes
    repeat_masks = (
        prev_hashes == hashes,
        _is_repeat_in_scope(hashes, expand_segments(sizes)[0]),
        _is_repeat_in_scope(trigram_hashes, word_rows),
    )
    features = [
        _compute_sqrt_histograms(
            bigram_counts,
            char_classes[:-1] * _NUM_CHARACTER_CLASSES + char_classes[1:],
            _NUM_CHARACTER_CLASSES**2,
        ),
        _compute_sqrt_histograms(
            sizes, np.minimum(words.lengths, _LENGTH_BINS) - 1, _LENGTH_BINS
        ),
        _compute_sqrt_histograms(
            sizes,
            (hashes >> (64 - _WORD_BUCKET_BITS)).view(np.int64),
            2**_WORD_BUCKET_BITS,
        ),
        *(
            np.diff(sizes_to_offsets(mask)[word_offsets]) / np.maximum(sizes, 1)
            for mask in repeat_masks
        ),
        sizes / PASSAGE_WORDS,
        1 / (1 + sizes),
    ]
    return np.column_stack(features).astype(np.float32), bag_sizes
