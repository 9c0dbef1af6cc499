"""Fixed-width bit packing of unsigned integers, least significant bit first."""

from __future__ import annotations

import numpy as np

# A group of this many values fills a whole number of 64-bit words at any bit width.
PACK_GROUP_SIZE = 64


def min_bit_width(count: int) -> int:
    """Return the minimum bit width that can represent every integer below `count`."""
    return max((count - 1).bit_length(), 1)


def pack_bits(values: np.ndarray, bit_width: int) -> bytes:
    """Pack values of up to 32 bits, zero-padding the last group. Raises if a value does not fit in `bit_width` bits."""
    if len(values) and not 0 <= values.min() <= values.max() < 1 << bit_width:
        raise ValueError(
            f"Values from {values.min()} to {values.max()} do not fit in {bit_width} bits"
        )
    groups = np.pad(values, (0, -len(values) % PACK_GROUP_SIZE)).reshape(
        -1, PACK_GROUP_SIZE
    )
    words = np.zeros((bit_width, len(groups)), "<u8")
    for position, fields in enumerate(groups.T.astype(np.uint64, order="C")):
        word_index, shift = divmod(position * bit_width, 64)
        words[word_index] |= fields << shift
        if shift + bit_width > 64:
            words[word_index + 1] |= fields >> (64 - shift)
    return np.ascontiguousarray(words.T).tobytes()


def unpack_bits(data: bytes, bit_width: int) -> np.ndarray:
    """Unpack complete groups written by `pack_bits`, including any zero padding."""
    words = np.ascontiguousarray(np.frombuffer(data, "<u8").reshape(-1, bit_width).T)
    values = np.empty((PACK_GROUP_SIZE, words.shape[1]), "<u4")
    for position in range(PACK_GROUP_SIZE):
        word_index, shift = divmod(position * bit_width, 64)
        fields = words[word_index] >> shift
        if shift + bit_width > 64:
            fields |= words[word_index + 1] << (64 - shift)
        values[position] = fields & ((1 << bit_width) - 1)
    return values.T.ravel()
