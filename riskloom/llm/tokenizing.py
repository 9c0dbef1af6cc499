"""Encode batches of texts as token ids, using a tokenizer definition from the `tokenizers` library."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskloom.llm.arrays import sizes_to_offsets

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_REMEMBERED_BYTES = 48 << 20
_DECAY_FACTOR = 0.8
_TEXTS_PER_CALL = 64
_WORDS_PER_LINE = 64
_SENTINEL = "\x01"
_PROBE_TEXT = (
    " It's  a\tcafé ́,\n\n12 34 (!) ?? ΟΔΟΣ 漢 字 don 't\r\nof the\x0b-\x0cend "
)


class Encoder:
    """Produces the same token ids as running the tokenizer on each full text, without adding special tokens.

    If the tokenizer drops whitespace and never merges across it, a text's ids are the concatenated ids of its words.
    In that case each distinct word is encoded only once and frequent words are cached, which is many times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = (
            self._whole(pa.array([_PROBE_TEXT])).values
            == self._whole(pa.array(_PROBE_TEXT.split())).values
        )
        self._mark_ids = self._tokenizer.encode(_SENTINEL, add_special_tokens=False).ids
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._uses = np.empty(0, np.float32)

    @property
    def vocabulary_size(self) -> int:
        return max(self._tokenizer.get_vocab().values()) + 1

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts.slice(start, _TEXTS_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)

    def _each(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word.

        Words are joined into sentinel-delimited lines, which is twice as fast as encoding them one at a time.
        """
        line_offsets = np.append(
            np.arange(0, len(words), _WORDS_PER_LINE), len(words)
        ).astype(np.int32)
        delimited_words = pc.binary_join_element_wise(words, _SENTINEL, " ")
        ids = (
            self._whole(
                pc.binary_join(
                    pa.ListArray.from_arrays(line_offsets, delimited_words), " "
                )
            )
            .flatten()
            .to_numpy()
        )
        sentinel_positions = np.flatnonzero(np.isin(ids, self._mark_ids))
        if len(self._mark_ids) != 1 or len(sentinel_positions) != len(words):
            return self._whole(words)
        offsets = np.append(
            0, sentinel_positions - np.arange(len(sentinel_positions))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, sentinel_positions))

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of `words`, which must be distinct, encoding and caching any cache misses."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        misses = np.delete(np.arange(len(words)), word_indices[hits])
        cache_indices = np.empty(len(words), np.int64)
        cache_indices[word_indices[hits]], cache_indices[misses] = hits, len(
            self._words
        ) + np.arange(len(misses))
        new_words = words.take(misses)
        self._words, self._ids, self._uses = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._ids, self._each(new_words)]),
            np.pad(self._uses, (0, len(misses))),
        )
        self._uses[cache_indices] += 1
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        """Evict the least frequently used half of the cache and decay the remaining usage counts."""
        retained = np.argsort(self._uses, kind="stable")[(len(self._uses) + 1) // 2 :]
        self._words, self._ids, self._uses = (
            self._words.take(retained),
            self._ids.take(retained),
            self._uses[retained] * _DECAY_FACTOR,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text. Null text is treated as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self._by_words:
            ids = self._whole(texts)
            return ids.flatten().to_numpy(), sizes_to_offsets(
                ids.value_lengths().to_numpy()
            )
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            words.offsets.to_numpy()
        ].astype(np.int64)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return one encoder per Python worker, so that all of the worker's tasks share its word cache."""
    return Encoder(definition)
