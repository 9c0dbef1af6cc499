"""Language identification with a bit-sliced Bloom filter of byte n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters share the same hash functions and are
stored bit-sliced, so a single lookup returns a bitmask of all languages that contain an n-gram. Hits are counted
per text and language and corrected for each filter's false positive rate. The predicted language is the one that
matches the largest fraction of the text's n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sql_text import array_literal
from riskloom.llm.arrays import find_run_offsets, mix64
from riskloom.llm.tasks import named, prepare_workers, with_text_results
from riskloom.llm.texts import (
    ALPHABETIC,
    LOW_BYTE_MASKS,
    SPACE,
    TextBuffer,
    sliding_uint64_view,
    slice_by_bytes,
)
from riskloom.workspace import scratch_tables

UNDETERMINED = "und"

_NGRAM_SIZES = (3, 5)
# Odd multipliers, one per hash function.
_BLOOM_HASH_MULTIPLIERS = mix64(np.arange(2, dtype=np.uint64)) | 1
_BATCH_BYTES = 1 << 16
_MAX_BUFFERED_COUNTS = 1 << 20
_MASK_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the integer-encoded n-grams of all lowercased, space-padded words, and the n-gram count per text.

    Results are yielded in chunks of bounded size, regardless of text length.
    """
    texts = TextBuffer.of(pc.utf8_lower(column))
    data = texts.data.translate(ALPHABETIC)
    windows = sliding_uint64_view(data)
    in_word = np.frombuffer(data, np.uint8) != SPACE
    text_offsets = np.append(texts.starts - 1, len(data))
    for start in range(0, len(windows), _BATCH_BYTES):
        chunk = np.ascontiguousarray(windows[start : start + _BATCH_BYTES])
        for size in _NGRAM_SIZES:
            interior_masks = (
                in_word[start + offset :][: len(chunk)] for offset in range(1, size - 1)
            )
            positions = np.flatnonzero(np.logical_and.reduce(list(interior_masks)))
            yield chunk.take(positions) & LOW_BYTE_MASKS[size], np.diff(
                np.searchsorted(positions, text_offsets - start)
            )


def _slots(ngrams: np.ndarray, slot_bits: int) -> Iterator[np.ndarray]:
    mixed = ngrams ^ (ngrams << 23)
    return (
        (mixed * multiplier >> (64 - slot_bits)).view(np.int64)
        for multiplier in _BLOOM_HASH_MULTIPLIERS
    )


def _merge_partial_counts(partial_counts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(partial_counts).group_by(
        ["language", "gram"], use_threads=False
    )
    return grouped.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language, pre-aggregated within the task using a bounded buffer."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            for docs in slice_by_bytes(
                batch.filter(pc.equal(batch["language"], language)), "text"
            ):
                ngrams = np.sort(
                    np.concatenate([chunk for chunk, _ in _grams(docs["text"])])
                ).view(np.int64)
                run_offsets = find_run_offsets(ngrams)
                columns = [
                    pa.repeat(language, len(run_offsets) - 1),
                    ngrams[run_offsets[:-1]],
                    np.diff(run_offsets),
                ]
                buffer.append(pa.table(columns, ["language", "gram", "count"]))
                buffered_rows += len(run_offsets)
        if buffered_rows > _MAX_BUFFERED_COUNTS:
            yield from _merge_partial_counts(buffer).to_batches()
            buffer, buffered_rows = [], 0
    yield from _merge_partial_counts(buffer).to_batches() if buffer else ()


def _build_bloom_filter(slot_bits: int, ngrams: pa.Table) -> pa.Table:
    bits = np.zeros(1 << slot_bits, bool)
    for slots in _slots(ngrams["gram"].to_numpy().view(np.uint64), slot_bits):
        bits[slots] = True
    return pa.table(
        {"language": ngrams["language"][:1], "bits": [np.packbits(bits).tobytes()]}
    )


@dataclass(frozen=True)
class LanguageFilter:
    """Language classifier backed by a bit-sliced Bloom filter.

    Bit `i` of each byte in `planes[p]` belongs to language `8 * p + i`. Languages are sorted by the amount of
    training text, descending.
    """

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
        min_rate: float = 2e-6,
        min_share_of_highest: float = 0.25,
        slot_bits: int = 20,
        max_languages: int = 512,
    ) -> LanguageFilter:
        """Fit the filter on the full text of all rows with a language label. Duplicate rows are counted each time.

        An n-gram is added to a language's filter if its relative frequency in that language is at least
        `min_rate`, which bounds the number of n-grams, and at least `min_share_of_highest` of its highest
        frequency in any language, which excludes quotations from other languages. The filter uses `2 ** slot_bits`
        bits per language. Null texts and texts without words are ignored.

        Raises `ValueError` if there are more than `max_languages` languages.
        """
        prepare_workers(docs.sparkSession)
        labelled = docs.select(
            *(named(name).cast("string") for name in (language_column, text_column))
        )
        partial_counts = (
            labelled.toDF("language", "text")
            .dropna()
            .mapInArrow(_count_ngrams, "language string, gram bigint, count bigint")
        )
        with scratch_tables(docs.sparkSession, "language") as store:
            counts = store(
                partial_counts.groupBy("language", "gram").agg(
                    F.sum("count").alias("count")
                )
            )
            sizes = counts.groupBy("language").agg(F.sum("count").alias("size"))
            totals = dict(
                sizes.orderBy(F.desc("size"), "language")
                .limit(max_languages + 1)
                .collect()
            )
            if len(totals) > max_languages:
                raise ValueError(
                    f"{language_column} has more than {max_languages} values; raise max_languages"
                )
            totals_map = F.map_from_arrays(
                array_literal(totals, "string"),
                array_literal(totals.values(), "bigint"),
            )
            rates = counts.withColumn(
                "rate", F.col("count") / totals_map[F.col("language")]
            ).where(f"rate >= {min_rate}")
            with_max_rate = rates.withColumn(
                "highest", F.max("rate").over(Window.partitionBy("gram"))
            )
            by_language = with_max_rate.where(
                F.col("rate") >= min_share_of_highest * F.col("highest")
            ).groupBy("language")
            filters_df = by_language.applyInArrow(
                lambda ngrams: _build_bloom_filter(slot_bits, ngrams),
                "language string, bits binary",
            )
            filters = dict(filters_df.collect())
        return cls._slice(
            tuple(totals),
            [filters.get(language, b"") for language in totals],
            slot_bits,
        )

    @classmethod
    def _slice(
        cls, languages: tuple[str, ...], filters: Sequence[bytes], slot_bits: int
    ) -> LanguageFilter:
        planes = np.zeros((-(-len(languages) // 8), 1 << slot_bits), np.uint8)
        fp_rates = np.zeros(len(languages))
        for index, packed in enumerate(filters):
            bits = np.unpackbits(np.frombuffer(packed, np.uint8))[: 1 << slot_bits]
            planes[index // 8, : len(bits)] |= bits << (index % 8)
            fp_rates[index] = (np.count_nonzero(bits) / (1 << slot_bits)) ** len(
                _BLOOM_HASH_MULTIPLIERS
            )
        return cls(languages, planes, fp_rates)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        hits = np.zeros((len(texts), len(self.planes), 8))
        totals = np.zeros((len(texts), 1))
        for ngrams, counts in _grams(texts):
            slots_by_hash = list(_slots(ngrams, self.planes.shape[1].bit_length() - 1))
            nonempty_rows = np.flatnonzero(counts)
            bin_offsets = np.repeat(
                256 * np.arange(len(nonempty_rows)), counts[nonempty_rows]
            )
            totals[:, 0] += counts
            for plane_index, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce(
                    [plane.take(slots) for slots in slots_by_hash]
                )
                mask_counts = np.bincount(
                    bin_offsets + masks, minlength=256 * len(nonempty_rows)
                )
                hits[nonempty_rows, plane_index] += (
                    mask_counts.reshape(-1, 256) @ _MASK_TO_BITS
                )
        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            totals, 1
        )
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)

    def _decide(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        scores = self.shares(texts)
        label_indices = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        return (
            pa.array([*self.languages, UNDETERMINED]).take(label_indices),
            scores.max(axis=1) * has_letter,
        )

    def predict(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add the predicted language as `lang_pred` and the fraction of matching n-grams as `score`.

        Predictions use the full text and no other column. Null texts and texts without letters get `und` with
        score 0, as do all texts if the model has no languages. Ties go to the language with more training text.
        All rows, including duplicates, are preserved in order, and existing output columns are overwritten.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        result_schema = "lang_pred string, score double"
        return with_text_results(
            docs, text_column, lambda texts: model.value._decide(texts), result_schema
        )
