"""Exact substring deduplication across documents, using a partitioned suffix array.

A window is the minimum-length substring starting at a given byte of a text. Its anchor (minimizer) is the smallest
hash among its n-grams, so identical windows have the same anchor and adjacent windows usually share one.

1. Count anchors across the corpus. Windows whose anchor occurs only once cannot be duplicates and are skipped.
2. Assign each remaining anchor a partition key (`home`), derived from one text segment that contains it.
   Consecutive anchors of a duplicated passage pick the same segment, so passages are shuffled intact and all
   copies of a window are co-located.
3. Sort the suffixes of each partition's passages by bucket-pointer refinement. Identical windows become adjacent,
   and all except those in the document with the smallest id are duplicates.
4. Anchors too frequent for one task are salted across several partition keys to limit skew. Windows that are the
   first occurrence in their partition but also occur elsewhere are compared byte for byte in a second pass.

Hashes only determine where bytes are compared, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    GOLDEN_GAMMA,
    SPANS_TYPE,
    sizes_to_offsets,
    merge_spans,
    pack,
    find_run_offsets,
    mix64,
    build_span_array,
)
from riskloom.llm.groups import with_group_statistics
from riskloom.llm.key_counts import KeyOccurrences, KeyTotals, map_with_key_counts
from riskloom.llm.suffix_array import SuffixArray
from riskloom.llm.tasks import select_id_and_text
from riskloom.llm.texts import (
    LOW_BYTE_MASKS,
    TextBuffer,
    sliding_uint64_view,
    slice_by_bytes,
)
from riskloom.workspace import Store, materialise, scratch_tables

_SEGMENT_BYTES = 512
_SORT_BYTES = 1 << 19
_HASH_CHUNK_SIZE = 1 << 15
# `edition` is a text hash that distinguishes texts sharing an id; `start` is a fragment's byte offset in its text.
_LOCATION_SCHEMA = "doc_id bigint, edition bigint, start bigint"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true inside the spans, which must be sorted and disjoint."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def _to_document_locations(
    fragments: pa.Table, texts: TextBuffer, positions: np.ndarray
) -> pa.Table:
    """Map positions in a buffer of text fragments to locations in the source documents."""
    rows = texts.rows_at(positions)
    starts = fragments["start"].to_numpy()[rows] + positions - texts.starts[rows]
    return (
        fragments.select(["doc_id", "edition"])
        .take(rows)
        .append_column("start", [starts])
    )


@dataclass(frozen=True)
class _PassagePartitioner:
    """Extracts passages that may contain duplicate windows and assigns partition keys that co-locate the copies."""

    window: int
    gram: int
    home_copies: int

    def _gram_hashes(self, lanes: np.ndarray, count: int) -> np.ndarray:
        mixed = (lanes & LOW_BYTE_MASKS[min(self.gram, 8)]) * GOLDEN_GAMMA
        mixed ^= mixed >> 29
        hashes = mixed[max(self.gram - 8, 0) :][:count] * GOLDEN_GAMMA
        for offset in range(0, self.gram - 8, 8):
            hashes += mixed[offset : offset + count]
            hashes *= GOLDEN_GAMMA
        return hashes

    def _runs(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and anchor of each run of consecutive windows that share an anchor."""
        lanes = sliding_uint64_view(texts.data)
        num_positions = max(texts.ends[-1] - self.window + 1, 0)
        start_limits = np.maximum(texts.ends - self.window + 1, texts.starts)
        is_run_start = np.zeros(len(texts.data), bool)
        is_run_start[texts.starts] = is_run_start[start_limits] = is_run_start[
            ::_HASH_CHUNK_SIZE
        ] = True
        anchors = [np.empty(0, np.uint64)]
        grams_per_window = self.window - self.gram + 1
        for start in range(0, num_positions, _HASH_CHUNK_SIZE):
            end = min(start + _HASH_CHUNK_SIZE, num_positions)
            hashes = self._gram_hashes(
                lanes[start : end + self.window], end - start + grams_per_window - 1
            )
            min_hashes = _sliding_minimum(hashes, grams_per_window)
            is_run_start[start + 1 : end] |= min_hashes[1:] != min_hashes[:-1]
            anchors.append(min_hashes[np.flatnonzero(is_run_start[start:end])])
        run_offsets = np.append(
            np.flatnonzero(is_run_start[:num_positions]), num_positions
        )
        is_full_window = _spans_to_mask(texts.starts, start_limits, len(texts.data))[
            run_offsets[:-1]
        ]
        return (
            run_offsets[:-1][is_full_window],
            run_offsets[1:][is_full_window],
            mix64(np.concatenate(anchors)[is_full_window]),
        )

    @staticmethod
    def _stretches(
        block: pa.Table, texts: TextBuffer, positions: np.ndarray
    ) -> np.ndarray:
        """Return the segment id at each position. Ids are pseudo-random across texts and sequential within a text."""
        rows = texts.rows_at(positions)
        base_ids = mix64(block["doc_id"].to_numpy().view(np.uint64)).view(np.int64)
        return (
            base_ids[rows] + (positions - texts.starts[rows]) // _SEGMENT_BYTES
        ).astype(np.uint32)

    def _anchors(self, block: pa.Table) -> KeyOccurrences:
        texts = TextBuffer.of(block["text"])
        starts, ends, anchors = self._runs(texts)
        # Periodic text can keep the same anchor for any length, so weight each run by its size in bytes.
        return KeyOccurrences(
            anchors,
            1 + (ends - starts) // _SEGMENT_BYTES,
            self._stretches(block, texts, starts),
        )

    def _cut(self, block: pa.Table, totals: KeyTotals) -> pa.Table:
        texts = TextBuffer.of(block["text"])
        starts, ends, anchors = self._runs(texts)
        counts, partition_keys = totals.of(anchors)
        starts, ends, counts, partition_keys = (
            values[counts > 1] for values in (starts, ends, counts, partition_keys)
        )
        # Round up to a power of two so that a passage stays together when its anchor counts differ slightly.
        num_salts = 2 ** np.ceil(np.log2(np.ceil(counts / self.home_copies))).astype(
            np.uint64
        )
        salts = (
            mix64(self._stretches(block, texts, starts).astype(np.uint64)) % num_salts
        )
        partition_keys = mix64((num_salts + salts) << 32 | partition_keys).view(
            np.int64
        )
        skipped_bytes = starts - sizes_to_offsets(ends - starts)[:-1]
        passage_offsets = find_run_offsets(partition_keys, skipped_bytes)
        first_runs = passage_offsets[:-1]
        last_runs = passage_offsets[1:] - 1
        passages = _to_document_locations(block, texts, starts[first_runs])
        passages = passages.append_column(
            "text", texts.pieces(starts[first_runs], ends[last_runs] + self.window - 1)
        )
        return passages.append_column(
            "home", [partition_keys[first_runs]]
        ).append_column("salted", [num_salts[first_runs] > 1])

    def passages(self, fragments: DataFrame, store: Store) -> DataFrame:
        schema = f"{_LOCATION_SCHEMA}, text binary, home bigint, salted boolean"
        bytes_per_anchor = (self.window - self.gram + 2) / 2
        return store(
            map_with_key_counts(
                fragments, self._anchors, bytes_per_anchor, self._cut, schema, store
            )
        )


def _find_repeats_in_partition(window: int, passages: pa.Table) -> pa.Table:
    """Return confirmed duplicate spans (null `text`) and spans that need a cross-partition check (with `text`)."""
    texts = TextBuffer.of(passages["text"])
    size = len(texts.data)
    doc_ids = passages["doc_id"].to_numpy()
    start_limits = texts.ends - window + 1
    is_full_window = _spans_to_mask(texts.starts, start_limits, size)
    doc_ranks = np.zeros(size, np.int32)
    doc_ranks[is_full_window] = np.repeat(
        np.searchsorted(np.sort(doc_ids), doc_ids).astype(np.int32),
        start_limits - texts.starts,
    )

    suffix_array = SuffixArray(texts.data, window)
    windows = suffix_array.suffixes[is_full_window.take(suffix_array.suffixes)]
    group_offsets = suffix_array.equal_prefix_bounds(windows)
    window_ranks = doc_ranks.take(windows)
    is_repeat = np.zeros(size, bool)
    is_repeat[windows] = window_ranks > np.repeat(
        np.minimum.reduceat(window_ranks, group_offsets[:-1]), np.diff(group_offsets)
    )
    is_salted = passages["salted"].to_numpy()
    is_unresolved = (
        _spans_to_mask(texts.starts[is_salted], start_limits[is_salted], size)
        & ~is_repeat
    )

    def mask_to_spans(mask: np.ndarray, with_text: bool) -> pa.Table:
        edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
        starts = edges[0::2]
        ends = edges[1::2] + window - 1
        text = (
            texts.pieces(starts, ends)
            if with_text
            else pa.nulls(len(starts), pa.binary())
        )
        return (
            _to_document_locations(passages, texts, starts)
            .append_column("size", [ends - starts])
            .append_column("text", text)
        )

    return pa.concat_tables(
        [mask_to_spans(is_repeat, False), mask_to_spans(is_unresolved, True)]
    )


def _find_cross_partition_repeats(
    unresolved: DataFrame, partitioner: _PassagePartitioner, store: Store
) -> DataFrame:
    """Find duplicate windows that salting split across partitions.

    Most candidates are a frequent phrase in a unique context, so counting whole-window hashes filters them out first.
    """
    window = partitioner.window
    passages = _PassagePartitioner(window, window, partitioner.home_copies).passages(
        unresolved, store
    )
    windows = passages.selectExpr(
        "*", f"explode(sequence(0, length(text) - {window})) AS offset"
    ).selectExpr(
        "doc_id",
        "edition",
        "start + offset AS start",
        f"substring(text, offset + 1, {window}) AS text",
    )
    with_first_doc = with_group_statistics(
        windows, ["text"], F.struct("doc_id", "start"), first=(F.min, "doc_id")
    )
    return with_first_doc.where("doc_id > first").selectExpr(
        "doc_id", "edition", "start", f"{window}L AS size"
    )


def _find_repeated_spans(
    texts: DataFrame, partitioner: _PassagePartitioner, store: Store
) -> DataFrame:
    passages = partitioner.passages(
        texts.withColumn("start", F.lit(0).cast("long")), store
    )
    num_partitions = math.ceil(
        (passages.agg(F.sum(F.length("text"))).first()[0] or 1) / _SORT_BYTES
    )
    grouped = passages.withColumn(
        "home", F.pmod("home", F.lit(num_partitions))
    ).groupBy("home")
    results = store(
        grouped.applyInArrow(
            lambda partition: _find_repeats_in_partition(partitioner.window, partition),
            f"{_LOCATION_SCHEMA}, size bigint, text binary",
        )
    )
    spans = results.where("text IS NULL").drop("text")
    unresolved = results.where("text IS NOT NULL").drop("size")
    return (
        spans
        if unresolved.isEmpty()
        else spans.unionByName(
            _find_cross_partition_repeats(unresolved, partitioner, store)
        )
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for docs in slice_by_bytes(batch, "text"):
            texts, spans = TextBuffer.of(docs["text"]), docs["found"]
            rows = np.repeat(
                np.arange(len(docs)), spans.value_lengths().fill_null(0).to_numpy()
            )
            offsets, sizes = (field.to_numpy() for field in spans.flatten().flatten())
            starts, ends = merge_spans(
                texts.starts[rows] + offsets, texts.starts[rows] + offsets + sizes
            )
            rows = texts.rows_at(starts)
            n_bytes = texts.ends - texts.starts
            n_removed = np.bincount(rows, ends - starts, len(docs)).astype(np.int64)
            keep_mask = _spans_to_mask(
                texts.starts, texts.ends, len(texts.data)
            ) & ~_spans_to_mask(starts, ends, len(texts.data))
            kept_bytes = pack(
                np.frombuffer(texts.data, np.uint8)[keep_mask],
                sizes_to_offsets(n_bytes - n_removed),
            )
            removed_spans = build_span_array(
                starts - texts.starts[rows], ends - texts.starts[rows], rows, len(docs)
            )
            yield pa.record_batch(
                [docs["doc_id"], n_bytes, removed_spans, kept_bytes],
                ["doc_id", "n_bytes", "removed", "kept"],
            )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    home_copies: int = 4096,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that also occurs in a document with a smaller id.

    Returns `doc_id`, `n_bytes`, the maximal `removed` spans as half-open byte offsets, and the remaining bytes as
    `kept`. Texts are processed as UTF-8 bytes, so a span boundary may split a character. Matches are found on the
    original input and never cross document boundaries. Each task sorts up to about `home_copies` copies of a passage.

    Null text is treated as empty. Texts shorter than `min_bytes` and repeats within a single text are left intact,
    and long texts are never truncated. Rows with a null id are dropped. Rows that share an id each produce an output
    row and are not deduplicated against each other. Other columns are ignored, and empty input gives an empty result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = select_id_and_text(docs, id_column, text_column).withColumn(
        "edition", F.xxhash64("text")
    )
    partitioner = _PassagePartitioner(
        min_bytes, max(min_bytes // 2 - 1, 1), home_copies
    )
    with scratch_tables(docs.sparkSession, "repeats") as store:
        grouped_spans = _find_repeated_spans(texts, partitioner, store).groupBy(
            "doc_id", "edition"
        )
        spans_by_doc = materialise(
            grouped_spans.agg(F.collect_list(F.struct("start", "size")).alias("found")),
            "repeated-spans",
        )
    texts_with_spans = texts.join(spans_by_doc, ["doc_id", "edition"], "left")
    return texts_with_spans.mapInArrow(
        _remove_spans,
        f"doc_id bigint, n_bytes bigint, removed {SPANS_TYPE}, kept binary",
    )
