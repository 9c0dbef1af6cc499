"""Benchmark decontamination: flag documents that overlap with the items of an evaluation set."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    SPANS_TYPE,
    distinct,
    expand_segments,
    build_list_array,
    merge_spans,
    find_run_offsets,
    build_span_array,
)
from riskloom.llm.tasks import named, with_text_results
from riskloom.llm.texts import ALPHANUMERIC, ROW_BYTES, TextBuffer, Words
from riskloom.llm.wu_manber import Matcher
from riskloom.operators.reshape import union_all
from riskloom.workspace import materialise

_LOW_32_BITS_MASK = 0xFFFFFFFF
_COVERED_WORDS_SQL = """aggregate(
    hit_spans,
    named_struct('words', 0L, 'reached', 0L),
    (seen, span) -> named_struct(
        'words', seen.words + greatest(span.end - greatest(span.start, seen.reached), 0L),
        'reached', greatest(span.end, seen.reached)),
    seen -> seen.words)"""


@dataclass(frozen=True)
class _WindowIndex:
    """Index of the distinct word windows of one length. Window `i` occurs in `items[bounds[i]:bounds[i + 1]]`."""

    matcher: Matcher
    items: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, words: Words, word_codes: np.ndarray, items: np.ndarray, length: int
    ) -> _WindowIndex:
        item_indices, offsets = expand_segments(words.counts[items] - length + 1)
        starts = words.bounds[items[item_indices]] + offsets
        order = np.lexsort([word_codes[starts + step] for step in range(length)])
        bounds = find_run_offsets(
            *(word_codes[starts[order] + step] for step in range(length))
        )
        return cls(
            Matcher(words, starts[order[bounds[:-1]]], length),
            items[item_indices[order]],
            bounds,
        )


class _BenchmarkIndex:
    """Search index over a subset of the benchmark items, with one matcher per window length."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = TextBuffer.of(items["text"]).words(ALPHANUMERIC)
        word_codes = (
            words.take(np.arange(len(words))).dictionary_encode().indices.to_numpy()
        )
        lengths = np.minimum(words.counts, window)
        self._ids = items["item_id"].combine_chunks()
        self._windows = [
            _WindowIndex.of(
                words, word_codes, np.flatnonzero(lengths == length), length
            )
            for length in distinct(lengths[lengths > 0]).tolist()
        ]

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return the word count, matched word spans and matching item ids for each text."""
        words = TextBuffer.of(texts).words(ALPHANUMERIC)
        hashes = words.hashes()
        matches = [(np.empty(0, np.int64),) * 3]
        for window_index in self._windows:
            positions, patterns = window_index.matcher.search(words, hashes)
            hits = distinct(
                (np.searchsorted(words.bounds, positions, "right") - 1) << 32 | patterns
            )
            starts_by_hit = window_index.bounds[hits & _LOW_32_BITS_MASK]
            ends = window_index.bounds[(hits & _LOW_32_BITS_MASK) + 1]
            hit_indices, item_offsets = expand_segments(ends - starts_by_hit)
            row_items = (
                hits[hit_indices] & ~_LOW_32_BITS_MASK
                | window_index.items[starts_by_hit[hit_indices] + item_offsets]
            )
            matches.append(
                (positions, positions + window_index.matcher.length, row_items)
            )
        starts, ends, row_items = map(np.concatenate, zip(*matches))
        (starts, ends), row_items = merge_spans(starts, ends - 1), distinct(row_items)
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        spans = build_span_array(
            starts - words.bounds[rows], ends + 1 - words.bounds[rows], rows, len(texts)
        )
        return (
            words.counts,
            spans,
            build_list_array(
                self._ids.take(row_items & _LOW_32_BITS_MASK),
                row_items >> 32,
                len(texts),
            ),
        )


def _scan_documents(
    docs: DataFrame, text_column: str, index: Broadcast[_BenchmarkIndex]
) -> DataFrame:
    result_schema = f"n_words bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"
    scanned_df = with_text_results(
        docs, text_column, lambda texts: index.value.scan(texts), result_schema
    )
    return scanned_df.withColumn(
        "item_ids", F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    )


def _materialize_hits(
    texts_df: DataFrame, index: Broadcast[_BenchmarkIndex]
) -> DataFrame:
    """Materialize the scan results for texts with at least one hit, then destroy the broadcast index."""
    hits_df = materialise(
        _scan_documents(texts_df, "text", index)
        .where("size(hit_spans) > 0")
        .drop("text"),
        "hits",
    )
    index.destroy()
    return hits_df


def _merge_pass_hits(
    scanned_df: DataFrame, join_key: Column, hit_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Merge the materialized hits from the other passes into `scanned_df`."""
    aggregations = (
        F.flatten(F.collect_set(name)).alias(name) for name in ("hit_spans", "item_ids")
    )
    # Alias the join key and hits to output column names, which are overwritten anyway, to avoid name collisions.
    hits_df = (
        union_all(hit_dfs)
        .groupBy(F.col("key").alias("n_items"))
        .agg(F.struct(*aggregations).alias("n_hit"))
    )
    joined_df = (
        scanned_df.drop("n_hit")
        .withColumn("n_items", join_key)
        .join(hits_df, "n_items", "left")
        .drop("n_items")
    )
    return joined_df.withColumns(
        {
            name: F.sort_array(
                F.array_union(name, F.coalesce(f"n_hit.{name}", F.array()))
            )
            for name in ("hit_spans", "item_ids")
        }
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    words_per_hit: int = 20,
    text_column: str = "text",
    item_columns: tuple[str, str] = ("item_id", "text"),
    pass_bytes: int = 8 << 20,
    id_column: str = "doc_id",
) -> DataFrame:
    """Flag documents whose word n-grams overlap with the benchmark.

    The full text of each document is searched for every `window`-word n-gram of every item. Items shorter than
    `window` must match in full. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lowercased.

    Adds `n_words`, `hit_spans` (half-open spans of matched words), `n_hit` (number of words in those spans),
    `item_ids` (sorted, as strings), `n_items` (number of those ids) and `contaminated` (true if at least one in
    `words_per_hit` words is matched).

    An index over about `pass_bytes` of items is broadcast, so the documents are not shuffled. A larger benchmark
    needs one extra scan per additional `pass_bytes`. The extra passes materialize only their hits, which are
    joined back once on the text digest. If present, `id_column` is added to the join key to avoid skew from
    duplicate texts.

    Null or empty texts have no words. Items without words match nothing, items with a null id match but are left
    out of `item_ids`, and duplicate items count once. All document rows are preserved, including duplicates, and
    existing columns with the output names are overwritten. An empty benchmark flags no documents.
    """
    items_df = benchmark.select(
        *(named(name).cast("string") for name in item_columns)
    ).toDF("item_id", "text")
    items_df = items_df.where("text IS NOT NULL").distinct()
    num_passes = math.ceil(
        (items_df.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1)
        / pass_bytes
    )
    shards = (
        items_df.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes)) == i)
        for i in range(num_passes)
    )
    indexes = (
        docs.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(shard.toArrow(), window)
        )
        for shard in shards
    )
    scanned_df = _scan_documents(docs, text_column, next(indexes))
    if num_passes > 1:
        doc_id = named(id_column) if id_column in docs.columns else F.lit(0)
        join_key = F.struct(
            doc_id.alias("id"),
            F.sha2(named(text_column).cast("string"), 256).alias("digest"),
        )
        texts_df = docs.select(join_key.alias("key"), named(text_column).alias("text"))
        scanned_df = _merge_pass_hits(
            scanned_df,
            join_key,
            (_materialize_hits(texts_df, index) for index in indexes),
        )
    counts_df = scanned_df.withColumns(
        {
            "n_hit": F.expr(_COVERED_WORDS_SQL),
            "n_items": F.size("item_ids").cast("long"),
        }
    )
    return counts_df.withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND {words_per_hit} * n_hit >= n_words")
    )
