from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import key_counts
from riskloom.llm.arrays import mix64
from riskloom.llm.jaccard import find_near_duplicate_groups
from riskloom.llm.key_counts import KeyOccurrences, map_with_key_counts
from riskloom.llm.repeats import remove_repeats
from riskloom.llm.tasks import select_id_and_text
from riskloom.workspace import materialise
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.llm.test_jaccard import brute_force_duplicate_groups
from tests.llm.test_repeats import remove_repeats_reference

_rng = random.Random(0)
# Each document is a list of numbers. 0 is a hot key that appears in every non-empty document.
NUMBERS = {
    doc_id: [0, *_rng.choices(range(20_000), k=40)] for doc_id in range(1, 400)
} | {400: []}


@pytest.fixture
def relays(monkeypatch):
    monkeypatch.setattr(key_counts, "_MOST_SHARDS_WITHOUT_RELAYS", 0)


def count_numbers(spark, monkeypatch):
    """Return each number occurrence with its total count and minimum doc ID, plus the intermediate message tables."""
    monkeypatch.setattr(key_counts, "_BLOCK_BYTES", 1200)
    monkeypatch.setattr(key_counts, "_SHARD_KEYS", 200)
    message_dfs = []

    def parse_occurrences(block):
        pairs = [
            (row["doc_id"], int(word))
            for row in block.to_pylist()
            for word in row["text"].split()
        ]
        return np.array(pairs, np.int64).reshape(-1, 2).T

    def extract_keys(block):
        doc_ids, numbers = parse_occurrences(block)
        return KeyOccurrences(
            mix64(numbers.astype(np.uint64)), tags=doc_ids.astype(np.uint32)
        )

    def attach_totals(block, totals):
        columns = [*parse_occurrences(block), *totals.of(extract_keys(block).hashes)]
        return pa.table(
            [column.astype(np.int64) for column in columns],
            ["doc_id", "number", "total", "first"],
        )

    def materialise_and_record(df):
        message_dfs.append(materialise(df, "test"))
        return message_dfs[-1]

    rows = [
        (doc_id, " ".join(map(str, numbers))) for doc_id, numbers in NUMBERS.items()
    ]
    schema = "doc_id bigint, number bigint, total bigint, first bigint"
    texts_df = select_id_and_text(make_documents_df(spark, rows), "doc_id", "text")
    return (
        map_with_key_counts(
            texts_df, extract_keys, 6, attach_totals, schema, materialise_and_record
        ),
        message_dfs,
    )


@pytest.mark.parametrize("most_direct", [0, 1000])
def test_totals_and_min_tags_are_correct_with_and_without_relays(
    spark, monkeypatch, most_direct
):
    monkeypatch.setattr(key_counts, "_MOST_SHARDS_WITHOUT_RELAYS", most_direct)
    pairs = [
        (doc_id, number) for doc_id, numbers in NUMBERS.items() for number in numbers
    ]
    totals = Counter(number for _, number in pairs)
    min_doc_ids = {number: doc_id for doc_id, number in reversed(pairs)}
    expected = [
        (doc_id, number, totals[number], min_doc_ids[number] * (totals[number] > 1))
        for doc_id, number in pairs
    ]
    counts_df, _ = count_numbers(spark, monkeypatch)
    assert collect_sorted_by_id(counts_df, "number", "total", "first") == sorted(
        expected, key=repr
    )


def test_relays_limit_fan_out_and_fan_in(spark, monkeypatch, relays):
    _, message_dfs = count_numbers(spark, monkeypatch)
    for messages_pdf in (df.toPandas() for df in message_dfs):
        for column in ("asker", "asked"):
            assert (
                messages_pdf[column].nunique() > 80
                and messages_pdf[column].value_counts().max() <= 11
            )


def test_relays_do_not_change_near_duplicate_or_repeat_results(spark, relays):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            apply_random_edits(generate_text(seed % 40, 200), seed, seed % 7)
            for seed in range(100)
        ),
    ]
    rows = list(enumerate(texts))
    expected_groups = [
        (doc_id, component_id)
        for doc_id, *_, component_id in brute_force_duplicate_groups(rows, 5, 0.8)
    ]
    assert (
        collect_sorted_by_id(
            find_near_duplicate_groups(make_documents_df(spark, rows)), "component_id"
        )
        == expected_groups
    )
    expected_texts = [
        (doc_id, kept_bytes)
        for doc_id, *_, kept_bytes in remove_repeats_reference(rows, 50)
    ]
    assert collect_sorted_by_id(
        remove_repeats(make_documents_df(spark, rows)), "kept"
    ) == sorted(expected_texts, key=repr)


def test_relays_handle_texts_without_keys(spark, relays):
    assert collect_sorted_by_id(
        remove_repeats(make_documents_df(spark, [(1, None), (2, "x")])), "kept"
    ) == [(1, b""), (2, b"x")]
