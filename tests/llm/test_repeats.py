from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.repeats import remove_repeats
from riskloom.llm.suffix_array import SuffixArray
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
)


def remove_repeats_reference(rows, window_size):
    texts = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    )
    first_doc_by_window, expected = {}, []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    text[start : start + window_size], doc_id
                )
                < doc_id
            ):
                duplicate_mask[start : start + window_size] = b"\1" * window_size
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        expected.append(
            (
                doc_id,
                len(text),
                [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
                deduplicated,
            )
        )
    return sorted(expected)


def remove_repeats_spark(docs_df, window_size, **options):
    rows = remove_repeats(docs_df, window_size, **options).collect()
    return sorted(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


def assert_sorted_and_grouped(data, depth):
    suffix_array = SuffixArray(data, depth)
    assert np.array_equal(np.sort(suffix_array.suffixes), np.arange(len(data)))
    window_starts = suffix_array.suffixes[suffix_array.suffixes <= len(data) - depth]
    prefixes = [data[start : start + depth] for start in window_starts]
    assert prefixes == sorted(prefixes)
    boundaries = [i for i in range(1, len(prefixes)) if prefixes[i] != prefixes[i - 1]]
    assert suffix_array.equal_prefix_bounds(window_starts).tolist() == sorted(
        {0, *boundaries, len(prefixes)}
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"abababababab", b"\0" * 9]), max_size=60
    ),
    st.integers(1, 50),
)
def test_suffixes_are_sorted_up_to_depth(fragments, depth):
    assert_sorted_and_grouped(b"".join(fragments), depth)


def test_pointer_updates_from_earlier_batches_do_not_split_equal_windows():
    original = generate_text(0, 300)
    assert_sorted_and_grouped(
        " ".join(apply_random_edits(original, seed, 9) for seed in range(90)).encode(),
        50,
    )


@pytest.mark.parametrize("size", [50, 7])
def test_removed_spans_match_reference_implementation(spark, size):
    rng = random.Random(1)
    long_text = generate_text(1, 100_000)
    passage = "".join(map(chr, range(40, 120)))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(long_text, 0, 4000),
        passage,
        passage[:30],
        passage[30:],
    ]
    texts += [
        f"{generate_text(length, 20)}~{passage[:length]}~{generate_text(-length, 9)}"
        for length in (49, 50, 51)
    ]
    texts += [
        generate_text(5, 30) * 4,
        *(
            apply_random_edits(generate_text(seed // 3, 90), seed, 3)
            for seed in range(30, 60)
        ),
    ]
    rows = [*zip(rng.sample(range(-500, 500), len(texts)), texts), (None, long_text)]
    rows += [
        (900, generate_text(70, 40)),
        (900, generate_text(70, 40)),
        (900, passage + generate_text(70, 40)),
    ]
    assert remove_repeats_spark(
        make_documents_df(spark, rows, "start edition kept found"), size
    ) == remove_repeats_reference(rows, size)


def test_skewed_passages_match_reference_implementation(spark):
    shared_line = generate_text(0, 14)
    texts = [
        f"{generate_text(seed % 40, 6)} {shared_line} {generate_text(seed % 7, 6)}"
        for seed in range(120)
    ]
    texts += [generate_text(1000, 200)] * 60 + [
        "ab" * 40_000,
        "ba" * 70_000,
        "c" * 9000,
    ]
    rows = list(zip(random.Random(2).sample(range(1000), len(texts)), texts))
    assert remove_repeats_spark(
        make_documents_df(spark, rows), 50, home_copies=4
    ) == remove_repeats_reference(rows, 50)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_corpus_without_full_windows_is_unchanged(spark, rows):
    assert remove_repeats_spark(
        make_documents_df(spark, rows), 50
    ) == remove_repeats_reference(rows, 50)
