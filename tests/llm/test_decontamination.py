from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.decontamination import flag_contamination
from riskloom.llm.texts import ALPHANUMERIC, TextBuffer
from riskloom.llm.wu_manber import Matcher
from riskloom.operators.reshape import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    tokenize_words,
)

QUESTION = generate_text(1000, 40)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, QUESTION[60:]),
    (2, "Short item, of FIVE words"),
    (3, "éé"),
    (4, None),
]
BENCHMARK_ITEMS += [
    (5, "?!"),
    (None, generate_text(1001, 13)),
    (6, "ha " * 30),
    (7, generate_text(1002, 13)),
]
RESULT_COLUMNS = "n_words", "n_hit", "item_ids", "n_items", "contaminated"


def make_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def reference_contamination_flags(rows, items):
    ngram_index = {}
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, min(len(words), 1))):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).update(
                {str(item_id)} - {"None"}
            )
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in rows):
        hit_positions, item_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in ngram_index:
                    hit_positions.update(range(start, start + size))
                    item_ids |= ngram_index[ngram]
        yield doc_id, len(words), len(hit_positions), sorted(item_ids), len(
            item_ids
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize(
    "items, pass_bytes", [(BENCHMARK_ITEMS, 1 << 20), (BENCHMARK_ITEMS, 500), ([], 500)]
)
def test_contamination_flags_match_ngram_reference(spark, items, pass_bytes):
    words = QUESTION.split()
    quote = generate_text(1002, 13)
    texts = [
        *EDGE_CASE_TEXTS,
        QUESTION,
        "-".join(words[:12]),
        ", ".join(words[12:25]).title(),
    ]
    texts += ["ha " * 500, "x éé éé"]
    texts += [
        f"{generate_text(length, length)} {quote}"
        for length in (*range(110, 140), 247, 248, 150_000)
    ]
    texts += [
        "short item of",
        "five words",
        f"SHORT item of five words {generate_text(1001, 13)}{QUESTION}",
    ]
    rows = [*enumerate(texts), (10, QUESTION), (None, quote)]
    docs_df = make_documents_df(
        spark, rows, "n_hit item_ids hit_spans contaminated item_id"
    )
    result_df = flag_contamination(
        docs_df, make_benchmark_df(spark, items), pass_bytes=pass_bytes
    )
    assert collect_sorted_by_id(result_df, *RESULT_COLUMNS) == sorted(
        reference_contamination_flags(rows, items), key=repr
    )


def test_multi_pass_does_not_materialise_text_or_clean_documents(spark):
    items = [(i, generate_text(2000 + i, 20)) for i in range(12)]
    docs_df = make_documents_df(
        spark, [*items, *((i, generate_text(i, 50)) for i in range(100, 200))]
    )
    result_df = flag_contamination(
        docs_df, make_benchmark_df(spark, items), pass_bytes=1000
    )
    materialised_df = spark.read.parquet(*result_df.inputFiles())
    assert "text" not in materialised_df.columns and 0 < materialised_df.count() < len(
        items
    )
    assert {
        row.doc_id: row.item_ids for row in result_df.where("contaminated").collect()
    } == {item_id: [str(item_id)] for item_id, _ in items}


def test_multi_pass_does_not_require_id_column(spark):
    rows = [
        (0, text)
        for text in (QUESTION, QUESTION, generate_text(1002, 13), "éé", "clean", None)
    ]
    result_df = flag_contamination(
        make_documents_df(spark, rows).drop("doc_id"),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        pass_bytes=700,
    )
    assert collect_sorted_by_id(
        result_df.selectExpr("*", "0 AS doc_id"), *RESULT_COLUMNS
    ) == sorted(reference_contamination_flags(rows, BENCHMARK_ITEMS), key=repr)


def test_empty_input_returns_no_rows(spark):
    assert (
        flag_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )


def test_matcher_skips_clean_text_and_rejects_hash_collisions():
    question_words = TextBuffer.of(pa.array([QUESTION])).words(ALPHANUMERIC)
    matcher = Matcher(question_words, np.arange(len(question_words) - 12), 13)
    clean_words = TextBuffer.of(pa.array([generate_text(0, 50_000)])).words(
        ALPHANUMERIC
    )
    assert len(matcher.stops(clean_words.hashes())) < 20
    other_words = TextBuffer.of(pa.array([generate_text(0, 40)])).words(ALPHANUMERIC)
    assert len(matcher.search(question_words, question_words.hashes())[0]) == 28
    assert len(matcher.search(other_words, question_words.hashes())[0]) == 0
