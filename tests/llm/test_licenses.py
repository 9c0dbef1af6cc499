from __future__ import annotations

import random

import pytest

from riskloom.llm.license_texts import KEY_PHRASES, LICENSE_NOTICES, Template
from riskloom.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    tokenize_words,
)

MIT_LICENSE_WORDS = tokenize_words(
    next(template.text for template in LICENSE_NOTICES if template.label == "mit")
)


def brute_force_phrase_matches(rows):
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in rows):
        matches = [
            (start, phrase.label)
            for phrase, phrase_words in (
                (phrase, tokenize_words(phrase.text)) for phrase in KEY_PHRASES
            )
            for start in range(len(words))
            if words[start : start + len(phrase_words)] == phrase_words
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        yield doc_id, len(words), len(matches), min(starts, default=None), max(
            starts, default=None
        ), labels


def test_key_phrase_results_match_brute_force(spark):
    rng = random.Random(0)
    fragments = "cc|BY|all|rights|reserved|general public|License|é|-|\n".split("|")
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by",
        "CC-BY cc_by",
        "écc by",
        "all rİghts reserved",
        f"{generate_text(0, 200_000)} cc by",
    ]
    texts += [" ".join(rng.choices(fragments, k=300)) for _ in range(30)]
    rows = [
        *enumerate(texts),
        (10, "cc by"),
        (10, "all rights reserved"),
        (None, "cc by"),
    ]
    result_df = scan_licenses(
        make_documents_df(spark, rows, "words position hash labels template k")
    )
    columns = "n_words", "n_base", "first_word", "last_word", "base_labels"
    assert collect_sorted_by_id(result_df, *columns) == sorted(
        brute_force_phrase_matches(rows), key=repr
    )


def test_merges_reworded_notices_across_diagonals_and_ignores_fragments(spark):
    reworded = [
        *MIT_LICENSE_WORDS[:15],
        "two",
        "more",
        *MIT_LICENSE_WORDS[15:30],
        *MIT_LICENSE_WORDS[31:],
    ]
    swapped = [
        word
        for start in range(0, 48, 6)
        for word in (
            *MIT_LICENSE_WORDS[start + 3 : start + 6],
            *MIT_LICENSE_WORDS[start : start + 3],
        )
    ]
    texts = [
        ["intro", *MIT_LICENSE_WORDS, *MIT_LICENSE_WORDS],
        reworded,
        MIT_LICENSE_WORDS[:20],
        swapped,
        ["Licensed under CC BY-NC 4.0."],
        [],
    ]
    results = (
        scan_licenses(make_documents_df(spark, list(enumerate(map(" ".join, texts)))))
        .orderBy("doc_id")
        .collect()
    )
    num_words = len(MIT_LICENSE_WORDS)
    assert [list(map(tuple, row.spans)) for row in results] == [
        [
            (1, 1 + num_words, "mit", 1.0),
            (1 + num_words, 1 + 2 * num_words, "mit", 1.0),
        ],
        [(0, num_words + 1, "mit", pytest.approx((num_words - 1) / (num_words + 1)))],
        [],
        [],
        [(2, 4, "cc-by", 1.0), (2, 5, "cc-by-nc", 1.0)],
        [],
    ]
    assert [(row.base_labels, row.labels, row.score) for row in results[-2:]] == [
        (["cc-by"], ["cc-by", "cc-by-nc"], 1.0),
        ([], [], 0.0),
    ]


def test_supports_single_word_and_empty_custom_templates(spark):
    docs_df = make_documents_df(spark, [(1, "It's copyleft.")])
    templates = [Template("own", "Copyleft"), Template("wordless", "...")]
    assert collect_sorted_by_id(scan_licenses(docs_df, [], templates), "labels") == [
        (1, ["own"])
    ]
    assert collect_sorted_by_id(
        scan_licenses(docs_df, [], []), "n_words", "labels"
    ) == [(1, 3, [])]


def test_scan_plan_has_no_python_udfs_and_one_shuffle(spark):
    result_df = scan_licenses(
        spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Pandas", "ExistingRDD", "Cartesian")
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert result_df.collect() == []
