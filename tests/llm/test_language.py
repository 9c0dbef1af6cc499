from __future__ import annotations

import pyarrow as pa
import pytest

from riskloom.llm.language import LanguageFilter
from riskloom.operators.reshape import create_small_dataframe
from tests.llm.corpora import collect_sorted_by_id, make_documents_df, generate_text

# Ten synthetic languages, so the language bitmask needs more than one byte.
SYLLABLES = {
    f"l{n}": " ".join(a + b for a in "bcdfghklmnpж"[n : n + 3] for b in "aeiou")
    for n in range(10)
}


def make_training_df(spark, rows):
    return create_small_dataframe(spark, rows, "text string, lang string").repartition(
        3
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (generate_text(seed, 300, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(8)
    ]
    mislabelled_text = generate_text(0, 20, SYLLABLES["l9"])
    return make_training_df(
        spark,
        [
            *rows,
            (mislabelled_text, "l0"),
            (None, "l1"),
            ("", "silent"),
            ("unlabelled", None),
        ],
    )


@pytest.fixture(scope="module")
def model(corpus):
    return LanguageFilter.fit(corpus)


def test_predicts_language_of_unseen_texts(spark, model):
    languages = [*SYLLABLES] * 3
    rows = [
        (doc_id, generate_text(100 + doc_id, 25, SYLLABLES[lang]).upper())
        for doc_id, lang in enumerate(languages)
    ]
    predictions = (
        model.predict(make_documents_df(spark, rows, "score lang_pred"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == languages
    assert all(0.8 < row.score <= 1 for row in predictions)


def test_long_text_is_classified_without_truncation(spark, model):
    text = (
        generate_text(0, 30_000, SYLLABLES["l2"])
        + " "
        + generate_text(1, 90_000, SYLLABLES["l8"])
    )
    assert collect_sorted_by_id(
        model.predict(make_documents_df(spark, [(1, text)])), "lang_pred"
    ) == [(1, "l8")]


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_largest_language(
    spark, model
):
    rows = [(1, None), (2, ""), (3, "12 … 😀"), (3, "12 … 😀"), (4, "漢"), (None, "?")]
    expected = [
        (doc_id, model.languages[0] if doc_id == 4 else "und", 0.0)
        for doc_id, _ in rows
    ]
    assert (
        collect_sorted_by_id(
            model.predict(make_documents_df(spark, rows)), "lang_pred", "score"
        )
        == expected
    )
    assert model.predict(make_documents_df(spark, [])).collect() == []


def test_scores_are_corrected_for_false_positives_in_saturated_filter(corpus):
    saturated_model = LanguageFilter.fit(corpus, slot_bits=12)
    unknown_language_text = generate_text(
        0, 5000, " ".join(a + b for a in "qrstvwxyz" for b in "qrstvwxyz")
    )
    assert saturated_model.false_positive_rates.min() > 0.2
    assert saturated_model.shares(pa.array([unknown_language_text])).max() < 0.1


def test_model_fitted_on_empty_corpus_predicts_undetermined(spark):
    empty_model = LanguageFilter.fit(make_training_df(spark, []))
    assert collect_sorted_by_id(
        empty_model.predict(make_documents_df(spark, [(1, "text")])),
        "lang_pred",
        "score",
    ) == [(1, "und", 0.0)]


def test_exceeding_max_languages_raises(corpus):
    with pytest.raises(ValueError, match="max_languages"):
        LanguageFilter.fit(corpus, max_languages=3)
