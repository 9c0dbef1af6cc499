from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.mixing import (
    Mixture,
    Target,
    rake,
    build_token_report,
    with_token_count_and_topic,
)
from tests.llm.corpora import collect_sorted_by_id, make_documents_df, generate_text

TARGETS = {
    "source": Target({"web": 2, "books": 1, None: 1}),
    "lang": Target(exponent=0),
    "topic": Target({0: 0.2, 1: 0.3, 2: 0.5}),
}


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "array('web', 'web', 'web', 'books', 'spam', NULL)[pmod(hash(id, 1), 6)] AS source",
        "if(pmod(hash(id, 2), 10) < if(source = 'web', 8, 5), 'en', 'de') AS lang",
        "pmod(hash(id, 3), 3) AS topic",
        "if(id % 50 = 0, NULL, pmod(hash(id, 4), if(lang = 'de', 300, 100)) - 2) AS n_tokens",
        *("'x' AS probability", "'x' AS selected", "'x' AS cell", "'x' AS tokens"),
    )


def shares(sample_df, column, weight_expr):
    token_counts = dict(
        sample_df.groupBy(column)
        .agg(F.sum(F.expr(f"greatest(n_tokens, 0) * {weight_expr}")))
        .collect()
    )
    return {
        value: count / sum(token_counts.values())
        for value, count in token_counts.items()
    }


def test_expected_and_sampled_token_shares_match_targets(corpus):
    mixture = Mixture.fit(corpus, TARGETS, 0.45)
    sample_df = mixture.draw(corpus)
    target_shares = {
        "source": {"web": 0.5, "books": 0.25, None: 0.25, "spam": 0},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": TARGETS["topic"].weights,
    }
    for column, target in target_shares.items():
        assert shares(sample_df, column, "probability") == pytest.approx(
            target, abs=1e-7
        )
        assert shares(sample_df, column, "int(selected)") == pytest.approx(
            target, abs=0.01
        )
    token_fraction, max_probability = mixture.cells.selectExpr(
        "sum(tokens * probability) / sum(tokens)", "max(probability)"
    ).first()
    assert (token_fraction, max_probability) == pytest.approx((0.45, 1))


def test_report_sums_tokens_per_column_value(corpus):
    sample_df = Mixture.fit(corpus, TARGETS, 0.45).draw(corpus)
    report = build_token_report(sample_df, list(TARGETS)).collect()
    sample_pdf = sample_df.toPandas()
    assert len(report) == 4 + 2 + 3
    for column, value, *totals in report:
        group_pdf = sample_pdf[
            (
                sample_pdf[column].isna()
                if value is None
                else sample_pdf[column].astype(str) == value
            )
        ]
        tokens = group_pdf["n_tokens"].clip(lower=0)
        assert totals == pytest.approx(
            [
                tokens.sum(),
                (tokens * group_pdf["probability"]).sum(),
                tokens[group_pdf["selected"]].sum(),
            ]
        )


def test_sampling_depends_only_on_id_and_seed(corpus):
    mixture = Mixture.fit(corpus, TARGETS, 0.2)
    baseline_ids = collect_sorted_by_id(mixture.draw(corpus).where("selected"))
    assert (
        collect_sorted_by_id(
            mixture.draw(corpus.union(corpus).repartition(5)).where("selected")
        )[::2]
        == baseline_ids
    )
    assert (
        collect_sorted_by_id(mixture.draw(corpus, seed=1).where("selected"))
        != baseline_ids
    )


def test_contradictory_targets_are_reported(corpus):
    targets = {"lang": Target({"en": 1, "de": 1}), "copy": Target({"en": 9, "de": 1})}
    assert Mixture.fit(
        corpus.withColumn("copy", F.col("lang")), targets, 0.2
    ).miss == pytest.approx(0.4)


def test_empty_corpus_selects_nothing_and_exceeding_max_cells_raises(corpus):
    assert (
        Mixture.fit(corpus.limit(0), TARGETS, 0.5)
        .draw(corpus)
        .where("selected OR probability != 0")
        .count()
        == 0
    )
    with pytest.raises(ValueError, match="max_cells"):
        Mixture.fit(corpus, TARGETS, 0.5, max_cells=5)


def test_raking_preserves_odds_ratio():
    tokens = np.array([400.0, 100, 200, 300])
    codes = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    probabilities, _ = rake(
        tokens, codes, [np.array([30.0, 70]), np.array([50.0, 50])], 1e-12, 500
    )
    a, b, c, d = tokens * probabilities
    assert (a + b, a + c, a * d / (b * c)) == pytest.approx((30, 50, 6))


def test_small_source_shortfall_is_redistributed():
    assert Target(exponent=0).tokens(
        "abc", np.array([10.0, 500, 500]), 300
    ).tolist() == [10, 145, 145]


def test_texts_with_same_keyword_share_topic(spark):
    texts = [
        "Rivers feed rivers, lakes",
        generate_text(0, 100_000, "a b") + " RIVERS",
        "a b",
        "",
        None,
    ]
    docs_df = with_token_count_and_topic(
        make_documents_df(spark, list(enumerate(texts)), "topic n_tokens"), topics=1000
    )
    (_, _, topic), *_ = actual = collect_sorted_by_id(docs_df, "n_tokens", "topic")
    assert actual == [
        (0, 4, topic),
        (1, 100_001, topic),
        (2, 2, None),
        (3, 0, None),
        (4, 0, None),
    ]
    assert topic is not None
