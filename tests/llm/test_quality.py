from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.attention import AttentionNetwork, TrainingConfig
from riskloom.llm.passages import PASSAGE_WORDS, encode_passages
from riskloom.llm.quality import QualityModel
from riskloom.operators.reshape import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)

FAST_TRAINING = TrainingConfig(steps=400)


def make_article(seed: int, num_passages: int, spam_index: int | None) -> str:
    """Generate an article, turning the passage at `spam_index` (if given) into synthetic spam."""
    passages = [
        generate_text(1000 * seed + i, PASSAGE_WORDS) for i in range(num_passages)
    ]
    return " ".join(
        passage.upper().replace(" ", "$$ ") if i == spam_index else passage
        for i, passage in enumerate(passages)
    )


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (seed, make_article(seed, 2 + seed % 7, seed % 2 if seed % 3 == 0 else None))
        for seed in range(150)
    ]
    label_rows = [
        *((seed, int(seed % 3 != 0)) for seed in range(150)),
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    return make_documents_df(
        spark, [*rows, rows[0], (500, None)], "label edition passages"
    ), labels(spark, label_rows)


@pytest.fixture(scope="module")
def model(examples):
    return QualityModel.fit(*examples, training=FAST_TRAINING)


def test_attention_identifies_spam_passage_in_unseen_documents(spark, model):
    rows = [
        (seed, make_article(seed, 6, seed % 6 if seed % 4 == 0 else None))
        for seed in range(200, 240)
    ]
    rows.append((300, make_article(300, 40, 300 % 6)))
    for row in model.score(make_documents_df(spark, rows, "score attention")).collect():
        assert (row.score < 0.5) == (row.doc_id % 4 == 0)
        assert sum(row.attention) == pytest.approx(1, abs=1e-5)
        assert row.doc_id % 4 != 0 or np.argmax(row.attention) == row.doc_id % 6


def test_scores_all_edge_case_texts(spark, model):
    rows = [*enumerate([*EDGE_CASE_TEXTS, generate_text(0, 200_000)]), (3, "x")]
    scored = model.score(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert scored[0].score == pytest.approx(scored[1].score) and scored[
        3
    ].score == pytest.approx(scored[4].score)
    assert len(scored[-1].attention) == 200_000 // PASSAGE_WORDS
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_bounded_sample_is_independent_of_partitioning(examples):
    docs_df, labels_df = examples
    fit_options = {
        "max_documents": 60,
        "max_bytes": 80_000,
        "training": TrainingConfig(steps=20),
    }
    first, second = (
        QualityModel.fit(docs_df.repartition(n), labels_df, **fit_options).network
        for n in (1, 7)
    )
    assert all(map(np.array_equal, first, second))


def test_model_fitted_without_labels_accepts_all_documents(spark):
    docs_df = make_documents_df(spark, [(1, "$$$"), (2, None)])
    assert collect_sorted_by_id(
        QualityModel.fit(docs_df, labels(spark, [])).score(docs_df), "score"
    ) == [(1, 1.0), (2, 1.0)]


def test_passage_encoding_is_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "a a a a", "a a a a", generate_text(0, 65), None]
    unbatched = [encode_passages(pa.array([text], pa.string()))[0] for text in texts]
    assert np.array_equal(
        encode_passages(pa.array(texts))[0], np.concatenate(unbatched)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    template = AttentionNetwork.untrained(5, TrainingConfig(hidden=4, attention=3))
    network = AttentionNetwork(
        *(rng.normal(size=weights.shape) for weights in template)
    )
    instances = rng.normal(size=(9, 5))
    bag_sizes = np.array([1, 5, 3])
    targets = np.array([1.0, 0.0, 1.0])

    def perturbed_loss(name, delta):
        scores = (
            network._replace(**{name: getattr(network, name) + delta})
            .forward(instances, bag_sizes)
            .scores
        )
        return -np.mean(targets * np.log(scores) + (1 - targets) * np.log(1 - scores))

    for name, grad in network.gradient(instances, bag_sizes, targets)._asdict().items():
        step = 1e-6 * rng.normal(size=np.shape(grad))
        assert (
            perturbed_loss(name, step) - perturbed_loss(name, -step)
        ) / 2 == pytest.approx(np.sum(grad * step), rel=1e-4)
