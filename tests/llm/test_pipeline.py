from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from riskloom.llm.jobs import read, training_mix
from riskloom.workspace import materialise
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support.frames import setting

CLEAN, SPAM = range(300), range(300, 360)
COPY, NEAR_COPY, QUOTING, LONG, NULL_TEXT, EMPTY = range(1000, 1006)
QUESTION = generate_text(5000, 30)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    texts = {doc_id: generate_text(doc_id, 150) for doc_id in CLEAN}
    # Synthetic spam documents.
    texts |= {
        doc_id: generate_text(doc_id, 150).upper().replace(" ", "$$$ ")
        for doc_id in SPAM
    }
    texts |= {
        COPY: texts[7],
        NEAR_COPY: apply_random_edits(texts[8], 0, 2),
        QUOTING: f"{generate_text(QUOTING, 150)} {QUESTION}",
    }
    texts |= {
        LONG: f"{generate_text(LONG, 50_000)} {QUESTION}",
        NULL_TEXT: None,
        EMPTY: "",
        None: generate_text(6000, 150),
    }
    conflicting_columns = dict.fromkeys(
        [
            "score",
            "component_id",
            "contaminated",
            "selected",
            "topic",
            "rest",
            "odd.`name",
        ],
        "x",
    )
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": ["en", None][i % 2],
            "source": "aab"[i % 3],
            **conflicting_columns,
        }
        for i, (doc_id, text) in enumerate(texts.items())
    ]
    labelled_ids = [*CLEAN[::2], *SPAM[::2], LONG, NULL_TEXT, EMPTY]
    tables = {
        "documents": pa.Table.from_pylist([*rows, *rows[:3]]),
        "labels": pa.table(
            {
                "doc_id": labelled_ids,
                "quality": [int(doc_id not in SPAM) for doc_id in labelled_ids],
            }
        ),
        "benchmark": pa.table({"item_id": [1], "text": [QUESTION]}),
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_stages_filter_expected_documents_and_pipeline_writes_the_rest(
    spark, corpus_dir, tmp_path
):
    docs_df = input_df = read(spark, corpus_dir, "documents")
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialise(stage(spark, docs_df, corpus_dir), name)
        assert docs_df.dtypes == input_df.dtypes and set(docs_df.collect()) <= set(
            input_df.collect()
        )
        ids_by_stage.append([row.doc_id for row in docs_df.select("doc_id").collect()])
    high_quality_ids, deduplicated_ids, decontaminated_ids, sampled_ids = ids_by_stage
    assert set(high_quality_ids) == {
        *CLEAN,
        COPY,
        NEAR_COPY,
        QUOTING,
        LONG,
        NULL_TEXT,
        EMPTY,
        None,
    }
    assert sorted(deduplicated_ids) == [*CLEAN, QUOTING, LONG, NULL_TEXT, EMPTY]
    assert sorted(decontaminated_ids) == [*CLEAN, LONG, NULL_TEXT, EMPTY]
    assert set() < set(sampled_ids) < set(decontaminated_ids)

    output_rows = (
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).orderBy("start").collect()
    )
    assert [row.doc_id for row in output_rows] == sorted(sampled_ids)


def test_duplicate_ids_keep_first_row_ordered_by_text(spark):
    docs_df = make_documents_df(
        spark,
        [*((1, f"text {letter}") for letter in "dcbaefg"), (2, "text d")],
        "position",
    )
    assert collect_sorted_by_id(
        corpus_pipeline.drop_near_duplicates(spark, docs_df, "unused"), "text"
    ) == [(1, "text a")]


def test_mix_sources_matches_training_mix_and_avoids_shuffle_without_auto_broadcast(
    spark, corpus_dir
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        mixed_df = corpus_pipeline.mix_sources(
            spark, read(spark, corpus_dir, "documents"), corpus_dir
        )
        assert (
            "Exchange hashpartitioning"
            not in mixed_df._jdf.queryExecution().executedPlan().toString()
        )
    assert collect_sorted_by_id(mixed_df) == collect_sorted_by_id(
        training_mix(spark, corpus_dir).where("selected")
    )


def test_all_stages_handle_empty_input(spark, corpus_dir):
    empty_df = read(spark, corpus_dir, "documents").limit(0)
    assert [
        stage(spark, empty_df, corpus_dir).count()
        for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
