from __future__ import annotations

import hashlib
import os
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from riskloom.cli import main
from riskloom.llm import jobs
from riskloom.llm.statements import load_sql
from riskloom.sources.outputs import get_published_path
from tests.llm.corpora import collect_sorted_by_id
from tests.llm.test_jaccard import brute_force_duplicate_groups
from tests.llm.test_licenses import brute_force_phrase_matches
from tests.llm.test_repeats import remove_repeats_reference
from tests.llm.test_warc import sha1
from tests.support.comparing import assert_rows_equal


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def rows(medium_dir):
    return sorted(
        table(medium_dir, "documents")[["doc_id", "text"]].itertuples(
            index=False, name=None
        )
    )


@pytest.mark.parametrize("job", [jobs.nearest_embeddings, jobs.benchmark_overlap])
def test_job_matches_reference_sql(spark, medium_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_dir}/{name}.parquet'"
            )
        expected = connection.execute(load_sql(job.__name__)).fetchall()
    assert_rows_equal(job(spark, medium_dir), expected)


def test_token_checksums_match_reference_tokenizer(spark, medium_dir, rows):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )
    expected, offset = [], 0
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_rows_equal(jobs.packed_token_ids(spark, medium_dir), expected)


def test_archived_pages_round_trip(spark, medium_dir):
    pages_pdf = table(medium_dir, "pages")
    payloads = pages_pdf.html.str.encode("utf-8")
    expected = zip(pages_pdf.page_id, map(len, payloads), map(sha1, payloads))
    assert_rows_equal(
        jobs.archived_pages(spark, medium_dir).select(
            "page_id", "payload_bytes", "payload_digest"
        ),
        expected,
    )


def test_similar_document_groups_match_brute_force(spark, medium_dir, rows):
    expected = [
        (doc_id, n_shingles, component_id)
        for doc_id, n_shingles, _, component_id in brute_force_duplicate_groups(
            rows, 4, 0.85
        )
    ]
    assert_rows_equal(jobs.similar_document_groups(spark, medium_dir), expected)


def test_repeated_passages_match_reference(spark, medium_dir, rows):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in remove_repeats_reference(rows, 50)
    ]
    assert_rows_equal(jobs.repeated_passages(spark, medium_dir), expected)


def test_license_mentions_match_brute_force(spark, medium_dir, rows):
    mentions_df = jobs.license_mentions(spark, medium_dir)
    actual = collect_sorted_by_id(
        mentions_df, "n_words", "n_base", "first_word", "last_word", "base_labels"
    )
    assert actual == sorted(
        (
            (*fields, ",".join(labels))
            for *fields, labels in brute_force_phrase_matches(rows)
        ),
        key=repr,
    )


def test_language_predictions_are_accurate_on_held_out_set(spark, medium_dir):
    result_pdf = (
        jobs.document_languages(spark, medium_dir)
        .toPandas()
        .merge(table(medium_dir, "documents"))
    )
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang == result_pdf.lang_pred)[result_pdf.held_out].mean() > 0.98


def test_quality_predictions_are_accurate_on_held_out_set_without_label_leakage(
    spark, medium_dir, tmp_path
):
    result_pdf = (
        jobs.document_quality(spark, medium_dir).toPandas().sort_values("doc_id")
    )
    labelled_pdf = result_pdf.merge(table(medium_dir, "labels"))
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result_pdf.doc_id
    ]
    assert (labelled_pdf.quality == labelled_pdf.predicted)[
        labelled_pdf.held_out
    ].mean() > 0.97

    table(medium_dir, "documents").to_parquet(tmp_path / "documents.parquet")
    labelled_pdf.assign(
        quality=labelled_pdf.quality ^ labelled_pdf.held_out
    ).to_parquet(tmp_path / "labels.parquet")
    rerun_pdf = (
        jobs.document_quality(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    )
    assert rerun_pdf.score.tolist() == pytest.approx(result_pdf.score.tolist())


def test_training_mix_cli_samples_half_the_tokens_with_sqrt_weighting(
    spark, medium_dir, tmp_path
):
    main(["training_mix", medium_dir, "--result", str(tmp_path)], jobs.JOBS)
    mix_pdf = pd.read_parquet(get_published_path(spark, str(tmp_path))).eval(
        "expected = n_tokens * probability"
    )
    assert len(mix_pdf) == len(table(medium_dir, "documents"))
    assert mix_pdf.expected.sum() == pytest.approx(mix_pdf.n_tokens.sum() / 2)
    assert mix_pdf.n_tokens[mix_pdf.selected].sum() == pytest.approx(
        mix_pdf.expected.sum(), rel=0.15
    )
    for column in ("source", "lang", "topic"):
        totals = mix_pdf.groupby(column)[["n_tokens", "expected"]].sum()
        ratios = totals.expected / np.sqrt(totals.n_tokens)
        assert ratios.min() == pytest.approx(ratios.max())
