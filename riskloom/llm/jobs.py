"""Jobs that run each operator with its production settings on a directory of Parquet tables.

The input tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality), `benchmark` (item_id,
text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding). If an operator outputs text or files,
its job reports their sizes and digests.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import warc
from riskloom.llm.decontamination import flag_contamination
from riskloom.llm.jaccard import Similarity, find_near_duplicate_groups
from riskloom.llm.language import LanguageFilter
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.mixing import Mixture, Target, with_token_count_and_topic
from riskloom.llm.neighbours import top_inner_products
from riskloom.llm.quality import QualityModel
from riskloom.llm.repeats import remove_repeats
from riskloom.llm.token_files import read_tokens, write_tokens
from riskloom.workspace import materialise, resolve_output_path

MIN_QUALITY = 0.7
END_OF_DOCUMENT_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
# Sample half of all tokens, weighting each source, language and topic by the square root of its size.
MIX_TOKEN_SHARE = 0.5
MIX_TARGETS = {
    "topic": Target(exponent=0.5),
    "lang": Target(exponent=0.5),
    "source": Target(exponent=0.5),
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the top `k` other vectors by inner product for each vector whose id is a multiple of `query_every`.

    Components are quantized to integers as `floor(1024 * x)`, so scores are reproducible across machines.
    """
    quantize_expr = "transform(embedding, x -> if(abs(double(x)) < double('inf'), floor(1024 * double(x)), NULL))"
    vectors_df = read(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{quantize_expr} AS embedding"
    )
    neighbours_df = top_inner_products(
        vectors_df.where(F.col("vec_id") % query_every == 0),
        vectors_df,
        k,
        exclude_same_id=True,
    )
    return neighbours_df.withColumnRenamed("neighbour_id", "vec_id")


def store_token_ids(
    docs: DataFrame, output_dir: str | None = None, tokenizer_file: str = ""
) -> DataFrame:
    """Write token files under `output_dir`, then read them back and return a summary row per document."""
    spark = docs.sparkSession
    output_path = f"{resolve_output_path(spark, output_dir, 'corpus')}/tokens"
    tokenizer_path = (
        tokenizer_file
        or f"file:{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_FILE).absolute()}"
    )
    write_tokens(docs, output_path, tokenizer_path, END_OF_DOCUMENT_ID)
    return read_tokens(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str = "",
) -> DataFrame:
    """Write all documents as bit-packed token ids and report each document's offset, length and checksum.

    `tokenizer_file` defaults to `word_bpe_49k.json` in the directory set by the `TOKENIZER_DIR` environment variable.
    """
    return store_token_ids(
        read(spark, data_dir, "documents"), output_dir, tokenizer_file
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read them back to build a record index."""
    output_path = f"{resolve_output_path(spark, output_dir, 'crawl')}/archives"
    warc.write_pages(read(spark, data_dir, "pages"), output_path)
    return warc.build_record_index(
        warc.read_chunks(spark, warc.list_published_archives(spark, output_path))
    ).select(
        warc.extract_page_id("record_id").alias("page_id"),
        *("payload_bytes", "payload_digest", "record_type"),
        warc.extract_page_id("refers_to").alias("refers_to"),
        "n_chunks",
    )


def similar_document_groups(
    spark: SparkSession, data_dir: str, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their word shingles."""
    return find_near_duplicate_groups(
        read(spark, data_dir, "documents"), Similarity(width, threshold)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training to measure accuracy."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(0, 5).alias("held_out")
    )
    model = LanguageFilter.fit(docs.where("NOT held_out"))
    return model.predict(docs.drop("lang")).drop("text")


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 50
) -> DataFrame:
    """Remove long substrings that also occur in an earlier document, and summarize the removed and retained text."""
    return remove_repeats(read(spark, data_dir, "documents"), min_bytes).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and flag it if at least 5% of its words match."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contamination(docs, read(spark, data_dir, "benchmark")).select(
        *("doc_id", "n_words", "n_hit", "n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a quality model on `labels`, holding out 25% of them, and add its `score` to each document."""
    return QualityModel.fit(docs, labels.where(~_in_fold(2, 4))).score(docs)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 25% of the labels from training to measure accuracy."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs, read(spark, data_dir, "labels")).select(
        "doc_id",
        _in_fold(2, 4).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license phrases and notices in each document, and list their labels."""
    report_df = scan_licenses(read(spark, data_dir, "documents")).drop("spans")
    return report_df.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


def draw_mix(profile_df: DataFrame, token_share: float = MIX_TOKEN_SHARE) -> DataFrame:
    """Add `probability` and `selected` to documents annotated with a source, language, topic and token count."""
    return Mixture.fit(profile_df, MIX_TARGETS, token_share).draw(profile_df)


def training_mix(
    spark: SparkSession, data_dir: str, token_share: float = MIX_TOKEN_SHARE
) -> DataFrame:
    """Flag the documents selected for a training sample that is rebalanced across sources, languages and topics."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "lang", "text")
    return draw_mix(
        materialise(with_token_count_and_topic(docs).drop("text"), "profile"),
        token_share,
    )


JOBS = {
    job.__name__: job
    for job in (
        nearest_embeddings,
        packed_token_ids,
        archived_pages,
        similar_document_groups,
        document_languages,
        repeated_passages,
        benchmark_overlap,
        document_quality,
        license_mentions,
        training_mix,
    )
}
