"""Pipeline that turns raw documents into packed token ids for language model training.

Every stage takes the Spark session, the output of the previous stage, and the input table directory.
Null text is treated as empty, documents with a null id are dropped in the second stage, extra columns pass
through unchanged regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.cli import main
from riskloom.llm import jobs
from riskloom.llm.decontamination import flag_contamination
from riskloom.llm.jaccard import Similarity, find_near_duplicate_groups
from riskloom.llm.mixing import with_token_count_and_topic
from riskloom.llm.tasks import named
from riskloom.operators.ranking import top_k_per_group
from riskloom.workspace import materialise, releasing_shuffles


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except text in a struct, so that columns added by an operator cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct(*map(named, docs.drop("text").columns)).alias("rest")
    )


def _restore_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    return nested_df.select("text", "rest.*").select(*map(named, docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality classifier score is below the threshold."""
    scored_df = jobs.score_quality(
        _nest_extra_columns(docs), jobs.read(spark, sf_dir, "labels")
    )
    return _restore_columns(scored_df.where(F.col("score") >= jobs.MIN_QUALITY), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each group of near duplicates.

    Groups are connected components at a Jaccard similarity threshold of 0.8 over 5-word shingles.
    Ties on id are broken by text and then by the remaining columns, so reruns are deterministic.
    """
    groups_df = find_near_duplicate_groups(docs, Similarity(width=5, threshold=0.8))
    min_id_df = _nest_extra_columns(docs).join(
        groups_df.where("doc_id = component_id"), "doc_id", "semi"
    )
    return _restore_columns(
        top_k_per_group(min_id_df, "doc_id", ["text", F.col("rest").cast("string")], 1),
        docs,
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    flagged_df = flag_contamination(
        _nest_extra_columns(docs), jobs.read(spark, sf_dir, "benchmark")
    )
    return _restore_columns(flagged_df.where("NOT contaminated"), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token proportions by source, language and topic.

    One scan aggregates token counts and a second samples, so the text is never shuffled. A null source or
    language is treated as its own category.
    """
    enriched_df = with_token_count_and_topic(
        _nest_extra_columns(docs).select("*", "rest.source", "rest.lang")
    )
    return _restore_columns(jobs.draw_mix(enriched_df).where("selected"), docs)


def pack_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files and return each document's location, length and checksum."""
    return jobs.store_token_ids(docs, output_dir)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_ids", pack_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materialising each result, and publish the token files to `output_dir`."""
    *filter_stages, (_, write_stage) = STAGES
    docs = jobs.read(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for name, stage in filter_stages:
            docs = materialise(stage(spark, docs, sf_dir), name)
    return write_stage(spark, docs, sf_dir, output_dir)


if __name__ == "__main__":
    main(jobs={"run": run})
