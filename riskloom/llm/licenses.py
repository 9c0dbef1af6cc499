"""License detection by diagonal voting, implemented in pure Spark SQL.

Document word n-grams are joined to template n-grams on their hash. Each match votes for a diagonal, defined as its
position in the document minus its position in the template. An exact copy of a template puts all its votes on one
diagonal, while an inserted or deleted word shifts the remaining votes to an adjacent one. Votes are therefore
grouped by diagonal, nearby diagonals are merged into spans, and each span is verified word by word.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.sql_text import array_literal, quoted
from riskloom.llm.license_texts import (
    KEY_PHRASES,
    LICENSE_NAMES,
    LICENSE_NOTICES,
    Template,
)

NGRAM_SIZE = 3

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MAX_DRIFT = 8
_MAX_BROADCAST_NGRAMS = 200_000
# The only non-ASCII characters that `lower` maps to ASCII letters: dotted capital I and the kelvin sign.
_NON_ASCII_WITH_ASCII_LOWERCASE = "İK"
_NGRAM_COLUMNS = [f"word_{offset}" for offset in range(NGRAM_SIZE)]
# `row` distinguishes rows with the same id. It can change on task retry, so it is never used as a partition key.
_DOCUMENT_COLUMNS = ["doc_id", "n_words", "row"]

# Folds over a span's sorted votes, counting the words of those that advance in both the document and the template.
_ALIGNMENT_SQL = """aggregate(
    votes,
    named_struct('words', 0, 'end', 0, 'template_end', 0),
    (seen, vote) -> if(
        vote.position + k > seen.end AND vote.place + k > seen.template_end,
        named_struct(
            'words', seen.words + least(k, vote.position + k - seen.end, vote.place + k - seen.template_end),
            'end', vote.position + k,
            'template_end', vote.place + k),
        seen))"""


def _tokenize_template(template: Template) -> list[str]:
    return [
        word
        for word in re.split(
            _SEPARATOR_PATTERN,
            re.sub(f"[{_NON_ASCII_WITH_ASCII_LOWERCASE}]", "�", template.text).lower(),
        )
        if word
    ]


def _words(text: Column) -> Column:
    for character in _NON_ASCII_WITH_ASCII_LOWERCASE:
        text = F.replace(text, F.lit(character), F.lit("�"))
    return F.array_remove(F.split(F.lower(text), _SEPARATOR_PATTERN), "")


def _ngram_at(position_column: str) -> list[Column]:
    """Return the words of the n-gram starting at `position_column`. Words past the end are null, which hashing skips."""
    return [
        F.get("words", F.col(position_column) + offset).alias(name)
        for offset, name in enumerate(_NGRAM_COLUMNS)
    ]


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template]
) -> tuple[DataFrame, list[int]]:
    """Return one row per template n-gram, and the distinct n-gram sizes. A short template is a single n-gram."""
    records = [
        {
            "words": words,
            "k": min(len(words), NGRAM_SIZE),
            "min_similarity": float(template.min_similarity),
        }
        for template, words in zip(templates, map(_tokenize_template, templates))
    ]
    records_array = array_literal(
        records, "struct<words: array<string>, k: int, min_similarity: double>"
    )
    templates_df = spark.range(1, numPartitions=1).select(
        F.posexplode(records_array).alias("template", "described")
    )
    positions = templates_df.select("template", "described.*").where("k > 0")
    positions = positions.selectExpr(
        "*", "size(words) AS length", "explode(sequence(0, size(words) - k)) AS place"
    )
    words = (
        F.when(F.col("k") > offset, word)
        for offset, word in enumerate(_ngram_at("place"))
    )
    ngrams = positions.withColumns(
        {"hash": F.xxhash64(*words), "expected": F.expr("slice(words, place + 1, k)")}
    )
    can_broadcast = (
        sum(len(record["words"]) for record in records) <= _MAX_BROADCAST_NGRAMS
    )
    ngram_sizes = sorted({record["k"] for record in records} - {0}) or [NGRAM_SIZE]
    return (
        F.broadcast(ngrams.drop("words")) if can_broadcast else ngrams.drop("words")
    ), ngram_sizes


def _match_ngrams(
    docs: DataFrame, templates: Sequence[Template], id_column: str, text_column: str
) -> DataFrame:
    """Join document n-grams to template n-grams.

    Each document's first n-gram is kept even if unmatched, so every input row is reported with a single scan.
    """
    template_ngrams, ngram_sizes = _build_template_ngrams(docs.sparkSession, templates)
    text = F.coalesce(F.col(quoted(text_column)).cast("string"), F.lit(""))
    tokenized = docs.select(
        quoted(id_column), F.monotonically_increasing_id(), _words(text)
    )
    positions = tokenized.toDF("doc_id", "row", "words").selectExpr(
        "*",
        "bigint(size(words)) AS n_words",
        "explode(sequence(0, greatest(size(words) - 1, 0))) AS position",
    )
    doc_ngrams = positions.select(
        *_DOCUMENT_COLUMNS, "position", *_ngram_at("position")
    )
    hashed = doc_ngrams.withColumn(
        "hash",
        F.explode(F.array(*(F.xxhash64(*_NGRAM_COLUMNS[:k]) for k in ngram_sizes))),
    )
    matched = hashed.join(template_ngrams, "hash", "left").where(
        "template IS NOT NULL OR position = 0"
    )
    return matched.withColumn(
        "same_words",
        F.slice(F.array(*_NGRAM_COLUMNS), 1, F.col("k")) == F.col("expected"),
    )


def _find_verified_spans(
    docs: DataFrame, templates: Sequence[Template], id_column: str, text_column: str
) -> DataFrame:
    """Return candidate spans with a `verified` flag. Every document gets at least one row, even without a match."""
    group_keys = [*_DOCUMENT_COLUMNS, "template", "k", "length", "min_similarity"]
    vote = F.when(F.col("same_words"), F.struct("position", "place"))
    matches = _match_ngrams(docs, templates, id_column, text_column).repartition(
        "doc_id", "n_words"
    )
    diagonals = matches.groupBy(
        *group_keys, F.expr("position - place").alias("diagonal")
    )
    diagonals = diagonals.agg(F.collect_set(vote).alias("votes"))

    window = Window.partitionBy(*group_keys).orderBy("diagonal")
    max_gap = F.least(
        F.floor(F.col("length") * (1 - F.col("min_similarity"))), F.lit(_MAX_DRIFT)
    )
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > max_gap
    bands = diagonals.withColumn("is_apart", is_new_band).withColumn(
        "band", F.count_if("is_apart").over(window)
    )
    merged = bands.groupBy(*group_keys, "band").agg(
        F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes")
    )

    aligned = merged.selectExpr(
        *group_keys, "get(votes, 0).position AS start", f"{_ALIGNMENT_SQL} AS aligned"
    )
    similarity = F.expr(
        "try_divide(aligned.words, greatest(length, aligned.end - start))"
    )
    return aligned.select(
        *_DOCUMENT_COLUMNS,
        "template",
        F.get(
            array_literal((template.label for template in templates), "string"),
            "template",
        ).alias("label"),
        F.col("start").cast("long"),
        F.col("aligned.end").cast("long").alias("end"),
        similarity.alias("similarity"),
        (similarity >= F.col("min_similarity")).alias("verified"),
    )


def scan_licenses(
    docs: DataFrame,
    key_phrases: Sequence[Template] = KEY_PHRASES,
    templates: Sequence[Template] = (*LICENSE_NAMES, *LICENSE_NOTICES),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan the full text of each document for key phrases and license templates.

    Words are runs of ASCII letters, digits and non-ASCII characters. Matching is case-insensitive and word positions
    are zero-based. Similarity is the number of words matched in order, in n-grams of `NGRAM_SIZE` words, divided by
    the length of the template or the span, whichever is longer.

    Returns `doc_id` and `n_words`, plus:

    - For key phrases: the match count `n_base`, the start positions `first_word` and `last_word` of the first and
      last match, and `base_labels`.
    - For key phrases and templates combined: `labels`, the highest similarity as `score`, and the half-open `spans`.

    A null or empty text has no words, no labels and score 0. Overlapping matches are all counted. Each input row
    produces one output row, including duplicates and rows with a null id. Other columns are ignored, and empty input
    produces an empty result.
    """
    spans = _find_verified_spans(
        docs, [*key_phrases, *templates], id_column, text_column
    )
    is_verified = F.col("verified")
    is_key_phrase = is_verified & (F.col("template") < len(key_phrases))
    span = F.struct("start", "end", "label", "similarity")
    report = spans.groupBy(*_DOCUMENT_COLUMNS).agg(
        F.count_if(is_key_phrase).alias("n_base"),
        F.min(F.when(is_key_phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(is_key_phrase, F.col("start"))).alias("last_word"),
        F.sort_array(F.collect_set(F.when(is_key_phrase, F.col("label")))).alias(
            "base_labels"
        ),
        F.sort_array(F.collect_set(F.when(is_verified, F.col("label")))).alias(
            "labels"
        ),
        F.max(F.when(is_verified, F.col("similarity")).otherwise(0.0)).alias("score"),
        F.sort_array(F.collect_list(F.when(is_verified, span))).alias("spans"),
    )
    return report.drop("row")
