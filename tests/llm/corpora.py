"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.reshape import create_small_dataframe

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "x", "...", "\x00", "É é ÉÉ", "漢字 😀 İ K"]
EDGE_CASE_TEXTS += ["a" * 300, "<|endoftext|> <s>"]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka to mi re su na lo pe di wu é ß"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def tokenize_words(
    text: str | None, pattern: str = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
) -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], conflicting_columns: str = ""
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with a dummy column for each space-separated name in `conflicting_columns`."""
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string").repartition(
        3
    )
    return df.withColumns(
        {
            name: F.lit("nonsense")
            for name in [*conflicting_columns.split(), "odd.`name"]
        }
    )


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list[tuple]:
    rows = map(tuple, df.select("doc_id", *columns).collect())
    return sorted(rows, key=repr)
