"""Corpus sampling to meet target token shares by source, language, topic or any other columns.

Iterative proportional fitting (Deming and Stephan, 1940) computes a scale factor for each value of each column. A
document's sampling probability is the product of its factors, capped at 1. The factors are adjusted one column at a
time until the expected token counts meet every target. Of all mixtures that meet the targets, the result is the
closest to the original corpus distribution.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import find_run_offsets
from riskloom.llm.tasks import named, with_text_results
from riskloom.llm.texts import ALPHANUMERIC, TextBuffer

_log = logging.getLogger(__name__)

_KEYWORD_BYTES = 5
_KEYWORD_BITS = 40
_MAX_SCALE_FACTOR = 1e12


def _compute_word_counts_and_topics(
    topics: int, texts: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    words = TextBuffer.of(texts).words(ALPHANUMERIC)
    candidates = np.flatnonzero(words.lengths >= _KEYWORD_BYTES)
    packed_keys = np.sort(
        words.rows[candidates] << _KEYWORD_BITS
        | (words.hashes()[candidates] >> (64 - _KEYWORD_BITS)).view(np.int64)
    )
    run_offsets = find_run_offsets(packed_keys)
    rows, hashes = np.divmod(packed_keys[run_offsets[:-1]], 1 << _KEYWORD_BITS)
    row_starts = find_run_offsets(rows)[:-1]
    keywords = np.full(len(texts), -1)
    keywords[rows[row_starts]] = (
        np.maximum.reduceat(
            np.diff(run_offsets) << 32 | hashes & 0xFFFFFFFF, row_starts
        )
        & 0xFFFFFFFF
    )
    return words.counts, pa.array(keywords % topics, pa.int32(), mask=keywords < 0)


def with_token_count_and_topic(
    docs: DataFrame, topics: int = 8, text_column: str = "text"
) -> DataFrame:
    """Add `n_tokens` and `topic` to a corpus that has not been tokenized or classified.

    Each word counts as one token. The topic is the hash bucket of the text's most frequent word of at least five
    bytes, so texts with the same keyword share a topic. Ties are broken by hash. The topic is null if the text has
    no such word.
    """
    result_schema = "n_tokens bigint, topic int"
    return with_text_results(
        docs,
        text_column,
        lambda texts: _compute_word_counts_and_topics(topics, texts),
        result_schema,
    )


@dataclass(frozen=True)
class Target:
    """Target token distribution over the values of one column. Null is treated as a regular value.

    Shares are proportional to `weights`, and unlisted values have weight 0. Without weights, shares are proportional
    to the corpus token counts raised to `exponent`: 1 preserves the distribution and 0 makes it uniform.
    """

    weights: Mapping[object, float] | None = None
    exponent: float = 1.0

    def tokens(
        self, values: Sequence, available: np.ndarray, budget: float
    ) -> np.ndarray:
        """Allocate the token budget across values, redistributing any excess over a value's available tokens."""
        if self.weights is None:
            weights = np.where(available > 0, available, 1) ** self.exponent
        else:
            weights = np.array(
                [self.weights.get(value, 0) for value in values], np.float64
            )
        allocation = np.zeros(len(values))
        active = (weights > 0) & (available > 0)
        while active.any():
            remaining = budget - allocation[~active].sum()
            allocation[active] = remaining * weights[active] / weights[active].sum()
            exhausted = allocation > available
            if not exhausted.any():
                break
            allocation[exhausted] = available[exhausted]
            active &= ~exhausted
        return allocation


def rake(
    tokens: np.ndarray,
    codes: Sequence[np.ndarray],
    marginals: Sequence[np.ndarray],
    tolerance: float,
    max_passes: int,
) -> tuple[np.ndarray, float]:
    """Return the sampling probability of each cell and the largest remaining error as a fraction of the target total.

    `tokens` holds the token count of each cell. For each column, `codes` holds the dictionary-encoded value of each
    cell and `marginals` holds the target token count of each value.
    """
    factors, max_error = np.ones(len(tokens)), 0.0
    for _ in range(max_passes):
        max_error = 0.0
        for column_codes, target in zip(codes, marginals):
            expected = np.bincount(
                column_codes, tokens * np.minimum(factors, 1), len(target)
            )
            max_error = max(
                max_error,
                np.abs(expected - target).max(initial=0) / max(target.sum(), 1),
            )
            adjustments = np.divide(
                target, expected, out=np.zeros(len(target)), where=expected > 0
            )
            factors = np.minimum(factors * adjustments[column_codes], _MAX_SCALE_FACTOR)
        if max_error <= tolerance:
            break
    return np.minimum(factors, 1), max_error


def _token_count(token_column: str) -> Column:
    return F.greatest(named(token_column).cast("long"), F.lit(0))


def _cell_key(columns: Sequence[str]) -> Column:
    """Combine the columns into a single null-safe join key."""
    return F.struct(
        *(named(column).alias(f"value_{index}") for index, column in enumerate(columns))
    )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling probabilities. `cells` has one row per value combination: `cell`, `tokens` and `probability`."""

    columns: tuple[str, ...]
    cells: DataFrame
    miss: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        targets: Mapping[str, Target],
        token_share: float,
        token_column: str = "n_tokens",
        tolerance: float = 1e-9,
        max_passes: int = 2000,
        max_cells: int = 1_000_000,
    ) -> Mixture:
        """Fit probabilities that sample `token_share` of all tokens and meet `targets`, keyed by column name.

        Tokens are summed over all rows, treating null and negative counts as 0. Only per-cell totals are collected
        and later broadcast. If the targets conflict, the last one is matched most closely, a warning is logged, and
        `miss` holds the largest error as a fraction of the budget.

        Raises `ValueError` if there are more than `max_cells` cells.
        """
        cells = docs.groupBy(_cell_key(list(targets)).alias("cell")).agg(
            F.sum(_token_count(token_column)).alias("tokens")
        )
        table = cells.orderBy("cell").limit(max_cells + 1).toArrow()
        if len(table) > max_cells:
            raise ValueError(
                f"{list(targets)} have more than {max_cells} combinations; pool some or raise max_cells"
            )
        tokens = table["tokens"].to_numpy().astype(np.float64)
        encoded_columns = [
            values.dictionary_encode("encode")
            for values in table["cell"].combine_chunks().flatten()
        ]
        codes = [values.indices.to_numpy() for values in encoded_columns]
        marginals = [
            target.tokens(
                values.dictionary.to_pylist(),
                np.bincount(column_codes, tokens),
                token_share * tokens.sum(),
            )
            for target, values, column_codes in zip(
                targets.values(), encoded_columns, codes
            )
        ]
        probabilities, max_error = rake(tokens, codes, marginals, tolerance, max_passes)
        if max_error > tolerance:
            _log.warning(
                "The targets cannot all be met: one is missed by %.3g of the budget",
                max_error,
            )
        calibrated = table.append_column("probability", [probabilities])
        schema = f"{cells.schema.toDDL()}, probability double"
        return cls(
            tuple(targets),
            docs.sparkSession.createDataFrame(calibrated, schema),
            max_error,
        )

    def draw(
        self, docs: DataFrame, id_column: str = "doc_id", seed: int = 0
    ) -> DataFrame:
        """Add each row's sampling `probability` and a `selected` flag, without a shuffle.

        Selection is based on a hash of the id and seed, so it is consistent across reruns and duplicate rows. Value
        combinations not seen during fitting get probability 0. All rows are preserved in order, and existing output
        columns are overwritten.
        """
        # Name the join key after an output column, which is overwritten anyway, to avoid column name collisions.
        keyed_docs = docs.drop("probability", "selected").withColumn(
            "selected", _cell_key(self.columns)
        )
        probabilities = F.broadcast(
            self.cells.select(F.col("cell").alias("selected"), "probability")
        )
        uniform_hash = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), named(id_column)), 11) / 2**53
        )
        joined = keyed_docs.join(probabilities, "selected", "left").drop("selected")
        filled = joined.withColumn("probability", F.coalesce("probability", F.lit(0.0)))
        return filled.withColumn("selected", uniform_hash < F.col("probability"))


def build_token_report(
    sampled_docs: DataFrame, columns: Sequence[str], token_column: str = "n_tokens"
) -> DataFrame:
    """Report total (`tokens`), `expected` and sampled (`drawn`) token counts per `column` and stringified `value`.

    Documents are sampled whole, so `expected` and `drawn` diverge when a few long documents hold a large share of a
    value's tokens.
    """
    value_structs = (
        F.struct(F.lit(name).alias("column"), named(name).cast("string").alias("value"))
        for name in columns
    )
    unpivoted = sampled_docs.select(
        F.inline(F.array(*value_structs)),
        _token_count(token_column).alias("tokens"),
        "probability",
        "selected",
    )
    return unpivoted.groupBy("column", "value").agg(
        F.sum("tokens").alias("tokens"),
        F.expr("sum(tokens * probability)").alias("expected"),
        F.expr("sum(if(selected, tokens, 0))").alias("drawn"),
    )
