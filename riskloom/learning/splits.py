"""Holdout and k-fold splits. Both are deterministic in the row id, so row order and task retries do not affect them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arithmetic import sum_columns
from riskloom.operators.reshape import SLOT_COL, VALUE_COL
from riskloom.operators.selection import select_values_at_ranks

HOLDOUT_FRACTION = 0.2
HOLDOUT_SEED = 42

_HASH_BUCKETS = 1_000_000


def in_holdout(
    id_col: str, fraction: float = HOLDOUT_FRACTION, seed: int = HOLDOUT_SEED
) -> Column:
    """Return whether a row is in the holdout set, a hash-based, unstratified sample of `fraction` of all rows."""
    return F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(_HASH_BUCKETS)) < round(
        fraction * _HASH_BUCKETS
    )


def stratified_fold(
    labelled_df: DataFrame, id_col: str, label_col: str, num_folds: int
) -> Column:
    """Return each row's zero-based fold index, splitting each class into equal-sized ranges of consecutive ids.

    Ids must be unique and labels 0 or 1. Ranking the rows would sort a whole class in one task, so this
    finds the id at which each fold starts instead. The result is a plain column expression.
    """
    ids_df = labelled_df.select(
        F.col(label_col).alias(SLOT_COL), F.col(id_col).alias(VALUE_COL)
    )
    class_sizes = dict(ids_df.groupBy(SLOT_COL).count().collect())
    start_ranks = {
        label: [
            rank
            for fold in range(1, num_folds)
            if (rank := -(-size * fold // num_folds)) < size
        ]
        for label, size in class_sizes.items()
    }
    start_ids = select_values_at_ranks(ids_df, start_ranks, class_sizes)
    return sum_columns(
        ((F.col(label_col) == label) & (F.col(id_col) >= start_ids[label][rank])).cast(
            "int"
        )
        for label, ranks in start_ranks.items()
        for rank in ranks
    )
