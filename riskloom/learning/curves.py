"""Exact ROC AUC of a tree ensemble after each boosting round.

Tasks count rows by margin, and margin ranges are ranked in parallel, as in `metrics.exact_auc`. Here the counts are
shuffled as arrays, because their number grows with rows times rounds.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np

from riskloom.learning.banding import BinnedRows, Block
from riskloom.learning.tree_sums import Tree, add_tree_outputs

Curve = list[float | None]

_ROUNDS_PER_EVALUATION = 40
_ROWS_OF_A_RANGE = 100_000
_SAMPLES_PER_RANGE = 100
_MARGINS_PER_TASK = 2_000_000


def _compute_staged_margins(
    trees: Sequence[Tree], stride: int, block: Block
) -> np.ndarray:
    """Return the margin of every `stride`-th row after each tree."""
    margins, bins = block.margins[::stride], np.ascontiguousarray(
        block.bands[:, ::stride]
    )
    return np.array(
        [margins := add_tree_outputs(margins, [tree], bins) for tree in trees]
    )


def _count_scores_by_range(
    trees: Sequence[Tree], edges: np.ndarray, block: Block
) -> Iterator[tuple[int, tuple]]:
    for round_index, (margins, round_edges) in enumerate(
        zip(_compute_staged_margins(trees, 1, block), edges)
    ):
        for label in (0, 1):
            scores, counts = np.unique(
                margins[block.labels == label], return_counts=True
            )
            split_indices = scores.searchsorted(round_edges)
            parts = zip(
                np.split(scores, split_indices),
                np.split(counts.astype(np.int32), split_indices),
            )
            for key, (range_scores, range_counts) in enumerate(
                parts, round_index * (len(split_indices) + 1)
            ):
                if len(range_scores):
                    yield key, (label, range_scores, range_counts)


def _compute_range_auc_stats(
    parts: Iterable[tuple[int, tuple]],
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each range's key, positive count, negative count and twice its Mann-Whitney U (ties count half in U)."""
    runs_by_range = defaultdict(lambda: ([], [(np.empty(0), np.empty(0, np.int64))]))
    for key, (label, scores, counts) in parts:
        runs_by_range[key][label].append((scores, counts))
    for key, (neg_runs, pos_runs) in runs_by_range.items():
        # Merge only the positives. The negatives arrive as sorted runs and are binary-searched against them.
        scores, counts = map(np.concatenate, zip(*pos_runs))
        order = scores.argsort()
        scores, suffix_sums = scores[order], np.append(
            counts[order][::-1].cumsum()[::-1], 0
        )
        pair_counts = (
            suffix_sums[scores.searchsorted(run, side)] @ freqs
            for run, freqs in neg_runs
            for side in ("left", "right")
        )
        yield key, int(suffix_sums[0]), sum(
            int(freqs.sum()) for _, freqs in neg_runs
        ), sum(map(int, pair_counts))


def _compute_auc_for_rounds(rows: BinnedRows, trees: Sequence[Tree]) -> Curve:
    num_ranges = max(math.ceil(rows.size / _ROWS_OF_A_RANGE), 1)
    edges = np.empty((len(trees), 0))
    if num_ranges > 1:
        sample = rows.collect(
            rows.blocks.map(
                partial(
                    _compute_staged_margins,
                    trees,
                    _ROWS_OF_A_RANGE // _SAMPLES_PER_RANGE,
                )
            )
        )
        edges = np.quantile(
            np.hstack(sample),
            np.arange(1, num_ranges) / num_ranges,
            axis=1,
            method="lower",
        ).T
    num_partitions = max(
        math.ceil(rows.size * len(trees) / _MARGINS_PER_TASK), rows.tasks
    )
    counts_rdd = rows.blocks.flatMap(
        partial(_count_scores_by_range, trees, edges)
    ).partitionBy(num_partitions)
    totals = [(0, 0, 0)] * len(trees)
    for key, positives, negatives, twice_u in sorted(
        rows.collect(counts_rdd.mapPartitions(_compute_range_auc_stats))
    ):
        num_pos, num_neg, total_twice_u = totals[key // num_ranges]
        totals[key // num_ranges] = (
            num_pos + positives,
            num_neg + negatives,
            total_twice_u + twice_u + 2 * positives * num_neg,
        )
    return [
        total_twice_u / (2 * num_pos * num_neg) if num_pos and num_neg else None
        for num_pos, num_neg, total_twice_u in totals
    ]


def compute_staged_auc(rows: BinnedRows, trees: Sequence[Tree]) -> Curve:
    """Add the trees to the rows' margins and return the AUC after each tree, or None if a class is absent.

    Rounds are evaluated in batches, so a job's shuffle size does not grow with the number of trees.
    """
    curve: Curve = []
    for start in range(0, len(trees), _ROUNDS_PER_EVALUATION):
        batch = trees[start : start + _ROUNDS_PER_EVALUATION]
        curve += _compute_auc_for_rounds(rows, batch)
        rows.add(batch)
    return curve
