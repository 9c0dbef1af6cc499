"""Histogram-based, level-wise training of several regression trees at once.

For each open node, tasks sum row counts, residuals and Hessians by feature bin, and the best split is chosen from the
merged histogram. Histogram subtraction avoids most of the work: a feature's most frequent bin is the total minus its
other bins, the larger sibling is the parent minus the smaller, and trees that share a node build its histogram once
and subtract their out-of-bag rows.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
from pyspark import RDD

from riskloom.concurrency import map_concurrently
from riskloom.learning.banding import BinnedRows, FeatureBins, Block
from riskloom.learning.tree_sums import TreeArrays
from riskloom.workers import keep_loaded_modules

Path = tuple[tuple[int, int, bool], ...]
"""The path from the root to a node: for each split, its feature, the last bin on its left, and whether to go right."""

_ROWS, _ERROR, _CURVATURE = range(3)
_HISTOGRAM_BATCH_ROWS = 128
_BYTES_OF_A_RESULT = 48 << 20
# Above this task count, histograms are merged by a shuffle. So are those over the result size limit, unless files are used.
_TASKS_MERGED_DIRECTLY = 16
_BYTES_WORTH_FILES = 4 << 20
# Above this count, trees are grown in concurrent groups, so one group's scan overlaps with another's split search.
_TREES_OF_A_GROUP = 10


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters. A leaf holds at least `min_leaf_share` of its tree's Hessian sum.

    Each row's Hessian is increased as needed to keep its Newton step within `max_step`.
    """

    depth: int
    min_leaf_rows: int
    min_leaf_share: float
    feature_share: float
    row_share: float
    max_step: float
    seed: int

    def random(self, *keys: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, len(keys), *keys])


@dataclass(eq=False)
class _Node:
    """A tree node. `totals` holds its row count, residual sum and Hessian sum; `running` is their cumulative histogram per feature."""

    tree: int
    path: Path
    totals: np.ndarray | None = None
    running: np.ndarray | None = None
    split: tuple[int, int] | None = None
    left: int | None = None


def _build_histogram(
    block: Block, rows: np.ndarray, weights: np.ndarray, bands: int
) -> np.ndarray:
    """Sum row counts, residuals and Hessians by bin, skipping each feature's most frequent. The last column holds the totals."""
    # Pack residual and Hessian into a complex number to accumulate both independently in one pass.
    counts = np.zeros(bands + 1, np.intp)
    packed_sums = np.zeros(bands + 1, complex)
    weights = weights.take(rows, axis=1)
    packed_weights = weights[0] + 1j * weights[1]
    for start in range(0, len(rows), _HISTOGRAM_BATCH_ROWS):
        batch = slice(start, start + _HISTOGRAM_BATCH_ROWS)
        rare_bins = block.rare_of(rows[batch], filler=bands)
        bin_indices = rare_bins.ravel().astype(np.intp)
        counts += np.bincount(bin_indices, minlength=bands + 1)
        np.add.at(
            packed_sums, bin_indices, packed_weights[batch].repeat(rare_bins.shape[1])
        )
    histogram = np.array([counts, packed_sums.real, packed_sums.imag])
    histogram[:, -1] = len(rows), *weights.sum(axis=1)
    return histogram


def _get_node_rows(block: Block, path: Path) -> np.ndarray:
    """Return the node's row indices. Comparing whole byte columns is faster than gathering rows at every ancestor."""
    in_node = np.ones(len(block.labels), bool)
    for slot, split_bin, go_right in path:
        in_node &= (
            block.bands[slot] > split_bin
            if go_right
            else block.bands[slot] <= split_bin
        )
    return np.flatnonzero(in_node)


def _build_partition_histograms(
    growth: TreeParams,
    bands: int,
    nodes: Sequence[tuple[int, Path]],
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    histograms = np.zeros((len(nodes), 3, bands + 1), np.float32)
    histograms_by_path = defaultdict(list)
    for (tree, path), histogram in zip(nodes, histograms):
        histograms_by_path[path].append((tree, histogram))
    for block in blocks:
        num_rows, probability = len(block.labels), 1 / (1 + np.exp(-block.margins))
        residual = block.labels - probability
        hessian = np.maximum(
            probability * (1 - probability), np.abs(residual) / growth.max_step
        ).clip(1e-12)
        build_histogram = partial(
            _build_histogram, block, weights=np.array([residual, hessian]), bands=bands
        )
        sample_masks = {
            tree: growth.random(tree, block.number).random(num_rows) < growth.row_share
            for tree in dict(nodes)
        }
        for path, tree_histograms in histograms_by_path.items():
            rows = _get_node_rows(block, path)
            full_histogram = (
                build_histogram(rows)
                if len(tree_histograms) * (2 * growth.row_share - 1) > 1
                else None
            )
            for tree, histogram in tree_histograms:
                in_bag = sample_masks[tree].take(rows)
                histogram += (
                    build_histogram(rows[in_bag])
                    if full_histogram is None
                    else full_histogram - build_histogram(rows[~in_bag])
                )
    yield histograms


def _split_by_reducer(
    runs: int, task: int, results: Iterable[np.ndarray]
) -> Iterator[tuple[int, tuple[int, np.ndarray]]]:
    """Split a task's histograms into `runs` chunks of consecutive nodes, one per reducer."""
    return (
        (reducer, (task, chunk))
        for sums in results
        for reducer, chunk in enumerate(np.array_split(sums, runs))
    )


def _sum_in_order(parts: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    (_, first), *rest = sorted(parts)
    total = first.astype(float)
    for _, sums in rest:
        total += sums
    return total


def _sum_reducer_partition(
    parts: Iterable[tuple[int, tuple[int, np.ndarray]]],
) -> Iterator[np.ndarray]:
    keep_loaded_modules()
    yield _sum_in_order(part for _, part in parts)


def _save_histograms(folder: str, sums: np.ndarray) -> str:
    """Save histograms and return the file path. The name is unique, so a retried task is counted only once."""
    np.save(file_path := f"{folder}/{uuid.uuid4().hex}.npy", sums)
    return file_path


def _sum_by_node(results: Iterable[np.ndarray]) -> list[np.ndarray]:
    return [
        _sum_in_order(enumerate(node_histograms)) for node_histograms in zip(*results)
    ]


def _sum_via_files(rows: BinnedRows, parts: RDD) -> list[np.ndarray] | None:
    """Merge the tasks' histograms through memory-mapped files, or return None if `rows` has no folder for them.

    A collected result is copied several times as it passes through both JVMs, which takes longer than computing it.
    """
    with rows.mapped_folder("sums") as folder:
        if folder is None:
            return None
        file_paths = rows.collect(parts.map(partial(_save_histograms, folder)))
        return _sum_by_node(
            np.asarray(np.load(file_path, mmap_mode="r")) for file_path in file_paths
        )


def _sum_via_shuffle(rows: BinnedRows, parts: RDD, runs: int) -> Iterator[np.ndarray]:
    shuffled_rdd = parts.mapPartitionsWithIndex(
        partial(_split_by_reducer, runs)
    ).partitionBy(runs, int)
    return chain.from_iterable(
        rows.collect(shuffled_rdd.mapPartitions(_sum_reducer_partition))
    )


def _measure(rows: BinnedRows, growth: TreeParams, nodes: Sequence[_Node]) -> None:
    """Set each node's totals and cumulative histogram, in as few scans as the result size limit allows."""
    offsets = rows.bands.starts
    histogram_bytes = 12 * (offsets[-1] + 1)
    fits_in_result = len(nodes) * rows.tasks * histogram_bytes <= _BYTES_OF_A_RESULT
    # Merged histograms are float64 and per-task ones float32, so a shuffle does not shrink the output of two tasks.
    merge_on_driver = rows.tasks <= _TASKS_MERGED_DIRECTLY and (
        fits_in_result or rows.tasks <= 2
    )
    bytes_per_node = histogram_bytes * (rows.tasks if merge_on_driver else 2)
    nodes = sorted(nodes, key=lambda node: node.path)
    batch_size = max(_BYTES_OF_A_RESULT // bytes_per_node, 1)
    for start in range(0, len(nodes), batch_size):
        batch = nodes[start : start + batch_size]
        node_keys = [(node.tree, node.path) for node in batch]
        histograms_rdd = rows.blocks.mapPartitions(
            partial(_build_partition_histograms, growth, int(offsets[-1]), node_keys)
        )
        use_files = (
            rows.tasks <= _TASKS_MERGED_DIRECTLY
            and len(batch) * rows.tasks * histogram_bytes >= _BYTES_WORTH_FILES
        )
        merged = _sum_via_files(rows, histograms_rdd) if use_files else None
        if merged is None:
            num_reducers = min(rows.tasks, len(batch))
            merged = (
                _sum_by_node(rows.collect(histograms_rdd))
                if merge_on_driver
                else _sum_via_shuffle(rows, histograms_rdd, num_reducers)
            )
        for node, histogram in zip(batch, merged, strict=True):
            totals = histogram[:, -1:].copy()
            histogram = histogram[:, :-1]
            histogram[:, offsets[:-1] + rows.bands.common] = totals - np.add.reduceat(
                histogram, offsets[:-1], axis=1
            )
            # Each feature's bins add up to the totals, so subtracting them resets the cumulative sum for the next feature.
            histogram[:, offsets[1:-1]] -= totals
            node.totals, node.running = totals[:, 0], histogram.cumsum(axis=1)


def _split(
    node: _Node,
    bands: FeatureBins,
    growth: TreeParams,
    min_hessian: float,
    rng: np.random.Generator,
) -> list[_Node]:
    """Apply the highest-gain split among a random subset of the features and return the node's children, if any."""
    (left_rows, left_residual, left_hessian), (
        total_rows,
        total_residual,
        total_hessian,
    ) = (node.running, node.totals)
    num_features = len(bands.cuts)
    is_candidate = (
        rng.permutation(num_features) < math.ceil(growth.feature_share * num_features)
    ).repeat(np.diff(bands.starts))
    is_candidate &= (left_rows >= growth.min_leaf_rows) & (
        left_rows <= total_rows - growth.min_leaf_rows
    )
    is_candidate &= (left_hessian >= min_hessian) & (
        left_hessian <= total_hessian - min_hessian
    )
    candidates = np.flatnonzero(is_candidate)
    left_residual = left_residual.take(candidates)
    left_hessian = left_hessian.take(candidates)
    gains = (left_residual - left_hessian * (total_residual / total_hessian)) ** 2 / (
        left_hessian * (total_hessian - left_hessian)
    )
    # Rounding error produces a small spurious gain even when all rows have the same Newton step.
    if gains.max(initial=0) <= 1e-11 * (total_residual / total_hessian) ** 2:
        return []
    best_bin = int(candidates[gains.argmax()])
    slot = int(bands.starts.searchsorted(best_bin, "right")) - 1
    node.split, left_totals = (slot, best_bin - int(bands.starts[slot])), node.running[
        :, best_bin
    ].copy()
    child_totals = {False: left_totals, True: node.totals - left_totals}
    return [
        _Node(node.tree, (*node.path, (*node.split, go_right)), totals)
        for go_right, totals in child_totals.items()
    ]


def _to_tree_arrays(nodes: Sequence[_Node]) -> TreeArrays:
    slots, thresholds = zip(*(node.split or (0, math.inf) for node in nodes))
    left_children = [node.left or index for index, node in enumerate(nodes)]
    values = [
        node.totals[_ERROR] / node.totals[_CURVATURE] if node.totals[_ROWS] else 0.0
        for node in nodes
    ]
    return TreeArrays(
        len(nodes[-1].path),
        np.array(slots),
        np.array(thresholds, float),
        np.array(left_children),
        np.array(values),
    )


def grow_trees(
    rows: BinnedRows, growth: TreeParams, tree_ids: Sequence[int]
) -> list[TreeArrays]:
    """Fit trees to the Newton steps at the current margins, splitting on bins. Each id seeds its tree's row and feature sampling."""
    trees = {tree_id: [_Node(tree_id, ())] for tree_id in tree_ids}
    rngs = {tree_id: growth.random(tree_id) for tree_id in tree_ids}
    roots = [root for (root,) in trees.values()]
    _measure(rows, growth, roots)
    min_hessians = {
        root.tree: max(growth.min_leaf_share, 1e-9) * root.totals[_CURVATURE]
        for root in roots
    }

    def can_split(node: _Node) -> bool:
        has_enough_rows = node.totals[_ROWS] >= 2 * growth.min_leaf_rows
        return (
            len(node.path) < growth.depth
            and has_enough_rows
            and node.totals[_CURVATURE] >= 2 * min_hessians[node.tree]
        )

    def grow_levels(level: list[_Node]) -> None:
        while level:
            pending_splits = []
            for node in filter(can_split, level):
                if children := _split(
                    node, rows.bands, growth, min_hessians[node.tree], rngs[node.tree]
                ):
                    node.left = len(trees[node.tree])
                    trees[node.tree] += children
                if any(map(can_split, children)):
                    pending_splits.append(
                        (
                            node.running,
                            *sorted(children, key=lambda child: child.totals[_ROWS]),
                        )
                    )
            for node in level:
                node.running = None
            _measure(rows, growth, [smaller for _, smaller, _ in pending_splits])
            for parent_histogram, smaller, larger in pending_splits:
                larger.running = np.subtract(
                    parent_histogram, smaller.running, out=parent_histogram
                )
            level = [child for _, *children in pending_splits for child in children]

    num_groups = math.ceil(len(roots) / _TREES_OF_A_GROUP)
    map_concurrently(
        rows.spark,
        grow_levels,
        (roots[group::num_groups] for group in range(num_groups)),
    )
    return [_to_tree_arrays(nodes) for nodes in trees.values()]
