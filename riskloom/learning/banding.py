"""Feature binning for boosting: labelled rows cached in blocks, with one byte per feature and one margin per row."""

from __future__ import annotations

import copy
import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, nullcontext
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import islice

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom.learning.tree_sums import Tree, add_tree_outputs
from riskloom.learning.vectors import as_binary, by_feature
from riskloom.operators.features import FEATURES_COL, FeatureFrame
from riskloom.operators.reshape import SLOT_COL
from riskloom.workers import keep_loaded_modules, ship_library
from riskloom.workspace import checkpoint, mounted_folder

# Both values match MLlib's trees. The sample only determines the bin edges; training uses every row.
NUM_BINS = 32
_SAMPLE_ROWS = 10_000

_ROWS_PER_BLOCK = 32_768
_MIN_ROWS_PER_TASK = 1000
_ROWS_OF_A_FULL_TASK = 250_000
_LONGEST_LINEAGE = 32
# Up to this many tree levels, re-evaluating them in every scan is cheaper than re-caching the blocks.
_LEVELS_LEFT_UNCACHED = 32
_ROWS_WORTH_MAPPING = 10_000
_MEMMAP_ARRAYS = ("bands", "rare")


def _serialize_sample_columns(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = by_feature(batch[FEATURES_COL])
        yield pa.record_batch(
            {
                SLOT_COL: np.arange(len(columns)),
                "values": [column.tobytes() for column in columns],
            }
        )


def _compute_bin_edges(sample: np.ndarray) -> np.ndarray:
    """Compute edges for approximately equal-frequency bins, capping each value's weight at one bin."""
    values, counts = np.unique(sample, return_counts=True)
    edge_indices = np.arange(len(values) - 1)
    if len(values) > NUM_BINS:
        for _ in range(8):
            counts = np.minimum(counts, counts.sum() / NUM_BINS)
        edge_indices = np.flatnonzero(
            np.diff(np.floor(NUM_BINS * (counts.cumsum() - counts / 2) / counts.sum()))
        )
    midpoints = values[edge_indices] / 2 + values[edge_indices + 1] / 2
    return np.where(
        midpoints < values[edge_indices + 1], midpoints, values[edge_indices]
    )


def _compute_feature_bins(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        samples = [
            np.frombuffer(b"".join(chunks)) for chunks in batch["values"].to_pylist()
        ]
        cuts = [_compute_bin_edges(sample) for sample in samples]
        modes = [
            np.bincount(edges.searchsorted(sample)).argmax()
            for edges, sample in zip(cuts, samples)
        ]
        yield pa.record_batch(
            {
                SLOT_COL: batch[SLOT_COL],
                "cuts": pa.array(cuts, pa.list_(pa.float64())),
                "common": modes,
            }
        )


@dataclass(frozen=True, eq=False)
class FeatureBins:
    """Bin edges (`cuts`) and most frequent bin (`common`) for each feature.

    A value's bin index is the number of its feature's edges that are below it.
    """

    cuts: list[np.ndarray]
    common: np.ndarray | None = None

    @classmethod
    def fit(cls, matrix: FeatureFrame, rows: int, seed: int) -> FeatureBins:
        ship_library(matrix.frame.sparkSession)
        bins_df = (
            matrix.frame.select(FEATURES_COL)
            .sample(fraction=min(1.0, _SAMPLE_ROWS / rows), seed=seed)
            .mapInArrow(_serialize_sample_columns, f"{SLOT_COL} bigint, values binary")
            .groupBy(SLOT_COL)
            .agg(F.collect_list("values").alias("values"))
            .mapInArrow(
                _compute_feature_bins,
                f"{SLOT_COL} bigint, cuts array<double>, common bigint",
            )
        )
        _, cuts, modes = zip(*sorted(bins_df.collect()))
        return cls([np.array(edges) for edges in cuts], np.array(modes, np.uint8))

    @classmethod
    def used_by(cls, trees: Sequence[Tree], features: int) -> FeatureBins:
        cuts: list[set[float]] = [set() for _ in range(features)]
        for tree in trees:
            for slot, threshold in tree.splits():
                cuts[slot].add(threshold)
        return cls([np.array(sorted(edges)) for edges in cuts])

    @cached_property
    def starts(self) -> np.ndarray:
        """Global index of each feature's first bin, followed by the total number of bins."""
        return np.cumsum([0, *(len(edges) + 1 for edges in self.cuts)])

    def of(self, features: pa.Array) -> np.ndarray:
        """Convert a batch of feature arrays to bin indices with shape (rows, features)."""
        above_edges = (
            column > edges[:, None]
            for edges, column in zip(self.cuts, by_feature(features), strict=True)
        )
        return np.array(
            [mask.view(np.uint8).sum(axis=0, dtype=np.uint8) for mask in above_edges]
        ).T.copy()

    def on_bands(self, tree: Tree) -> Tree:
        return tree.with_cuts(
            [
                self.cuts[slot].searchsorted(threshold)
                for slot, threshold in tree.splits()
            ]
        )

    def on_values(self, tree: Tree) -> Tree:
        return tree.with_cuts(
            [self.cuts[slot][int(bin_index)] for slot, bin_index in tree.splits()]
        )


@dataclass(frozen=True, eq=False)
class Block:
    """A block of binned rows, numbered by its first row's position. `bands` has shape (features, rows).

    If each feature's most frequent bin is known, `rare` stores the global indices of the remaining bins in a sparse
    row-major layout, and `widths` holds the number of entries per row. Rows are then sorted by ascending width.

    Spark copies a cached block to the Python worker for every scan, which takes longer than the scan itself. A block
    with `files` is serialised without its bin arrays; the worker memory-maps them and reads only what it needs.
    """

    number: int
    labels: np.ndarray
    margins: np.ndarray
    bands: np.ndarray
    rare: np.ndarray | None = None
    widths: np.ndarray | None = None
    files: str | None = None

    def after(self, trees: Sequence[Tree]) -> Block:
        return replace(self, margins=add_tree_outputs(self.margins, trees, self.bands))

    @cached_property
    def _rare_lines(self) -> tuple[np.ndarray, np.ndarray]:
        """A sliding window view of `rare`, and the start offset of each row."""
        return (
            sliding_window_view(self.rare, int(self.widths[-1])),
            self.widths.cumsum(dtype=np.intp) - self.widths,
        )

    def rare_of(self, rows: np.ndarray, filler: int) -> np.ndarray:
        """Return the `rare` entries of `rows`, right-padded with `filler`. `rows` must be in ascending order."""
        (windows, row_offsets), widths = self._rare_lines, self.widths.take(rows)
        entries = windows[row_offsets.take(rows), : widths[-1]]
        is_padding = (
            np.arange(widths[0], widths[-1], dtype=widths.dtype) >= widths[:, None]
        )
        np.copyto(entries[:, widths[0] :], filler, where=is_padding)
        return entries

    def saved_in(self, directory: str) -> Block:
        """Save the bin arrays and return a copy of the block with `files` set.

        File names are unique, so a retried task never overwrites a file that another task is reading.
        """
        path_prefix = f"{directory}/{uuid.uuid4().hex}"
        for name in _MEMMAP_ARRAYS:
            np.save(f"{path_prefix}-{name}.npy", getattr(self, name))
        return replace(self, files=path_prefix)

    def __reduce__(self) -> tuple:
        if self.files is None:
            return Block, (
                self.number,
                self.labels,
                self.margins,
                self.bands,
                self.rare,
                self.widths,
            )
        return _load_memmap_block, (
            self.number,
            self.labels,
            self.margins,
            self.widths,
            self.files,
        )


def _load_memmap_block(
    number: int, labels: np.ndarray, margins: np.ndarray, widths: np.ndarray, files: str
) -> Block:
    bands, rare = (
        np.asarray(np.load(f"{files}-{name}.npy", mmap_mode="r"))
        for name in _MEMMAP_ARRAYS
    )
    return Block(number, labels, margins, bands, rare, widths, files)


def _bin_batches(
    bands: FeatureBins, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {"label": batch["label"], "bands": as_binary(bands.of(batch[FEATURES_COL]))}
        )


def bin_rows(matrix: FeatureFrame, label: str, bands: FeatureBins) -> DataFrame:
    """Return the `label`, bin indices as bytes (`bands`) and matrix `position` of each labelled row."""
    ship_library(matrix.frame.sparkSession)
    return (
        matrix.frame.select(F.col(label).cast("int").alias("label"), FEATURES_COL)
        .where(F.isnotnull("label"))
        .mapInArrow(partial(_bin_batches, bands), "label int, bands binary")
        .withColumn("position", F.monotonically_increasing_id())
    )


def _blocks(bands: FeatureBins, offset: float, rows: Iterable[Row]) -> Iterator[Block]:
    rows = iter(rows)
    while chunk := list(islice(rows, _ROWS_PER_BLOCK)):
        labels, packed_bins, positions = zip(*chunk)
        labels = np.array(labels, np.int8)
        margins = np.full(len(chunk), offset)
        binned = np.frombuffer(b"".join(packed_bins), np.uint8).reshape(len(chunk), -1)
        if bands.common is None:
            yield Block(positions[0], labels, margins, binned.T.copy())
            continue
        widths = (binned != bands.common).sum(axis=1)
        order = widths.argsort(kind="stable")
        binned = binned[order]
        widths = widths[order]
        starts = bands.starts.astype(np.min_scalar_type(bands.starts[-1]))
        rare = (binned + starts[:-1])[binned != bands.common]
        yield Block(
            positions[0],
            labels[order],
            margins,
            binned.T.copy(),
            rare,
            widths.astype(starts.dtype),
        )


def _select_row_features(slots: np.ndarray, row: Row) -> tuple[int, bytes, int]:
    label, packed_bins, position = row
    return label, np.frombuffer(packed_bins, np.uint8).take(slots).tobytes(), position


def _apply_trees(trees: Sequence[Tree], block: Block) -> Block:
    keep_loaded_modules()
    return block.after(trees)


def get_scan_task_count(rows: int) -> int:
    """Return the number of tasks per scan.

    Every task sends fixed-size aggregates on every scan, so task size is scaled up faster than task count.
    """
    return math.ceil(
        max((rows / _MIN_ROWS_PER_TASK) ** (1 / 3), rows / _ROWS_OF_A_FULL_TASK, 1)
    )


class BinnedRows:
    """The `size` labelled rows of a matrix, binned and cached as `blocks`, with margins initialised to `offset`.

    The rows are checkpointed once, regardless of how many trees are added. Use as a context manager to unpersist
    the blocks and delete any block files on exit.
    """

    def __init__(
        self,
        matrix: FeatureFrame,
        label: str,
        size: int,
        bands: FeatureBins,
        offset: float,
    ) -> None:
        self.tasks = get_scan_task_count(size)
        self.size = size
        self.offset = offset
        self.spark = matrix.frame.sparkSession
        binned_df = bin_rows(matrix, label, bands)
        self._stored = checkpoint(
            binned_df.repartition(self.tasks, "position").sortWithinPartitions(
                "position"
            )
        ).rdd
        self._start(bands)

    def _start(self, bands: FeatureBins) -> None:
        self.bands, self._initial = bands, self._stored.mapPartitions(
            partial(_blocks, bands, self.offset)
        )
        self._trees: list[Tree] = []
        self._cached: list[RDD] = []
        self._applied = self._steps = 0
        self._held = ExitStack()

    def mapped_folder(self, purpose: str) -> AbstractContextManager[str | None]:
        """Provide a `mounted_folder` for memory-mapped arrays, or None if there are too few rows to benefit."""
        return (
            mounted_folder(self.spark, purpose)
            if self.size >= _ROWS_WORTH_MAPPING
            else nullcontext()
        )

    def _save_blocks(self) -> None:
        """Back training blocks with files, if all executors can memory-map files on the shared storage."""
        if self.bands.common is None:
            return
        if directory := self._held.enter_context(self.mapped_folder("bands")):
            self._initial = self._initial.map(lambda block: block.saved_in(directory))
            self._held.callback(
                self._initial.persist(StorageLevel.MEMORY_AND_DISK_DESER).unpersist
            )

    def anew(self, to_grow_on: bool) -> BinnedRows:
        """Return a copy that shares the checkpointed rows but has fresh margins.

        Set `to_grow_on` for training. Otherwise the sparse arrays are omitted, which uses less cache.
        """
        clone = copy.copy(self)
        clone._start(self.bands if to_grow_on else FeatureBins(self.bands.cuts))
        return clone

    def select(self, slots: Sequence[int]) -> BinnedRows:
        """Return a copy with only the given features that shares the checkpointed rows but has fresh margins."""
        clone, (cuts, modes) = copy.copy(self), (self.bands.cuts, self.bands.common)
        clone._stored = self._stored.map(partial(_select_row_features, np.array(slots)))
        clone._start(
            FeatureBins(
                [cuts[slot] for slot in slots],
                None if modes is None else modes.take(slots),
            )
        )
        return clone

    def __enter__(self) -> BinnedRows:
        return self

    def __exit__(self, *_: object) -> None:
        with self._held:
            self._release(keep=0)

    def add(self, trees: Sequence[Tree]) -> None:
        """Queue trees that split on bin indices. Their outputs are added to the margins during the next scan."""
        self._trees += trees

    @property
    def blocks(self) -> RDD:
        if not self._steps:
            self._save_blocks()
        if (
            not self._cached
            or sum(tree.model.depth + 1 for tree in self._waiting)
            > _LEVELS_LEFT_UNCACHED
        ):
            # Periodically reapply all trees starting from the checkpoint to keep the lineage short.
            source_rdd, start = (
                (self._cached[-1], self._applied)
                if self._steps % _LONGEST_LINEAGE
                else (self._initial, 0)
            )
            broadcast_trees = source_rdd.context.broadcast(self._trees[start:])
            updated_rdd = source_rdd.map(
                lambda block: block.after(broadcast_trees.value)
            )
            self._cached.append(updated_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            self._applied, self._steps = len(self._trees), self._steps + 1
        return self._cached[-1].map(partial(_apply_trees, self._waiting))

    @property
    def _waiting(self) -> list[Tree]:
        return self._trees[self._applied :]

    def collect(self, rdd: RDD) -> list:
        """Collect an RDD derived from the current `blocks`, then clean up its shuffles and unpersist older blocks."""
        results = rdd.collect()
        rdd.cleanShuffleDependencies()
        self._release(keep=1)
        return results

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
