"""Newton boosting of regression trees on the logistic loss, with early stopping on validation ROC AUC.

Each row has a margin (its current log-odds), initialised from the positive label rate. Each round adds one tree,
fitted to the rows' Newton steps with their Hessians as weights and scaled by the learning rate. Features are binned
once, and the rows stay cached with their margins, so no tree is ever fitted twice.

With a small learning rate the margins barely change between rounds, yet every tree level requires a scan of the
data. Trees for several consecutive rounds are therefore grown as a batch, sharing the same scans and margins,
each with its own row and feature subsample.
"""

from __future__ import annotations

import json
import logging
import math
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from riskloom.learning.banding import BinnedRows, FeatureBins
from riskloom.learning.curves import Curve, compute_staged_auc
from riskloom.learning.growth import TreeParams, grow_trees
from riskloom.learning.metrics import PROBABILITY
from riskloom.learning.tree_sums import Tree, load_trees, save_trees, ensemble_margin
from riskloom.learning.vectors import LabelCounts, require_examples
from riskloom.operators.features import FeatureFrame
from riskloom.sources.filesystem import HadoopPath

_log = logging.getLogger(__name__)

_MIN_LEAF_ROWS = 20
# Newton steps overshoot where the loss is nearly flat, so cap the margin update per batch of rounds.
_MAX_NEWTON_STEP = 4.0


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters.

    `patience` is the number of rounds without an improvement in validation AUC after which training stops.
    `min_leaf_weight` is the minimum Hessian sum per leaf at the initial margin, where each row of a balanced
    dataset contributes 0.25. `feature_share` is the fraction of features sampled per split, and `row_share` the
    fraction of rows sampled per tree. Rounds are batched until their learning rates sum to `batch_step`;
    0 disables batching.
    """

    rounds: int
    learning_rate: float
    max_depth: int
    max_leaves: int | None = None
    feature_share: float = 1.0
    row_share: float = 1.0
    min_leaf_weight: float = 1.0
    patience: int | None = None
    batch_step: float = 0.2
    seed: int = 42

    def limited_to(self, max_rounds: int | None) -> BoostingSettings:
        """Return these settings with `rounds` capped at `max_rounds`, or unchanged if it is None."""
        return (
            self
            if max_rounds is None
            else replace(self, rounds=min(max_rounds, self.rounds))
        )

    @property
    def depth(self) -> int:
        """Effective maximum depth. Trees grow level-wise and stop at the first level that can hold `max_leaves`."""
        return (
            min(self.max_depth, math.ceil(math.log2(self.max_leaves)))
            if self.max_leaves
            else self.max_depth
        )

    @property
    def batch_rounds(self) -> int:
        return max(round(self.batch_step / self.learning_rate), 1)


def _initial_margin(counts: LabelCounts) -> float:
    """Return the log-odds of the positive label rate, using a pseudocount of 0.5 for a missing class."""
    return math.log(
        max(counts.positives, 0.5) / max(counts.rows - counts.positives, 0.5)
    )


def _iter_boosting_trees(
    rows: BinnedRows, settings: BoostingSettings, counts: LabelCounts
) -> Iterator[Tree]:
    """Yield one tree per boosting round, with split thresholds expressed as bin indices."""
    hessian_sum = counts.rows * counts.rate * (1 - counts.rate)
    can_split = 2 * settings.min_leaf_weight < hessian_sum
    tree_params = TreeParams(
        depth=settings.depth if can_split else 0,
        min_leaf_rows=_MIN_LEAF_ROWS,
        min_leaf_share=settings.min_leaf_weight / hessian_sum if can_split else 0.0,
        feature_share=settings.feature_share,
        row_share=settings.row_share,
        max_step=_MAX_NEWTON_STEP / (settings.batch_rounds * settings.learning_rate),
        seed=settings.seed,
    )
    for batch_start in range(0, settings.rounds, settings.batch_rounds):
        round_indices = range(
            batch_start, min(batch_start + settings.batch_rounds, settings.rounds)
        )
        batch = [
            Tree(nodes, settings.learning_rate)
            for nodes in grow_trees(rows, tree_params, round_indices)
        ]
        yield from batch
        rows.add(batch)


def _require_features(matrix: FeatureFrame, expected_features: tuple[str, ...]) -> None:
    if matrix.names != expected_features:
        raise ValueError(
            "The matrix does not have the features that the booster was fitted on"
        )


@dataclass(frozen=True)
class BoostingDataset:
    """Training and optional validation rows, binned and checkpointed once for reuse across boosters."""

    features: tuple[str, ...]
    counts: LabelCounts
    train: BinnedRows
    validation: BinnedRows | None = None

    @classmethod
    def of(
        cls,
        train: FeatureFrame,
        label: str,
        seed: int,
        validation: FeatureFrame | None = None,
    ) -> BoostingDataset:
        counts = require_examples(train, label)
        bins = FeatureBins.fit(train, counts.rows, seed)
        offset = _initial_margin(counts)
        dataset = cls(
            train.names, counts, BinnedRows(train, label, counts.rows, bins, offset)
        )
        if validation is None:
            return dataset
        _require_features(validation, train.names)
        validation_size = LabelCounts.of(validation, label).rows
        return replace(
            dataset,
            validation=BinnedRows(validation, label, validation_size, bins, offset),
        )

    def select(self, feature_names: Collection[str]) -> BoostingDataset:
        """Select a subset of features, keeping their existing order, without re-binning or re-checkpointing."""
        if missing := set(feature_names).difference(self.features):
            raise ValueError(f"The examples lack the features {sorted(missing)}")
        slots = [
            slot for slot, name in enumerate(self.features) if name in feature_names
        ]
        features = tuple(self.features[slot] for slot in slots)
        counts = self.counts.require_examples(len(slots))
        return BoostingDataset(
            features,
            counts,
            self.train.select(slots),
            self.validation and self.validation.select(slots),
        )


@dataclass(frozen=True)
class Booster:
    """A boosted tree ensemble that scores a row by adding the outputs of `trees` to the base log-odds `offset`.

    With early stopping, `validation_curve` holds the AUC after each round until training stopped, and
    `later_trees` holds the trees after the best round, which are neither used for scoring nor saved.
    """

    features: tuple[str, ...]
    offset: float
    trees: tuple[Tree, ...] = ()
    later_trees: tuple[Tree, ...] = ()
    validation_curve: tuple[float | None, ...] = ()

    @classmethod
    def fit(
        cls,
        train: FeatureFrame,
        label: str,
        settings: BoostingSettings,
        validation: FeatureFrame | None = None,
    ) -> Booster:
        """Fit a booster on `train`, with early stopping if both `validation` and `settings.patience` are set."""
        validation = None if settings.patience is None else validation
        return cls.fit_examples(
            BoostingDataset.of(train, label, settings.seed, validation), settings
        )

    @classmethod
    def fit_examples(
        cls, dataset: BoostingDataset, settings: BoostingSettings
    ) -> Booster:
        """Fit a booster on a dataset that is already binned.

        New rounds are evaluated together, at the point where early stopping would trigger if none improved the AUC.
        """
        booster = cls(dataset.features, dataset.train.offset)
        bins = dataset.train.bands
        trees: list[Tree] = []
        curve: Curve = []
        with dataset.train.anew(to_grow_on=True) as train_rows:
            tree_iter = _iter_boosting_trees(train_rows, settings, dataset.counts)
            patience = settings.patience
            if dataset.validation is None or patience is None:
                return replace(booster, trees=tuple(map(bins.on_values, tree_iter)))
            with dataset.validation.anew(to_grow_on=False) as validation_rows:
                while len(curve) < (
                    last_round := min(
                        find_best_round(curve, patience) + patience, settings.rounds
                    )
                ):
                    new_trees = [next(tree_iter) for _ in range(len(curve), last_round)]
                    curve += compute_staged_auc(validation_rows, new_trees)
                    trees += map(bins.on_values, new_trees)
        best_round = find_best_round(curve, settings.patience)
        if last_round < best_round + settings.patience:
            _log.warning(
                "Reached the limit of %d rounds before patience ran out; best is %d",
                last_round,
                best_round,
            )
        _log.info(
            "Stopped after round %d; round %d is best, with a validation AUC of %s",
            last_round,
            best_round,
            curve[best_round - 1],
        )
        return cls(
            booster.features,
            booster.offset,
            tuple(trees[:best_round]),
            tuple(trees[best_round:]),
            tuple(curve),
        )

    @property
    def rounds(self) -> int:
        return len(self.trees)

    @property
    def validation_auc(self) -> float | None:
        return self.validation_curve[self.rounds - 1] if self.validation_curve else None

    def at_last_round(self) -> Booster:
        """Return the booster as of the last training round, including the trees after the best round."""
        return replace(self, trees=self.trees + self.later_trees, later_trees=())

    def score(
        self, matrix: FeatureFrame, output_col: str = PROBABILITY
    ) -> FeatureFrame:
        _require_features(matrix, self.features)
        margin = ensemble_margin(matrix.frame.sparkSession, self.offset, self.trees)
        return matrix.carrying(**{output_col: 1 / (1 + F.exp(-margin))})

    def auc_by_round(self, matrix: FeatureFrame, label: str, after: int = 0) -> Curve:
        """Return the exact AUC at each round from `after + 1` onwards. The AUC is None if a class is missing."""
        _require_features(matrix, self.features)
        bins = FeatureBins.used_by(self.trees, len(self.features))
        binned_trees = [bins.on_bands(tree) for tree in self.trees]
        with BinnedRows(
            matrix, label, LabelCounts.of(matrix, label).rows, bins, self.offset
        ) as rows:
            rows.add(binned_trees[:after])
            return compute_staged_auc(rows, binned_trees[after:])

    def auc_by_round_on(self, binned_rows: BinnedRows) -> Curve:
        """Compute `auc_by_round` on a split of the `BoostingDataset` used for fitting, reusing its checkpoint."""
        with binned_rows.anew(to_grow_on=False) as rows:
            return compute_staged_auc(
                rows, [rows.bands.on_bands(tree) for tree in self.trees]
            )

    def split_counts(self) -> dict[str, int]:
        """Return the number of splits on each feature, including unused features."""
        counts = Counter(slot for tree in self.trees for slot in tree.split_slots)
        return {name: counts[slot] for slot, name in enumerate(self.features)}

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the booster to `directory`, which must not already contain one."""
        save_trees(spark, self.trees, f"{directory}/trees")
        metadata = {
            "features": self.features,
            "offset": self.offset,
            "validation_curve": self.validation_curve,
        }
        HadoopPath(spark, f"{directory}/booster.json").write_text(
            json.dumps(metadata, indent=1)
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Booster:
        metadata = json.loads(
            HadoopPath(spark, f"{directory}/booster.json").read_text()
        )
        trees = load_trees(spark, f"{directory}/trees")
        return cls(
            tuple(metadata["features"]),
            metadata["offset"],
            trees,
            (),
            tuple(metadata["validation_curve"]),
        )


def find_best_round(curve: Sequence[float | None], patience: int) -> int:
    """Return the earliest round (1-based) with the highest AUC, stopping after `patience` rounds without improvement.

    An undefined AUC never counts as an improvement.
    """
    best_index = 0
    for index, auc in enumerate(curve):
        if index - best_index > patience:
            break
        if auc is not None and auc > curve[best_index]:
            best_index = index
    return best_index + 1
