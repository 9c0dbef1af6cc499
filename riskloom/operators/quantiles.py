"""Compute exact quantiles of all features at once, using a selection algorithm instead of a full sort."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import functions as F

from riskloom.operators.features import FeatureFrame
from riskloom.operators.reshape import VALUE_COL
from riskloom.operators.selection import select_values_at_ranks

QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(
    features: FeatureFrame,
    probabilities: Sequence[float],
    counts: Mapping[str, int] | None = None,
) -> dict[str, list[float | None]]:
    """Return each feature's quantiles, linearly interpolated between ranks. They are None for an all-null feature.

    `counts` maps feature names to non-null counts. Passing it saves a pass over the data and restricts
    the computation to those features.
    """
    if counts is None:
        counts = dict(features.per_feature(F.count(VALUE_COL)).collect())
    features = features.select(counts)
    sizes = {
        slot: counts[name]
        for slot, name in enumerate(features.names)
        if counts.get(name)
    }
    positions = {
        slot: [p * (size - 1) for p in probabilities] for slot, size in sizes.items()
    }
    ranks = {
        slot: [*map(math.floor, targets), *map(math.ceil, targets)]
        for slot, targets in positions.items()
    }
    quantiles: dict[str, list[float | None]] = {
        name: [None] * len(probabilities) for name in counts
    }
    for slot, value_at_rank in select_values_at_ranks(
        features.cells(), ranks, sizes
    ).items():
        quantiles[features.names[slot]] = [
            _interpolate(value_at_rank, position) for position in positions[slot]
        ]
    return quantiles


def _interpolate(value_at_rank: Mapping[int, float], position: float) -> float:
    lower = value_at_rank[math.floor(position)]
    upper = value_at_rank[math.ceil(position)]
    weight = position % 1
    return lower if lower == upper else lower * (1 - weight) + upper * weight


def exact_medians(
    features: FeatureFrame, counts: Mapping[str, int] | None = None
) -> dict[str, float | None]:
    """Return each feature's median, averaging the two middle values when the count is even."""
    return {
        name: median
        for name, (median,) in exact_quantiles(features, [0.5], counts).items()
    }
