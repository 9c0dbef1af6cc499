"""Find the values at given ranks (order statistics) for many groups at once, without a full sort.

Spark's exact `percentile` and ordered windows both move an entire group into one task. This module uses
a selection algorithm instead (Floyd and Rivest, 1975). Pivots around each rank are chosen from a bounded
sample, and exact counts determine which interval between the pivots contains the rank. The search repeats
on that interval until it is small enough to sort. Sampling affects only performance, never the result, and
a heavily duplicated value, such as one that makes up a third of a group, is resolved from its count alone.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql_text import array_literal
from riskloom.operators.reshape import SLOT_COL, VALUE_COL
from riskloom.workspace import checkpoint

# Approximate maximum number of values from one group that a single task holds.
SORT_LIMIT = 50_000

_INTERVAL_COL = "interval_no"


@dataclass(frozen=True)
class _Interval:
    """The `size` values of a group that lie strictly between `low` and `high`, where None means unbounded.

    `below` is the number of values in the group that precede the interval, and `ranks` are the target ranks it contains.
    """

    slot: int
    ranks: tuple[int, ...]
    size: int
    below: int = 0
    low: float | None = None
    high: float | None = None

    def sample_size(self, sort_limit: int) -> int:
        if self.size <= sort_limit:
            return self.size
        return min(sort_limit, math.ceil((4 * self.size) ** (2 / 3)))

    def places(self, sort_limit: int) -> list[float]:
        """Return relative positions (0 to 1) in the sorted sample: at each rank, or three sigmas either side if sampled."""
        centres = [(rank - self.below + 0.5) / self.size for rank in self.ranks]
        if self.size <= sort_limit:
            return centres
        three_sigmas = 1.5 / math.sqrt(self.sample_size(sort_limit))
        return [centre + sign * three_sigmas for centre in centres for sign in (-1, 1)]


def select_values_at_ranks(
    long_df: DataFrame,
    ranks: Mapping[int, Iterable[int]],
    sizes: Mapping[int, int],
    sort_limit: int = SORT_LIMIT,
) -> dict[int, dict[int, float]]:
    """Return the non-null `value` at each of the given 0-based ranks, for each `slot` of `long_df`.

    Slots are small non-negative integers, and `sizes` holds their non-null counts. The input is scanned
    once if no size exceeds `sort_limit`, and three times otherwise. Any further iterations read a
    checkpoint of the remaining candidates, roughly one percent of the data.
    """
    values_by_slot: dict[int, dict[int, float]] = {slot: {} for slot in ranks}
    initial_intervals = (
        _Interval(slot, tuple(sorted(set(ranks[slot]))), sizes[slot]) for slot in ranks
    )
    intervals, seeds = [
        interval for interval in initial_intervals if interval.ranks
    ], count()
    while intervals:
        pivots = {}
        for interval, values in zip(
            intervals,
            _sample_interval_values(long_df, intervals, sort_limit, next(seeds)),
        ):
            if interval.size <= sort_limit:
                values_by_slot[interval.slot].update(
                    zip(interval.ranks, values, strict=True)
                )
            else:
                pivots[interval] = sorted(set(values))
        intervals = []
        for subinterval in _split(long_df, pivots):
            if subinterval.low is not None and subinterval.low == subinterval.high:
                values_by_slot[subinterval.slot].update(
                    dict.fromkeys(subinterval.ranks, subinterval.low)
                )
            else:
                intervals.append(subinterval)
        if any(interval.size > sort_limit for interval in intervals):
            long_df = checkpoint(
                _filter_to_intervals(long_df, intervals).drop(_INTERVAL_COL)
            )
    return values_by_slot


def _lookup_by_interval(constants: Iterable, element_type: str) -> Column:
    return array_literal(constants, element_type)[F.col(_INTERVAL_COL)]


def _filter_to_intervals(
    long_df: DataFrame, intervals: Sequence[_Interval]
) -> DataFrame:
    """Return the rows that fall in one of the intervals, tagged with that interval's index."""
    indices_by_slot: list[list[int]] = [
        [] for _ in range(max(interval.slot for interval in intervals) + 1)
    ]
    for index, interval in enumerate(intervals):
        indices_by_slot[interval.slot].append(index)
    value = F.col(VALUE_COL)
    value_type = dict(long_df.dtypes)[VALUE_COL]
    low = _lookup_by_interval((interval.low for interval in intervals), value_type)
    high = _lookup_by_interval((interval.high for interval in intervals), value_type)
    return (
        long_df.where(value.isNotNull())
        .select(
            SLOT_COL,
            VALUE_COL,
            F.explode(
                F.get(array_literal(indices_by_slot, "array<int>"), SLOT_COL)
            ).alias(_INTERVAL_COL),
        )
        .where((low.isNull() | (value > low)) & (high.isNull() | (value < high)))
    )


def _sample_interval_values(
    long_df: DataFrame, intervals: Sequence[_Interval], sort_limit: int, seed: int
) -> list[list[float]]:
    """Sort a bounded sample of each interval (all values if it is small) and return the values at its `places`."""
    sample_rate = _lookup_by_interval(
        (interval.sample_size(sort_limit) / interval.size for interval in intervals),
        "double",
    )
    positions = _lookup_by_interval(
        (interval.places(sort_limit) for interval in intervals), "array<double>"
    )
    selected_df = (
        _filter_to_intervals(long_df, intervals)
        .where(F.rand(seed) < sample_rate)
        .groupBy(_INTERVAL_COL)
        .agg(
            F.sort_array(F.collect_list(VALUE_COL)).alias("sample"),
            F.count(VALUE_COL).alias("n"),
        )
        .withColumn("places", positions)
        .selectExpr(
            _INTERVAL_COL,
            "transform(places, p -> sample[int(greatest(0, least(p * n, n - 1)))])",
        )
    )
    values_by_interval = dict(selected_df.collect())
    return [values_by_interval.get(index, []) for index in range(len(intervals))]


def _split(
    long_df: DataFrame, pivots: Mapping[_Interval, list[float]]
) -> Iterator[_Interval]:
    """Split each interval at its pivots and yield the subintervals that contain a target rank.

    Even-numbered subintervals lie between pivots. Odd-numbered ones hold the values equal to a pivot and have `low == high`.
    """
    if not pivots:
        return
    subinterval_sql = " + ".join(
        f"CASE WHEN {VALUE_COL} > get(pivots, {i}) THEN 2 WHEN {VALUE_COL} = get(pivots, {i}) THEN 1 ELSE 0 END"
        for i in range(max(1, *map(len, pivots.values())))
    )
    counts_df = (
        _filter_to_intervals(long_df, list(pivots))
        .withColumn(
            "pivots",
            _lookup_by_interval(
                pivots.values(), f"array<{dict(long_df.dtypes)[VALUE_COL]}>"
            ),
        )
        .groupBy(_INTERVAL_COL, F.expr(subinterval_sql).alias("part"))
        .count()
    )
    sizes: dict[int, dict[int, int]] = defaultdict(dict)
    for index, sub_index, size in counts_df.collect():
        sizes[index][sub_index] = size
    for index, (interval, pivot_values) in enumerate(pivots.items()):
        bounds, offset = [interval.low, *pivot_values, interval.high], interval.below
        for sub_index, size in sorted(sizes[index].items()):
            if ranks := tuple(
                rank for rank in interval.ranks if offset <= rank < offset + size
            ):
                low = bounds[(sub_index + 1) // 2]
                high = bounds[sub_index // 2 + 1]
                yield _Interval(interval.slot, ranks, size, offset, low, high)
            offset += size
