"""The two feature sets that can be built from the lending tables."""

from __future__ import annotations

from enum import StrEnum

from riskloom.operators.encoding import NullPolicy
from riskloom.operators.rollup import RollupConfig


class Variant(StrEnum):
    STANDARD = "standard"
    """For production scoring. Includes payment behaviour and per-segment loan and application features."""

    EXPLORATORY = "exploratory"
    """For exploratory analysis. Computes sum, mean and std of every column and encodes nulls separately."""

    @property
    def style(self) -> RollupConfig:
        if self is Variant.STANDARD:
            return RollupConfig(
                ("sum", "mean", "max", "var"), ("sum", "mean"), NullPolicy.AS_LEVEL
            )
        return RollupConfig(
            ("sum", "mean", "std"), ("sum", "mean", "std"), NullPolicy.APART
        )
