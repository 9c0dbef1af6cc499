"""Per-key aggregates with mergeable state, for incremental updates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.operators.rollup import aggregate_by


@dataclass(frozen=True)
class MergeableRollup:
    """Sum, mean, maximum and variance of `measures` per `key`, plus a count of non-null `child` IDs as `count_name`.

    Each measure's state is its count, sum, maximum and sum of squared deviations from the mean. States are
    merged with the parallel variance algorithm of Chan, Golub and LeVeque, which avoids the catastrophic
    cancellation that a naive sum of squares suffers on large values. Column names must be plain identifiers.
    """

    key: str
    child: str
    count_name: str
    measures: tuple[str, ...]

    def state_of(self, df: DataFrame) -> DataFrame:
        """Compute the aggregation state for each non-null key."""
        aggregates = {self.count_name: f"count({self.child})"}
        for name in self.measures:
            aggregates |= {
                f"{name}_count": f"count({name})",
                f"{name}_sum": f"coalesce(sum(double({name})), 0D)",
                f"{name}_max": f"max(double({name}))",
                f"{name}_squares": f"coalesce(var_pop({name}) * count({name}), 0D)",
            }
        return aggregate_by(df, self.key, aggregates)

    def merge(self, stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Return the merged state for each key in `incoming_df`. `was_stored` flags keys already in `stored_df`."""

        def build_sum_sql(column: str) -> str:
            return f"coalesce(old.{column}, 0) + new.{column}"

        merged_exprs = [f"{build_sum_sql(self.count_name)} AS {self.count_name}"]
        for name in self.measures:
            count_col = f"{name}_count"
            sum_col = f"{name}_sum"
            squares_col = f"{name}_squares"
            mean_delta = f"try_divide(old.{sum_col}, old.{count_col}) - try_divide(new.{sum_col}, new.{count_col})"
            correction = f"try_divide(pow({mean_delta}, 2) * old.{count_col} * new.{count_col}, {build_sum_sql(count_col)})"
            merged_exprs += [
                f"{build_sum_sql(count_col)} AS {count_col}",
                f"{build_sum_sql(sum_col)} AS {sum_col}",
                f"greatest(old.{name}_max, new.{name}_max) AS {name}_max",
                f"{build_sum_sql(squares_col)} + coalesce({correction}, 0D) AS {squares_col}",
            ]
        joined_df = incoming_df.alias("new").join(
            stored_df.alias("old"), self.key, "left"
        )
        return joined_df.selectExpr(
            self.key, *merged_exprs, f"old.{self.count_name} IS NOT NULL AS was_stored"
        )

    def statistics(self) -> list[str]:
        """Return SQL expressions that finalize the state into the count and `<measure>_sum`, `_mean`, `_max`, `_var`."""
        select_exprs = [self.count_name]
        for name in self.measures:
            select_exprs += [
                f"{name}_sum",
                f"try_divide({name}_sum, {name}_count) AS {name}_mean",
                f"{name}_max",
                f"if({name}_count > 1, try_divide({name}_squares, {name}_count - 1), NULL) AS {name}_var",
            ]
        return select_exprs
