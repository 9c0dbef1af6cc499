"""Rank rows without shuffling them all into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sql_text import array_literal
from riskloom.workspace import materialise


def top_k_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first `k` rows of each group sorted by `order_by`, with a 1-based row number in `rank_col`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000), Spark limits each group to `k` rows
    per partition before the shuffle. For a larger `k` the same limit is applied explicitly, so that no task
    receives all rows of a large group.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        tagged_df = df.withColumn("task_share", F.spark_partition_id())
        df = _filter_by_row_number(
            tagged_df, [group_col, "task_share"], order_by, k, rank_col
        ).drop("task_share")
    return _filter_by_row_number(df, [group_col], order_by, k, rank_col)


def _filter_by_row_number(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)


def with_quantile_bucket(
    df: DataFrame, order_by: Sequence[str], num_buckets: int, bucket_col: str
) -> DataFrame:
    """Add `bucket_col` as floor(`num_buckets` * rank / row count), using the 0-based rank by `order_by`.

    Range partitions are ranked in parallel, then offset by the number of rows in the preceding partitions.
    """
    ranged_df = (
        materialise(df, "unranked")
        .repartitionByRange(*order_by)
        .withColumn(bucket_col, F.spark_partition_id())
    )
    ranged_df = materialise(ranged_df, "ranges")
    sizes = dict(ranged_df.groupBy(bucket_col).count().collect())
    *offsets, row_count = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0
    )
    rank = array_literal(offsets, "bigint")[F.col(bucket_col)] + F.row_number().over(
        Window.partitionBy(bucket_col).orderBy(*order_by)
    )
    return ranged_df.withColumn(bucket_col, rank - 1).withColumn(
        bucket_col, F.expr(f"int({num_buckets} * {bucket_col} DIV {max(row_count, 1)})")
    )
