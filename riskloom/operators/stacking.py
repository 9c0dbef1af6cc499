"""Row count and schema checks for table unions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from riskloom.concurrency import run_concurrently


def validate_row_counts(
    union_df: DataFrame, tag_col: str, sources: dict[object, DataFrame]
) -> dict[object, int]:
    """Return the row count of each source, raising ValueError if the counts per `tag_col` in `union_df` differ."""
    tag_counts, *source_counts = run_concurrently(
        union_df.sparkSession,
        union_df.groupBy(tag_col).count().collect,
        *(df.count for df in sources.values()),
    )
    expected = dict(zip(sources, source_counts))
    actual = dict.fromkeys(sources, 0) | dict(tag_counts)
    if actual != expected:
        raise ValueError(
            f"Stacking changed the rows per {tag_col} from {expected} to {actual}"
        )
    return expected


def find_mismatched_columns(
    df: DataFrame, other_df: DataFrame, ignore: Collection[str] = ()
) -> list[str]:
    """Return the columns of `df` that are missing from `other_df` or have a different data type there."""
    other_dtypes = {(name.lower(), data_type) for name, data_type in other_df.dtypes}
    return [
        name
        for name, data_type in df.dtypes
        if name.lower() not in ignore and (name.lower(), data_type) not in other_dtypes
    ]
