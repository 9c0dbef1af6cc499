"""Group aggregations and connected components for heavily skewed data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.workspace import Store

Statistic = tuple[Callable[[Column | str], Column], Column | str]


def with_group_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    **aggregations: Statistic,
) -> DataFrame:
    """Add group-level aggregates to each row.

    Each keyword argument maps an output column name to an `(agg_fn, column)` pair, where `agg_fn` is `F.min`,
    `F.max` or `F.sum`.

    Groups are salted by a hash of `salt_by`, with as many salt values as shuffle partitions. Only the partial
    aggregates, one per salt value, are combined in a single task, so a hot key's rows stay distributed.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    partial_df = salted_df.groupBy(*keys, "salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregations.items())
    )
    group_window = Window.partitionBy(*keys)
    stats_df = partial_df.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted_df.join(stats_df, [*keys, "salt"]).drop("salt")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    nodes_df = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("low"), F.max("neighbour").alias("high"))
    )
    return nodes_df.where("low < node AND low < high").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = with_group_statistics(
        _symmetrize_edges(edges), ["node"], "neighbour", low=(F.min, "neighbour")
    )
    return neighbours_df.where("neighbour > node").selectExpr(
        "neighbour AS node", "least(low, node) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours_df = with_group_statistics(edges, ["node"], "root", low=(F.min, "root"))
    return neighbours_df.selectExpr(
        "if(root = low, node, root) AS node", "low AS root"
    ).distinct()


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each non-root `node` to `root`, the smallest node in its connected component.

    `edges` also has the columns `node` and `root`. The algorithm alternates large-star and small-star steps
    (Kiveris et al., 2014), which never increase the edge count and in practice converge in a logarithmic number
    of iterations, even for long chains. Each step is materialized with `store`.
    """
    edges = edges.where("node != root").selectExpr(
        "greatest(node, root) AS high", "least(node, root) AS low"
    )
    edges = store(edges.distinct().toDF("node", "root"))
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges))))
    return edges
