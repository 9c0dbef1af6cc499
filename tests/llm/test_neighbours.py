from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import neighbours
from riskloom.llm.neighbours import top_inner_products
from riskloom.llm.tasks import prepare_workers
from riskloom.operators.reshape import create_small_dataframe
from tests.support.comparing import assert_rows_equal


def make_vectors_df(spark, rows, element_type="bigint"):
    df = create_small_dataframe(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )
    return df.selectExpr("*", "'x' AS score", "'x' AS cell", "'x' AS id").repartition(3)


def brute_force_top_k(queries, data, k, exclude_same_id):
    def get_distinct_valid_rows(rows):
        non_null_rows = (row for row in rows if None not in row and None not in row[1])
        return {
            (row_id, tuple(vector))
            for row_id, vector in non_null_rows
            if all(map(math.isfinite, vector))
        }

    for query_id, query in get_distinct_valid_rows(queries):
        candidates = (
            row
            for row in get_distinct_valid_rows(data)
            if not exclude_same_id or row[0] != query_id
        )
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), row_id)
            for row_id, vector in candidates
        )
        yield from (
            (query_id, rank, row_id, -score)
            for rank, (score, row_id) in enumerate(ranked[:k], 1)
        )


def make_clustered_points(count):
    rng = np.random.default_rng(0)
    points = rng.normal(0, 300, (12, 6))[rng.integers(12, size=count)] + rng.normal(
        0, 8, (count, 6)
    )
    return list(enumerate(points.astype(int).tolist()))


def test_clustered_and_edge_case_integer_vectors_match_brute_force(spark):
    edge_case_vectors = [
        None,
        [],
        [0] * 6,
        [1, None],
        [900, -900],
        [1] * 9,
        *[[500] * 6] * 40,
    ]
    data = [
        *make_clustered_points(600),
        *enumerate(edge_case_vectors, 1000),
        (None, [999] * 6),
        (1006, [500] * 6),
    ]
    queries = [*data[:600:9], *data[600:]]
    input_dfs = make_vectors_df(spark, queries), make_vectors_df(spark, data)
    result_df = top_inner_products(
        *input_dfs, 5, exclude_same_id=True, pivots=16, group_queries=10, shard_rows=200
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        brute_force_top_k(queries, data, 5, True)
    )


def test_skewed_id_excludes_self_matches_without_dropping_other_neighbours(spark):
    data = [*make_clustered_points(400), *((7, [2000 + i] * 6) for i in range(200))]
    queries = [(7, [5] * 6), (8, [5] * 6)]
    result_df = top_inner_products(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, data),
        exclude_same_id=True,
        shard_rows=100,
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        brute_force_top_k(queries, data, 10, True)
    )


def test_unclustered_float_vectors_match_brute_force(spark):
    data = [
        *enumerate(np.random.default_rng(1).normal(size=(200, 16)).tolist()),
        (300, [math.nan]),
        (301, [math.inf]),
    ]
    result_df = top_inner_products(
        make_vectors_df(spark, data[-20:], "double"),
        make_vectors_df(spark, data, "double"),
        3,
        shard_rows=64,
    )
    assert_rows_equal(result_df, brute_force_top_k(data[-20:], data, 3, False))


def test_ranks_all_rows_when_fewer_than_k_and_keeps_large_scores_exact(spark):
    data = [(1, [2**30 + 1, 1]), (2, [2**30 + 1, 2]), (3, [2**30 + 1, 3])]
    result_df = top_inner_products(
        make_vectors_df(spark, data), make_vectors_df(spark, data), exclude_same_id=True
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        brute_force_top_k(data, data, 10, True)
    )


@pytest.mark.parametrize("queries, data", [([], [(1, [1])]), ([(1, [1])], [(2, None)])])
def test_empty_queries_or_data_return_no_rows(spark, queries, data):
    assert (
        top_inner_products(
            make_vectors_df(spark, queries), make_vectors_df(spark, data)
        ).collect()
        == []
    )


def test_bounds_prune_most_replication_of_clustered_rows(spark):
    prepare_workers(spark)
    data_df = create_small_dataframe(
        spark, make_clustered_points(1200), "id bigint, vector array<bigint>"
    )
    pivots = neighbours._choose_pivots(data_df, 12, 6)
    assigned_df = neighbours._with_cone_assignments(data_df, pivots)
    plan = neighbours._SearchPlan.make(assigned_df, assigned_df, pivots, 10, 130)
    replicated_rows = pa.Table.from_batches(
        plan.replicate(data_df.toArrow().to_batches())
    )
    assert len(replicated_rows["group"].unique()) == 12
    assert len(replicated_rows) < 0.3 * 12 * 1200


def test_outlier_queries_do_not_loosen_bounds_and_groups_are_sharded_independently(
    spark,
):
    prepare_workers(spark)
    outliers = enumerate(
        [[0] * 6, *np.random.default_rng(2).integers(-500, 500, (99, 6)).tolist()], 5000
    )
    data_df, queries_df = (
        create_small_dataframe(spark, rows, "id bigint, vector array<bigint>")
        for rows in (
            make_clustered_points(1200),
            [*make_clustered_points(1200), *outliers],
        )
    )
    pivots = neighbours._choose_pivots(data_df, 12, 6)
    queries_df = neighbours._with_cone_assignments(queries_df, pivots)
    plan = neighbours._SearchPlan.make(queries_df, data_df, pivots, 10, 130)
    (single_wave,) = plan.waves(10**9)
    tile_sizes_df = plan.meet(queries_df, data_df, single_wave, 100).applyInArrow(
        lambda query_table, data_table: pa.table(
            {"queries": [len(query_table)], "rows": [len(data_table)]}
        ),
        "queries bigint, rows bigint",
    )
    tile_sizes_pdf = tile_sizes_df.toPandas()
    assert (
        tile_sizes_pdf["rows"].sum()
        == plan.loads @ np.diff(plan.bounds)
        < 0.3 * 12 * 1200
    )
    assert (
        tile_sizes_pdf["rows"].max() < 150
        and tile_sizes_pdf["queries"].sum() < 0.35 * 12 * 1300
    )


def test_waves_limit_replicated_rows_and_cover_all_groups():
    plan = neighbours._SearchPlan(
        None, np.arange(3), bounds=np.array([0, 4, 5, 8]), loads=np.array([20, 90, 100])
    )
    assert plan.waves(100) == [(0, 5), (5, 6), (6, 7), (7, 8)]


def test_multi_wave_search_matches_brute_force(spark):
    data = list(enumerate(np.random.default_rng(3).integers(-3, 4, (400, 12)).tolist()))
    queries = [(row_id % 20, vector) for row_id, vector in data[:30]]
    input_dfs = make_vectors_df(spark, queries), make_vectors_df(spark, data)
    result_df = top_inner_products(
        *input_dfs, 2, exclude_same_id=True, group_queries=12, wave_rows=1
    )
    expected = []
    for query_id in range(20):
        candidates = sorted(
            (-score, row_id)
            for *_, row_id, score in brute_force_top_k(
                queries[query_id::20], data, 2, True
            )
        )
        expected += [
            (query_id, rank, row_id, -score)
            for rank, (score, row_id) in enumerate(candidates[:2], 1)
        ]
    assert sorted(map(tuple, result_df.collect())) == expected
