"""Exact top-k inner product search, implemented as a Voronoi kNN join (Lu et al., 2012).

Queries and data are partitioned by their nearest pivot in angular distance. A query's norm does not affect its
ranking, so queries at a similar angle from a pivot form a cone, and the triangle inequality on angles bounds every
score. Small summaries of the data cells give each cone a lower bound on its k-th best score. A data row is
replicated only to the query groups for which it could reach that bound. Each group is split into shards according
to its number of candidate rows, and each shard is searched by matrix multiplication.

Exact bounds cannot prune unclustered data. In that case the join degrades to a blocked comparison of all queries
with all rows. It processes a few groups at a time (a wave) to keep disk usage proportional to the data size.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    sizes_to_offsets,
    expand_segments,
    find_run_offsets,
    mix64,
)
from riskloom.llm.tasks import named, prepare_workers
from riskloom.operators.ranking import top_k_per_group
from riskloom.operators.reshape import union_all
from riskloom.workspace import materialise, releasing_shuffles

_SAMPLES_PER_PIVOT = 32
_KMEANS_ITERATIONS = 8
_ROW_BATCH_SIZE = 2048
_QUERY_BATCH_SIZE = 128
_STRIPES_PER_NEIGHBOUR = 8
_RING_ANGLE = math.pi / 16
# Larger than the rounding error of any angle, so rounding never causes a row to be pruned.
_ANGLE_TOLERANCE = 1e-6
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(matrix.astype(np.float64), axis=1)
    return matrix / np.where(norms > 0, norms, 1)[:, None], norms


def _compute_pivot_angles(directions: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ pivots.T, -1, 1))


def _choose_pivots(data: DataFrame, num_pivots: int, width: int) -> np.ndarray:
    """Choose unit pivots by farthest-first seeding and spherical k-means, sampling `_SAMPLES_PER_PIVOT` rows each."""
    sample = (
        data.orderBy(F.xxhash64("id"), "id")
        .limit(num_pivots * _SAMPLES_PER_PIVOT)
        .toArrow()
    )
    points, norms = _normalize_rows(_to_matrix(sample["vector"], width))
    points = np.unique(points[norms > 0], axis=0) if norms.any() else np.eye(1, width)
    seeds = []
    max_similarity = np.full(len(points), -np.inf)
    for _ in range(min(num_pivots, len(points))):
        seeds.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, points @ points[seeds[-1]])
    pivots = points[seeds]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(pivots)
        np.add.at(sums, (points @ pivots.T).argmax(axis=1), points)
        centroids, sum_norms = _normalize_rows(sums)
        pivots = np.where(sum_norms[:, None] > 0, centroids, pivots)
    return pivots


def _assign_cones(
    pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each row's `cell`, `angle` to the cell's pivot, `norm` and `cone`. Zero vectors get the maximum angle.

    Each cell has one cone per ring of angles, so an outlier query does not loosen the bound for queries near the
    pivot. Cones are numbered ring by ring, which keeps the wide ones adjacent.
    """
    for batch in batches:
        directions, norms = _normalize_rows(
            _to_matrix(batch["vector"], pivots.shape[1])
        )
        cosines = directions @ pivots.T
        cells = cosines.argmax(axis=1)
        angles = np.where(
            norms > 0, np.arccos(np.clip(cosines.max(axis=1), -1, 1)), np.pi
        )
        cones = (angles // _RING_ANGLE).astype(np.int64) * len(pivots) + cells
        columns = [*batch.columns, cells, angles, norms, cones]
        yield pa.record_batch(
            columns, [*batch.schema.names, "cell", "angle", "norm", "cone"]
        )


def _with_cone_assignments(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    df = df.select("id", "vector")
    schema = f"{df.schema.toDDL()}, cell bigint, angle double, norm double, cone bigint"
    return df.mapInArrow(partial(_assign_cones, pivots), schema)


@dataclass(frozen=True)
class _Cones:
    """The cones that contain queries. `floors` holds a lower bound on the k-th best score of any query in each."""

    numbers: np.ndarray
    sizes: np.ndarray
    axes: np.ndarray
    radii: np.ndarray
    floors: np.ndarray

    @classmethod
    def of(
        cls, queries: DataFrame, data: DataFrame, pivots: np.ndarray, wanted: int
    ) -> _Cones:
        cone_stats = (
            queries.groupBy("cone")
            .agg(F.count("*"), F.max("angle"))
            .toArrow()
            .sort_by("cone")
        )
        cone_ids, sizes, radii = (column.to_numpy() for column in cone_stats.columns)
        projection_desc = (F.col("norm") * F.cos("angle")).desc()
        # Deduplicate by id so that excluding a query's own id removes at most one of these rows.
        deduplicated = (
            _with_cone_assignments(data, pivots)
            .dropDuplicates(["id"])
            .select("cell", "angle", "norm")
        )
        summary = top_k_per_group(
            deduplicated, "cell", [projection_desc], wanted
        ).toArrow()
        cells, angles, norms = (
            summary[name].to_numpy() for name in ("cell", "angle", "norm")
        )
        axes = pivots[cone_ids % len(pivots)]
        lower_bounds = np.full(len(cone_ids), -np.inf)
        if len(norms) >= wanted:
            for cone, pivot_angles in enumerate(_compute_pivot_angles(axes, pivots)):
                max_angles = np.minimum(
                    radii[cone] + pivot_angles[cells] + angles + _ANGLE_TOLERANCE, np.pi
                )
                lower_bounds[cone] = np.partition(norms * np.cos(max_angles), -wanted)[
                    -wanted
                ]
        return cls(cone_ids, sizes, axes, radii, lower_bounds)

    def needing(self, batch: pa.RecordBatch, run_starts: np.ndarray) -> np.ndarray:
        """Return a mask of data rows by runs of cones, true where the row could reach a lower bound in the run."""
        directions, norms = _normalize_rows(
            _to_matrix(batch["vector"], self.axes.shape[1])
        )
        min_angles = np.maximum(
            _compute_pivot_angles(directions, self.axes)
            - self.radii
            - _ANGLE_TOLERANCE,
            0,
        )
        return np.logical_or.reduceat(
            norms[:, None] * (np.cos(min_angles) + _ANGLE_TOLERANCE) >= self.floors,
            run_starts,
            axis=1,
        )

    def loads(self, data: DataFrame, run_starts: np.ndarray) -> np.ndarray:
        """Count the candidate data rows for each run of cones."""

        def count_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = (
                self.needing(batch, run_starts).sum(axis=0)
                for batch in _split_batches(batches, _ROW_BATCH_SIZE)
            )
            yield pa.record_batch(
                [run_starts, sum(counts, np.zeros(len(run_starts), np.int64))],
                ["run", "load"],
            )

        totals = (
            data.mapInArrow(count_candidates, "run bigint, load bigint")
            .groupBy("run")
            .agg(F.sum("load").alias("load"))
        )
        return totals.toArrow().sort_by("run")["load"].to_numpy()


def _pack_cones(sizes: np.ndarray, group_size: int) -> np.ndarray:
    """Pack cones into runs and return the start indices. A run is small cones that fit one group, or one large cone."""
    run_starts, remaining_capacity = [], 0
    for cone, size in enumerate(sizes):
        if size > remaining_capacity:
            run_starts.append(cone)
            remaining_capacity = group_size
        remaining_capacity -= size
    return np.array(run_starts, np.int64)


@dataclass(frozen=True)
class _SearchPlan:
    """Assignment of queries and candidate data rows to groups.

    The queries of run `i` are hash-partitioned across groups `bounds[i]` to `bounds[i + 1]` (exclusive). Each of
    those groups has `loads[i]` candidate rows.
    """

    cones: _Cones
    runs: np.ndarray
    bounds: np.ndarray
    loads: np.ndarray

    @classmethod
    def make(
        cls,
        queries: DataFrame,
        data: DataFrame,
        pivots: np.ndarray,
        wanted: int,
        group_size: int,
    ) -> _SearchPlan:
        cones = _Cones.of(queries, data, pivots, wanted)
        run_starts = _pack_cones(cones.sizes, group_size)
        return cls(
            cones,
            run_starts,
            sizes_to_offsets(-(-cones.sizes[run_starts] // group_size)),
            cones.loads(data, run_starts),
        )

    def waves(self, max_replicas: int) -> list[tuple[int, int]]:
        """Split the groups into ranges of at most `max_replicas` replicated rows, not counting each one's last group."""
        load_offsets = sizes_to_offsets(np.repeat(self.loads, np.diff(self.bounds)))[
            :-1
        ]
        return list(
            itertools.pairwise(find_run_offsets(load_offsets // max_replicas).tolist())
        )

    def _addressed(
        self, batch: pa.RecordBatch, run_indices: np.ndarray, groups: np.ndarray
    ) -> pa.RecordBatch:
        columns = [batch["id"], batch["vector"], groups, self.loads[run_indices]]
        return pa.record_batch(columns, ["id", "vector", "group", "load"])

    def assign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each query with its assigned `group` and that group's candidate row count as `load`."""
        for batch in batches:
            run_indices = (
                np.searchsorted(
                    self.cones.numbers[self.runs], batch["cone"].to_numpy(), "right"
                )
                - 1
            )
            ids, angles = (
                batch[name].to_numpy().view(np.uint64) for name in ("id", "angle")
            )
            buckets = (
                mix64(ids + mix64(angles)).view(np.int64)
                % np.diff(self.bounds)[run_indices]
            )
            yield self._addressed(
                batch, run_indices, self.bounds[run_indices] + buckets
            )

    def replicate(
        self,
        batches: Iterator[pa.RecordBatch],
        wave: tuple[int, int | None] = (0, None),
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each data row to every group in the wave for which it is a candidate."""
        bounds = self.bounds.clip(*wave)
        batch_size = max(_ROW_BATCH_SIZE // math.ceil((bounds[-1] - bounds[0]) / 16), 1)
        for batch in _split_batches(batches, batch_size):
            row_indices, run_indices = np.nonzero(self.cones.needing(batch, self.runs))
            pair_indices, buckets = expand_segments(np.diff(bounds)[run_indices])
            yield self._addressed(
                batch.take(row_indices[pair_indices]),
                run_indices[pair_indices],
                bounds[run_indices[pair_indices]] + buckets,
            )

    def meet(
        self,
        queries: DataFrame,
        data: DataFrame,
        wave: tuple[int, int],
        shard_rows: int,
    ) -> PandasCogroupedOps:
        """Cogroup the queries of each group in the wave with each shard of that group's candidate rows."""
        schema = f"{data.schema.toDDL()}, `group` bigint, load bigint"
        num_shards = F.ceil(F.col("load") / shard_rows)
        wave_queries = queries.mapInArrow(self.assign, schema).where(
            F.col("group").between(wave[0], wave[1] - 1)
        )
        wave_queries = wave_queries.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
        )
        replicated_data = data.mapInArrow(partial(self.replicate, wave=wave), schema)
        sharded_data = replicated_data.withColumn(
            "shard", F.pmod(F.xxhash64("id", "vector"), num_shards)
        )
        return wave_queries.groupBy("group", "shard").cogroup(
            sharded_data.groupBy("group", "shard")
        )


def _inner_products(
    queries: np.ndarray,
    data: np.ndarray,
    data_as_float: np.ndarray,
    max_abs_value: float,
) -> np.ndarray:
    """Compute pairwise inner products.

    Integer results are exact and saturate at the int64 limits. They are computed in floating point only when that
    loses no precision.
    """
    if (
        data.dtype.kind == "f"
        or np.abs(queries.astype(np.float64)).sum(axis=1).max() * max_abs_value < 2**53
    ):
        return (queries.astype(np.float64) @ data_as_float.T).astype(
            data.dtype, copy=False
        )
    return np.clip(
        queries.astype(object) @ data.T.astype(object), -(2**63), 2**63 - 1
    ).astype(np.int64)


def _select_top_k_candidates(scores: np.ndarray, wanted: int) -> np.ndarray:
    """Return the column indices that may be in any row's top `wanted`, pruning by the maximum of each column stripe."""
    stripe_size = max(scores.shape[1] // (_STRIPES_PER_NEIGHBOUR * wanted), 1)
    stripe_maxima = np.maximum.reduceat(
        scores, np.arange(0, scores.shape[1], stripe_size), axis=1
    )
    return np.flatnonzero(
        (scores >= np.partition(stripe_maxima, -wanted, axis=1)[:, [-wanted]]).any(
            axis=0
        )
    )


def _search_shard(
    wanted: int, width: int, exclude_same_id: bool, queries: pa.Table, data: pa.Table
) -> pa.Table:
    """Return the top `wanted` rows in this shard for each query, breaking ties by the smaller id."""
    data = data.sort_by("id")
    query_matrix = _to_matrix(queries["vector"], width)
    data_matrix = _to_matrix(data["vector"], width)
    data_as_float = data_matrix.astype(np.float64)
    wanted = min(wanted, len(data))
    max_abs_value = np.abs(data_as_float).max(initial=0)
    min_score = -np.inf if data_matrix.dtype.kind == "f" else -(2**63)
    query_ids = queries["id"].to_numpy()
    data_ids = data["id"].to_numpy()
    results = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, data_matrix.dtype))
    ]
    for start in range(0, len(query_matrix) if wanted else 0, _QUERY_BATCH_SIZE):
        scores = _inner_products(
            query_matrix[start : start + _QUERY_BATCH_SIZE],
            data_matrix,
            data_as_float,
            max_abs_value,
        )
        excluded = (
            np.equal.outer(query_ids[start : start + _QUERY_BATCH_SIZE], data_ids)
            & exclude_same_id
        )
        scores[excluded] = min_score
        candidates = _select_top_k_candidates(scores, wanted)
        scores = scores.take(candidates, axis=1)
        excluded = excluded.take(candidates, axis=1)
        kth_score = np.partition(scores, -wanted, axis=1)[:, [-wanted]]
        above_kth = scores > kth_score
        tied = (scores == kth_score) & ~excluded
        tied &= np.cumsum(tied, axis=1, dtype=np.int32) <= wanted - above_kth.sum(
            axis=1, keepdims=True
        )
        query_indices, row_indices = np.nonzero(above_kth | tied)
        results.append(
            (
                start + query_indices,
                candidates[row_indices],
                scores[query_indices, row_indices],
            )
        )
    query_indices, row_indices, top_scores = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "query_id": queries["id"].take(query_indices),
            "neighbour_id": data["id"].take(row_indices),
            "score": top_scores,
        }
    )


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    ranked = top_k_per_group(
        candidates, "query_id", [F.desc("score"), "neighbour_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "neighbour_id", "score")


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, element_type: str
) -> DataFrame:
    vector = named(vector_column).cast(f"array<{element_type}>").alias("vector")
    typed = df.select(named(id_column).cast("long").alias("id"), vector)
    return typed.where(
        "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_same_id: bool = False,
    pivots: int = 128,
    group_queries: int = 8192,
    shard_rows: int = 16384,
    wave_rows: int = 1 << 22,
) -> DataFrame:
    """Find the `k` rows of `data` with the highest inner product for each query, or all rows if there are fewer.

    Returns `query_id`, a one-based `rank`, `neighbour_id` and `score`. Ties are broken by the smaller id. Integer
    vectors produce exact integer scores. Each task holds at most about `group_queries` queries and `shard_rows` data
    rows, regardless of skew in cells or ids. Groups are processed in waves. Each wave shuffles about as many
    replicated rows as the larger of the data row count and `wave_rows`, and at most twice that. These sizes and the
    number of `pivots` do not affect the result.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded, and rows are deduplicated. Distinct vectors with the same id are separate candidates in `data` and
    share one result list in `queries`. Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = data.sparkSession
    prepare_workers(spark)
    input_types = (
        df.schema[vector_column].dataType.elementType.simpleString()
        for df in (queries, data)
    )
    element_type = (
        "bigint" if all(name in _INTEGER_TYPES for name in input_types) else "double"
    )
    queries, data = (
        _select_valid_vectors(df, id_column, vector_column, element_type).distinct()
        for df in (queries, data)
    )
    data = materialise(data, "vectors")
    (num_queries, query_width), (num_rows, width) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first() for df in (queries, data)
    )
    if not num_queries or not num_rows:
        return spark.createDataFrame(
            [], f"query_id bigint, rank int, neighbour_id bigint, score {element_type}"
        )

    width = max(query_width, width, 1)
    pivot_vectors = _choose_pivots(data, pivots, width)
    queries = materialise(_with_cone_assignments(queries, pivot_vectors), "queries")
    plan = _SearchPlan.make(
        queries, data, pivot_vectors, k + exclude_same_id, group_queries
    )
    search_shard = partial(_search_shard, k, width, exclude_same_id)

    def search_wave(wave: tuple[int, int]) -> DataFrame:
        cogrouped = plan.meet(queries, data, wave, shard_rows)
        shard_results = cogrouped.applyInArrow(
            search_shard, f"query_id bigint, neighbour_id bigint, score {element_type}"
        )
        return materialise(_rank_neighbours(shard_results, k), "neighbours")

    with releasing_shuffles(spark):
        wave_results = union_all(map(search_wave, plan.waves(max(num_rows, wave_rows))))
    # Re-rank because queries with the same id may have been processed in different waves.
    return _rank_neighbours(wave_results, k)
