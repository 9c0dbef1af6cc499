"""Near-duplicate detection using an exact Jaccard self-join on word shingles with multiple prefix filters.

Two sufficiently similar sets have overlapping prefixes under *any* global ordering of their elements. A pair is
therefore verified only if its prefixes overlap under each of several global orderings (Rong et al., 2013).

1. The first ordering sorts shingles by ascending corpus frequency. Most documents then have only unique
   shingles in their prefix and can be pruned.
2. Identical sets are deduplicated and the rest are grouped into cells. All documents that share a shingle in
   their first prefix are assigned to the cell keyed by their smallest id.
3. Within each tile of a cell, candidate pairs that pass every prefix filter are verified. A tile returns a
   spanning forest of its links (matching pairs), so no step emits one row per pair.
4. A cell too large for one tile is first joined within random tiles, which connects a large cluster of
   near-duplicates in linear time. Only documents outside the cell's largest component are then compared with
   all other members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    sizes_to_offsets,
    distinct,
    build_list_array,
    pack,
    rolling_hashes,
    find_run_offsets,
    mix64,
    unpack,
)
from riskloom.llm.groups import connected_components, with_group_statistics
from riskloom.llm.key_counts import KeyOccurrences, KeyTotals, map_with_key_counts
from riskloom.llm.tasks import select_id_and_text
from riskloom.llm.texts import NON_SPACE, TextBuffer, slice_by_bytes
from riskloom.workspace import Store, materialise, scratch_tables

_BYTES_PER_WORD = 6
# Each document counts as at least this many shingles, which bounds the size of a tile's pairwise matrices.
_MIN_SET_LOAD = 1024
_SHINGLES_PER_MATMUL = 2048
_EDGE_SCHEMA = "node bigint, root bigint"
_SIGNATURE_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, prefix array<bigint>, shingles binary"


@dataclass(frozen=True)
class Similarity:
    """Match criterion: two documents' sets of `width`-word shingles have Jaccard similarity >= `threshold`.

    Words are split on ASCII whitespace, with A-Z lowercased. Shingles are compared by their 64-bit hashes.
    `orders` is the number of global orderings used for prefix filtering and does not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    orders: int = 3

    def __post_init__(self) -> None:
        if self.width < 1 or self.orders < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"{self} needs a width and orders of 1 or more, and a threshold above 0 and up to 1"
            )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def holds(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        numerator, denominator = self._ratio
        return intersection * denominator >= union * numerator

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length for each set size: the most shingles a matching set can lack, plus one."""
        numerator, denominator = self._ratio
        return sizes * (denominator - numerator) // denominator + 1

    def shingle_sets(self, block: pa.Table) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text shorter than `width` words is one shingle."""
        sets, padding = [], self.width - 1
        for batch in slice_by_bytes(block, "text"):
            words = TextBuffer.of(batch["text"]).words(NON_SPACE)
            shingles = rolling_hashes(
                np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0),
                self.width,
            )
            starts = words.bounds[:-1] + padding * np.arange(len(batch))
            ends = starts + np.maximum(words.counts - padding, words.counts > 0)
            sets += [
                distinct(shingles[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
        return sets


def _sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64, len(sets))


def _extract_shingle_keys(similarity: Similarity, block: pa.Table) -> KeyOccurrences:
    return KeyOccurrences(np.concatenate(similarity.shingle_sets(block)))


def _compute_signatures(
    similarity: Similarity, block: pa.Table, totals: KeyTotals
) -> pa.Table:
    """Compute each document's shingle count and signature.

    The digest, prefix and shingle set are populated only if the rarest-first prefix contains shingles shared
    with other documents. Only those shared shingles are kept in the prefix.
    """
    sets = similarity.shingle_sets(block)
    sizes = _sizes(sets)
    shingles = np.concatenate(sets)
    bounds = sizes_to_offsets(sizes)
    prefix_lengths = similarity.prefix_lengths(sizes)
    frequencies, _ = totals.of(shingles)
    unique_counts = np.diff(sizes_to_offsets(frequencies == 1)[bounds])
    is_candidate = (unique_counts < prefix_lengths) & (sizes > 0)
    digests = [None] * len(sets)
    prefixes = [shingles[:0]] * len(sets)
    for row in np.flatnonzero(is_candidate):
        rarest_first = np.argsort(
            frequencies[bounds[row] : bounds[row + 1]], kind="stable"
        )
        prefixes[row] = sets[row][
            rarest_first[unique_counts[row] : prefix_lengths[row]]
        ]
        digests[row] = hashlib.blake2b(sets[row], digest_size=16).digest()
    prefix_rows = np.repeat(np.arange(len(sets)), _sizes(prefixes))
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "prefix": build_list_array(
                np.concatenate(prefixes).view(np.int64), prefix_rows, len(sets)
            ),
            "shingles": pack(
                shingles[np.repeat(is_candidate, sizes)],
                sizes_to_offsets(sizes * is_candidate),
            ),
        }
    )


def _compute_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying chunks of the incidence matrix. The diagonal is zero."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    frequencies = np.diff(find_run_offsets(elements[order]))
    rows = np.repeat(np.arange(len(sets)), _sizes(sets))[
        order[np.repeat(frequencies > 1, frequencies)]
    ]
    frequencies = frequencies[frequencies > 1]
    bounds = sizes_to_offsets(frequencies)
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(frequencies), _SHINGLES_PER_MATMUL):
        counts = frequencies[start : start + _SHINGLES_PER_MATMUL]
        incidence = np.zeros((len(sets), len(counts)), np.float32)
        incidence[
            rows[bounds[start] : bounds[start + len(counts)]],
            np.repeat(np.arange(len(counts)), counts),
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(overlaps, 0)
    return overlaps


def find_candidate_pairs(
    similarity: Similarity, sets: Sequence[np.ndarray], prefixes: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a boolean matrix of the pairs that pass the size filter and every prefix filter.

    `prefixes` are the prefixes under the first (rarest-first) ordering. Each additional ordering is a fixed
    permutation of the hash space.
    """
    sizes = _sizes(sets)
    candidates = similarity.holds(
        np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
    )
    candidates &= _compute_intersection_sizes(prefixes) > 0
    prefix_lengths = similarity.prefix_lengths(sizes)
    for order in range(1, similarity.orders):
        if not candidates.any():
            break
        ranks = np.split(
            mix64(np.concatenate(sets) + np.uint64(order)), np.cumsum(sizes[:-1])
        )
        candidates &= (
            _compute_intersection_sizes(
                [np.sort(rank)[:length] for rank, length in zip(ranks, prefix_lengths)]
            )
            > 0
        )
    return candidates


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _verify_candidate_pairs(similarity: Similarity, tile: pa.Table) -> np.ndarray:
    """Return the adjacency matrix of a tile's matching sets. Only sets in a candidate pair are compared in full."""
    shingles, bounds = unpack(tile["shingles"], np.uint64)
    sets = np.split(shingles, bounds[1:-1])
    adjacency = find_candidate_pairs(similarity, sets, list(tile["prefix"].to_numpy()))
    candidate_rows = np.flatnonzero(adjacency.any(axis=0))
    if len(candidate_rows):
        overlaps = _compute_intersection_sizes([sets[row] for row in candidate_rows])
        sizes = np.diff(bounds)[candidate_rows]
        adjacency[np.ix_(candidate_rows, candidate_rows)] &= similarity.holds(
            overlaps, np.add.outer(sizes, sizes) - overlaps
        )
    return adjacency


def _compute_tile_edges(similarity: Similarity, tile: pa.Table) -> pa.Table:
    """Return `(node, root)` edges with the same connected components as the tile's matching pairs."""
    nodes = tile["node"].to_numpy()
    roots = nodes[_find_component_roots(_verify_candidate_pairs(similarity, tile))]
    return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})


def _count_tile_links(similarity: Similarity, tile: pa.Table) -> pa.Table:
    """Count the rows that match each set in a tile.

    To avoid double counting, a pair is counted only in its first shared cell, in the tile for its two blocks.
    """
    blocks = tile["block"].to_numpy()
    partner_blocks = tile["facing"].to_numpy()
    should_count = np.equal.outer(partner_blocks, blocks) & (
        _compute_intersection_sizes(list(tile["earlier_cells"].to_numpy())) == 0
    )
    counts = (_verify_candidate_pairs(similarity, tile) & should_count) @ tile[
        "copies"
    ].to_numpy()
    return pa.table({"digest": tile["digest"], "links": counts})


@dataclass(frozen=True)
class _TiledSimilarityJoin:
    """Partitions cells into blocks of about `block_load` shingles and self-joins tiles of one or two blocks."""

    similarity: Similarity
    sets: DataFrame
    block_load: int

    def _blocks(self, load_column: str) -> Column:
        return F.ceil(F.col(load_column) / self.block_load)

    def members(self, store: Store) -> DataFrame:
        """Return one row per (cell, document) pair, with the number of blocks the cell needs."""
        load = F.least(
            F.greatest("n_shingles", F.lit(_MIN_SET_LOAD)), F.lit(self.block_load // 2)
        )
        postings_df = self.sets.select(
            "doc_id", load.alias("load"), F.explode("prefix").alias("shingle")
        )
        cells_df = with_group_statistics(
            postings_df,
            ["shingle"],
            "doc_id",
            cell=(F.min, "doc_id"),
            holders=(F.sum, F.lit(1)),
        )
        members_df = store(
            cells_df.where("holders > 1")
            .groupBy("cell", "doc_id")
            .agg(F.max("load").alias("load"))
        )
        cell_stats_df = with_group_statistics(
            members_df, ["cell"], "doc_id", total=(F.sum, "load")
        )
        return store(
            cell_stats_df.select(
                *members_df.columns, self._blocks("total").alias("blocks")
            )
        )

    def _link(self, assignments_df: DataFrame) -> DataFrame:
        """Compute edges per tile from rows of `cell`, `doc_id`, its representative `node` and assigned `tiles`."""
        joined_df = assignments_df.join(self.sets, "doc_id")
        tiles_df = joined_df.select(
            "cell", F.explode("tiles").alias("tile"), "node", "prefix", "shingles"
        )
        similarity = self.similarity
        return tiles_df.groupBy("cell", "tile").applyInArrow(
            lambda tile: _compute_tile_edges(similarity, tile), _EDGE_SCHEMA
        )

    def link_within_blocks(self, members_df: DataFrame) -> DataFrame:
        """Compute edges within each block. Multi-block cells are partitioned twice so that components overlap."""
        seeds_expr = "sequence(0, if(blocks > 1, 1, 0))"
        tiles_expr = f"transform({seeds_expr}, deal -> deal * blocks + pmod(xxhash64(doc_id, deal), blocks)) AS tiles"
        return self._link(
            members_df.selectExpr("cell", "doc_id", "doc_id AS node", tiles_expr)
        )

    def link_strays(self, members_df: DataFrame, store: Store) -> DataFrame:
        """Compare each member outside its cell's largest component (`node`) with all other members of the cell."""
        component_loads_df = with_group_statistics(
            members_df, ["cell", "node"], "doc_id", crowd=(F.sum, "load")
        )
        ranked_df = store(component_loads_df).withColumn(
            "standing", F.struct("crowd", "node")
        )
        cell_stats_df = with_group_statistics(
            ranked_df,
            ["cell"],
            "doc_id",
            main=(F.max, "standing"),
            total=(F.sum, "load"),
        )
        cell_stats_df = cell_stats_df.withColumn(
            "rest", F.expr("total - main.crowd")
        ).where("rest > 0")
        assignments_df = cell_stats_df.withColumns(
            {"strays": self._blocks("rest"), "settled": self._blocks("main.crowd")}
        )
        assignments_df = assignments_df.withColumn(
            "block",
            F.expr(
                "if(node = main.node, strays + pmod(xxhash64(doc_id), settled), pmod(xxhash64(doc_id), strays))"
            ),
        )
        partners_expr = "array_remove(sequence(0L, strays - 1 + if(block < strays, settled, 0)), block)"
        tiles_expr = f"transform({partners_expr}, other -> greatest(block, other) * strays + least(block, other)) AS tiles"
        return self._link(
            assignments_df.selectExpr("cell", "doc_id", "node", tiles_expr)
        )

    def count_links(self, members_df: DataFrame) -> DataFrame:
        """Return partial `links` counts per `digest`, computed over all pairs of blocks."""
        preceding_window = (
            Window.partitionBy("doc_id")
            .orderBy("cell")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        joined_df = members_df.withColumn(
            "earlier_cells", F.collect_list("cell").over(preceding_window)
        ).join(self.sets, "doc_id")
        assignments_df = joined_df.selectExpr(
            "*",
            "pmod(xxhash64(doc_id), blocks) AS block",
            "explode(sequence(0L, blocks - 1)) AS facing",
        )
        tiles = assignments_df.groupBy(
            "cell", F.least("block", "facing"), F.greatest("block", "facing")
        )
        similarity = self.similarity
        return tiles.applyInArrow(
            lambda tile: _count_tile_links(similarity, tile),
            "digest binary, links bigint",
        )


def _resolve_document_roots(
    tiled_join: _TiledSimilarityJoin,
    members_df: DataFrame,
    duplicates_df: DataFrame,
    store: Store,
) -> DataFrame:
    """Map each linked, non-root document (`node`) to the smallest id in its component (`root`)."""
    edges_df = tiled_join.link_within_blocks(members_df).unionByName(
        duplicates_df.selectExpr("doc_id AS node", "root")
    )
    roots_df = connected_components(edges_df, store)
    multi_block_df = members_df.where("blocks > 1")
    if multi_block_df.isEmpty():
        return roots_df
    labeled_df = multi_block_df.join(
        roots_df.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labeled_df = store(
        labeled_df.selectExpr(
            "cell", "doc_id", "load", "coalesce(root, doc_id) AS node"
        )
    )
    new_edges_df = store(tiled_join.link_strays(labeled_df, store))
    return (
        roots_df
        if new_edges_df.isEmpty()
        else connected_components(roots_df.unionByName(new_edges_df), store)
    )


def _deduplicate_shingle_sets(
    signatures_df: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate candidate shingle sets by digest, keeping the smallest id.

    Returns the distinct sets and a mapping from each candidate document to the id kept for its set (`root`).
    """
    candidates_df = signatures_df.where("digest IS NOT NULL")
    keys = ["doc_id", "digest"]
    aggregations = {"root": (F.min, "doc_id"), "copies": (F.sum, F.lit(1))}
    duplicates_df = store(
        with_group_statistics(
            candidates_df.select(keys), ["digest"], "doc_id", **aggregations
        )
    )
    return (
        store(
            candidates_df.join(duplicates_df.where("doc_id = root"), keys)
            .dropDuplicates(keys)
            .drop("root")
        ),
        duplicates_df,
    )


def _with_link_counts(signatures_df: DataFrame, link_counts_df: DataFrame) -> DataFrame:
    """Compute `n_links` per row: the other rows with an identical set, plus the matches counted for that set."""
    rows_df = signatures_df.selectExpr("doc_id", "n_shingles", "digest", "1L AS links")
    partial_df = rows_df.where("digest IS NOT NULL").unionByName(
        link_counts_df, allowMissingColumns=True
    )
    totals_df = with_group_statistics(
        partial_df, ["digest"], "doc_id", reached=(F.sum, "links")
    ).where("doc_id IS NOT NULL")
    singletons_df = rows_df.where("digest IS NULL").withColumn(
        "reached", F.col("links")
    )
    return totals_df.unionByName(singletons_df).selectExpr(
        "doc_id", "n_shingles", "reached - 1 AS n_links"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = False,
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns `doc_id`, `n_shingles` and `component_id` (the smallest id in the component) for each row.

    The join has no false negatives. Each task compares two blocks of about `block_shingles` shingles at a time.
    Setting `count_links` adds `n_links`, the number of other rows that a row matches directly. This requires
    verifying every link, so the total cost is quadratic in the size of a cluster of distinct near-duplicates,
    although the size of each task stays bounded.

    Null, empty and whitespace-only texts have no shingles and match nothing. Texts are never truncated. Rows with
    a null id are dropped. Rows with a duplicate id are all preserved and belong to the same component. Other
    columns are ignored, and empty input produces an empty result.
    """
    texts_df = select_id_and_text(docs, id_column, text_column)
    extract_keys = partial(_extract_shingle_keys, similarity)
    compute_signatures = partial(_compute_signatures, similarity)
    with scratch_tables(docs.sparkSession, "jaccard") as store:
        signatures_df = store(
            map_with_key_counts(
                texts_df,
                extract_keys,
                _BYTES_PER_WORD,
                compute_signatures,
                _SIGNATURE_SCHEMA,
                store,
            )
        )
        sets_df, duplicates_df = _deduplicate_shingle_sets(signatures_df, store)
        tiled_join = _TiledSimilarityJoin(similarity, sets_df, block_shingles)
        members_df = tiled_join.members(store)
        roots_df = _resolve_document_roots(
            tiled_join, members_df, duplicates_df, store
        ).withColumnRenamed("node", "doc_id")
        rows_df = signatures_df.select("doc_id", "n_shingles")
        if count_links:
            rows_df = _with_link_counts(
                signatures_df, store(tiled_join.count_links(members_df))
            )
        groups_df = rows_df.join(roots_df, "doc_id", "left").selectExpr(
            *rows_df.columns, "nvl(root, doc_id) AS component_id"
        )
        return materialise(groups_df, "groups")
