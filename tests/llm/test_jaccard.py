from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from riskloom.llm.arrays import mix64
from riskloom.llm.groups import connected_components
from riskloom.llm.jaccard import (
    Similarity,
    find_candidate_pairs,
    find_near_duplicate_groups,
)
from riskloom.operators.reshape import create_small_dataframe
from riskloom.workspace import scratch_tables
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    apply_random_edits,
    generate_text,
    tokenize_words,
)


def brute_force_duplicate_groups(rows, shingle_size, threshold):
    """Compare all pairs and return (doc_id, n_shingles, n_links, component_id) for each row with a non-null ID."""
    shingle_sets = []
    for doc_id, text in rows:
        words = tokenize_words(text, r"[^\x20\x09-\x0D]+")
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingle_sets += (
            [(doc_id, {tuple(words[start : start + shingle_size]) for start in starts})]
            if doc_id is not None
            else []
        )
    roots = {doc_id: doc_id for doc_id, _ in shingle_sets}
    link_counts, (numerator, denominator) = (
        Counter(),
        Fraction(str(threshold)).as_integer_ratio(),
    )
    for (i, (left_id, a)), (j, (right_id, b)) in combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(a & b)
        if overlap and overlap * denominator >= numerator * (len(a) + len(b) - overlap):
            link_counts.update((i, j))
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    results = (
        (doc_id, len(shingles), link_counts[i], roots[doc_id])
        for i, (doc_id, shingles) in enumerate(shingle_sets)
    )
    return sorted(results, key=repr)


def test_groups_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    long_text = generate_text(1, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO",
        "one two three",
        long_text,
        apply_random_edits(long_text, 0, 500),
    ]
    for seed in range(25):
        original = generate_text(seed, rng.choice([5, 30, 60, 200]))
        texts += [
            apply_random_edits(original, edit_seed, rng.randrange(4))
            for edit_seed in range(4)
        ]
    rows = [
        *zip(rng.sample(range(-500, 500), len(texts)), texts),
        (None, long_text),
        (900, "x"),
        (900, "x"),
        (900, "y z"),
    ]
    docs_df = make_documents_df(spark, rows, "component_id n_shingles block salt")
    result_df = find_near_duplicate_groups(
        docs_df, Similarity(4, 0.85), count_links=True
    )
    assert collect_sorted_by_id(
        result_df, "n_shingles", "n_links", "component_id"
    ) == brute_force_duplicate_groups(rows, 4, 0.85)


def test_clusters_larger_than_one_tile_keep_all_links(spark):
    original = generate_text(2, 150)
    chain = [generate_text(3, 100)]
    for step in range(30):
        chain.append(apply_random_edits(chain[-1], step, 2))
    near_duplicates = [apply_random_edits(original, seed, 1) for seed in range(40)]
    distant_variants = [apply_random_edits(original, seed, 4) for seed in range(40, 70)]
    texts = [
        *chain,
        *near_duplicates,
        *distant_variants,
        *(text + " end" for text in distant_variants[::3]),
        *[original] * 30,
    ]
    rows = list(zip(random.Random(2).sample(range(1000), len(texts)), texts))
    result_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), count_links=True, block_shingles=6000
    )
    assert collect_sorted_by_id(
        result_df, "n_shingles", "n_links", "component_id"
    ) == brute_force_duplicate_groups(rows, 5, 0.8)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    result_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), Similarity(1, 0.85)
    )
    assert collect_sorted_by_id(result_df, "component_id") == [(1, 1), (2, 1), (3, 3)]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_additional_orderings_prune_candidates_but_keep_similar_pairs():
    rng = np.random.default_rng(0)
    universe = mix64(np.arange(300, dtype=np.uint64))
    shingle_sets = [np.sort(rng.choice(universe, 40, replace=False)) for _ in range(60)]
    shingle_sets.append(shingle_sets[0][3:])
    candidate_masks = [
        find_candidate_pairs(
            Similarity(orders=orders), shingle_sets, [s[:9] for s in shingle_sets]
        )
        for orders in (1, 2, 3)
    ]
    assert (
        candidate_masks[0].sum() > candidate_masks[1].sum() > candidate_masks[2].sum()
    )
    assert candidate_masks[2][0, -1]


def test_zero_threshold_raises():
    with pytest.raises(ValueError):
        Similarity(threshold=0)


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7000, 7000),
    ]
    with scratch_tables(spark, "test") as store:
        roots = dict(
            connected_components(
                create_small_dataframe(spark, edges, "node bigint, root bigint"), store
            ).collect()
        )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
