"""Test SimHash, the Gray-code index and connected components against all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from learnscope.llm.components import EDGE_SCHEMA, connected_components
from learnscope.llm.gray_index import GrayIndex, gray_rank
from learnscope.llm.simhash import SimHash, find_near_duplicate_edges
from learnscope.operators.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_corpus_rows,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_same_rows


def reference_simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_connected_components(
    codes: set[int], max_distance: int
) -> dict[int, int]:
    components = {code: {code} for code in codes}
    for left, right in combinations(codes, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {code: min(component) for code, component in components.items()}


def generate_clustered_codes(count: int) -> np.ndarray:
    """Generate distinct codes in Gray-code order, most within a small Hamming distance of another."""
    rng, codes = random.Random(count), [0, 2**64 - 1]
    while len(codes) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        codes.append(
            rng.getrandbits(64) if rng.random() < 0.1 else rng.choice(codes) ^ flip_mask
        )
    unique_codes = np.unique(np.array(codes, np.uint64))
    return unique_codes[np.argsort(gray_rank(unique_codes))]


def test_gray_rank_inverts_gray_code():
    ranks = np.array([*range(100), 2**63, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ ranks >> 1) == ranks).all()


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_index_finds_each_pair_within_hamming_distance_once(distance):
    codes = generate_clustered_codes(1500)
    batches = GrayIndex(codes).later_matches(codes, distance)
    actual_pairs = [
        pair
        for queries, match_indices in batches
        for pair in zip(queries, codes[match_indices])
    ]
    left_indices, right_indices = np.nonzero(
        np.triu(np.bitwise_count(codes[:, None] ^ codes) <= distance, 1)
    )
    assert sorted(actual_pairs) == sorted(
        zip(codes[left_indices], codes[right_indices])
    )


def test_finds_edges_across_page_boundaries(spark, as_if_large):
    codes = generate_clustered_codes(900).view(np.int64).tolist()
    fingerprints_df = create_literal_df(
        spark, [(code,) for code in codes * 2], "node long"
    )
    expected = [
        pair
        for pair in reference_connected_components(set(codes), 2).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(
        connected_components(
            find_near_duplicate_edges(fingerprints_df, 2, page_size=16)
        ),
        expected,
    )


def test_chain_and_hub_spanning_partitions_resolve_to_minimum_node(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*pairwise(chain), *((1000, spoke) for spoke in range(100, 160))]
    edges_df = create_literal_df(
        spark, random.Random(1).sample(edges, len(edges)), EDGE_SCHEMA
    )
    expected = [
        *((n, 0) for n in range(1, 60)),
        *((n, 100) for n in (*range(101, 160), 1000)),
    ]
    assert_same_rows(connected_components(edges_df, links_per_task=25), expected)


def test_clusters_of_edge_case_rows_and_near_duplicates_match_brute_force(spark):
    near_duplicates = [
        f"{generate_text(400, seed % 3)} {generate_text(seed // 6, seed)}"
        for seed in range(60)
    ]
    rows = EDGE_CASE_ROWS + make_corpus_rows([*near_duplicates, "two words"])
    fingerprints = [reference_simhash(text) for _, text, _ in rows]
    roots = reference_connected_components(set(fingerprints), 2)
    assert len(set(roots.values())) < len(roots)
    canonical_rows = {}
    for row, code in sorted(
        zip(rows, fingerprints), key=lambda pair: (pair[0][0] is None, pair[0][0])
    ):
        canonical_rows.setdefault(roots[code], row)

    expected = [
        (row[0], f"{code:016x}", canonical_rows[roots[code]][0])
        for row, code in zip(rows, fingerprints)
    ]
    assert_same_rows(SimHash().find_near_copies(make_corpus(spark, rows)), expected)
    assert_same_rows(
        SimHash().drop_near_copies(make_corpus(spark, rows)),
        with_colliding_columns(canonical_rows.values()),
    )


def test_empty_input_returns_no_rows(spark):
    assert SimHash().find_near_copies(make_corpus(spark, [])).isEmpty()
