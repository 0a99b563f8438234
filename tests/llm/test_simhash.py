"""Tests that SimHash, BK-tree search and connected components match brute-force reference implementations."""

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tallyhouse.llm import batches, bk_trees, queries, simhash
from tallyhouse.llm.bk_trees import BKForest, build_bk_trees
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.hamming_links import find_hamming_edges, shard_masks
from tallyhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import EDGE_CASE_ROWS, documents, get_physical_plan, generate_text
from tests.support import assert_rows


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_radius(
    values: list[int], radius: int = 4
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(values), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def generate_fingerprint_chains(seed: int, n_chains: int, n_steps: int) -> list[int]:
    """Generate chains of signed fingerprints, flipping up to six bits per step so that only some steps form edges."""
    rng, values = random.Random(seed), {0, -1}
    for _ in range(n_chains):
        value = rng.getrandbits(64)
        for _ in range(n_steps):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            values.add(value - 2**63)
    return list(values)


@settings(max_examples=300, deadline=None)
@given(st.text("aBÄ \t\n\x0b\x1c\xa0", max_size=40), st.integers(1, 12))
def test_shingles_span_slice_boundaries(text, slice_bytes):
    with mock.patch.object(batches, "SLICE_BYTES", slice_bytes):
        assert simhash._fingerprint(text.encode(), 4) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 4, 30, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = generate_fingerprint_chains(radius, 10, 15)
    array = np.array(values)
    roots = np.zeros(len(values), np.int64)
    probes, nodes = BKForest(array, build_bk_trees(array, roots)).search(
        array, roots, radius
    )
    pairs = find_pairs_within_radius(values, radius)
    assert_rows(
        zip(array[probes], array[nodes]),
        [*pairs, *(pair[::-1] for pair in pairs), *zip(values, values)],
    )


def test_bk_tree_search_prunes_most_nodes(monkeypatch):
    values = np.array(generate_fingerprint_chains(1, 2000, 1))
    roots = np.zeros(len(values), np.int64)
    comparison_counts = []
    original_hamming = bk_trees.hamming
    forest = BKForest(values, build_bk_trees(values, roots))
    monkeypatch.setattr(
        bk_trees,
        "hamming",
        lambda left, right: comparison_counts.append(len(left))
        or original_hamming(left, right),
    )
    forest.search(values, roots, 4)
    assert sum(comparison_counts) < 0.3 * len(values) ** 2


@pytest.mark.parametrize(
    ("full_trees", "count"), [(1, 5), (10**4, 15), (10**7, 35), (10**12, 70)]
)
def test_four_bit_flips_leave_at_least_one_shard_mask_unaffected(full_trees, count):
    masks = shard_masks(4, full_trees)
    rng = random.Random(0)
    flips = (sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2000))
    assert len(masks) == count and all(
        any(mask & flip == 0 for mask in masks) for flip in flips
    )


@pytest.mark.parametrize(
    ("settings", "join"),
    [
        ({}, ""),
        ({"tree_size": 8}, "BroadcastHashJoin"),
        ({"tree_size": 8, "max_broadcast_bytes": 0}, "SortMergeJoin"),
    ],
)
def test_edges_produce_same_components_for_all_join_strategies(spark, settings, join):
    dense_cluster = random.Random(3).sample(range(2**18), 150)
    values = sorted({*generate_fingerprint_chains(2, 12, 25), *dense_cluster})
    result = find_hamming_edges(
        spark.createDataFrame(pa.table({"fingerprint": values})), 4, **settings
    )
    assert any(
        join in line and "part#" in line
        for line in get_physical_plan(result).splitlines()
    ) == bool(join)
    edges = result.collect()
    assert all(node > neighbour for node, neighbour in edges)
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, find_pairs_within_radius(values))


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (-1, -2),
        (-1, -2),
    ]
    table = pa.table(
        {
            "node": [max(edge) for edge in edges],
            "neighbour": [min(edge) for edge in edges],
        }
    )
    roots = reference_connected_components(
        [node for edge in edges for node in edge], edges
    )
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_rows(connected_components(spark.createDataFrame(table)), expected)


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in sample_texts.items()
    }
    roots = reference_connected_components(
        list(fingerprints.values()),
        find_pairs_within_radius(list(fingerprints.values())),
    )
    min_doc_ids = {
        roots[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    assert len(min_doc_ids) < len(roots) < len(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids[roots[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_removes_exact_and_near_duplicates(spark):
    original = generate_text(0, 3000)
    duplicates = [
        (n, original if n % 2 else f"{original} seen {n} times") for n in range(10, 60)
    ]
    docs = documents(
        spark, [*duplicates, *((n, generate_text(n)) for n in range(100, 120))]
    )
    assert_rows(
        drop_near_duplicates(docs).select("doc_id"),
        [(n,) for n in (10, *range(100, 120))],
    )


def test_edge_case_rows(odd_docs):
    component_ids = [1, 1, 1, 1, 3, 3, 3, None, 3, -(2**63), 2**63 - 1, 6]
    expected = [
        (doc_id, reference_simhash(text), component_id)
        for (doc_id, text, _), component_id in zip(EDGE_CASE_ROWS, component_ids)
    ]
    rows = near_duplicate_groups(odd_docs).collect()
    assert_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows],
        expected,
    )
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "text", "source"),
        [EDGE_CASE_ROWS[i] for i in (0, 2, 4, 7, 9, 10, 11)],
    )


def test_empty_table(no_docs):
    assert (
        near_duplicate_groups(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )
