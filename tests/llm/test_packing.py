"""Tests that packing preserves all tokens and that histogram-based planning matches per-piece best-two-fit."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_documents,
    assign_to_sequences,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, get_reference_token_ids
from tests.support import assert_rows


def get_planned_sequences(lengths: list[int], capacity: int) -> list[list[int]]:
    patterns = best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pieces.elements(), reverse=True)
        for pieces, repeats in patterns
        for _ in range(repeats)
    ]


def reference_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    unpacked, sequences = sorted(lengths, reverse=True), []
    while unpacked:
        sequence = []
        for length in list(unpacked):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                unpacked.remove(length)
        available = capacity - sum(sequence[:-1])
        if len(sequence) > 1 and (
            pairs := [
                pair
                for pair in combinations(unpacked, 2)
                if sequence[-1] < sum(pair) <= available
            ]
        ):
            unpacked = sorted([*unpacked, sequence.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                sequence.append(length)
                unpacked.remove(length)
        sequences.append(sequence)
    return sequences


def get_expected_pieces(
    ids: list[int], capacity: int
) -> list[tuple[int, int, int, bytes]]:
    ids = np.array([*ids, 0], "<u4")
    ends = sorted(range(len(ids), 0, -capacity))
    return [
        (n, start, end - start, ids[start:end].tobytes())
        for n, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def get_sequence_lengths(rows: list) -> list[int]:
    """Return the token count of each sequence, asserting that sequence ids and offsets are contiguous."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def test_pair_swap_reduces_sequence_count():
    # Greedy packing alone needs three sequences: 5 + 4, 3 + 3 + 3 and 2.
    assert get_planned_sequences([5, 4, 3, 3, 3, 2], 10) == [[5, 3, 2], [4, 3, 3]]


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9), max_size=9))
def test_patterns_match_reference_packing(counts):
    lengths = list(Counter(counts).elements())
    assert get_planned_sequences(lengths, 40) == reference_packing(lengths, 40)


def test_plan_size_is_bounded_for_trillion_pieces():
    counts = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**9, 2048).tolist(), 1)
    )
    patterns = best_two_fit(counts, 2048)
    packed_counts = Counter()
    for pieces, repeats in patterns:
        packed_counts.update(
            {length: count * repeats for length, count in pieces.items()}
        )
    assert packed_counts == counts and len(patterns) < 3 * 2048


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(length):
    with pytest.raises(ValueError, match="length"):
        best_two_fit({length: 1}, 10)


def test_splits_only_documents_exceeding_capacity(spark):
    pieces = tokenize_and_split(
        documents(spark, [(n_words, " the" * n_words) for n_words in (3, 4, 7)]),
        capacity=4,
    )
    assert_rows(
        pieces.drop("ids"),
        [(3, 0, 0, 4), (4, 0, 0, 1), (4, 1, 1, 4), (7, 0, 0, 4), (7, 1, 4, 4)],
    )


def test_query_packs_all_tokens_with_near_optimal_sequence_count(
    spark, sample_dir, sample_texts
):
    rows = queries.packed_pieces(spark, sample_dir).collect()
    expected = [
        (doc_id, *piece, zlib.crc32(data))
        for doc_id, ids in zip(
            sample_texts, get_reference_token_ids(sample_texts.values())
        )
        for *piece, data in get_expected_pieces(ids, 2048)
    ]
    assert_rows([row[:5] for row in rows], expected)
    lengths = get_sequence_lengths(rows)
    assert max(lengths) <= 2048 and len(lengths) <= 1.01 * sum(lengths) / 2048


def test_sequence_assignment_is_independent_of_partitioning(spark, configure):
    pieces = spark.range(3000).withColumn(
        "length", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 50 + 1)
    )
    baseline = assign_to_sequences(pieces, "id", capacity=64).collect()
    assert max(get_sequence_lengths(baseline)) <= 64
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_rows(assign_to_sequences(pieces.repartition(5), "id", capacity=64), baseline)


def test_edge_case_rows_round_trip_through_sequences(odd_docs):
    actual = []
    for row in assemble_sequences(pack_documents(odd_docs, capacity=512)).collect():
        assert len(row.ids) <= 4 * 512
        parts = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual += [(doc_id, part.tobytes()) for doc_id, part in zip(row.doc_ids, parts)]
    reference_ids = get_reference_token_ids(text for _, text, _ in EDGE_CASE_ROWS)
    expected = [
        (row[0], piece[-1])
        for row, ids in zip(EDGE_CASE_ROWS, reference_ids)
        for piece in get_expected_pieces(ids, 512)
    ]
    assert_rows(actual, expected)


def test_empty_table(no_docs):
    assert (
        pack_documents(no_docs).select("sequence_id", "offset", "ids").collect() == []
    )
