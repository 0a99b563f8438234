"""Test one-permutation MinHash against a reference implementation and exact Jaccard similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.minhash import MinHash, as_hex, fingerprint_documents
from tallyhouse.llm.queries import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_no_python_or_shuffle,
    documents,
    generate_text,
)
from tests.support import assert_rows


def get_shingles(text: str | None, size: int = 5) -> set[tuple[bytes, ...]]:
    words = (text or "").lower().encode().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    }


def reference_minhash(text: str | None, scheme: MinHash) -> str:
    min_hashes = {}
    for shingle in get_shingles(text, scheme.shingle_words):
        hash_value = 42
        for word in shingle:
            hash_value = xxh64_intdigest(word, hash_value)
        hash_value ^= 2**63
        bin_index = hash_value * scheme.bins >> 64
        min_hashes[bin_index] = min(hash_value, min_hashes.get(bin_index, hash_value))
    packed = 0
    for bin_index in range(scheme.bins):
        bin_hash = xxh64_intdigest(bin_index.to_bytes(4, "little"), 42)
        probes = [
            bin_index,
            *(
                ((bin_hash >> 32) + attempt * (bin_hash | 1)) % scheme.bins
                for attempt in range(scheme.bins)
            ),
        ]
        packed = (
            packed << scheme.bits
            | next(min_hashes[probe] for probe in probes if probe in min_hashes)
            % 2**scheme.bits
        )
    return f"{packed:0{scheme.bins * scheme.bits // 4}x}"


@pytest.mark.parametrize("scheme", [MinHash(), MinHash(64, 1, 2), MinHash(2, 32, 1)])
def test_fingerprints_match_reference_implementation(spark, scheme):
    rows = [
        (num_words, generate_text(num_words, num_words))
        for num_words in (0, 1, 4, 5, 6, 20, 100, 3000)
    ]
    result = fingerprint_documents(documents(spark, rows), scheme).select(
        "doc_id", as_hex(F.col("fingerprint"))
    )
    assert_rows(
        result, [(doc_id, reference_minhash(text, scheme)) for doc_id, text in rows]
    )


@pytest.mark.parametrize("scheme", [MinHash(), MinHash(256, 1)])
@pytest.mark.parametrize("words", [24, 600])
def test_estimates_are_unbiased_for_sparse_and_dense_bins(spark, scheme, words):
    pairs = [
        (
            generate_text(n, words),
            f"{generate_text(n, words * 3 // 4)} {generate_text(n + 1000, words // 4)}",
        )
        for n in range(100)
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    similarity = scheme.similarity(
        scheme.fingerprint(pairs_df.one), scheme.fingerprint(pairs_df.other)
    )
    exact_jaccard = [
        len(get_shingles(left) & get_shingles(right))
        / len(get_shingles(left) | get_shingles(right))
        for left, right in pairs
    ]
    errors = np.ravel(pairs_df.select(similarity).collect()) - exact_jaccard
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.08


def test_similarity_corrects_for_random_collisions(spark):
    scheme = MinHash(bins=16)
    fingerprints = [[0], [0x8421], [-1], None]
    pairs_df = spark.createDataFrame(
        [([0], other) for other in fingerprints], "one array<long>, other array<long>"
    )
    expected = [(1.0,), ((12 / 16 - 1 / 16) / (15 / 16),), (0.0,), (None,)]
    assert_rows(
        pairs_df.select(scheme.similarity(pairs_df.one, pairs_df.other)), expected
    )


def test_plan_has_no_python_or_shuffle(spark, sample_dir):
    assert_no_python_or_shuffle(
        fingerprint_documents(read_corpus_table(spark, sample_dir, "documents"))
    )


def test_handles_edge_case_rows(odd_docs):
    result = fingerprint_documents(odd_docs).select(
        "doc_id", as_hex(F.col("fingerprint")), "hash.kept"
    )
    assert_rows(
        result,
        [
            (doc_id, reference_minhash(text, MinHash()), "hash")
            for doc_id, text, _ in EDGE_CASE_ROWS
        ],
    )


def test_empty_table(no_docs):
    assert fingerprint_documents(no_docs).select("fingerprint").collect() == []


@pytest.mark.parametrize(
    "settings", [{"bins": 100}, {"bits": 3}, {"bins": 8}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)
