"""Tests that token counts match the reference tokenizer for every lookup tier."""

import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import batches, pretokens, queries
from tallyhouse.llm.pretokens import Encoder, broadcast_tokenizer
from tallyhouse.llm.token_counts import (
    build_lookup_table,
    count_tokens,
    lookup_token_counts,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    get_reference_token_ids,
    get_physical_plan,
    generate_text,
    get_tokenizer_path,
)
from tests.support import assert_rows

EDGE_CASE_CHARACTERS = "astrevmldS'1½.,é中😀 \t\n\r\x1c\x85\xa0\N{LINE SEPARATOR}\N{COMBINING ACUTE ACCENT}"
EDGE_CASE_FRAGMENTS = [
    *EDGE_CASE_CHARACTERS,
    "'ll",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
]


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(broadcast_tokenizer(spark))


def encode_to_token_ids(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    unique_pre_tokens, indices, offsets = encoder.split(pa.array(texts, pa.string()))
    ids = encoder.encode(unique_pre_tokens).take(indices).to_pylist()
    return [
        np.frombuffer(b"".join(ids[start:end]), np.uint32).tolist()
        for start, end in zip(offsets, offsets[1:])
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
        | st.text(),
        max_size=5,
    )
)
def test_pre_token_encoding_matches_full_text_encoding(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encode_to_token_ids(encoder, texts) == expected
    with mock.patch.object(batches, "SLICE_BYTES", 1):
        assert encode_to_token_ids(encoder, texts) == expected


def test_special_token_containing_space_is_not_split_across_slices(
    spark, tmp_path, monkeypatch
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    path = str(tmp_path / "tokenizer.json")
    tokenizer.add_special_tokens(["<new page>"])
    tokenizer.save(path)
    monkeypatch.setattr(batches, "SLICE_BYTES", 1)
    text = "a <new page> b"
    assert encode_to_token_ids(Encoder(broadcast_tokenizer(spark, path)), [text]) == [
        tokenizer.encode(text).ids
    ]


def test_splitting_long_text_has_bounded_peak_memory(encoder, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 2**14)
    texts = pa.array([generate_text(1) * 2000])
    tracemalloc.start()
    encoder.split(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4 * texts.nbytes


def test_cache_eviction_does_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr(pretokens, "CACHE_ENTRIES", 20)
    small_cache_encoder = Encoder(broadcast_tokenizer(spark))
    texts = [generate_text(1), generate_text(1), "x" * 5000]
    assert encode_to_token_ids(small_cache_encoder, texts) == get_reference_token_ids(
        texts
    )
    assert 0 < len(small_cache_encoder.cache) <= 20


def test_lookup_table_requires_exact_key_match():
    table = build_lookup_table(
        pa.table({"pre_token": [b" the", b"x" * 15], "tokens": [1, 3]}), 1024
    )
    lookup_keys = pa.array([b" the", b" the\0", b" th", b"x" * 15, b"x" * 16, b"\0"])
    assert lookup_token_counts(table, lookup_keys).tolist() == [1, 0, 0, 3, 0, 0]


def test_slot_collision_keeps_more_frequent_pre_token():
    table = build_lookup_table(
        pa.table({"pre_token": [b" the", b" of"], "tokens": [1, 1]}), 1
    )
    assert lookup_token_counts(table, pa.array([b" of", b" the"])).tolist() == [0, 1]


def test_query_matches_tokenizer_without_shuffle(spark, sample_dir, sample_texts):
    counts = map(len, get_reference_token_ids(sample_texts.values()))
    expected = [
        (doc_id, len(text.encode()), n, n > 1024)
        for (doc_id, text), n in zip(sample_texts.items(), counts)
    ]
    result = queries.token_counts(spark, sample_dir)
    assert_rows(result, expected)
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize("tiers", [{}, {"table_slots": 3}, {"warm_up_documents": 0}])
def test_edge_case_rows(odd_docs, tiers):
    counts = map(len, get_reference_token_ids(text for _, text, _ in EDGE_CASE_ROWS))
    expected = [
        (doc_id, len((text or "").encode()), n, "row")
        for (doc_id, text, _), n in zip(EDGE_CASE_ROWS, counts)
    ]
    assert_rows(
        count_tokens(odd_docs, **tiers).select(
            "doc_id", "n_bytes", "n_tokens", "row.kept"
        ),
        expected,
    )


def test_invalid_utf8_counts_as_replacement_character(spark):
    # Deliberately corrupted for the test.
    malformed_df = spark.range(1).select(
        F.lit(b"ab\xff cd").cast("string").alias("text")
    )
    assert count_tokens(malformed_df).select("n_tokens").first()[0] == len(
        get_reference_token_ids(["ab� cd"])[0]
    )


def test_empty_table(no_docs):
    assert count_tokens(no_docs).select("n_bytes", "n_tokens").collect() == []


def test_rejects_non_byte_level_tokenizer(no_docs):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(no_docs, get_tokenizer_path("word_bpe_49k.json"))
