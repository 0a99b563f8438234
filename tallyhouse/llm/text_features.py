"""Feature extraction for the quality classifier: a hashed bag of words and structural text statistics."""

import string
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import (
    WHITESPACE_PATTERN,
    sizes_to_offsets,
    from_byte_buffer,
    to_byte_buffer,
    iter_chunk_slices,
)

FEATURE_TYPE = (
    "struct<buckets: array<int>, weights: array<float>, statistics: array<float>>"
)

# Uppercase letters, digits, newlines, common punctuation, and all other ASCII symbols.
BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,;:?'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
)
NUM_STATISTICS = len(BYTE_CLASSES) + 8

# A key packs the text index into its high bits and a hash into its low HASH_BITS bits.
HASH_BITS = 32
HASH_MASK = 2**HASH_BITS - 1


def text_features(texts: pa.Array, num_buckets: int) -> pa.StructArray:
    """Return each text's word hash buckets, their L2-normalized weights, and ``NUM_STATISTICS`` statistics.

    Long texts are tokenized in chunks, so only one key per word is retained for the full text.
    """
    data, offsets = to_byte_buffer(texts)
    chunks = [
        from_byte_buffer(data[span], offsets.clip(span.start, span.stop) - span.start)
        for span in iter_chunk_slices(data, WHITESPACE_PATTERN)
    ]
    word_keys = np.concatenate([_word_keys(chunk) for chunk in chunks])
    word_counts = _count_keys_per_text(word_keys, len(texts))
    unique_keys, key_counts = np.unique(word_keys, return_counts=True)
    statistics = _byte_statistics(
        sum(map(_class_counts, chunks)), np.diff(offsets), word_counts
    )
    statistics = np.column_stack(
        statistics + _word_statistics(word_keys, unique_keys, key_counts, word_counts)
    )

    buckets, bucket_indices = np.unique(
        unique_keys & ~HASH_MASK | (unique_keys & HASH_MASK) % num_buckets,
        return_inverse=True,
    )
    term_frequencies = (
        np.bincount(bucket_indices, key_counts) / word_counts[buckets >> HASH_BITS]
    )
    bucket_offsets = sizes_to_offsets(_count_keys_per_text(buckets, len(texts)))
    features = {
        "buckets": _to_list_array(
            bucket_offsets, (buckets & HASH_MASK).astype(np.int32)
        ),
        "weights": _to_list_array(
            bucket_offsets, np.sqrt(term_frequencies).astype(np.float32)
        ),
        "statistics": _to_list_array(
            np.arange(len(texts) + 1) * NUM_STATISTICS,
            statistics.astype(np.float32).ravel(),
        ),
    }
    return pa.StructArray.from_arrays(features.values(), names=list(features))


def _word_keys(texts: pa.Array) -> np.ndarray:
    """Return the packed (text index, hash) key of each lowercased word, in input order."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.large_string())))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(map(crc32, words.dictionary.to_numpy(False)), np.int64).take(
        words.indices.to_numpy()
    )
    return (
        tokens.value_parent_indices().filter(is_word).to_numpy() << HASH_BITS | hashes
    )


def _class_counts(texts: pa.Array) -> np.ndarray:
    """Return a matrix of byte counts with one row per byte class and one column per text."""
    data, offsets = to_byte_buffer(texts)
    byte_to_class = np.full(256, -1, np.int8)
    for class_id, chars in enumerate(BYTE_CLASSES):
        byte_to_class[list(chars.encode())] = class_id
    classes = byte_to_class.take(data)
    return np.diff(
        [
            np.searchsorted(np.flatnonzero(classes == class_id), offsets)
            for class_id in range(len(BYTE_CLASSES))
        ]
    )


def _byte_statistics(
    class_counts: np.ndarray, sizes: np.ndarray, word_counts: np.ndarray
) -> list[np.ndarray]:
    """Return the square root of each byte class ratio, and ``log1p`` of bytes per word and of words per line."""
    sqrt_ratios = np.sqrt(class_counts / np.maximum(sizes, 1))
    line_counts = class_counts[BYTE_CLASSES.index("\n")] + 1
    return [
        *sqrt_ratios,
        np.log1p(sizes / np.maximum(word_counts, 1)),
        np.log1p(word_counts / line_counts),
    ]


def _word_statistics(
    word_keys: np.ndarray,
    unique_keys: np.ndarray,
    key_counts: np.ndarray,
    word_counts: np.ndarray,
) -> list[np.ndarray]:
    """Return two transforms of the word count and four repetition ratios.

    The ratios cover distinct words, the most frequent word, consecutive duplicate words and duplicate bigrams.
    """
    num_texts = len(word_counts)
    top_word_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(top_word_counts, unique_keys >> HASH_BITS, key_counts)

    left, right = word_keys[:-1], word_keys[1:]
    bigrams = (
        ((left & HASH_MASK) * 1_000_003 + right) & HASH_MASK | right & ~HASH_MASK
    )[left ^ right <= HASH_MASK]
    bigrams.sort()
    adjacent_repeats, bigram_repeats = (
        _count_keys_per_text(keys[1:][keys[1:] == keys[:-1]], num_texts)
        for keys in (word_keys, bigrams)
    )
    counts = [
        _count_keys_per_text(unique_keys, num_texts),
        top_word_counts,
        adjacent_repeats,
        bigram_repeats,
    ]
    return [
        np.log1p(word_counts),
        (1 + word_counts) ** -0.5,
        *(count / np.maximum(word_counts, 1) for count in counts),
    ]


def _count_keys_per_text(keys: np.ndarray, num_texts: int) -> np.ndarray:
    """Count the keys belonging to each text. ``keys`` must be sorted by text index."""
    return np.diff(np.searchsorted(keys, np.arange(num_texts + 1) << HASH_BITS))


def _to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
