"""Detect and remove near-duplicate documents with SimHash (Charikar, 2002).

Fingerprints are deduplicated before the similarity search, so exact duplicates add no search cost.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tallyhouse.llm.batches import WHITESPACE_PATTERN, iter_chunk_slices
from tallyhouse.llm.columns import unpack_row, pack_row, sanitize_text
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.hamming_links import find_hamming_edges
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.files import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Largest batch of shingles that cannot overflow the uint16 bit counters.
SHINGLES_PER_STEP = 2**16 - 1


def simhash(text_column: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint as the strict bitwise majority of the XXH64 shingle hashes, including duplicates.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than ``shingle_words`` words is a
    single shingle. Null texts and texts with no words have fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return fingerprint_udf(sanitize_text(text_column).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, :func:`simhash` ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest id in the row's connected component, where edges link fingerprints within Hamming
    distance ``max_distance``. Null and empty texts are linked like any other, and long texts are not truncated. Rows
    with null or duplicate ids are preserved along with their edges; a component with only null ids has a null
    ``component_id``. Other columns are not read.
    """
    fingerprint = simhash(text_column, shingle_words).alias("fingerprint")
    hashed = stored(
        docs.select(F.col(id_column).alias("key"), fingerprint), "simhashes"
    )
    fingerprint_roots = _group_fingerprints(hashed, max_distance)
    component_ids = fingerprint_roots.groupBy("root").agg(
        F.min("key").alias("component_id")
    )
    fingerprint_components = skew_join(
        fingerprint_roots.drop("key"), component_ids, "root"
    )
    labeled = skew_join(hashed, fingerprint_components, "fingerprint")
    return labeled.select(F.col("key").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one unmodified row per group in :func:`near_duplicate_groups`. The input is read twice.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by text hash, and arbitrarily among
    rows with the same id and text.
    """
    doc_id = F.col(id_column)
    text_hash = F.xxhash64(sanitize_text(text_column))
    key = F.struct(
        doc_id.isNull().alias("is_last"), doc_id.alias("id"), text_hash.alias("text")
    ).alias("key")
    hashed = stored(
        docs.select(key, simhash(text_column, shingle_words).alias("fingerprint")),
        "simhashes",
    )
    canonical_keys = (
        _group_fingerprints(hashed, max_distance)
        .groupBy("root")
        .agg(_flatten_key(F.min("key")))
    )
    # Spark also applies this window group limit before the shuffle, so heavily duplicated rows do not cause skew.
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.col("row")[text_column].isNull())
    )
    deduplicated = (
        docs.select(pack_row(), _flatten_key(key))
        .withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
    )
    return unpack_row(deduplicated.join(canonical_keys, "key", "semi"))


def _flatten_key(key: Column) -> Column:
    """Convert the struct key to a string join key.

    A stored struct is read back with a different type, and casting to it would shuffle the texts a second time.
    """
    return F.concat_ws(":", key["text"], key["id"]).alias("key")


def _group_fingerprints(hashed: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest ``key`` and the ``root`` of its connected component."""
    distinct = stored(
        hashed.groupBy("fingerprint").agg(F.min("key").alias("key")),
        "distinct-simhashes",
    )
    roots = connected_components(
        find_hamming_edges(distinct.select("fingerprint"), max_distance)
    )
    fingerprint_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return stored(
        fingerprint_roots.withColumn("root", F.coalesce("root", "fingerprint")),
        "simhash-classes",
    )


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield the shingles that end in each chunk, to avoid holding all the words of a long text in memory."""
    overlap, word_count = [], 0
    for chunk in iter_chunk_slices(text, WHITESPACE_PATTERN):
        words = overlap + text[chunk].lower().split()
        word_count += len(words) - len(overlap)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        overlap = words[max(len(words) - shingle_words + 1, 0) :]
    if 0 < word_count < shingle_words:
        yield [b" ".join(overlap)]


def _fingerprint(text: bytes, shingle_words: int) -> int:
    shingles = chain.from_iterable(_shingles(text, shingle_words))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in batched(
        map(xxh64_digest, shingles, repeat(HASH_SEED)), SHINGLES_PER_STEP
    ):
        bit_counts += (
            np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(bit_counts > num_shingles // 2).tobytes(), signed=True
    )
