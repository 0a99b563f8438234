"""Compute exact token counts with a two-tier map-side lookup.

The first tier is a broadcast hash table of token counts for frequent pre-tokens. Misses are encoded through the
worker's cache. Pre-tokens are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import sizes_to_offsets, to_byte_buffer, iter_text_slices
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.pretokens import ID_BYTES, Encoder, broadcast_tokenizer

# A key is the padded pre-token followed by its length, so hash collisions cannot produce false hits.
KEY_BYTES = 16
SLOT_DTYPE = np.dtype([("key", np.uint64, 2), ("tokens", np.uint8)])
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    text_column: str = "text",
    table_slots: int = 2**18,
    warm_up_documents: int = 4000,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns, tokenizing without added special tokens or truncation.

    The broadcast table has ``table_slots`` slots of 17 bytes each and is populated from a sample of about
    ``warm_up_documents`` texts. Both settings affect only the hit rate, never the result.

    Null and empty texts count as 0, long texts are counted in full, and a special token's string counts as 1. Rows are
    counted independently, including duplicates, and no other column is read.
    """
    spark = docs.sparkSession
    text = sanitize_text(text_column)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    sample = docs.sample(
        min(1.0, warm_up_documents / max(docs.count(), 1)), seed=0
    ).select(text.alias("text"))
    table = spark.sparkContext.broadcast(
        build_lookup_table(
            _get_frequent_pre_tokens(sample, tokenizer, table_slots), table_slots
        )
    )

    @F.arrow_udf("long")
    def token_count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer)
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        _count_tokens_per_text(texts[rows], table.value, encoder)
                        for rows in iter_text_slices(texts)
                    ]
                )
            )

    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text).cast("long"),
            "n_tokens": token_count_udf(text),
        }
    )


def build_lookup_table(frequent_pre_tokens: pa.Table, num_slots: int) -> np.ndarray:
    """Build a single-probe hash table from ``pre_token`` to ``tokens``, keeping the first row on a slot collision."""
    keys = _keys(frequent_pre_tokens["pre_token"].combine_chunks())
    occupied_slots, first_indices = np.unique(
        _hash_to_slots(keys, num_slots), return_index=True
    )
    table = np.zeros(num_slots, SLOT_DTYPE)
    table["key"][occupied_slots] = keys[first_indices]
    table["tokens"][occupied_slots] = frequent_pre_tokens["tokens"].to_numpy()[
        first_indices
    ]
    return table


def lookup_token_counts(table: np.ndarray, pre_tokens: pa.Array) -> np.ndarray:
    """Return the token count of each pre-token, or 0 on a lookup miss."""
    keys = _keys(pre_tokens)
    entries = table.take(_hash_to_slots(keys, len(table)))
    return np.where((entries["key"] == keys).all(axis=1), entries["tokens"], 0).astype(
        np.int64
    )


def _count_tokens_per_text(
    texts: pa.Array, table: np.ndarray, encoder: Encoder
) -> np.ndarray:
    unique_pre_tokens, indices, offsets = encoder.split(texts)
    token_counts = lookup_token_counts(table, unique_pre_tokens)
    misses = np.flatnonzero(token_counts == 0)
    token_counts[misses] = _encoded_lengths(unique_pre_tokens.take(misses), encoder)
    return np.diff(sizes_to_offsets(token_counts.take(indices))[offsets])


def _get_frequent_pre_tokens(
    texts: DataFrame, tokenizer: Broadcast, limit: int
) -> pa.Table:
    """Return up to ``limit`` short pre-tokens with their token counts, in descending order of frequency."""

    def aggregate_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        top_k = pa.schema(
            {"pre_token": pa.large_binary(), "uses": pa.int64()}
        ).empty_table()
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                unique_pre_tokens, indices, _ = encoder.split(batch["text"][rows])
                frequencies = pa.table(
                    [unique_pre_tokens, np.bincount(indices)], schema=top_k.schema
                )
                frequencies = frequencies.filter(
                    pc.less(pc.binary_length(unique_pre_tokens), KEY_BYTES)
                )
                combined = pa.concat_tables([top_k, frequencies])
                top_k = combined.group_by("pre_token", use_threads=False).aggregate(
                    [("uses", "sum")]
                )
                top_k = top_k.rename_columns({"uses_sum": "uses"}).sort_by(
                    [("uses", "descending")]
                )[:limit]
        pre_tokens = (
            top_k["pre_token"].filter(pc.greater(top_k["uses"], 1)).combine_chunks()
        )
        yield pa.record_batch(
            {"pre_token": pre_tokens, "tokens": _encoded_lengths(pre_tokens, encoder)}
        )

    return (
        texts.repartition(1)
        .mapInArrow(aggregate_pre_tokens, "pre_token binary, tokens long")
        .toArrow()
    )


def _encoded_lengths(pre_tokens: pa.Array, encoder: Encoder) -> np.ndarray:
    return pc.binary_length(encoder.encode(pre_tokens)).to_numpy() // ID_BYTES


def _keys(pre_tokens: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(pre_tokens)
    sizes = np.minimum(np.diff(offsets), KEY_BYTES).astype(np.uint8)
    keys = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, KEY_BYTES)), KEY_BYTES
    )[offsets[:-1]]
    keys *= np.arange(KEY_BYTES, dtype=np.uint8) < sizes[:, None]
    keys[:, -1] = sizes
    return keys.view(np.uint64)


def _hash_to_slots(keys: np.ndarray, num_slots: int) -> np.ndarray:
    hashes = (keys[:, 0] * HASH_MULTIPLIER ^ keys[:, 1]) * HASH_MULTIPLIER
    return ((hashes >> 32) * np.uint64(num_slots) >> 32).astype(np.int64)
