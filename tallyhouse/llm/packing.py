"""Pack documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so packing is planned on a length histogram, which has at most ``capacity``
entries for any corpus. Each piece's position is then derived from its rank among pieces of the same length. The result
is a global packing of the corpus rather than a per-partition one.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import (
    sizes_to_offsets,
    from_byte_buffer,
    expand_run_indices,
    to_byte_buffer,
    iter_text_slices,
)
from tallyhouse.llm.columns import unpack_row, pack_row, sanitize_text
from tallyhouse.llm.pretokens import ID_BYTES, Encoder, broadcast_tokenizer
from tallyhouse.llm.ranking import (
    count_rows_per_bucket,
    with_random_sort_key,
    with_rank,
)

DEFAULT_SEQUENCE_LENGTH = 2048
PIECE_SCHEMA = "piece int, start long, length long, ids binary"
PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, each holding ``pieces[length]`` pieces of each length."""

    pieces: Counter[int]
    repeats: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents by running :func:`tokenize_and_split`, then :func:`assign_to_sequences`.

    Texts are tokenized twice, which is cheaper than materializing the token ids.
    """
    pieces = tokenize_and_split(
        docs,
        tokenizer_path,
        capacity=capacity,
        end_id=end_id,
        id_column=id_column,
        text_column=text_column,
    )
    return assign_to_sequences(pieces, id_column, "piece", "ids", capacity=capacity)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it if it exceeds ``capacity``, putting the remainder first.

    Returns the id column, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit).
    A null or empty text yields one piece containing ``end_id``. Rows with a null or duplicate id are processed like any
    other, so duplicate documents remain in the training data. Other columns are not read.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield _tokenize_and_split_batch(
                    batch[row_slice], encoder, capacity, end_id
                )

    schema = StructType([texts.schema["id"], *StructType.fromDDL(PIECE_SCHEMA)])
    return texts.mapInArrow(tokenize_partition, schema).withColumnRenamed(
        "id", id_column
    )


def assign_to_sequences(
    pieces: DataFrame,
    *identity: str,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    seed: int = 0,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to rows with a ``length`` from 1 to ``capacity``.

    Pieces of equal length are assigned in the order of a seeded hash of the ``identity`` columns, and each duplicate
    row gets its own position. The input is scanned twice.
    """
    rows = pieces.select(pack_row(), F.col("length").cast("long"))
    rows = with_random_sort_key(rows, seed, *(F.col("row")[name] for name in identity))
    bucket_counts = count_rows_per_bucket(rows, ["length"])
    # Collecting one row more than the number of valid lengths is enough to detect an invalid one.
    length_counts = dict(
        bucket_counts.groupBy("length")
        .agg(F.sum("copies"))
        .orderBy("length")
        .head(capacity + 1)
    )
    placements = pieces.sparkSession.createDataFrame(
        _build_placement_table(best_two_fit(length_counts, capacity))
    )

    assigned_pieces = with_rank(rows, bucket_counts, ["length"], ["draw"]).join(
        F.broadcast(placements), "length"
    )
    assigned_pieces = assigned_pieces.filter(
        (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    )
    position_columns = {
        "sequence_id": F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        "offset": F.expr("first_offset + (rank - first_rank) % per_sequence * length"),
    }
    return unpack_row(assigned_pieces.withColumns(position_columns), *position_columns)


def assemble_sequences(
    assigned_pieces: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    piece = F.struct("offset", F.col(id_column).alias("id"), "ids")
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        F.col("pieces.id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def best_two_fit(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Compute packing patterns for ``length_counts[length]`` pieces of each length.

    A sequence is filled greedily with the longest pieces that fit. If it holds several, its shortest is then swapped
    for the two unpacked pieces that best fill the resulting space, provided they fill it better. The pattern repeats
    until one of its lengths has too few pieces left, so the number of patterns scales with capacity, not the counts.
    """
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    remaining_counts = np.zeros(capacity + 1, np.int64)
    remaining_counts[list(length_counts)] = list(length_counts.values())
    patterns = []
    while remaining_counts.any():
        pieces, free_space = _fill_greedily(remaining_counts, capacity)
        shortest, swapped_out = min(pieces), Counter()
        if (
            free_space
            and pieces.total() > 1
            and sum(
                pair := _find_best_fit_pair(
                    remaining_counts[:shortest], free_space + shortest
                )
            )
            > shortest
        ):
            swapped_out[shortest] = 1
            pieces = pieces - swapped_out + Counter(pair)
        repeats = min(
            (int(remaining_counts[length]) - swapped_out[length]) // count
            for length, count in pieces.items()
        )
        remaining_counts[list(pieces)] -= repeats * np.array(list(pieces.values()))
        patterns.append(PackingPattern(pieces, repeats))
    return patterns


def _fill_greedily(
    remaining_counts: np.ndarray, free_space: int
) -> tuple[Counter[int], int]:
    lengths = np.flatnonzero(remaining_counts)
    pieces = Counter()
    index = len(lengths)
    while (index := bisect_right(lengths, free_space, hi=index) - 1) >= 0:
        length = int(lengths[index])
        pieces[length] = min(int(remaining_counts[length]), free_space // length)
        free_space -= pieces[length] * length
    return pieces, free_space


def _find_best_fit_pair(
    remaining_counts: np.ndarray, free_space: int
) -> tuple[int, ...]:
    """Find the best-fitting pair of lengths. Ties go to the most balanced pair, saving short pieces for later gaps."""
    lengths = np.repeat(
        np.arange(len(remaining_counts)), np.minimum(remaining_counts, 2)
    )
    complement_indices = np.searchsorted(lengths, free_space - lengths, "right") - 1
    shorter_indices = np.flatnonzero(complement_indices > np.arange(len(lengths)))[::-1]
    if not len(shorter_indices):
        return ()
    best_index = shorter_indices[
        np.argmax(
            lengths[shorter_indices] + lengths[complement_indices[shorter_indices]]
        )
    ]
    return int(lengths[complement_indices[best_index]]), int(lengths[best_index])


def _build_placement_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build a lookup table from rank ranges to sequence positions, with one row per pattern and piece length."""
    placements = []
    next_rank = Counter()
    sequence_id = 0
    for pieces, repeats in patterns:
        offset = 0
        for length, count in pieces.items():
            placements.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats,
                    count,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    return pa.table(
        list(np.array(placements, np.int64).reshape(-1, len(PLACEMENT_COLUMNS)).T),
        names=PLACEMENT_COLUMNS,
    )


def _tokenize_and_split_batch(
    batch: pa.RecordBatch, encoder: Encoder, capacity: int, end_id: int
) -> pa.RecordBatch:
    unique_pretokens, pretoken_indices, doc_offsets = encoder.split(batch["text"])
    token_bytes, byte_offsets = to_byte_buffer(
        encoder.encode(unique_pretokens).take(pretoken_indices)
    )
    token_offsets = byte_offsets[doc_offsets] // ID_BYTES
    token_ids = np.insert(
        token_bytes.view(np.uint32), token_offsets[1:], end_id
    ).astype("<u4", copy=False)

    num_full_pieces, remainders = np.divmod(np.diff(token_offsets), capacity)
    doc_indices, piece_indices = expand_run_indices(num_full_pieces + 1)
    end = remainders[doc_indices] + 1 + piece_indices * capacity
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "id": batch["id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": from_byte_buffer(
                token_ids.view(np.uint8), sizes_to_offsets(end - start) * ID_BYTES
            ),
        }
    )
