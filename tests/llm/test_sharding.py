"""Tests for sharding by extendible hashing, checked against a reference that splits one bucket at a time."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import (
    HASH_BITS,
    assign_shards,
    split_buckets,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows

ROWS = [(n, generate_text(n, 5 + n % 40)) for n in range(400)]


def reference_sharding(
    rows: list[tuple[int, int]], max_bytes: int, depth: int = 0, prefix: int = 0
) -> list[tuple]:
    total_bytes = sum(n_bytes for _, n_bytes in rows)
    if total_bytes <= max_bytes or len({digest for digest, _ in rows}) == 1:
        return [(depth, prefix, total_bytes, len(rows))] if rows else []
    buckets = (
        [row for row in rows if row[0] >> (HASH_BITS - depth - 1) & 1 == bit]
        for bit in (0, 1)
    )
    low, high = (
        reference_sharding(bucket, max_bytes, depth + 1, 2 * prefix + bit)
        for bit, bucket in enumerate(buckets)
    )
    return low + high


def group_by_shard(sharded_df) -> dict[str, list]:
    shards = defaultdict(list)
    for row in sharded_df.collect():
        shards[row.shard].append(row)
    return shards


def size_of(rows: list) -> int:
    return sum(len((row.text or "").encode()) for row in rows)


def test_splits_only_oversized_buckets(spark):
    rng = random.Random(0)
    rows = [(rng.getrandbits(HASH_BITS), rng.randint(0, 60)) for _ in range(500)]
    # Add two large documents with a common 20-bit hash prefix, and three with identical hashes that cannot be split.
    rows += [(0, 900), (1 << (HASH_BITS - 21), 900), *[(2**HASH_BITS - 1, 400)] * 3]
    hashes = spark.createDataFrame(
        pa.table(list(zip(*rows)), names=["hash", "n_bytes"])
    )
    assert_rows(split_buckets(hashes, 1000), reference_sharding(rows, 1000))


def test_shards_respect_size_limit_and_new_rows_only_cause_splits(spark):
    before, after = (
        group_by_shard(assign_shards(documents(spark, rows), 2000))
        for rows in (ROWS[:360], ROWS)
    )
    assert max(map(size_of, after.values())) <= 2000
    assert_rows([row[:2] for rows in after.values() for row in rows], ROWS)
    new_shard_by_doc_id = {
        row.doc_id: name for name, rows in after.items() for row in rows
    }
    assert all(
        new_shard_by_doc_id[row.doc_id].startswith(name)
        for name, rows in before.items()
        for row in rows
    )
    assert len(before) / 2 < len(before.keys() & after.keys()) < len(before)


def test_skewed_duplicate_rows_are_spread_across_shards(spark):
    rows = ROWS + [(None, "x" * 150)] * 200
    shards = group_by_shard(assign_shards(documents(spark, rows), 2000))
    assert max(map(size_of, shards.values())) <= 2000
    assert sum("-" in name for name in shards) == 16
    assert_rows([row[:2] for shard_rows in shards.values() for row in shard_rows], rows)


def test_writes_one_file_per_shard_and_rejects_overwrite(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, ROWS), 10_000)
    written_df = write_shards(sharded_df, str(tmp_path))
    assert_rows(written_df, sharded_df)
    shards = group_by_shard(written_df)
    manifest = spark.read.parquet(str(tmp_path / "manifest")).collect()
    expected = [(name, len(rows), size_of(rows)) for name, rows in shards.items()]
    assert_rows([(row.shard, row.documents, row.bytes) for row in manifest], expected)
    assert {tmp_path / row.file for row in manifest} == set(
        tmp_path.glob("shards/*/*.parquet")
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df, str(tmp_path))


def test_query_stores_every_document(spark, sample_dir, sample_texts):
    expected = [(doc_id, len(text.encode())) for doc_id, text in sample_texts.items()]
    assert_rows(queries.document_shards(spark, sample_dir).drop("shard"), expected)


def test_edge_case_rows(odd_docs):
    shards = group_by_shard(assign_shards(odd_docs, 4000))
    rows = [row for shard_rows in shards.values() for row in shard_rows]
    assert_rows([(row.doc_id, row.text, row.source) for row in rows], EDGE_CASE_ROWS)
    assert {row.depth["kept"] for row in rows} == {"depth"}
    assert [
        [row.doc_id for row in shard_rows]
        for shard_rows in shards.values()
        if size_of(shard_rows) > 4000
    ] == [[6]]


def test_empty_table(no_docs, tmp_path):
    assert (
        write_shards(assign_shards(no_docs), str(tmp_path)).select("shard").collect()
        == []
    )
