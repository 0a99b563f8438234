"""Split a corpus into size-bounded shards by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the documents whose hash starts with its prefix, and only oversized buckets are split on the next bit.
As the corpus grows, shards that stay within the size limit keep their names and existing documents.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import unpack_row, pack_row, sanitize_text
from tallyhouse.llm.ranking import rank_duplicates
from tallyhouse.operators.joins import list_join
from tallyhouse.operators.relational import get_shuffle_partitions
from tallyhouse.sources.files import join_path, stored

MAX_BYTES = 16 * 2**20
HASH_BITS = 62
# Split levels resolved per pass over the hashes, in addition to those implied by the total corpus size.
LEVELS_PER_PASS = 6


def assign_shards(
    docs: DataFrame,
    max_bytes: int = MAX_BYTES,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 text size) and ``shard`` columns, limiting each shard to ``max_bytes`` of text.

    A shard name is ``b`` followed by its binary hash prefix. Both the id and the text are hashed, so null and duplicate
    ids do not cause skew. Rows with the same id and text cannot be split by hash; if they exceed the limit they go to
    overflow shards named ``b0110-0``, ``b0110-1`` and so on. A single oversized text gets its own shard, which is the
    only case where a shard exceeds the limit. Null and empty texts count as 0 bytes. The input is read twice.
    """
    if max_bytes < 1:
        raise ValueError("a shard must hold at least one byte")
    text = sanitize_text(text_column)
    digest = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), id_column, text), 64 - HASH_BITS
    )
    hashed = docs.select(
        pack_row(),
        digest.alias("hash"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )
    buckets = split_buckets(stored(hashed.drop("row"), "shard-hashes"), max_bytes)

    overflows = (F.col("bytes") > max_bytes) & (F.col("documents") > 1)
    num_buckets, max_depth, has_overflow = buckets.agg(
        F.count("*"), F.max("depth"), F.max(overflows)
    ).first()
    # Cap the global depth so a few very deep buckets share slots instead of growing the directory exponentially.
    global_depth = min(max_depth or 0, num_buckets.bit_length() + 1)
    directory = stored(
        _build_bucket_directory(
            buckets.withColumn("overflows", overflows), global_depth
        ),
        "shard-directory",
    )
    assigned = list_join(
        hashed.withColumn("slot", _hash_prefix("hash", F.lit(global_depth))),
        directory,
        "slot",
    )
    assigned = assigned.filter(_hash_prefix("hash", F.col("depth")) == F.col("prefix"))
    if has_overflow:
        overflow_rows = _assign_overflow_pages(assigned.filter("overflows"), max_bytes)
        assigned = (
            assigned.filter("not overflows")
            .select(overflow_rows.columns)
            .union(overflow_rows)
        )
    return unpack_row(assigned, "n_bytes", "shard")


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new directory and return the rows read back from it.

    Each shard is one Parquet file under ``shards/shard=NAME``. The ``manifest`` table is written last, from those
    files, with each shard's ``documents``, ``bytes`` and ``file``. Fails if the directory already contains shards.
    """
    path = join_path(output_dir, "shards")
    repartitioned = sharded.repartition(get_shuffle_partitions(sharded), "shard")
    repartitioned.write.parquet(path, partitionBy="shard", compression="zstd")
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    aggregations = F.count("*").alias("documents"), F.sum("n_bytes").alias("bytes")
    files = written.select(
        "shard",
        "n_bytes",
        F.substring_index(F.input_file_name(), "/", -3).alias("file"),
    )
    files.groupBy("shard", "file").agg(*aggregations).write.parquet(
        join_path(output_dir, "manifest")
    )
    return written


def split_buckets(hashes: DataFrame, max_bytes: int) -> DataFrame:
    """Return leaf buckets (``depth``, ``prefix``, ``bytes``, ``documents``) for rows of ``hash`` and ``n_bytes``."""
    total_bytes = hashes.agg(F.sum("n_bytes")).first()[0] or 0
    min_depth = 0
    max_depth = min(
        (total_bytes // max_bytes).bit_length() + LEVELS_PER_PASS // 2, HASH_BITS
    )
    leaves = []
    while True:
        buckets = stored(
            _buckets_in_depth_range(hashes, min_depth, max_depth, max_bytes),
            "shard-buckets",
        )
        leaves.append(buckets.filter("not splits").drop("splits"))
        oversized = buckets.filter(
            F.col("splits") & (F.col("depth") == max_depth)
        ).select("prefix")
        if oversized.isEmpty():
            return reduce(DataFrame.union, leaves)
        hashes = list_join(
            hashes.withColumn("prefix", _hash_prefix("hash", F.lit(max_depth))),
            oversized,
            "prefix",
            "semi",
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + LEVELS_PER_PASS, HASH_BITS)


def _buckets_in_depth_range(
    hashes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return buckets in the inclusive depth range that are the root or whose parent splits, with a ``splits`` flag."""

    def must_split(size: Column, min_hash: Column, max_hash: Column) -> Column:
        return (size > max_bytes) & (min_hash < max_hash)

    aggregations = [F.sum(name).alias(name) for name in ("bytes", "documents")]
    aggregations += [F.min("lowest").alias("lowest"), F.max("highest").alias("highest")]
    row_stats = hashes.selectExpr(
        "n_bytes AS bytes", "1 AS documents", "hash AS lowest", "hash AS highest"
    )
    deepest_buckets = row_stats.groupBy(_hash_prefix("lowest", F.lit(max_depth))).agg(
        *aggregations
    )
    levels = deepest_buckets.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    buckets = levels.groupBy(
        "depth", _hash_prefix("lowest", F.col("depth")).alias("prefix")
    ).agg(*aggregations)

    siblings = Window.partitionBy("depth", F.shiftright("prefix", 1))
    parent_splits = must_split(
        F.sum("bytes").over(siblings),
        F.min("lowest").over(siblings),
        F.max("highest").over(siblings),
    )
    existing = buckets.withColumn(
        "exists", (F.col("depth") == 0) | parent_splits
    ).filter(F.col("exists"))
    splits = must_split(F.col("bytes"), F.col("lowest"), F.col("highest"))
    return existing.select(
        "depth", "prefix", "bytes", "documents", splits.alias("splits")
    )


def _build_bucket_directory(buckets: DataFrame, global_depth: int) -> DataFrame:
    """Map each bucket to every directory ``slot`` (a ``global_depth``-bit prefix) that its hash range overlaps."""
    min_hash = F.expr(f"shiftleft(prefix, {HASH_BITS} - depth)")
    max_hash = F.expr(f"shiftleft(prefix + 1, {HASH_BITS} - depth) - 1")
    slots = F.sequence(
        *(_hash_prefix(bound, F.lit(global_depth)) for bound in (min_hash, max_hash))
    )
    shard_name = F.concat(F.lit("b"), F.lpad(F.bin("prefix"), F.col("depth"), "0"))
    return buckets.select(
        F.explode(slots).alias("slot"),
        "depth",
        "prefix",
        "overflows",
        shard_name.alias("shard"),
    )


def _assign_overflow_pages(duplicates: DataFrame, max_bytes: int) -> DataFrame:
    """Split each bucket's duplicate rows into overflow pages of up to ``max_bytes``, with at least one row per page."""
    ranked = rank_duplicates(duplicates.select("row", "n_bytes", "shard"), ["shard"])
    page = F.expr(f"rank div greatest({max_bytes} div n_bytes, 1)")
    return ranked.select(
        "row", "n_bytes", F.concat_ws("-", "shard", page).alias("shard")
    )


def _hash_prefix(digest: Column | str, depth: Column) -> Column:
    return F.call_function("shiftright", digest, HASH_BITS - depth)
