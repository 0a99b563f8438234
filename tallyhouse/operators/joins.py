"""Equi-joins that handle data skew by salting hot keys.

Adaptive query execution (AQE) alone is not enough. It cannot split a join whose other side is an aggregate on the join
key, and it measures partitions by compressed size, while rows that share a key compress especially well. For the same
reason it coalesces partitions of narrow rows until a task has to sort many millions of them.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Literal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.operators.relational import (
    filter_not_null,
    get_shuffle_partitions,
    count_by_keys,
)

# Maximum estimated size for broadcasting a lookup table such as the menu.
MAX_LIST_BYTES = 16 * 2**20

# A key is hot at about 10,000 rows or more. No key outside the top 1,000 can hold more than 0.1% of the rows.
PROBE_FRACTION = 0.001
MIN_PROBE_HITS = 10
MAX_HOT_KEYS = 1000
SALTS_PER_PARTITION = 4

# A task can sort, join and group this many narrow rows in a few hundred megabytes.
ROWS_PER_TASK = 1_000_000

_probe_cache: ContextVar[list[tuple[DataFrame, list[Row]]]] = ContextVar("probes")


@contextmanager
def shared_probes() -> Iterator[None]:
    """Cache hot-key detection so joins planned in this block or decorated function sample each table and key once."""
    token = _probe_cache.set(_probe_cache.get([]))
    try:
        yield
    finally:
        _probe_cache.reset(token)


def task_count(*dfs: DataFrame) -> int | None:
    """Return the number of tasks needed for these DataFrames, or None if they are small enough to let Spark decide.

    Inputs too large to broadcast are counted, since size on disk is a poor predictor of memory usage.
    """
    num_rows = sum(df.count() for df in dfs if not _is_broadcastable(df))
    return (
        max(get_shuffle_partitions(dfs[0]), math.ceil(num_rows / ROWS_PER_TASK))
        if num_rows > ROWS_PER_TASK
        else None
    )


def spread(df: DataFrame, key: str, tasks: int | None) -> DataFrame:
    """Drop rows with a null ``key`` and, if ``tasks`` is set, repartition for a high-cardinality aggregation.

    Otherwise Spark would run the partial aggregation in the scan stage, with a whole file split in memory. Hot keys
    are also partitioned by input partition ID, so their aggregation is still distributed across tasks.
    """
    if not tasks:
        return filter_not_null(df, key)
    key_hash = F.xxhash64(key)
    if hot_hashes := _find_hot_values(
        df.select(key), key_hash, [key], with_nulls=False
    ):
        return filter_not_null(df, key).repartition(
            tasks, key, F.when(key_hash.isin(hot_hashes), F.spark_partition_id())
        )
    return filter_not_null(df, key).repartition(tasks, key)


def list_join(
    facts: DataFrame, listing: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table such as the menu, broadcasting it if small enough and otherwise using :func:`skew_join`."""
    if _estimated_bytes(listing) <= MAX_LIST_BYTES:
        return facts.join(F.broadcast(listing), key, how)
    return skew_join(facts, listing, key, how=how)


def skew_join(
    facts: DataFrame,
    other: DataFrame,
    *keys: str,
    how: str = "inner",
    match_nulls: bool = False,
    probe: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join two potentially large tables, salting the hot keys of ``facts`` to distribute them across tasks.

    Unless a side is small enough for Spark to broadcast, this runs a job that detects hot keys in a small sample of the
    key columns. Sampling affects only partitioning, never the result. If ``facts`` is expensive to compute, pass its
    source table as ``probe``. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.

    The partition count defaults to the :func:`task_count` of ``probe``. Setting ``tasks`` overrides it even if a side
    is small, which also limits task size in a downstream aggregation. Null-safe joins leave partition sizing to Spark.
    """
    probe = (facts if probe is None else probe).select(*keys)
    keep_nulls = match_nulls or how not in ("inner", "semi")
    facts, other = facts if keep_nulls else filter_not_null(facts, *keys), (
        other if match_nulls else filter_not_null(other, *keys)
    )
    if tasks or not (_is_broadcastable(probe) or _is_broadcastable(other)):
        # Hashes depend on the data type, so cast the join keys to a common type first (e.g. int to bigint).
        key_hash = _key_hash(probe.union(other.select(*keys)))
        if hot_hashes := _find_hot_values(probe, key_hash, keys, keep_nulls):
            # XOR the salt with the key hash to get a leading sort key that avoids string comparisons.
            salted_hash = key_hash.bitwiseXOR(F.col("_salt"))
            salted = _salt_hot_keys(facts, other, key_hash.isin(hot_hashes), "_salt")
            facts, other = (side.withColumn("_salt", salted_hash) for side in salted)
            keys = ("_salt", *keys)
        if not match_nulls and (tasks := tasks or task_count(probe)):
            join_keys = _typed_columns(facts.select(*keys).union(other.select(*keys)))
            facts, other = (
                side.repartition(tasks, *join_keys) for side in (facts, other)
            )
    joined = (
        null_safe_join(facts, other, *keys, how=how)
        if match_nulls
        else facts.join(other, list(keys), how)
    )
    return joined.drop("_salt")


def two_sided_skew_join(
    facts: DataFrame,
    other: DataFrame,
    *keys: str,
    other_probe: DataFrame,
    how: Literal["inner", "left"] = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Run a :func:`skew_join` that also handles hot keys in ``other``.

    Hot-key rows in ``other`` are split into salt buckets, and the matching facts are replicated to every bucket, which
    never produces more rows than the join itself. ``other`` is sampled only if the first join key is skewed in
    ``other_probe``, the source table of its duplicate keys.
    """
    source = other_probe.select(keys[0])
    if _is_broadcastable(source) or not _find_hot_values(
        source, _key_hash(source), keys[:1], with_nulls=False
    ):
        return skew_join(facts, other, *keys, how=how, match_nulls=match_nulls)
    right = (other if match_nulls else filter_not_null(other, *keys)).withColumn(
        "_matched", F.lit(True)
    )
    composite_key = F.to_json(F.struct(*keys))
    is_hot = composite_key.isin(
        _find_hot_values(right, composite_key, keys, match_nulls)
    )
    right, facts = _salt_hot_keys(right, facts, is_hot, "_lane")
    joined = skew_join(facts, right, *keys, "_lane", how=how, match_nulls=match_nulls)
    # A hot key always has a match, so drop the unmatched replicas that a left join keeps for empty salt buckets.
    return joined.filter(F.col("_matched") | ~is_hot).drop("_lane", "_matched")


def null_safe_join(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _key_hash(keys_df: DataFrame) -> Column:
    return F.xxhash64(*_typed_columns(keys_df))


def _typed_columns(keys_df: DataFrame) -> list[Column]:
    return [F.col(field.name).cast(field.dataType) for field in keys_df.schema]


def _find_hot_values(
    probe: DataFrame, key_expr: Column, keys: Sequence[str], with_nulls: bool
) -> list:
    has_null = F.array_contains(F.array(*map(F.isnull, keys)), True)
    counts = count_by_keys(
        probe.sample(PROBE_FRACTION, seed=0),
        key_expr.alias("value"),
        has_null.alias("has_null"),
    )
    # For a key with fewer rows than salts, replicating the matching rows would cost more than joining them.
    min_count = max(MIN_PROBE_HITS, _salt_count(probe) * PROBE_FRACTION)
    hot_keys = (
        counts.filter(F.col("copies") >= min_count)
        .orderBy(F.desc("copies"))
        .limit(MAX_HOT_KEYS)
    )
    cache = _probe_cache.get([])
    cache_key = probe.select(key_expr.alias("value"))
    rows = next(
        (
            cached_rows
            for cached_df, cached_rows in cache
            if cached_df.sameSemantics(cache_key)
        ),
        None,
    )
    if rows is None:
        cache.append((cache_key, rows := hot_keys.collect()))
    return [row.value for row in rows if with_nulls or not row.has_null]


def _salt_hot_keys(
    skewed: DataFrame, other: DataFrame, is_hot: Column, name: str
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each hot-key row of ``skewed`` and replicate the hot-key rows of ``other`` across all salts.

    The salt is derived from the row's partition ID. Unlike a row hash it also splits identical rows, and unlike a
    random number it is deterministic across task retries.
    """
    num_salts = _salt_count(skewed)
    row_salt = F.when(
        is_hot, F.pmod(F.spark_partition_id(), F.lit(num_salts))
    ).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return skewed.withColumn(name, row_salt), other.withColumn(name, all_salts)


def _salt_count(df: DataFrame) -> int:
    return SALTS_PER_PARTITION * get_shuffle_partitions(df)


def _is_broadcastable(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and reads no data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
