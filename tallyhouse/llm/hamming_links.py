"""Link all 64-bit fingerprints within a Hamming radius by searching one BK-tree per shard.

The bits are split into blocks. Fingerprints within the radius differ in at most ``radius`` blocks, so they share a
shard keyed by the values of some matching blocks (Manku, Jain and Das Sarma, 2007). No cross-shard search is needed.

A shard that fits in one tree is searched by the task that builds it. An oversized shard is split into several trees,
which are joined to its fingerprints with a broadcast join if their measured size allows, or a shuffle join otherwise.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import sizes_to_offsets
from tallyhouse.llm.bk_trees import BKForest, build_bk_trees
from tallyhouse.llm.components import merge_labels
from tallyhouse.operators.joins import MAX_LIST_BYTES, list_join
from tallyhouse.operators.relational import get_shuffle_partitions, count_by_keys
from tallyhouse.sources.files import stored

EDGE_SCHEMA = "node long, neighbour long"
TREE_SIZE = 512
NODE_BYTES = 16
# Bounds the memory of a search step to this many probes times the number of nodes in one tree.
PROBES_PER_STEP = 4096
TREES_PER_STEP = 256
MAX_AGREEING_BLOCKS = 4


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    *,
    tree_size: int = TREE_SIZE,
    max_broadcast_bytes: int = MAX_LIST_BYTES,
) -> DataFrame:
    """Return edges that connect exactly the fingerprints within ``radius`` bits, directly or transitively.

    Edges point from a ``node`` to a smaller ``neighbour``. The input must have distinct ``fingerprint`` values. Each
    search emits at most one edge per fingerprint, so a cluster of near-duplicates never expands into all its pairs.
    The keyword arguments only affect how the work is distributed.
    """
    masks = shard_masks(radius, fingerprints.count() / tree_size)
    shard_keys = [
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(mask))
        for i, mask in enumerate(masks)
    ]
    entries = fingerprints.select(
        "fingerprint", F.explode(F.array_distinct(F.array(*shard_keys))).alias("shard")
    )
    oversized_shards = stored(
        count_by_keys(entries, "shard").filter(F.col("copies") > tree_size),
        "crowded-shards",
    )

    def group_fingerprints(df: DataFrame, *keys: str) -> DataFrame:
        partitioned = df.repartition(get_shuffle_partitions(df), *keys)
        return partitioned.groupBy(*keys).agg(
            F.sort_array(F.collect_list("fingerprint")).alias("values")
        )

    small_shards = group_fingerprints(
        list_join(entries, oversized_shards, "shard", "anti"), "shard"
    ).filter(F.size("values") > 1)
    edges = small_shards.select("values").mapInArrow(
        lambda batches: _search_local_trees(batches, radius), EDGE_SCHEMA
    )
    if not (oversized_node_count := oversized_shards.agg(F.sum("copies")).first()[0]):
        return edges

    salt = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("copies") / tree_size))
    shard_parts = group_fingerprints(
        list_join(entries, oversized_shards, "shard").withColumn("part", salt),
        "shard",
        "part",
    )
    trees = stored(
        shard_parts.withColumn(
            "parents", F.arrow_udf(_build_trees, "array<long>")("values")
        ),
        "shard-trees",
    )
    probes_with_trees = _route_probes_to_trees(
        trees, broadcast=oversized_node_count * NODE_BYTES <= max_broadcast_bytes
    )
    return edges.union(
        probes_with_trees.mapInArrow(
            lambda batches: _search_joined_trees(batches, radius), EDGE_SCHEMA
        )
    )


def shard_masks(radius: int, num_full_trees: float) -> list[int]:
    """Return signed bit masks such that fingerprints within ``radius`` match under at least one.

    Larger inputs use more and wider masks, keeping the average shard well below the capacity of a tree.
    """
    if not 0 <= radius <= 64 - MAX_AGREEING_BLOCKS:
        raise ValueError(
            f"the radius must be from 0 to {64 - MAX_AGREEING_BLOCKS} bits"
        )
    matching_blocks = 1
    while (
        matching_blocks < MAX_AGREEING_BLOCKS
        and 2 ** (64 * matching_blocks // (matching_blocks + radius))
        < 4 * num_full_trees
    ):
        matching_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(start, 64, matching_blocks + radius))
        for start in range(matching_blocks + radius)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(block_masks, matching_blocks)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _route_probes_to_trees(trees: DataFrame, broadcast: bool) -> DataFrame:
    """Join each part's fingerprints, as ``probes``, to its own tree and those of earlier parts in the same shard."""
    probes = trees.repartition(get_shuffle_partitions(trees), "shard", "part")
    target_part = F.explode(F.sequence(F.lit(0), F.col("part")))
    probes = probes.select(
        "shard", target_part.alias("part"), F.col("values").alias("probes")
    )
    return probes.join(
        F.broadcast(trees) if broadcast else trees.hint("merge"), ["shard", "part"]
    )


def _build_trees(members: pa.Array) -> pa.Array:
    tree_values = (tree.values.to_numpy() for tree in members)
    return pa.array(
        [
            build_bk_trees(values, np.zeros(len(values), np.int64))
            for values in tree_values
        ],
        pa.list_(pa.int64()),
    )


def _search_local_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), TREES_PER_STEP):
            shards = batch["values"][start : start + TREES_PER_STEP]
            values = shards.flatten().to_numpy()
            sizes = shards.value_lengths().to_numpy()
            roots = np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
            yield _find_spanning_edges(
                BKForest(values, build_bk_trees(values, roots)), values, roots, radius
            )


def _search_joined_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(batch["probes"], batch["values"], batch["parents"]):
            probes, values, parents = (cell.values.to_numpy() for cell in row)
            yield _find_spanning_edges(
                BKForest(values, parents),
                probes,
                np.zeros(len(probes), np.int64),
                radius,
            )


def _find_spanning_edges(
    forest: BKForest, probes: np.ndarray, roots: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Search the forest and link each fingerprint to the smallest one in its connected component of matches."""
    unique_values, inverse_indices = np.unique(
        np.concatenate([forest.values, probes]), return_inverse=True
    )
    labels = np.arange(len(unique_values))
    for start in range(0, len(probes), PROBES_PER_STEP):
        chunk = slice(start, start + PROBES_PER_STEP)
        probe_indices, node_indices = forest.search(probes[chunk], roots[chunk], radius)
        labels = merge_labels(
            labels,
            inverse_indices[len(forest.values) + start + probe_indices],
            inverse_indices[node_indices],
        )
    non_roots = np.flatnonzero(labels != np.arange(len(unique_values)))
    return pa.record_batch(
        {
            "node": unique_values[non_roots],
            "neighbour": unique_values[labels[non_roots]],
        }
    )
