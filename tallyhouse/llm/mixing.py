"""Mix sources to target weights, filling each source's budget with whole documents.

A source first contributes as many full epochs as its target allows. The remaining budget is a subset-sum problem,
solved on its document counts per exact size. That many documents of each size are then sampled in seeded random order.

The sample is defined by a sort key cutoff for each source and size, computed from sizes and hashes alone. Documents
are only joined to the cutoff table, so they are not shuffled as long as Spark can broadcast that table.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import unpack_row, pack_row
from tallyhouse.llm.ranking import (
    count_rows_per_bucket,
    get_sort_key_at_rank,
    rank_duplicates,
    with_random_sort_key,
    with_rank,
)
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.relational import count_by_keys
from tallyhouse.sources.files import checkpoint_dataframe, stored

# Budget reserved for the knapsack solver. Twice the size of the source's longest document is used if that is larger.
KNAPSACK_BUDGET = 2**15
STRATUM_KEYS = ["source", "size"]


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    identity: Sequence[str] = ("doc_id",),
    source_column: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``, the number of times the row appears in the mix.

    ``share`` of the total size is allocated across sources by ``weights``, a table of the source column and ``weight``.
    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed by weight. ``size``
    is any integer measure, such as a token or word count. The input is scanned twice, and sampling is determined by
    ``seed`` and ``identity``.

    Null is treated as a regular source, and a source without a positive weight contributes nothing. A null or negative
    size counts as 0; such rows are only included in full epochs. Duplicate rows and rows with null ids are separate
    documents, and a document is never split, however long. If only some of the rows sharing an identity are selected,
    a third scan ranks them.
    """
    size = F.greatest(size.cast("long"), F.lit(0))
    rows = docs.select(pack_row(), _source_key(source_column), size.alias("size"))
    rows = with_random_sort_key(rows, seed, *(F.col("row")[name] for name in identity))
    sort_keys = stored(rows.drop("row"), "draws")
    bucket_counts = count_rows_per_bucket(sort_keys, STRATUM_KEYS)
    stratum_counts = bucket_counts.groupBy(STRATUM_KEYS).agg(
        F.sum("copies").alias("documents")
    )
    weights = weights.groupBy(_source_key(source_column)).agg(
        F.sum("weight").cast("double").alias("weight")
    )

    def plan_source(strata: pa.Table) -> pa.Table:
        strata = strata.sort_by("size")
        epochs, remaining_budget = divmod(
            round(strata["target"][0].as_py()), max(strata["source_size"][0].as_py(), 1)
        )
        sample_counts = fit_budget(
            strata["size"].to_numpy(),
            strata["documents"].to_numpy(),
            remaining_budget,
            seed,
        )
        # Count a fully sampled stratum as an extra epoch, so the cutoff rank always refers to an existing document.
        extra_epochs, cutoff_ranks = np.divmod(
            sample_counts, strata["documents"].to_numpy()
        )
        return strata.append_column("epochs", [epochs + extra_epochs]).append_column(
            "rank", [cutoff_ranks]
        )

    # A source of total size n has at most sqrt(2n) + 1 distinct sizes, regardless of its document count.
    strata_by_source = stratum_counts.join(
        _compute_source_targets(stratum_counts, weights, share, max_epochs), "source"
    ).groupBy("source")
    schema = "source string, size long, documents long, source_size long, target double, epochs long, rank long"
    quotas = bucket_counts.join(
        strata_by_source.applyInArrow(plan_source, schema).drop("documents"),
        STRATUM_KEYS,
    )
    cutoffs = get_sort_key_at_rank(sort_keys, quotas, STRATUM_KEYS).withColumnsRenamed(
        {"draw": "cutoff", "rank": "ties_taken"}
    )
    mixed = _with_copies(rows.drop("lane"), stored(cutoffs, "cutoffs"), sort_keys)
    return unpack_row(mixed, "size", "source_size", "target", "copies")


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Explode each row from :func:`mix_sources` into ``copies`` rows, numbered by a zero-based ``epoch``."""
    selected = mixed.filter(F.col("copies") > 0)
    return selected.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign weights from ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sort_order = F.asc_nulls_last("source")
    sources = (
        docs.select(F.col(source_column).alias("source"))
        .distinct()
        .repartitionByRange(sort_order)
    )
    sources = checkpoint_dataframe(sources.withColumn("lane", F.spark_partition_id()))
    ranked = with_rank(sources, count_by_keys(sources, "lane"), [], [sort_order])
    weight = F.lit([float(value) for value in weight_cycle])[
        F.col("rank") % len(weight_cycle)
    ]
    return ranked.select(F.col("source").alias(source_column), weight.alias("weight"))


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each size to sample, up to ``counts``, to get the total closest to ``budget``.

    Most of the budget is filled by sampling the same fraction of every size, which preserves the length distribution.
    The knapsack solver only fills the remainder, so its table does not grow with the source.
    """
    rng = np.random.default_rng(seed)
    proportional_budget = max(budget - max(KNAPSACK_BUDGET, 2 * int(sizes.max())), 0)
    # Rounding the cumulative count over ascending sizes keeps the budget error below the size of the longest document.
    cumulative_counts = np.floor(
        np.cumsum(counts * (sizes > 0))
        * (proportional_budget / max(int(sizes @ counts), 1))
        + rng.random()
    )
    sample_counts = np.minimum(
        np.diff(cumulative_counts, prepend=0).astype(np.int64), counts
    )
    return sample_counts + _bounded_knapsack(
        sizes, counts - sample_counts, budget - int(sizes @ sample_counts), rng
    )


def _with_copies(
    rows: DataFrame, cutoffs: DataFrame, sort_keys: DataFrame
) -> DataFrame:
    """Add ``copies``: ``epochs``, plus one for rows below their ``cutoff`` and ``ties_taken`` of those equal to it."""

    def add_copies(df: DataFrame, has_extra_copy: Column) -> DataFrame:
        copies = F.col("epochs") + has_extra_copy.cast("long")
        return df.select("row", "size", "source_size", "target", copies.alias("copies"))

    rows = skew_join(rows, cutoffs, *STRATUM_KEYS, how="left", probe=sort_keys)
    is_below_cutoff = F.col("draw") < F.col("cutoff")
    if cutoffs.filter(F.col("ties_taken") > 0).isEmpty():
        return add_copies(rows, is_below_cutoff)
    is_tied = (F.col("draw") == F.col("cutoff")) & (F.col("ties_taken") > 0)
    ranked_ties = rank_duplicates(rows.filter(is_tied), STRATUM_KEYS)
    return add_copies(rows.filter(~is_tied), is_below_cutoff).union(
        add_copies(ranked_ties, F.col("rank") < F.col("ties_taken"))
    )


def _bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve subset sum by binary splitting: bundles of 1, 2, 4, ... documents of each size can form any count."""
    max_total = budget + min(budget, int(sizes.max()))
    remaining = np.where(
        sizes > 0, np.minimum(counts, max_total // np.maximum(sizes, 1)), 0
    )
    bundles, docs_per_bundle = [], 1
    while len(size_indices := np.flatnonzero(remaining)):
        # Weighted shuffle: common sizes tend to come first, as they would in a random sample of documents.
        size_indices = size_indices[
            np.argsort(rng.exponential(1 / counts[size_indices]))
        ]
        bundles += zip(
            size_indices.tolist(),
            np.minimum(remaining[size_indices], docs_per_bundle).tolist(),
        )
        remaining = np.maximum(remaining - docs_per_bundle, 0)
        docs_per_bundle = 2 * docs_per_bundle

    reachable = np.arange(max_total + 1) == 0
    last_bundle = np.zeros(max_total + 1, np.int32)
    for bundle_index, (size_index, num_docs) in enumerate(bundles):
        if reachable[budget]:
            break
        bundle_size = num_docs * int(sizes[size_index])
        new_totals = (
            np.flatnonzero(reachable[:-bundle_size] & ~reachable[bundle_size:])
            + bundle_size
        )
        reachable[new_totals], last_bundle[new_totals] = True, bundle_index

    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - budget))]
    sample_counts = np.zeros_like(counts)
    while total:
        size_index, num_docs = bundles[last_bundle[total]]
        sample_counts[size_index] += num_docs
        total -= num_docs * sizes[size_index]
    return sample_counts


def _compute_source_targets(
    stratum_counts: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: increase the size per unit of weight until no more sources reach their cap."""
    sources = stratum_counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    sources = checkpoint_dataframe(sources.join(weights, "source", "left"))
    weight = F.greatest("weight", F.lit(0.0))
    max_target = F.col("source_size") * max_epochs
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight > max_target
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, max_target).otherwise(0)
        )
        next_size_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(weight * size_per_weight, max_target).alias("target"),
            )
        size_per_weight = next_size_per_weight


def _source_key(column_name: str) -> Column:
    """Build a non-null join key so that equi-joins retain rows with a null source."""
    return F.coalesce(
        F.concat(F.lit("="), F.col(column_name).cast("string")), F.lit("")
    ).alias("source")
