"""Exact top-k inner product search with pivot-based candidate pruning (Micó, Oncina and Vidal, 1994).

For any pivot ``p``, the distance between ``q`` and ``x`` is at least ``|d(q, p) - d(x, p)|``. The largest such lower bound
gives an upper bound on the inner product, ``(|q|^2 + |x|^2 - d(q, x)^2) / 2``. Candidates are scored in descending order
of upper bound until no remaining bound can reach the k-th score.

Both sides are partitioned into blocks and nothing is broadcast, so the query set can be as large as the candidate set.
Pruning depends on the data: it skips most of a clustered dataset, but almost none of high-dimensional uniform noise.
"""

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import expand_run_indices
from tallyhouse.operators.relational import filter_not_null, get_shuffle_partitions
from tallyhouse.sources.files import stored

# Relative tolerance used to loosen the bounds, well above any floating-point rounding error.
PRUNING_TOLERANCE = 1e-6
INITIAL_STEP_SIZE = 64
# Maximum vector components per block. Caps task memory at about 200 MB regardless of vector dimension.
MAX_BLOCK_COMPONENTS = 2**21


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    scale: float = 256.0,
    exclude_self: bool = True,
    pivots: int = 32,
    block_rows: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, the id column and ``score``.

    Ids are integers. Each component ``x`` is quantized to ``floor(scale * x)``, and the score is the exact inner product
    of the quantized vectors. Ties go to the smaller id. With ``exclude_self``, a query never matches its own id.
    ``pivots`` and ``block_rows`` (see :func:`block_counts`) only affect performance, never the result.

    A row is skipped if its id, its vector or a component is null, if a component is not finite, or if the vector's
    squared norm overflows 64 bits. Short and empty vectors are zero-padded. An id may have several vectors on either
    side: all are searched, and each id is returned once per query, with its best score. Other columns are not read.
    """
    query_side, candidate_side = (
        _quantize_vectors(df, id_column, vector_column, scale)
        for df in (queries, candidates)
    )
    shape_aggs = F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    counts, dimensions = zip(
        query_side.agg(*shape_aggs).first(), candidate_side.agg(*shape_aggs).first()
    )
    query_blocks, candidate_blocks = block_counts(
        *counts, max(dimensions), get_shuffle_partitions(candidate_side), block_rows
    )
    query_side = query_side.withColumn(
        "query_block", _assign_block_id(query_blocks)
    ).withColumn("block", _explode_block_ids(candidate_blocks))
    candidate_side = candidate_side.withColumn(
        "query_block", _explode_block_ids(query_blocks)
    ).withColumn("block", _assign_block_id(candidate_blocks))

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(query_table) and len(candidate_table):
            vectors = _to_matrix(
                pa.chunked_array(
                    candidate_table["vector"].chunks + query_table["vector"].chunks
                ).combine_chunks()
            )
            pivot_table = PivotTable(
                candidate_table["id"].to_numpy(),
                vectors[: len(candidate_table)],
                pivots,
            )
            for query_id, query in zip(
                query_table["id"].to_pylist(), vectors[len(candidate_table) :]
            ):
                ids, scores, _ = pivot_table.search(
                    query, k, query_id if exclude_self else None
                )
                results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(list(np.hstack(results)), names=["query_id", "id", "score"])

    # Block pairs are small but compute-heavy, so their partitions must not be coalesced by size.
    block_keys = ("query_block", "block")
    query_side, candidate_side = (
        df.repartition(get_shuffle_partitions(df), *block_keys).groupBy(*block_keys)
        for df in (query_side, candidate_side)
    )
    hits = query_side.cogroup(candidate_side).applyInArrow(
        search_block_pair, "query_id long, id long, score long"
    )
    best_scores = hits.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = best_scores.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_column), "score"
    )
    return ranked.filter(F.col("rank") <= k)


def block_counts(
    num_queries: int,
    num_candidates: int,
    dimension: int,
    num_tasks: int,
    block_rows: int,
) -> tuple[int, int]:
    """Return the number of query blocks and candidate blocks.

    Each side is replicated once per block of the other. Blocks therefore grow beyond ``block_rows`` as long as there are
    enough pairs for ``num_tasks`` tasks, but never beyond a task's memory limit for vectors of the given ``dimension``.
    """
    rows_per_block = min(
        max(block_rows, isqrt(num_queries * num_candidates // num_tasks)),
        max(MAX_BLOCK_COMPONENTS // dimension, 1),
    )
    return max(1, -(-num_queries // rows_per_block)), max(
        1, -(-num_candidates // rows_per_block)
    )


class PivotTable:
    """A block of integer vectors with precomputed distances to pivots selected by farthest-first traversal."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: int) -> None:
        self.ids, self.vectors = ids, vectors
        points = vectors.astype(np.float64)
        self.squares = (points**2).sum(axis=1)
        min_distances = np.sqrt(self.squares)
        pivot_indices = []
        distances = []
        for _ in range(min(pivots, len(points))):
            pivot_indices.append(np.argmax(min_distances))
            distances.append(_distances(points, points[pivot_indices[-1]]))
            min_distances = (
                distances[0]
                if len(distances) == 1
                else np.minimum(min_distances, distances[-1])
            )
        self.pivots = points[pivot_indices]
        self.distances = np.array(distances, np.float32)
        self.diameter = float(self.distances.max())

    def search(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` distinct ids, the best score for each, and the number of vectors scored."""
        upper_bounds = self._ceilings(query.astype(np.float64))
        order = np.argsort(-upper_bounds)
        if excluded_id is not None:
            order = order[self.ids[order] != excluded_id]
        ids, scores = np.empty((2, 0), np.int64)
        num_scored, step_size = 0, INITIAL_STEP_SIZE
        while num_scored < len(order) and (
            len(ids) < k or upper_bounds[order[num_scored]] >= scores[-1]
        ):
            row_indices = order[num_scored : num_scored + step_size]
            new_scores = np.einsum(
                "ij,j->i", self.vectors.take(row_indices, axis=0), query
            )
            meets_cutoff = new_scores >= (
                scores[-1] if len(ids) == k else new_scores.min()
            )
            ids = np.append(ids, self.ids[row_indices[meets_cutoff]])
            scores = np.append(scores, new_scores[meets_cutoff])
            ranking = np.lexsort((ids, -scores))
            _, first_indices = np.unique(ids[ranking], return_index=True)
            top_indices = ranking[np.sort(first_indices)[:k]]
            ids = ids[top_indices]
            scores = scores[top_indices]
            num_scored = num_scored + len(row_indices)
            step_size = 2 * step_size
        return ids, scores, num_scored

    def _ceilings(self, query: np.ndarray) -> np.ndarray:
        """Return an upper bound on each vector's score."""
        query_distances = _distances(self.pivots, query)
        differences = self.distances - query_distances.astype(np.float32)[:, None]
        lower_bounds = np.abs(differences, out=differences).max(axis=0).astype(
            np.float64
        ) - PRUNING_TOLERANCE * (self.diameter + query_distances.max())
        return (
            (self.squares + query @ query) * (1 + PRUNING_TOLERANCE)
            - np.maximum(lower_bounds, 0) ** 2
        ) / 2


def _quantize_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: float
) -> DataFrame:
    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**32, F.floor(scaled))

    df = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(vector_column, quantize).alias("vector"),
    )
    squared_norm = F.aggregate(
        "vector",
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    # Use explode rather than a filter, which predicate pushdown would move below the quantization, evaluating it twice.
    valid_vector = F.explode(F.when(squared_norm.isNotNull(), F.array("vector"))).alias(
        "vector"
    )
    return stored(
        filter_not_null(df, "id").select("id", valid_vector).distinct(), "vectors"
    )


def _assign_block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("id", "vector"), F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[expand_run_indices(lengths)] = vectors.flatten().to_numpy()
    return matrix


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    differences = points - point
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))
