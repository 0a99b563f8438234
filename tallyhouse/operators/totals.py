"""Incremental merging and ranking of per-key totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.relational import count_by_keys
from tallyhouse.sources.files import checkpoint_dataframe


def merge_running_totals(
    updates: DataFrame,
    stored: DataFrame,
    key: str,
    sum_columns: Sequence[str],
    max_columns: Sequence[str] = (),
) -> DataFrame:
    """Merge each key in ``updates`` with its stored totals: add ``sum_columns`` and take the max of ``max_columns``."""
    previous_totals = stored.select(
        key, F.struct(*sum_columns, *max_columns).alias("_stored")
    )
    merged_columns = {
        name: F.col(name) + coalesce_zero(F.col("_stored")[name])
        for name in sum_columns
    }
    merged_columns |= {
        name: F.greatest(name, F.col("_stored")[name]) for name in max_columns
    }
    return (
        null_safe_join(updates, previous_totals, key, how="left")
        .withColumns(merged_columns)
        .drop("_stored")
    )


def rank_by_count(totals: DataFrame, count_column: str, rank_column: str) -> DataFrame:
    """Add each row's global rank by ``count_column`` in descending order. Ties share a rank and leave a gap.

    Only the distinct counts are sorted in a single task and broadcast. Counts that sum to ``n`` have at most
    ``sqrt(2n) + 1`` distinct values, which is under five million for ten trillion rows.
    """
    totals = checkpoint_dataframe(totals)
    preceding_window = Window.orderBy(F.desc(count_column)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = count_by_keys(totals, count_column).select(
        count_column,
        (coalesce_zero(F.sum("copies").over(preceding_window)) + 1).alias(rank_column),
    )
    return totals.join(F.broadcast(ranks), count_column).select(
        *totals.columns, rank_column
    )
