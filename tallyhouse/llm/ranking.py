"""Number the rows of each key without bringing a key's rows together.

The order is cut into lanes. Rows are numbered inside their key and lane, and the sizes of the earlier lanes are added.
The numbers do not depend on how many lanes there are.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.relational import get_shuffle_partitions, count_by_keys
from tallyhouse.sources.files import stored


def with_random_sort_key(
    rows: DataFrame, seed: int, *identity: Column | str
) -> DataFrame:
    """Add ``draw``, a seeded random order of the rows, and ``lane``, its leading bits."""
    lane_bits = get_shuffle_partitions(rows).bit_length()
    drawn = rows.withColumn("draw", F.xxhash64(F.lit(seed), *identity))
    return drawn.withColumn("lane", F.shiftright("draw", 64 - lane_bits))


def count_rows_per_bucket(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The number of rows, as ``copies``, of each key and lane. This runs a job."""
    return stored(count_by_keys(rows, *keys, "lane"), "lanes")


def with_rank(
    rows: DataFrame,
    lanes: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add ``rank``, from 0 within the non-null ``keys``, and any further columns of ``lanes``."""
    starts = lanes.withColumn("lane_start", _preceding_row_count(keys, "lane")).drop(
        "copies"
    )
    numbered = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys, "lane").orderBy(*order))
    )
    ranked = numbered.join(starts, [*keys, "lane"], "left")
    return ranked.withColumn("rank", F.col("lane_start") + F.col("rank") - 1).drop(
        "lane_start"
    )


def rank_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """:func:`with_rank` for rows that nothing tells apart. Each gets a serial number, stored so that it stays fixed."""
    numbered = stored(
        rows.withColumn("serial", F.monotonically_increasing_id()), "repeats"
    )
    drawn = with_random_sort_key(numbered, 0, "serial")
    return with_rank(drawn, count_rows_per_bucket(drawn, keys), keys, ["draw"])


def get_sort_key_at_rank(
    rows: DataFrame, lanes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each key, the ``draw`` at the ``rank`` that ``lanes`` gives it, and any further columns of ``lanes``.

    In the result, ``rank`` counts only the earlier rows with that same draw. Just one lane of a key is sorted.
    """

    def holding_rank(counts: DataFrame, order: str) -> DataFrame:
        within = counts.withColumn(
            "rank", F.col("rank") - _preceding_row_count(keys, order)
        )
        return within.filter(F.col("rank").between(0, F.col("copies") - 1)).drop(
            "copies"
        )

    draws = count_by_keys(rows, *keys, "lane", "draw").join(
        holding_rank(lanes, "lane"), [*keys, "lane"]
    )
    return holding_rank(draws, "draw").drop("lane")


def _preceding_row_count(keys: Sequence[str], order: str) -> Column:
    return F.sum("copies").over(Window.partitionBy(*keys).orderBy(order)) - F.col(
        "copies"
    )
