"""Build pushdown filters that look up a batch's keys in sorted Parquet files without a full scan."""

from itertools import pairwise
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.operators.relational import collect_at_most

# Maximum number of ranges in a filter, and of key blocks collected to the driver to compute them.
MAX_RANGES = 256
MAX_BLOCKS = 50_000
# For large sets of integer keys, split ranges at gaps larger than this multiple of the median gap.
WIDE_GAP = 16


def build_key_pushdown_filter(keys_df: DataFrame) -> Column:
    """Build a Parquet pushdown filter that matches every value of a single-column DataFrame, including null.

    Small key sets are matched individually. Large sets of integer keys are covered by ranges that exclude wide gaps, so
    an old id among recent ones reads only one extra page. Large sets of any other type are covered by a single range.
    """
    key = F.col(keys_df.columns[0])
    is_integral = isinstance(keys_df.schema[0].dataType, IntegralType)
    block_exprs = (
        [F.shiftright(key.cast("long"), bits) for bits in range(0, 64, 8)]
        if is_integral
        else [key, key.isNull()]
    )
    for block_expr in block_exprs:
        block_bounds = collect_at_most(
            keys_df.groupBy(block_expr.alias("_block")).agg(F.min(key), F.max(key)),
            MAX_BLOCKS,
        )
        if block_bounds is not None:
            break
    ranges = sorted(
        (lower, upper) for _, lower, upper in block_bounds if lower is not None
    )
    predicates = [
        key.between(lower, upper) for lower, upper in _merge_ranges(ranges, is_integral)
    ]
    return _combine_with_or(
        predicates + [key.isNull()] * (len(ranges) < len(block_bounds))
    )


def _merge_ranges(ranges: list[tuple], is_integral: bool) -> list[tuple]:
    if len(ranges) < 2 or not is_integral:
        return ranges if len(ranges) <= MAX_RANGES else [(ranges[0][0], ranges[-1][1])]
    gaps = [
        (current[0] - previous[1], index)
        for index, (previous, current) in enumerate(pairwise(ranges), 1)
    ]
    baseline_gap = 1 if len(ranges) <= MAX_RANGES else median(gap for gap, _ in gaps)
    splits = sorted(
        index
        for gap, index in sorted(gaps, reverse=True)[: MAX_RANGES - 1]
        if gap > WIDE_GAP * baseline_gap
    )
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in pairwise([0, *splits, len(ranges)])
    ]


def _combine_with_or(predicates: list[Column]) -> Column:
    """Combine predicates into a balanced OR tree, because Spark and Parquet traverse filters recursively."""
    if len(predicates) < 2:
        return predicates[0] if predicates else F.lit(False)
    return _combine_with_or(predicates[: len(predicates) // 2]) | _combine_with_or(
        predicates[len(predicates) // 2 :]
    )
