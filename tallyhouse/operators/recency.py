"""Determine the latest date in a table that may contain mistyped dates."""

from datetime import date
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.relational import count_by_keys

MAX_GAP_DAYS = 31
MAX_OUTLIER_PERCENT = 5
MAX_OUTLIER_PERCENT_OF_DAILY_ROWS = 10


def latest_day(df: DataFrame, column: str) -> date | None:
    """Return the latest date in ``column``, ignoring outliers, or None if there are no dates.

    Trailing rows are outliers if they make up at most 5% of dated rows, follow a gap of more than 31 days, and include
    no active day. A day is active if it has more than 10% of the typical daily row count, unless it is a single row
    directly after such a gap. Collects one count per distinct date to the driver.
    """
    daily_counts = sorted(
        count_by_keys(
            df.filter(F.year(column).between(date.min.year, date.max.year)), column
        ).collect()
    )
    if not daily_counts:
        return None
    last_active_date = _get_last_non_outlier_date(daily_counts)
    total_rows = remaining_rows = sum(count for _, count in daily_counts)
    for (day, count), (next_day, _) in pairwise(daily_counts):
        remaining_rows -= count
        if (
            day >= last_active_date
            and (next_day - day).days > MAX_GAP_DAYS
            and 100 * remaining_rows <= MAX_OUTLIER_PERCENT * total_rows
        ):
            return day
    return daily_counts[-1][0]


def _get_last_non_outlier_date(daily_counts: list[tuple[date, int]]) -> date:
    # Use the row-weighted median as the typical daily count, so outliers spread over many days do not lower it.
    sorted_counts = sorted(count for _, count in daily_counts)
    total_rows = sum(sorted_counts)
    median_count = next(
        count
        for count, cumulative in zip(sorted_counts, accumulate(sorted_counts))
        if 2 * cumulative >= total_rows
    )
    for (day, count), (previous_day, _) in pairwise(reversed(daily_counts)):
        is_isolated_row = count == 1 and (day - previous_day).days > MAX_GAP_DAYS
        if (
            100 * count > MAX_OUTLIER_PERCENT_OF_DAILY_ROWS * median_count
            and not is_isolated_row
        ):
            return day
    return daily_counts[0][0]
