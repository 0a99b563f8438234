"""Time to upgrade from a trial to the annual plan, in days.

Each start of ``from_plan`` is paired with every start of ``to_plan`` by the same customer, in either order, so gaps can
be negative. The pairs are aggregated without being materialized.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import int_div, coalesce_zero, total, to_wide_decimal
from tallyhouse.operators.relational import filter_not_null
from tallyhouse.operators.subscriptions.history import (
    PRO_ANNUAL,
    TRIAL,
    is_plan,
    join_plan_names,
)


def calculate_avg_days_to_annual(
    subscriptions: DataFrame,
    plans: DataFrame,
    from_plan: str = TRIAL,
    to_plan: str = PRO_ANNUAL,
) -> DataFrame:
    """Calculate the mean gap in days from ``from_plan`` to ``to_plan``, truncated toward zero."""
    start_day = F.when(is_plan(from_plan), F.col("day"))
    upgrade_day = F.when(is_plan(to_plan), F.col("day"))
    start_count = to_wide_decimal(F.count(start_day))
    upgrade_count = to_wide_decimal(F.count(upgrade_day))
    return (
        _get_plan_starts(subscriptions, plans, from_plan, to_plan)
        .groupBy("customer_id")
        .agg(
            (start_count * upgrade_count).alias("pairs"),
            (start_count * F.sum(upgrade_day) - upgrade_count * F.sum(start_day)).alias(
                "days"
            ),
        )
        .agg(int_div(F.sum("days"), F.sum("pairs")).alias("avg_annual_upgrade_days"))
    )


def bin_days_to_annual(
    subscriptions: DataFrame,
    plans: DataFrame,
    width: int = 30,
    from_plan: str = TRIAL,
    to_plan: str = PRO_ANNUAL,
) -> DataFrame:
    """Build the standard report's histogram of gaps, binned by ``gap div width`` and sorted by bin.

    The labels are offset by one day: gaps from -29 to 29 are ``1-30 days`` and 30 is ``31-60 days``. If any pair has a
    null date, an empty ``- days`` bin comes first. :func:`bin_days_to_annual_aligned` has neither quirk.
    """
    bin_index = F.col("bin")
    histogram = _build_gap_histogram(
        _count_daily_starts(subscriptions, plans, from_plan, to_plan),
        bin_of=lambda gap: int_div(gap, width),
        last_gap_of=lambda index: index * width
        + F.when(index >= 0, width - 1).otherwise(0),
    )
    return histogram.orderBy(bin_index).select(
        _format_bin_label(bin_index * width + 1, (bin_index + 1) * width),
        F.col("pairs").alias("customer_count"),
    )


def bin_days_to_annual_aligned(
    subscriptions: DataFrame,
    plans: DataFrame,
    width: int = 30,
    from_plan: str = TRIAL,
    to_plan: str = PRO_ANNUAL,
) -> DataFrame:
    """Bin gaps into ``0-30 days``, ``31-60 days`` and so on, with each bin's truncated mean. Excludes negative gaps."""
    bin_index = F.col("bin")
    histogram = _build_gap_histogram(
        _count_daily_starts(
            filter_not_null(subscriptions, "start_date"), plans, from_plan, to_plan
        ),
        bin_of=lambda gap: int_div(F.greatest(gap - 1, F.lit(0)), width),
        last_gap_of=lambda index: F.when(index >= 0, (index + 1) * width).otherwise(-1),
    )
    return histogram.orderBy(bin_index).select(
        _format_bin_label(
            F.when(bin_index > 0, bin_index * width + 1).otherwise(0),
            (bin_index + 1) * width,
        ),
        F.col("pairs").alias("customer_count"),
        int_div(F.col("days"), F.col("pairs")).alias("avg_days"),
    )


def _format_bin_label(lower_bound: Column, upper_bound: Column) -> Column:
    return F.concat_ws("", lower_bound, F.lit("-"), upper_bound, F.lit(" days")).alias(
        "days_bins"
    )


def _get_plan_starts(
    subscriptions: DataFrame, plans: DataFrame, from_plan: str, to_plan: str
) -> DataFrame:
    events = join_plan_names(
        filter_not_null(subscriptions, "customer_id"),
        plans.filter(is_plan(from_plan) | is_plan(to_plan)),
    )
    return events.withColumn("day", F.unix_date("start_date").cast("bigint"))


def _count_daily_starts(
    subscriptions: DataFrame, plans: DataFrame, from_plan: str, to_plan: str
) -> DataFrame:
    return (
        _get_plan_starts(subscriptions, plans, from_plan, to_plan)
        .groupBy("customer_id", "day")
        .agg(
            F.count_if(is_plan(from_plan)).alias("starts"),
            F.count_if(is_plan(to_plan)).alias("upgrades"),
        )
    )


def _build_gap_histogram(
    daily_counts: DataFrame,
    bin_of: Callable[[Column], Column],
    last_gap_of: Callable[[Column], Column],
) -> DataFrame:
    """Count ``pairs`` and sum their ``days`` per ``bin``, adding an empty null bin if any pair has a null date.

    Each start day is exploded into one row per bin edge, covering the range of that customer's upgrades. A running
    total counts the upgrades up to each edge, and the difference between a start day's consecutive edges gives the
    totals for one bin.
    """
    day = F.col("day")
    start_count = F.col("starts")
    upgrade_count = F.col("upgrades")
    customer_window = Window.partitionBy("customer_id")
    upgrade_day = F.when(upgrade_count > 0, day)
    with_gap_bounds = daily_counts.withColumns(
        {
            "has_pairs": (F.max(start_count).over(customer_window) > 0)
            & (F.max(upgrade_count).over(customer_window) > 0),
            "least_gap": F.min(upgrade_day).over(customer_window) - day,
            "greatest_gap": F.max(upgrade_day).over(customer_window) - day,
        }
    ).filter("has_pairs")

    # A null bin marks the original daily row, which contributes the upgrade count. The other rows are its bin edges.
    null_bin = F.array(F.lit(None).cast("bigint"))
    edges = F.sequence(bin_of(F.col("least_gap")) - 1, bin_of(F.col("greatest_gap")))
    bins = F.when(
        (start_count > 0) & F.col("least_gap").isNotNull(), F.concat(null_bin, edges)
    ).otherwise(null_bin)
    bin_index = F.col("bin")
    daily_upgrades = F.when(bin_index.isNull() & day.isNotNull(), upgrade_count)
    cumulative_window = customer_window.orderBy(
        F.when(bin_index.isNull(), day).otherwise(day + last_gap_of(bin_index))
    )
    running_totals = with_gap_bounds.withColumn("bin", F.explode(bins)).withColumns(
        {
            "seen": coalesce_zero(F.sum(daily_upgrades).over(cumulative_window)),
            "seen_days": coalesce_zero(
                F.sum(daily_upgrades * day).over(cumulative_window)
            ),
        }
    )

    def diff_from_previous_edge(column: str) -> Column:
        total_at_edge = F.when(bin_index.isNotNull(), F.col(column))
        return total_at_edge - F.lag(total_at_edge).over(
            Window.partitionBy("customer_id", "day").orderBy(bin_index)
        )

    return (
        running_totals.withColumns(
            {
                "hits": diff_from_previous_edge("seen"),
                "hit_days": diff_from_previous_edge("seen_days"),
            }
        )
        .filter((F.col("hits") > 0) | day.isNull())
        .groupBy(bin_index)
        .agg(
            total(start_count * F.col("hits")).alias("pairs"),
            F.sum(
                to_wide_decimal(start_count) * (F.col("hit_days") - F.col("hits") * day)
            ).alias("days"),
        )
    )
