"""Score the near-term churn risk of active subscribers.

The model is a life table. For each plan and tenure band, it holds the fraction of historical subscriber-days that were
followed by churn within the horizon. Only days with a fully observed horizon are used.
"""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.subscriptions.history import get_events_with_churn_flag
from tallyhouse.sources.files import checkpoint_dataframe

# Lower bound of each tenure band, in days on the plan. The first band covers the one-week trial.
BAND_STARTS = (0, 7, 14, 30, 60, 120, 180)

# Smoothing strength: at this many periods, a group's observed rate and its parent group's rate have equal weight.
PRIOR_PERIODS = 20


def score_churn_risk(
    subscriptions: DataFrame,
    plans: DataFrame,
    as_of: date = date(2020, 12, 31),
    horizon_days: int = 90,
) -> DataFrame:
    """Score each subscriber who is active on ``as_of``, using only events up to that date.

    ``churned`` is the evaluation label: whether the subscriber churned within the following ``horizon_days``.
    """
    periods = checkpoint_dataframe(_active_periods(subscriptions, plans, as_of))
    life_table = checkpoint_dataframe(_build_life_table(periods, horizon_days))
    plan, band = F.col("plan_id"), F.col("band")
    band_stats = life_table.select(plan, band, F.col("record").alias("band_record"))
    plan_stats = life_table.filter(band.isNull()).select(
        plan, F.col("record").alias("plan_record")
    )
    overall_stats = life_table.filter(plan.isNull()).agg(F.first("record")).scalar()

    current_band = F.greatest(
        *(F.when(-F.col("starts") >= start, start) for start in BAND_STARTS)
    )
    active = periods.filter(F.col("ends").isNull() | (F.col("ends") > 0)).withColumn(
        "band", current_band
    )
    scored = skew_join(active, band_stats, "plan_id", "band", how="left")
    scored = skew_join(scored, plan_stats, "plan_id", how="left", probe=active)
    base_rate = _smoothed_rate(overall_stats, F.lit(0.5), prior_periods=1)
    return scored.select(
        "customer_id",
        plan,
        (F.col("next_churn") <= horizon_days).eqNullSafe(True).alias("churned"),
        _smoothed_rate(
            F.col("band_record"), _smoothed_rate(F.col("plan_record"), base_rate)
        ).alias("churn_risk"),
    )


def _active_periods(
    subscriptions: DataFrame, plans: DataFrame, as_of: date
) -> DataFrame:
    """Return non-churn periods started by ``as_of``, with ``starts``, ``ends`` and ``next_churn`` in days from it."""
    day_offset = F.datediff("start_date", F.lit(as_of))
    latest_first = Window.partitionBy("customer_id").orderBy(F.desc("start_date"))
    return (
        get_events_with_churn_flag(subscriptions, plans)
        .withColumns(
            {
                "starts": day_offset,
                "ends": F.lag(day_offset).over(latest_first),
                "next_churn": F.min(F.when(F.col("is_churn"), day_offset)).over(
                    latest_first
                ),
            }
        )
        .filter((F.col("starts") <= 0) & ~F.col("is_churn"))
        .drop("start_date", "is_churn")
    )


def _build_life_table(periods: DataFrame, horizon_days: int) -> DataFrame:
    """Roll up the period count and churn rate into a ``record`` per plan and band, per plan, and overall.

    A period's days in a band form an interval, as do its days within the horizon of a churn, so both are counted
    without exploding to daily rows. Days after ``-horizon_days`` are excluded, so events after day 0 cannot leak in.
    """
    band_bounds = pairwise((*BAND_STARTS, None))
    bands = F.array(
        *(
            F.struct(F.lit(start).alias("band"), F.lit(end).alias("until"))
            for start, end in band_bounds
        )
    )
    start_day = F.col("starts") + F.col("band")
    end_day = F.least(F.col("starts") + F.col("until"), "ends", F.lit(1 - horizon_days))
    pre_churn_start = F.greatest(
        start_day, F.coalesce(F.col("next_churn") - horizon_days, end_day)
    )
    pre_churn_days = F.greatest(end_day - pre_churn_start, F.lit(0))
    churn_rate = F.sum("doomed_days") / F.sum("days")
    return (
        periods.select("*", F.inline(bands))
        .filter(start_day < end_day)
        .select(
            "plan_id",
            "band",
            (end_day - start_day).alias("days"),
            pre_churn_days.alias("doomed_days"),
        )
        .rollup("plan_id", "band")
        .agg(
            F.struct(F.count("*").alias("periods"), churn_rate.alias("rate")).alias(
                "record"
            )
        )
    )


def _smoothed_rate(
    stats: Column, prior_rate: Column, prior_periods: int = PRIOR_PERIODS
) -> Column:
    num_periods = coalesce_zero(stats["periods"])
    return (num_periods * coalesce_zero(stats["rate"]) + prior_rate * prior_periods) / (
        num_periods + prior_periods
    )
