"""Forecast hourly orders as a weekly trend multiplied by an hour-of-week seasonal profile."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import epoch_hour, hour_start
from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.operators.relational import filter_not_null
from tallyhouse.sources.files import checkpoint_dataframe

HOURS_PER_WEEK = 168

# Exponential decay half-lives, in weeks. The level must track recent weeks, while seasonality changes slowly.
TREND_HALF_LIFE = 8
SHAPE_HALF_LIFE = 26


def forecast_demand(
    items: DataFrame, start: date = date(2022, 6, 1), weeks: int = 4
) -> DataFrame:
    """Return actual and predicted distinct orders per hour for ``weeks`` weeks, trained on rows before ``start``."""
    hour = F.col("hour")
    first_hour = epoch_hour(F.lit(start).cast("timestamp_ntz"))
    demand = checkpoint_dataframe(
        filter_not_null(items, "order_id", "order_time")
        .groupBy((epoch_hour(F.col("order_time")) - first_hour).alias("hour"))
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    week = F.floor(hour / HOURS_PER_WEEK).cast("int")
    hour_of_week = F.pmod(hour, F.lit(HOURS_PER_WEEK))
    history = demand.filter(hour < 0)
    weekly_orders = dict(history.groupBy(week).agg(F.sum("orders")).collect())

    weighted_orders = F.sum(F.col("orders") * F.pow(F.lit(2.0), week / SHAPE_HALF_LIFE))
    weighted_total = sum(
        orders * 2 ** (week_offset / SHAPE_HALF_LIFE)
        for week_offset, orders in weekly_orders.items()
    )
    seasonality = history.groupBy(hour_of_week.alias("slot")).agg(
        F.try_divide(weighted_orders, F.lit(weighted_total)).alias("share")
    )
    first_observed_slot = history.agg(
        F.pmod(F.min(hour), F.lit(HOURS_PER_WEEK))
    ).scalar()
    first_week_coverage = (
        seasonality.filter(F.col("slot") >= first_observed_slot)
        .agg(F.sum("share"))
        .first()[0]
    )
    level = F.get(
        F.lit(
            _forecast_weekly_levels(weekly_orders, first_week_coverage or 1.0, weeks)
        ),
        week,
    )
    return (
        items.sparkSession.range(weeks * HOURS_PER_WEEK)
        .toDF("hour")
        .join(demand.filter(hour >= 0), "hour", "left")
        .join(seasonality, hour_of_week == F.col("slot"), "left")
        .select(
            hour_start(first_hour + hour).alias("hour_start"),
            coalesce_zero("orders").alias("actual_orders"),
            (level * coalesce_zero("share")).alias("predicted_orders"),
        )
    )


def _forecast_weekly_levels(
    weekly_orders: dict[int, int], first_week_coverage: float, weeks: int
) -> list[float]:
    """Fit a weighted linear trend to past weeks (indexed up to -1) and extrapolate it from week 0 onward.

    The first week may be partial, so it is rescaled and weighted by the share of typical weekly orders it covers. The
    slope is shrunk by ``F / (F + 1)``, where ``F`` is the fit's F-statistic, to limit trends from short or noisy data.
    """
    past_weeks = np.arange(min(weekly_orders, default=-1), 0)
    coverage = np.where(past_weeks == past_weeks[0], first_week_coverage, 1.0)
    orders = np.array([weekly_orders.get(week, 0) for week in past_weeks]) / np.maximum(
        coverage, 1e-9
    )
    weights = coverage * 2.0 ** (past_weeks / TREND_HALF_LIFE)
    mean_week = np.average(past_weeks, weights=weights)
    level = np.average(orders, weights=weights)

    week_sum_squares = weights @ (past_weeks - mean_week) ** 2
    slope = (
        weights
        @ ((past_weeks - mean_week) * (orders - level))
        / (week_sum_squares or 1.0)
    )
    scaled_model_sum_squares = (len(past_weeks) - 2) * slope**2 * week_sum_squares
    residual_sum_squares = (
        weights @ (orders - level - slope * (past_weeks - mean_week)) ** 2
    )
    trend = (
        slope
        * scaled_model_sum_squares
        / (scaled_model_sum_squares + residual_sum_squares or 1.0)
    )
    return (level + trend * (np.arange(weeks) - mean_week)).clip(min=0).tolist()
