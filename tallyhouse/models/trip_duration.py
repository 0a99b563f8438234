"""Predict trip duration from distance, pickup hour and courier.

The model is ``ln(minutes) = slope * ln(1 + km) + hour effect + courier effect``. The log transform limits the influence
of outlier durations and makes the hour and courier effects multiplicative rather than additive.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.operators.delivery.cleaning import measured_trips
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.files import checkpoint_dataframe

# Pseudo-count of zero-effect trips, used to shrink effects estimated from small samples.
PRIOR_TRIPS = 2

_SUFFICIENT_STATISTICS = ("n", "x", "y", "xx", "xy")
_MAX_DURATION = 2**31


def predict_durations(runs: DataFrame, cutoff: date = date(2022, 1, 1)) -> DataFrame:
    """Train on trips picked up before ``cutoff`` and return the remaining trips with ``predicted_minutes``.

    Training aggregates sufficient statistics per courier and hour in one pass. Predictions are null if the training set
    is empty.
    """
    trips = measured_trips(runs)
    is_training = F.to_date("pickup_time") < cutoff
    x = F.log1p("distance")
    y = F.log("duration")
    hour = F.hour("pickup_time")
    sums = (
        F.sum(term).alias(name)
        for name, term in zip(_SUFFICIENT_STATISTICS, (F.lit(1), x, y, x * x, x * y))
    )
    stats = checkpoint_dataframe(
        trips.filter(is_training).groupBy("runner_id", hour.alias("hour")).agg(*sums)
    )

    hourly_stats = (
        stats.groupBy("hour")
        .agg(*(F.sum(name).alias(name) for name in _SUFFICIENT_STATISTICS))
        .collect()
    )
    if not hourly_stats:
        return trips.filter(~is_training).withColumn(
            "predicted_minutes", F.lit(None).cast("double")
        )
    slope, intercepts = _fit_hourly_regression(hourly_stats)

    def get_intercept(hour_of_day: Column) -> Column:
        return F.get(F.lit(intercepts), hour_of_day)

    residual = (
        F.col("y") - F.col("x") * slope - F.col("n") * get_intercept(F.col("hour"))
    )
    courier_effects = stats.groupBy("runner_id").agg(
        (F.sum(residual) / (F.sum("n") + PRIOR_TRIPS)).alias("effect")
    )
    log_minutes = x * slope + get_intercept(hour) + coalesce_zero("effect")
    clipped = F.least(
        F.greatest(log_minutes, F.lit(0.0)), F.lit(math.log(_MAX_DURATION))
    )
    scored = skew_join(
        trips.filter(~is_training), courier_effects, "runner_id", how="left", probe=runs
    )
    return scored.select(*trips.columns, F.exp(clipped).alias("predicted_minutes"))


def _fit_hourly_regression(stats: list[Row]) -> tuple[float, list[float]]:
    """Fit the within-hour slope, regularized toward 1 (duration proportional to distance), and 24 hourly intercepts."""
    sxy = sum(row.xy - row.x * row.y / row.n for row in stats)
    sxx = sum(row.xx - row.x**2 / row.n for row in stats)
    slope = (sxy + 1) / (sxx + 1)
    baseline = sum(row.y - slope * row.x for row in stats) / sum(row.n for row in stats)
    intercepts = {
        row.hour: (row.y - slope * row.x + PRIOR_TRIPS * baseline)
        / (row.n + PRIOR_TRIPS)
        for row in stats
    }
    return slope, [intercepts.get(hour, baseline) for hour in range(24)]
