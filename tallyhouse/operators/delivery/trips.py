"""Distance, duration and speed metrics for delivered runs."""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import epoch_month, month_start
from tallyhouse.functions.numbers import int_div, rounded_mean, rounded_measure_ratio
from tallyhouse.operators.delivery.cleaning import is_delivered, measured_trips
from tallyhouse.operators.relational import filter_not_null, get_shuffle_partitions


def avg_distance(
    delivered: DataFrame, grain: Literal["pizza", "order"] = "pizza"
) -> DataFrame:
    """Return each customer's exact mean delivery distance to two decimals, counting a trip once per pizza or order."""
    distances = delivered.select(
        "order_id", "customer_id", "whole_km", "fraction_km", "measured"
    )
    distances_at_grain = {"pizza": distances, "order": distances.distinct()}[grain]
    mean = rounded_mean(F.sum("whole_km"), F.sum("fraction_km"), F.sum("measured"), 2)
    return distances_at_grain.groupBy("customer_id").agg(
        mean.alias("avg_distance_travelled")
    )


def duration_range(runs: DataFrame) -> DataFrame:
    """Return the difference in minutes between the longest and shortest deliveries."""
    return runs.filter(is_delivered()).agg(
        (F.max("duration") - F.min("duration")).alias("difference_delivery_time")
    )


def speed(runs: DataFrame) -> DataFrame:
    """Return delivered runs sorted by courier, with hours truncated to six decimals and km/h rounded to two."""
    hours = int_div(F.col("duration").cast("bigint") * 1_000_000, 60) / 1_000_000
    # The extra sort keys let range partitioning split a skewed courier's rows, even identical ones. Those compress so
    # well that Spark would coalesce their partitions again unless the partition count is explicit.
    sort_keys = ("runner_id", "order_id", "source_task")
    return (
        runs.filter(is_delivered())
        .withColumn("source_task", F.spark_partition_id())
        .repartitionByRange(get_shuffle_partitions(runs), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            "runner_id", "order_id", "distance", "duration", hours.alias("duration_hrs")
        )
        .withColumn(
            "speed", rounded_measure_ratio(F.col("distance"), F.col("duration_hrs"), 2)
        )
    )


def speed_trend(runs: DataFrame) -> DataFrame:
    """Return each courier's monthly speed, rolling three-calendar-month speed and month-over-month speed ratio."""
    monthly = (
        measured_trips(filter_not_null(runs, "runner_id"))
        .groupBy("runner_id", epoch_month(F.col("pickup_time")).alias("month_no"))
        .agg(
            F.count("*").alias("trips"),
            F.sum("distance").alias("km"),
            F.sum("duration").alias("minutes"),
        )
    )

    def compute_speed(start_offset: int, end_offset: int) -> Column:
        window = (
            Window.partitionBy("runner_id")
            .orderBy("month_no")
            .rangeBetween(start_offset, end_offset)
        )
        return F.sum("km").over(window) * 60 / F.sum("minutes").over(window)

    return monthly.select(
        "runner_id",
        month_start(F.col("month_no")).alias("month"),
        "trips",
        compute_speed(0, 0).alias("speed_kmh"),
        compute_speed(-2, 0).alias("speed_3m_kmh"),
        F.try_divide(compute_speed(0, 0), compute_speed(-1, -1)).alias("speed_ratio"),
    )


def duration_percentiles(
    runs: DataFrame, percents: tuple[int, ...] = (50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Return each courier's trip count and duration percentiles, with relative rank error at most ``1 / accuracy``."""
    percentiles = F.percentile_approx(
        "duration", [percent / 100 for percent in percents], accuracy
    )
    return (
        runs.filter(is_delivered())
        .groupBy("runner_id")
        .agg(F.count("duration").alias("trips"), percentiles.alias("cuts"))
        .filter(F.col("trips") > 0)
        .select(
            "runner_id",
            "trips",
            *(
                F.col("cuts")[i].alias(f"p{percent}")
                for i, percent in enumerate(percents)
            ),
        )
    )
