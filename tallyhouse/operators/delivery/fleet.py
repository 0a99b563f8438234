"""Hourly courier concurrency metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import hour_start, epoch_minute
from tallyhouse.operators.delivery.cleaning import is_delivered
from tallyhouse.operators.relational import filter_not_null

SECONDS_PER_HOUR = 3600
# Runs are split into spans of this many hours before being exploded into hours, to bound array size for long durations.
HOURS_PER_SPAN = 4096


def fleet_load(runs: DataFrame) -> DataFrame:
    """Return courier count, busy seconds, peak concurrency and peak time for each clock hour with delivery activity.

    A courier is busy from a delivered run's pickup for its duration, and counts once while their runs overlap. Runs are
    split at hour boundaries and aggregated to one row per second, which bounds window partitions to an hour's seconds.
    """
    hour = F.col("hour")
    start = F.col("since")
    end = F.col("until")
    preceding_rows = (
        Window.partitionBy(hour, "runner_id")
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_end = F.col("covered")
    events = F.array(
        F.struct(
            F.greatest(start, prev_end).alias("second"),
            F.lit(1).alias("step"),
            prev_end.isNull().alias("first"),
        ),
        F.struct(
            end.alias("second"), F.lit(-1).alias("step"), F.lit(False).alias("first")
        ),
    )
    concurrency = (
        _split_runs_by_hour(runs)
        .withColumn("covered", F.max(end).over(preceding_rows))
        .filter(prev_end.isNull() | (end > prev_end))
        .select(hour, F.inline(events))
        .groupBy(hour, "second")
        .agg(F.sum("step").alias("step"), F.count_if("first").alias("couriers"))
        .withColumn(
            "busy", F.sum("step").over(Window.partitionBy(hour).orderBy("second"))
        )
    )
    peak_second = F.max_by(
        "second", F.col("busy") * (SECONDS_PER_HOUR + 1) - F.col("second")
    )
    return (
        concurrency.groupBy(hour)
        .agg(
            hour_start(hour).alias("hour_start"),
            F.sum("couriers").alias("couriers"),
            F.sum(-F.col("step") * F.col("second")).alias("busy_seconds"),
            F.max("busy").alias("peak_couriers"),
            F.timestamp_add("SECOND", peak_second, hour_start(hour)).alias("peak_time"),
        )
        .drop("hour")
    )


def _split_runs_by_hour(runs: DataFrame) -> DataFrame:
    """Split runs by ``hour``, keeping the latest end second (``until``) per courier, hour and start (``since``)."""
    # The generator blocks predicate pushdown, so each measure is parsed once.
    parsed = runs.filter(is_delivered()).select(
        F.inline(F.array(F.struct("runner_id", "pickup_time", "duration")))
    )
    start = epoch_minute(F.col("pickup_time")) * 60 + F.second("pickup_time")
    end = start + F.col("duration").cast("bigint") * 60
    last_hour = F.floor((end - 1) / SECONDS_PER_HOUR)
    span = F.col("span")
    offset = F.col("hour") * SECONDS_PER_HOUR
    return (
        filter_not_null(parsed, "runner_id", "pickup_time")
        .filter(F.col("duration") > 0)
        .withColumn(
            "span",
            F.explode(
                F.sequence(
                    F.floor(start / SECONDS_PER_HOUR), last_hour, F.lit(HOURS_PER_SPAN)
                )
            ),
        )
        .withColumn(
            "hour",
            F.explode(F.sequence(span, F.least(span + HOURS_PER_SPAN - 1, last_hour))),
        )
        .groupBy(
            "hour", "runner_id", F.greatest(start - offset, F.lit(0)).alias("since")
        )
        .agg(F.max(F.least(end - offset, F.lit(SECONDS_PER_HOUR))).alias("until"))
    )
