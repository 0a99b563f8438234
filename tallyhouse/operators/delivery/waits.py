"""Order-to-pickup wait time metrics.

Wait time is the number of minute boundaries between an order time and a pickup time of the same order. Means are
computed without materializing these pairs: ``n`` order times summing to ``O`` minutes and ``m`` pickup times summing to
``P`` give ``n * m`` pairs with a total wait of ``n * P - m * O``. Means are truncated toward zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import epoch_minute, minutes_between
from tallyhouse.functions.numbers import int_div, total, to_wide_decimal
from tallyhouse.operators.delivery.cleaning import is_delivered
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.relational import filter_not_null, count_by_keys


def pickup_minutes(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each courier's mean wait time for delivered orders, after deduplicating order times and runs."""
    orders = (
        items.select("order_id", "order_time")
        .distinct()
        .groupBy("order_id")
        .agg(*_count_and_sum("order"))
    )
    pickup = F.col("pickup_time")
    pickups = (
        runs.filter(is_delivered())
        .select("order_id", "runner_id", pickup)
        .distinct()
        .withColumns(
            {
                "pickup_times": pickup.isNotNull().cast("int"),
                "pickup_minutes": epoch_minute(pickup),
            }
        )
    )
    joined = skew_join(pickups, orders, "order_id", probe=runs)
    return joined.groupBy("runner_id").agg(_mean_wait().alias("avg_time_to_arrive"))


def prep_minutes_by_size(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the mean wait time by the number of pizzas sharing an order, order time and pickup time.

    A pizza counts once for every delivered run with that pickup time. Each side is pre-aggregated to one row per order
    and size before the join, and an order of ``n`` rows has at most about ``sqrt(2n)`` distinct sizes.
    """
    orders = (
        items.groupBy("order_id", "order_time")
        .agg(F.count("pizza_id").alias("pizzas"))
        .groupBy("order_id", "pizzas")
        .agg(*_count_and_sum("order"))
    )
    pickups = (
        count_by_keys(
            runs.filter(is_delivered()), "order_id", "pickup_time", name="deliveries"
        )
        .groupBy("order_id", "deliveries")
        .agg(*_count_and_sum("pickup"))
    )
    return (
        orders.join(pickups, "order_id")
        .groupBy((F.col("pizzas") * F.col("deliveries")).alias("pizza_count"))
        .agg(_mean_wait().alias("avg_time_to_prepare"))
    )


def _count_and_sum(event: str) -> list[Column]:
    event_time = F.col(f"{event}_time")
    return [
        F.count(event_time).alias(f"{event}_times"),
        total(epoch_minute(event_time)).alias(f"{event}_minutes"),
    ]


def _mean_wait() -> Column:
    order_count = to_wide_decimal(F.col("order_times"))
    pickup_count = to_wide_decimal(F.col("pickup_times"))
    total_wait = order_count * F.col("pickup_minutes") - pickup_count * F.col(
        "order_minutes"
    )
    return int_div(F.sum(total_wait), F.sum(order_count * pickup_count))


def prep_time_fit(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Fit a least-squares regression of wait time on pizzas per order and compute their correlation.

    Wait time is measured from the earliest order time to the earliest delivered pickup. Negative waits are excluded.
    """
    orders = (
        filter_not_null(items, "order_id")
        .groupBy("order_id")
        .agg(F.count("*").alias("pizzas"), F.min("order_time").alias("order_time"))
    )
    pickups = (
        runs.filter(is_delivered())
        .groupBy("order_id")
        .agg(F.min("pickup_time").alias("pickup_time"))
    )
    observations = (
        orders.join(pickups, "order_id")
        .withColumn("wait", minutes_between(F.col("order_time"), F.col("pickup_time")))
        .filter(F.col("wait") >= 0)
    )
    # Merging partial variances can give a constant column a tiny nonzero variance, so compare min and max instead.
    size_varies, wait_varies = (
        F.min(column) < F.max(column) for column in ("pizzas", "wait")
    )
    correlation = F.try_divide(
        F.covar_pop("pizzas", "wait"), F.stddev_pop("pizzas") * F.stddev_pop("wait")
    )
    return observations.agg(
        F.count("*").alias("observations"),
        F.when(size_varies, F.regr_slope("wait", "pizzas")).alias("slope"),
        F.when(size_varies, F.regr_intercept("wait", "pizzas")).alias("intercept"),
        F.when(size_varies & wait_varies, correlation).alias("correlation"),
    )
