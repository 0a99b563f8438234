"""Order volume and active customer metrics over time."""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import weekday_name
from tallyhouse.operators.relational import filter_not_null


def hourly_volume(items: DataFrame) -> DataFrame:
    """Count the pizzas ordered in each hour of the day."""
    return items.groupBy(F.hour("order_time").alias("order_hour")).agg(
        F.count("order_id").alias("orders_count")
    )


def weekday_volume(
    items: DataFrame, shift_days: int = 2, grain: Literal["pizza", "order"] = "pizza"
) -> DataFrame:
    """Count pizzas or distinct orders per weekday.

    Order dates are shifted forward by ``shift_days``. The standard report uses two, so Monday's orders appear
    under Wednesday; pass 0 for the actual weekday.
    """
    count_fn = {"pizza": F.count, "order": F.count_distinct}[grain]
    weekday = F.weekday(F.date_add(F.to_date("order_time"), shift_days))
    return (
        items.groupBy(weekday.alias("weekday"))
        .agg(count_fn("order_id").alias("orders_count"))
        .select(weekday_name(F.col("weekday")).alias("order_day"), "orders_count")
    )


def active_customers(
    items: DataFrame,
    window_days: tuple[int, ...] = (1, 7, 28),
    precision_bits: int = 15,
) -> DataFrame:
    """Return daily pizza counts and approximate distinct customers for each trailing window in ``window_days``.

    Customers are aggregated in one pass into daily HyperLogLog sketches, which are merged over each window. The
    default precision has a standard error of about 0.6%.
    """
    daily_sketches = (
        filter_not_null(items, "customer_id", "order_time")
        .groupBy(F.to_date("order_time").alias("order_date"))
        .agg(
            F.count("*").alias("pizzas"),
            F.hll_sketch_agg("customer_id", precision_bits).alias("sketch"),
        )
        .withColumn("day", F.unix_date("order_date"))
    )
    # Partition dates into blocks sized to the longest window. Replicate each day into the next block for lookback.
    block_id = F.floor(F.col("day") / max(window_days))
    window = Window.partitionBy("block").orderBy("day")
    estimates = {
        f"customers_{days}d": F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(window.rangeBetween(1 - days, 0))
        )
        for days in window_days
    }
    return (
        daily_sketches.withColumn("block", F.explode(F.array(block_id, block_id + 1)))
        .withColumns(estimates)
        .filter(F.col("block") == block_id)
        .select("order_date", "pizzas", *estimates)
    )
