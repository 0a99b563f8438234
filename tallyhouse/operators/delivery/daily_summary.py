"""Transformations for updating the daily order summary incrementally, one batch at a time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators.delivery.cleaning import is_delivered
from tallyhouse.operators.relational import filter_not_null, union_by_name

ORDER_COUNTS = ("pizzas", "runs", "deliveries")
DAY_COUNTS = (
    "order_count",
    "pizzas",
    "delivered_orders",
    "cancelled_orders",
    "open_orders",
)


def order_progress(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate a batch to one row per order, with its earliest date and :data:`ORDER_COUNTS` increments."""
    ordered = items.select(
        "order_id",
        F.to_date("order_time").alias("order_date"),
        F.lit(1).alias("pizzas"),
    )
    assigned = runs.select(
        "order_id",
        F.lit(1).alias("runs"),
        is_delivered().cast("int").alias("deliveries"),
    )
    return (
        filter_not_null(union_by_name(ordered, assigned), "order_id")
        .groupBy("order_id")
        .agg(*_order_state(F.lit(True)))
    )


def compute_daily_deltas(batch: DataFrame, prior: DataFrame) -> DataFrame:
    """Compute :data:`DAY_COUNTS` deltas from the ``batch`` and ``prior`` :func:`order_progress` of the same orders.

    Each order's old state is retracted from its old date, and its new state is added to its new date.
    """
    progress = union_by_name(
        batch.withColumn("is_earlier", F.lit(False)),
        prior.withColumn("is_earlier", F.lit(True)),
    )
    signed_states = F.array(
        F.struct(F.lit(-1).alias("sign"), *_order_state(F.col("is_earlier"))),
        F.struct(F.lit(1).alias("sign"), *_order_state(F.lit(True))),
    )
    states = (
        progress.groupBy("order_id")
        .agg(signed_states.alias("states"))
        .select(F.inline("states"))
    )
    sign = F.col("sign")
    has_run = F.col("runs") > 0
    has_delivery = F.col("deliveries") > 0
    return (
        filter_not_null(states, "order_date")
        .groupBy("order_date")
        .agg(
            F.sum(sign).alias("order_count"),
            F.sum(sign * F.col("pizzas")).alias("pizzas"),
            total(F.when(has_delivery, sign)).alias("delivered_orders"),
            total(F.when(has_run & ~has_delivery, sign)).alias("cancelled_orders"),
            total(F.when(~has_run, sign)).alias("open_orders"),
        )
    )


def _order_state(condition: Column) -> list[Column]:
    earliest_date = F.min(F.when(condition, F.col("order_date"))).alias("order_date")
    return [
        earliest_date,
        *(total(F.when(condition, F.col(name))).alias(name) for name in ORDER_COUNTS),
    ]
