"""Order and delivery metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import coalesce_zero, split_measure, total
from tallyhouse.operators.delivery.cleaning import is_changed, is_delivered
from tallyhouse.operators.joins import list_join, skew_join, spread, task_count
from tallyhouse.operators.relational import filter_not_null, count_by_keys

# An order's trip details come from its first delivered run when sorted by these columns (nulls last).
TRIP_COLUMNS = ("pickup_time", "runner_id", "distance", "duration")


def delivered_pizzas(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Return delivered items with their order's ``deliveries`` count and the total distance of its ``measured`` runs.

    An order can have several delivered runs, and most metrics count a pizza once for each. Runs are aggregated to one
    row per order before the join to avoid many-to-many fan-out.
    """
    whole_km, fraction_km = map(F.sum, split_measure(F.col("distance")))
    distance_aggs = (
        F.count("distance").alias("measured"),
        whole_km.alias("whole_km"),
        fraction_km.alias("fraction_km"),
    )
    # Use the same partition count for the aggregation and the join to avoid reshuffling the runs.
    num_partitions = task_count(items, runs)
    delivered = spread(runs, "order_id", num_partitions).filter(is_delivered())
    per_order = delivered.groupBy("order_id").agg(
        F.count("*").alias("deliveries"), *distance_aggs
    )
    return skew_join(items, per_order, "order_id", tasks=num_partitions)


def item_count(items: DataFrame) -> DataFrame:
    """Count ordered pizzas, regardless of delivery status."""
    return items.agg(F.count("*").alias("pizza_count"))


def order_count(items: DataFrame) -> DataFrame:
    """Count distinct orders, regardless of delivery status."""
    return items.agg(F.count_distinct("order_id").alias("unique_customer_orders"))


def delivered_by_type(delivered: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Count delivered pizzas per pizza name."""
    per_type = delivered.groupBy("pizza_id").agg(F.sum("deliveries").alias("pizzas"))
    return (
        per_type.join(pizza_names, "pizza_id")
        .groupBy("pizza_name")
        .agg(F.sum("pizzas").alias("delivered_count"))
    )


def ordered_by_customer_type(items: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Count ordered pizzas per customer and pizza name, regardless of delivery status."""
    return count_by_keys(
        list_join(items, pizza_names, "pizza_id"),
        "customer_id",
        "pizza_name",
        name="order_count",
    )


def largest_order(delivered: DataFrame) -> DataFrame:
    """Return the maximum number of pizzas delivered for one order, ignoring rows with a null pizza id."""
    pizzas = total(F.when(F.col("pizza_id").isNotNull(), F.col("deliveries")))
    return (
        delivered.groupBy("order_id")
        .agg(pizzas.alias("pizzas"))
        .agg(F.max("pizzas").alias("max_pizza_count"))
    )


def changes_by_customer(delivered: DataFrame) -> DataFrame:
    """Count each customer's delivered pizzas with and without changes (exclusions or extras)."""
    changed_count = total(F.when(is_changed(), F.col("deliveries")))
    return delivered.groupBy("customer_id").agg(
        (F.sum("deliveries") - changed_count).alias("count_no_change"),
        changed_count.alias("count_atleast_1_change"),
    )


def both_changes(delivered: DataFrame) -> DataFrame:
    """Count delivered pizzas with both an exclusion and an extra."""
    with_both = delivered.filter((F.col("exclusions") != "") & (F.col("extras") != ""))
    return with_both.agg(total("deliveries").alias("count_pizza_delivered"))


def order_facts(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per order in either feed, with its customer, time, size, status and trip details.

    ``status`` is ``delivered`` if any run was delivered, ``cancelled`` if all runs were cancelled, and ``unassigned``
    if there are no runs.
    """
    ordered = (
        filter_not_null(items, "order_id")
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("order_time").alias("order_time"),
            F.count("*").alias("pizzas"),
            F.count_if(is_changed()).alias("changed_pizzas"),
        )
    )
    nulls_last_key = F.struct(
        *(
            field
            for name in TRIP_COLUMNS
            for field in (F.col(name).isNull(), F.col(name))
        )
    )
    assigned = (
        filter_not_null(runs, "order_id")
        .groupBy("order_id")
        .agg(F.min(F.when(is_delivered(), nulls_last_key)).alias("trip"))
        .withColumn(
            "status",
            F.when(F.col("trip").isNotNull(), "delivered").otherwise("cancelled"),
        )
    )
    return ordered.join(assigned, "order_id", "full").select(
        "order_id",
        "customer_id",
        "order_time",
        coalesce_zero("pizzas").alias("pizzas"),
        coalesce_zero("changed_pizzas").alias("changed_pizzas"),
        F.coalesce("status", F.lit("unassigned")).alias("status"),
        *(F.col("trip")[name].alias(name) for name in TRIP_COLUMNS),
    )
