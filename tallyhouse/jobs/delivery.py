"""Stage, audit and report on the delivery feeds."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.delivery import (
    audit,
    couriers,
    ingredients,
    labels,
    orders,
    trips,
    volume,
    waits,
)
from tallyhouse.operators.delivery.cleaning import (
    clean_items,
    clean_runs,
    staged_runs,
    unreadable_runs,
)
from tallyhouse.operators.relational import combine_metrics
from tallyhouse.sources.files import table_entry
from tallyhouse.sources.readers import read_validated_tables
from tallyhouse.sources.writers import reserve_output_paths, write_table, write_tables

DELIVERY_TABLES = (
    "customer_orders",
    "runner_orders",
    "runners",
    "pizza_names",
    "pizza_recipes",
    "pizza_toppings",
)
HEADLINE_METRICS = (
    "item_count",
    "order_count",
    "largest_order",
    "both_changes",
    "duration_range",
)


def stage_items(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the cleaned order feed to the ``staged_items`` table."""
    (customer_orders,) = read_validated_tables(spark, input_dir, "customer_orders")
    return write_table(clean_items(customer_orders), output_dir, "staged_items")


def stage_runs(
    spark: SparkSession, input_dir: str, output_dir: str, missing_as_zero: bool = False
) -> DataFrame:
    """Write the cleaned courier feed to ``staged_runs``, and raw rows with parse failures to ``unreadable_runs``."""
    (runner_orders,) = read_validated_tables(spark, input_dir, "runner_orders")
    return _stage_runs(runner_orders, output_dir, missing_as_zero)


def _stage_runs(
    runner_orders: DataFrame, output_dir: str, missing_as_zero: bool
) -> DataFrame:
    """Write the staged and unparseable runs, parsing the feed only once.

    ``unreadable_runs`` is derived from a single, mostly null column of the staged table.
    """
    reserve_output_paths(
        runner_orders.sparkSession,
        output_dir,
        table_entry("staged_runs"),
        table_entry("unreadable_runs"),
    )
    staged = write_table(
        staged_runs(runner_orders, missing_as_zero), output_dir, "staged_runs"
    )
    write_table(unreadable_runs(staged), output_dir, "unreadable_runs")
    return staged.drop("unreadable")


def publish_report(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Stage both feeds once, write all reports from the staged tables, and return the five headline metrics."""
    customer_orders, runner_orders, runners, pizza_names, recipes, toppings = (
        read_validated_tables(spark, input_dir, *DELIVERY_TABLES)
    )
    items = write_table(clean_items(customer_orders), output_dir, "staged_items")
    runs = _stage_runs(runner_orders, output_dir, missing_as_zero=True)
    delivered = write_table(
        orders.delivered_pizzas(items, runs), output_dir, "delivered_pizzas"
    )
    reports = {
        "item_count": orders.item_count(items),
        "order_count": orders.order_count(items),
        "delivered_by_type": orders.delivered_by_type(delivered, pizza_names),
        "ordered_by_customer_type": orders.ordered_by_customer_type(items, pizza_names),
        "largest_order": orders.largest_order(delivered),
        "changes_by_customer": orders.changes_by_customer(delivered),
        "both_changes": orders.both_changes(delivered),
        "hourly_volume": volume.hourly_volume(items),
        "weekday_volume": volume.weekday_volume(items),
        "weekly_signups": couriers.weekly_signups(runners),
        "successes_by_runner": couriers.successes_by_runner(runs),
        "success_rate": couriers.success_rate(runs),
        "pickup_minutes": waits.pickup_minutes(items, runs),
        "prep_minutes_by_size": waits.prep_minutes_by_size(items, runs),
        "avg_distance": trips.avg_distance(delivered),
        "duration_range": trips.duration_range(runs),
        "speed": trips.speed(runs),
        "standard_ingredients": ingredients.standard_ingredients(
            recipes, pizza_names, toppings
        ),
        "top_extra": ingredients.top_extra(items, toppings),
        "top_exclusion": ingredients.top_exclusion(items, toppings),
        "item_labels": labels.item_labels(items, pizza_names, toppings),
    }
    written_tables = write_tables(reports, output_dir)
    return combine_metrics(*(written_tables[name] for name in HEADLINE_METRICS))


def publish_order_facts(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write the ``order_facts`` table, with one row per order."""
    customer_orders, runner_orders = read_validated_tables(
        spark, input_dir, "customer_orders", "runner_orders"
    )
    facts = orders.order_facts(clean_items(customer_orders), clean_runs(runner_orders))
    return write_table(facts, output_dir, "order_facts")


def audit_feeds(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write raw rows that fail a check to ``failing_items`` and ``failing_runs``, and return the count per check."""
    customer_orders, runner_orders, runners, pizza_names = read_validated_tables(
        spark, input_dir, "customer_orders", "runner_orders", "runners", "pizza_names"
    )
    anomaly_tables = {
        "irregular_orders": audit.irregular_orders(customer_orders, runner_orders),
        "unregistered_runners": audit.unregistered_runners(runner_orders, runners),
    }
    irregular_orders, unregistered_runners = write_tables(
        anomaly_tables, output_dir
    ).values()
    failure_tables = {
        "failing_items": audit.failing_items(
            customer_orders, irregular_orders, pizza_names
        ),
        "failing_runs": audit.failing_runs(
            runner_orders, irregular_orders, unregistered_runners
        ),
    }
    written_tables = write_tables(failure_tables, output_dir)
    item_counts = audit.summarize_checks(
        customer_orders, written_tables["failing_items"], audit.ITEM_CHECKS
    )
    return item_counts.unionByName(
        audit.summarize_checks(
            runner_orders, written_tables["failing_runs"], audit.RUN_CHECKS
        )
    )
