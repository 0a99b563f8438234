"""Food delivery queries over the order and courier feeds and the courier, pizza and topping lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import daily_orders
from tallyhouse.jobs import delivery as delivery_jobs
from tallyhouse.models.demand import forecast_demand
from tallyhouse.models.trip_duration import predict_durations
from tallyhouse.operators.delivery import (
    cleaning,
    couriers,
    fleet,
    ingredients,
    labels,
    orders,
    trips,
    volume,
    waits,
)
from tallyhouse.sources.files import generate_output_path
from tallyhouse.sources.readers import read_table, read_tables


def _read_clean_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_items(read_table(spark, data_dir, "customer_orders"))


def _read_clean_runs(
    spark: SparkSession, data_dir: str, missing_as_zero: bool = False
) -> DataFrame:
    return cleaning.clean_runs(
        read_table(spark, data_dir, "runner_orders"), missing_as_zero
    )


def _read_delivered_pizzas(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.delivered_pizzas(
        _read_clean_items(spark, data_dir),
        _read_clean_runs(spark, data_dir, missing_as_zero=True),
    )


def clean_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the order items, normalizing empty topping lists."""
    return delivery_jobs.stage_items(
        spark, data_dir, generate_output_path(spark, "items")
    )


def clean_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the courier runs with typed measures, filling missing measures with zero."""
    return delivery_jobs.stage_runs(
        spark, data_dir, generate_output_path(spark, "runs"), missing_as_zero=True
    )


def clean_runs_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the courier runs with typed measures, parsing missing measures as null."""
    return delivery_jobs.stage_runs(
        spark, data_dir, generate_output_path(spark, "runs")
    )


def report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both feeds, publish all delivery report tables, and return the five summary metrics."""
    return delivery_jobs.publish_report(
        spark, data_dir, generate_output_path(spark, "delivery-report")
    )


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order fact table: one row per order with its size, customisations, outcome and trip details."""
    return delivery_jobs.publish_order_facts(
        spark, data_dir, generate_output_path(spark, "order-facts")
    )


def feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw rows that fail a data quality check and return the failure count per check."""
    return delivery_jobs.audit_feeds(
        spark, data_dir, generate_output_path(spark, "feed-audit")
    )


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily order summary table in two incremental batches."""
    return daily_orders.backfill(
        spark, data_dir, generate_output_path(spark, "daily-orders")
    )


def item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pizzas ordered."""
    return orders.item_count(_read_clean_items(spark, data_dir))


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders."""
    return orders.order_count(_read_clean_items(spark, data_dir))


def delivered_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered pizzas by pizza name."""
    pizza_names_df = read_table(spark, data_dir, "pizza_names")
    return orders.delivered_by_type(
        _read_delivered_pizzas(spark, data_dir), pizza_names_df
    )


def ordered_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordered pizzas by customer and pizza name."""
    return orders.ordered_by_customer_type(
        _read_clean_items(spark, data_dir), read_table(spark, data_dir, "pizza_names")
    )


def largest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum number of pizzas delivered in a single order."""
    return orders.largest_order(_read_delivered_pizzas(spark, data_dir))


def changes_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's delivered pizzas with and without customisations."""
    return orders.changes_by_customer(_read_delivered_pizzas(spark, data_dir))


def both_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered pizzas with both an exclusion and an extra."""
    return orders.both_changes(_read_delivered_pizzas(spark, data_dir))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordered pizzas by hour of day."""
    return volume.hourly_volume(_read_clean_items(spark, data_dir))


def weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordered pizzas by day of week, with order dates shifted forward two days."""
    return volume.weekday_volume(_read_clean_items(spark, data_dir))


def weekday_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders by day of week, using the actual order date."""
    return volume.weekday_volume(
        _read_clean_items(spark, data_dir), shift_days=0, grain="order"
    )


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and four-week active customer counts for each date."""
    return volume.active_customers(_read_clean_items(spark, data_dir))


def weekly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count courier sign-ups by week of year, with weeks starting on Friday."""
    return couriers.weekly_signups(read_table(spark, data_dir, "runners"))


def weekly_signups_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count courier sign-ups in seven-day periods anchored at 2021-01-01."""
    return couriers.weekly_signups_since(read_table(spark, data_dir, "runners"))


def successes_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful deliveries per courier."""
    return couriers.successes_by_runner(_read_clean_runs(spark, data_dir))


def success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate each courier's assigned order count, delivery count and success percentage."""
    return couriers.success_rate(_read_clean_runs(spark, data_dir))


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cancelled runs by reason, including the number of couriers affected."""
    return couriers.cancellation_reasons(_read_clean_runs(spark, data_dir))


def runner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scorecard with each courier's sign-up date, runs, pizzas, distance and ranking."""
    return couriers.runner_scorecard(
        *read_tables(spark, data_dir, "runners", "runner_orders", "customer_orders")
    )


def pickup_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the average minutes from order to pickup per courier."""
    return waits.pickup_minutes(
        _read_clean_items(spark, data_dir),
        _read_clean_runs(spark, data_dir, missing_as_zero=True),
    )


def prep_minutes_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the average minutes from order to pickup, grouped by the order's pizza count."""
    return waits.prep_minutes_by_size(
        _read_clean_items(spark, data_dir),
        _read_clean_runs(spark, data_dir, missing_as_zero=True),
    )


def prep_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of order wait time on pizza count."""
    return waits.prep_time_fit(
        _read_clean_items(spark, data_dir), _read_clean_runs(spark, data_dir)
    )


def avg_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the average delivery distance per customer, weighted by pizza count."""
    return trips.avg_distance(_read_delivered_pizzas(spark, data_dir))


def avg_distance_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the average delivery distance per customer, counting each trip once."""
    return trips.avg_distance(_read_delivered_pizzas(spark, data_dir), grain="order")


def duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the difference in minutes between the longest and shortest deliveries."""
    return trips.duration_range(_read_clean_runs(spark, data_dir, missing_as_zero=True))


def speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the duration in hours and the speed of each delivered run, sorted by courier."""
    return trips.speed(_read_clean_runs(spark, data_dir, missing_as_zero=True))


def speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate each courier's monthly speed trend."""
    return trips.speed_trend(_read_clean_runs(spark, data_dir))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the p50, p90 and p99 trip durations per courier."""
    return trips.duration_percentiles(_read_clean_runs(spark, data_dir))


def standard_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the standard topping names for each pizza."""
    lookup_dfs = read_tables(
        spark, data_dir, "pizza_recipes", "pizza_names", "pizza_toppings"
    )
    return ingredients.standard_ingredients(*lookup_dfs)


def top_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently added extra, grouping by the raw list entry."""
    return ingredients.top_extra(
        _read_clean_items(spark, data_dir),
        read_table(spark, data_dir, "pizza_toppings"),
    )


def top_extra_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently added extra, grouping by the parsed topping ID."""
    return ingredients.top_extra(
        _read_clean_items(spark, data_dir),
        read_table(spark, data_dir, "pizza_toppings"),
        by_id=True,
    )


def top_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently excluded topping, grouping by the raw list entry."""
    return ingredients.top_exclusion(
        _read_clean_items(spark, data_dir),
        read_table(spark, data_dir, "pizza_toppings"),
    )


def top_exclusion_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently excluded topping, grouping by the parsed topping ID."""
    return ingredients.top_exclusion(
        _read_clean_items(spark, data_dir),
        read_table(spark, data_dir, "pizza_toppings"),
        by_id=True,
    )


def item_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a kitchen label for each ordered pizza, listing its exclusions and extras."""
    return labels.item_labels(
        _read_clean_items(spark, data_dir),
        *read_tables(spark, data_dir, "pizza_names", "pizza_toppings")
    )


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the portions of each topping used on delivered pizzas."""
    lookup_dfs = read_tables(spark, data_dir, "pizza_recipes", "pizza_toppings")
    return ingredients.ingredient_usage(
        _read_delivered_pizzas(spark, data_dir), *lookup_dfs
    )


def popular_customisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently ordered customisations that are candidates for new menu items."""
    return ingredients.popular_customisations(_read_clean_items(spark, data_dir))


def duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict durations in minutes for trips from 2022 onward, using a model trained on earlier trips."""
    return predict_durations(_read_clean_runs(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly order counts for the four weeks starting June 2022."""
    return forecast_demand(_read_clean_items(spark, data_dir))


def fleet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate hourly fleet utilization: concurrently active couriers and time spent on trips."""
    return fleet.fleet_load(
        cleaning.clean_runs(read_table(spark, data_dir, "runner_orders"))
    )
