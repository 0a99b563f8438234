"""Queries that run a streaming job over all files in a data directory and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import generate_output_path
from tallyhouse.streaming.current_plans import stream_current_plans
from tallyhouse.streaming.hourly_orders import stream_hourly_orders
from tallyhouse.streaming.loyalty_points import stream_points
from tallyhouse.streaming.order_pickups import stream_order_pickups
from tallyhouse.streaming.runner_totals import stream_runner_totals


def loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's item count, points and latest purchase date."""
    return stream_points(spark, data_dir, generate_output_path(spark, "points-stream"))


def hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pizzas, orders and customised pizzas per one-hour tumbling window."""
    return stream_hourly_orders(
        spark, data_dir, generate_output_path(spark, "hourly-stream")
    )


def runner_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-sent rows and return each courier's runs, deliveries, distance, minutes and latest pickup."""
    return stream_runner_totals(
        spark, data_dir, generate_output_path(spark, "runner-stream")
    )


def order_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its delivered runs picked up within two hours, and calculate the wait time."""
    return stream_order_pickups(
        spark, data_dir, generate_output_path(spark, "pickup-stream")
    )


def current_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's current plan, previous plan and earliest start date."""
    return stream_current_plans(
        spark, data_dir, generate_output_path(spark, "plan-stream")
    ).drop("previous_date")
