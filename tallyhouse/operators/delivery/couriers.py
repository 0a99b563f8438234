"""Courier sign-up and delivery reliability metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import week_of_year, week_since
from tallyhouse.functions.numbers import int_div, total
from tallyhouse.operators.delivery.cleaning import clean_runs, is_delivered
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.relational import (
    filter_not_null,
    union_by_name,
    count_by_keys,
)
from tallyhouse.operators.totals import rank_by_count


def weekly_signups(runners: DataFrame, first_weekday: str = "Friday") -> DataFrame:
    """Count sign-ups per week of the year, combining the same week number across years."""
    return _count_signups_by_week(
        runners, week_of_year(F.col("registration_date"), first_weekday)
    )


def weekly_signups_since(
    runners: DataFrame, anchor: date = date(2021, 1, 1)
) -> DataFrame:
    """Count sign-ups per seven-day period. Week 1 starts on ``anchor`` and numbering continues across years."""
    return _count_signups_by_week(
        runners, week_since(F.col("registration_date"), anchor)
    )


def _count_signups_by_week(runners: DataFrame, week: Column) -> DataFrame:
    return runners.groupBy(week.alias("signup_week")).agg(
        F.count("runner_id").alias("runners_count")
    )


def successes_by_runner(runs: DataFrame) -> DataFrame:
    """Count delivered runs per courier; couriers with only cancellations get 0."""
    return runs.groupBy("runner_id").agg(
        F.count_if(is_delivered()).alias("successful_orders_count")
    )


def success_rate(runs: DataFrame) -> DataFrame:
    """Return each courier's assigned orders, delivered runs and success percentage, truncated to an integer."""
    assigned = F.count("order_id")
    delivered = F.count_if(is_delivered())
    return runs.groupBy("runner_id").agg(
        assigned.alias("total_deliveries_assigned"),
        delivered.alias("successful_deliveries"),
        int_div(delivered * 100, assigned).alias("successful_delivery_pct"),
    )


def runner_scorecard(
    runners: DataFrame, runner_orders: DataFrame, customer_orders: DataFrame
) -> DataFrame:
    """Return each courier's sign-up date, runs, pizzas, distance and rank by deliveries, even if idle or unregistered.

    Takes the raw courier feed because runs are deduplicated on their exact raw values, before cleaning.
    """
    runs = clean_runs(filter_not_null(runner_orders, "runner_id").distinct()).select(
        "runner_id", "order_id", "distance", is_delivered().alias("is_delivered")
    )
    order_sizes = count_by_keys(customer_orders, "order_id", name="pizzas")
    runs_with_sizes = skew_join(
        runs, order_sizes, "order_id", how="left", probe=runner_orders
    )
    delivered = F.col("is_delivered")
    totals = (
        union_by_name(filter_not_null(runners, "runner_id"), runs_with_sizes)
        .groupBy("runner_id")
        .agg(
            F.min("registration_date").alias("registration_date"),
            F.count(delivered).alias("runs"),
            F.count_if(delivered).alias("delivered"),
            total(F.when(delivered, F.col("pizzas"))).alias("pizzas_carried"),
            total(F.when(delivered, F.col("distance"))).alias("total_km"),
        )
    )
    return rank_by_count(totals, "delivered", "standing")


def cancellation_reasons(runs: DataFrame) -> DataFrame:
    """Return run count, courier count and share of cancellations per reason, normalizing case and whitespace."""
    cancelled = runs.filter(~is_delivered())
    reason = F.lower(F.trim(F.regexp_replace("cancellation", r"[ \t\r\n]+", " ")))
    return (
        cancelled.groupBy(reason.alias("reason"))
        .agg(F.count("*").alias("runs"), F.count_distinct("runner_id").alias("runners"))
        .withColumn("share", F.col("runs") / cancelled.agg(F.count("*")).scalar())
    )
