"""Customer and signup counts by plan and period."""

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_year
from tallyhouse.operators.subscriptions.history import (
    PRO_ANNUAL,
    TRIAL,
    is_plan,
    join_plan_names,
)


def count_customers(subscriptions: DataFrame) -> DataFrame:
    """Count all-time distinct customers, regardless of plan."""
    return subscriptions.agg(F.count_distinct("customer_id").alias("total_customers"))


def count_trials_by_month(
    subscriptions: DataFrame,
    plans: DataFrame,
    by: Literal["month_of_year", "month_start"] = "month_of_year",
    plan: str = TRIAL,
) -> DataFrame:
    """Count starts of ``plan`` by month of year (summed across years) or by month start date."""
    month = {
        "month_of_year": F.month("start_date"),
        "month_start": F.trunc("start_date", "month"),
    }[by]
    starts = join_plan_names(subscriptions, plans).filter(is_plan(plan))
    return starts.groupBy(month.alias("month")).agg(
        F.count("customer_id").alias("count_trial_plan")
    )


def events_since(
    subscriptions: DataFrame, plans: DataFrame, since: date = date(2021, 1, 1)
) -> DataFrame:
    """Count starts of each plan on or after ``since``, sorted by plan id."""
    return (
        join_plan_names(subscriptions.filter(F.col("start_date") >= since), plans)
        .groupBy("plan_id", "plan_name")
        .agg(F.count("customer_id").alias("count_event"))
        .orderBy("plan_id", "plan_name")
    )


def count_annual_upgrades(
    subscriptions: DataFrame, plans: DataFrame, year: int = 2020, plan: str = PRO_ANNUAL
) -> DataFrame:
    """Count the customers who started ``plan`` during ``year``, regardless of their previous plan."""
    starts = join_plan_names(
        subscriptions.filter(in_year(F.col("start_date"), year)), plans
    ).filter(is_plan(plan))
    return starts.agg(F.count_distinct("customer_id").alias("customer_count"))
