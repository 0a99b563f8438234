"""Churn, retention and win-back metrics."""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import epoch_month, month_start
from tallyhouse.functions.numbers import int_div, percent
from tallyhouse.operators.relational import fill_missing_months
from tallyhouse.operators.subscriptions.history import (
    CHURN,
    TRIAL,
    customer_history_window,
    get_events_with_churn_flag,
    is_plan,
    join_plan_names,
    count_event_transitions,
)
from tallyhouse.sources.files import checkpoint_dataframe


def calculate_churn_rate(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return churn events as a count and as a percentage of customers with a known plan."""
    churn_count = F.sum(F.when(is_plan(CHURN), 1).otherwise(0))
    return join_plan_names(subscriptions, plans).agg(
        churn_count.alias("churn_count"),
        percent(churn_count, F.count_distinct("customer_id")).alias("churn_pct"),
    )


def calculate_churn_after_trial(
    subscriptions: DataFrame,
    plans: DataFrame,
    rounding: Literal["down", "nearest"] = "down",
) -> DataFrame:
    """Return direct trial-to-churn transitions as a count and an integer percentage of customers with a known plan."""
    transitions = count_event_transitions(
        join_plan_names(subscriptions, plans), "start_date", "plan_id", "plan_name"
    )
    churn_count = F.sum(
        F.when(
            is_plan(TRIAL) & (F.col("next.plan_name") == CHURN), F.col("times")
        ).otherwise(0)
    )
    customer_count = F.count(F.when(F.col("next").isNull(), F.col("customer_id")))
    pct_by_rounding = {
        "down": int_div(churn_count * 100, customer_count),
        "nearest": percent(churn_count, customer_count, 0).cast("bigint"),
    }
    return transitions.agg(
        churn_count.alias("churn_count"), pct_by_rounding[rounding].alias("churn_pct")
    )


def calculate_cohort_retention(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Calculate the share of each monthly cohort that is active (not churned) at each month end since it started.

    Each event changes its cohort's active customer count by +1, 0 or -1. Only these deltas are aggregated, which avoids
    generating a row per customer and month.
    """
    month = epoch_month(F.col("start_date"))
    active_flag = F.when(F.col("is_churn"), 0).otherwise(1)
    deltas = get_events_with_churn_flag(subscriptions, plans).select(
        F.first(month).over(customer_history_window()).alias("cohort"),
        month.alias("month_no"),
        (F.row_number().over(customer_history_window()) == 1).alias("is_first"),
        (active_flag - F.lag(active_flag, 1, 0).over(customer_history_window())).alias(
            "step"
        ),
    )
    monthly_deltas = deltas.groupBy("cohort", "month_no").agg(
        F.count_if("is_first").alias("new"), F.sum("step").alias("net")
    )
    monthly_deltas = checkpoint_dataframe(monthly_deltas)
    last_month = monthly_deltas.agg(F.max("month_no")).scalar()
    cumulative_window = Window.partitionBy("cohort").orderBy("month_no")
    cohort_size = F.sum("new").over(cumulative_window)
    active_customers = F.sum("net").over(cumulative_window)
    return fill_missing_months(
        monthly_deltas, "cohort", ["new", "net"], last=last_month
    ).select(
        month_start(F.col("cohort")).alias("cohort_month"),
        (F.col("month_no") - F.col("cohort")).alias("months_since"),
        cohort_size.alias("cohort_size"),
        active_customers.alias("active_customers"),
        (active_customers / cohort_size).alias("retention"),
    )


def summarize_winbacks(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Summarize departures, win-backs and average days to return, by churn month and previous plan.

    A departure is a deduplicated churn event that directly follows a non-churn plan. Consecutive churn events do not
    reset the days to return.
    """
    latest_first_window = Window.partitionBy("customer_id").orderBy(
        F.desc("start_date")
    )
    is_churn = F.col("is_churn")
    days_to_return = F.datediff("return_date", "start_date")
    return (
        get_events_with_churn_flag(subscriptions, plans)
        .withColumns(
            {
                "plan_left": F.lead(F.when(~is_churn, F.col("plan_id"))).over(
                    latest_first_window
                ),
                "return_date": F.min(F.when(~is_churn, F.col("start_date"))).over(
                    latest_first_window
                ),
            }
        )
        .filter(is_churn & F.col("plan_left").isNotNull())
        .groupBy(
            F.trunc("start_date", "month").alias("churn_month"),
            F.col("plan_left").alias("plan_id"),
        )
        .agg(
            F.count("*").alias("departures"),
            F.count(days_to_return).alias("returned"),
            (F.count(days_to_return) / F.count("*")).alias("return_rate"),
            F.avg(days_to_return).alias("avg_days_away"),
        )
    )
