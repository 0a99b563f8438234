"""Plan transitions and survival analysis."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_year
from tallyhouse.functions.numbers import coalesce_zero, percent
from tallyhouse.operators.joins import list_join
from tallyhouse.operators.recency import latest_day
from tallyhouse.operators.relational import filter_not_null
from tallyhouse.operators.subscriptions.history import (
    PRO_MONTHLY,
    TRIAL,
    customer_history_window,
    is_plan,
    join_plan_names,
    build_plan_periods,
    get_deduplicated_events,
    count_event_transitions,
    get_valid_changes,
)
from tallyhouse.operators.subscriptions.signups import count_customers

BASIC_MONTHLY_ID = 1


def count_plans_after_trial(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the plans that directly follow a trial, as counts and as percentages of all customers."""
    transitions = count_event_transitions(
        join_plan_names(subscriptions, plans), "start_date", "plan_id", "plan_name"
    )
    return (
        transitions.filter(is_plan(TRIAL) & F.col("next.plan_name").isNotNull())
        .groupBy(F.col("next.plan_name").alias("nxt_plan"))
        .agg(F.sum("times").alias("nxt_plan_count"))
        .withColumn(
            "nxt_plan_pct",
            percent(F.col("nxt_plan_count"), count_customers(subscriptions).scalar()),
        )
    )


def count_downgrades(
    subscriptions: DataFrame,
    plans: DataFrame,
    year: int = 2020,
    from_plan: str = PRO_MONTHLY,
    to_plan_id: int = BASIC_MONTHLY_ID,
) -> DataFrame:
    """Count the customers who switched directly from ``from_plan`` to ``to_plan_id`` during ``year``."""
    return (
        count_event_transitions(
            filter_not_null(subscriptions, "customer_id"), "start_date", "plan_id"
        )
        .filter(
            (F.col("next.plan_id") == to_plan_id)
            & in_year(F.col("next.start_date"), year)
        )
        .transform(list_join, plans.filter(is_plan(from_plan)), "plan_id", "semi")
        .agg(F.count_distinct("customer_id").alias("customer_count"))
    )


def downgrades_in_plan_order(
    subscriptions: DataFrame,
    plans: DataFrame,
    until: date = date(2020, 12, 31),
    from_plan: str = PRO_MONTHLY,
) -> DataFrame:
    """For each plan, count customers for whom it follows, in plan id order, a ``from_plan`` row dated up to ``until``.

    This is the standard report's downgrade metric. Because rows are ordered by id rather than by date, it is always 0
    for plans with a lower id than ``from_plan``. Use :func:`count_downgrades` for chronological transitions.
    """
    customer_counts = (
        count_event_transitions(
            filter_not_null(subscriptions, "customer_id", "plan_id"),
            "plan_id",
            "start_date",
        )
        .filter(F.col("start_date") <= until)
        .transform(list_join, plans.filter(is_plan(from_plan)), "plan_id", "semi")
        .groupBy(F.col("next.plan_id").alias("to_plan_id"))
        .agg(F.count_distinct("customer_id").alias("customers"))
    )
    target_plans = (
        filter_not_null(plans, "plan_id")
        .select(F.col("plan_id").alias("to_plan_id"))
        .distinct()
    )
    return target_plans.join(customer_counts, "to_plan_id", "left").select(
        "to_plan_id", coalesce_zero("customers").alias("customer_count")
    )


def summarize_plan_transitions(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Summarize transitions between deduplicated events by source and target plan.

    Returns the transition count, distinct customers, share of the source plan's transitions, and mean and median days
    on the source plan. The median is exact: it is computed from a histogram with at most one row per duration in days.
    """
    transition_keys = ("from_plan_id", "to_plan_id")
    transitions = get_deduplicated_events(subscriptions, plans).select(
        "customer_id",
        F.col("plan_id").alias("from_plan_id"),
        F.lead("plan_id").over(customer_history_window()).alias("to_plan_id"),
        F.datediff(
            F.lead("start_date").over(customer_history_window()), "start_date"
        ).alias("stay"),
    )
    histogram = (
        filter_not_null(transitions, "to_plan_id")
        .withColumn(
            "occurrence",
            F.row_number().over(
                Window.partitionBy("customer_id", *transition_keys).orderBy("stay")
            ),
        )
        .groupBy(*transition_keys, "stay")
        .agg(
            F.count("*").alias("cases"),
            F.count_if(F.col("occurrence") == 1).alias("first_cases"),
        )
    )
    summary = histogram.groupBy(*transition_keys).agg(
        F.sum("cases").alias("moves"),
        F.sum("first_cases").alias("customers"),
        (F.sum(F.col("stay") * F.col("cases")) / F.sum("cases")).alias("avg_days"),
        F.percentile("stay", 0.5, F.col("cases")).alias("median_days"),
    )
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("from_plan_id"))
    return summary.select(
        *transition_keys,
        "moves",
        "customers",
        share.alias("share"),
        "avg_days",
        "median_days"
    )


def plan_survival(
    subscriptions: DataFrame, plans: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Estimate each plan's Kaplan-Meier curve: the probability that a period outlasts each completed duration.

    The mean of completed periods is biased low, because long periods are the most likely to still be open. Open periods
    are therefore right-censored: they count as ``at_risk`` up to their duration on ``as_of``, and later events are
    ignored. ``as_of`` defaults to the latest event date, excluding outliers.
    """
    cutoff_date = F.lit(
        as_of or latest_day(get_valid_changes(subscriptions, plans), "start_date")
    ).cast("date")
    duration_counts = (
        build_plan_periods(
            get_deduplicated_events(
                subscriptions.filter(F.col("start_date") <= cutoff_date), plans
            )
        )
        .withColumn(
            "days", F.datediff(F.coalesce("valid_to", cutoff_date), "valid_from")
        )
        .groupBy("plan_id", "days")
        .agg(F.count("*").alias("periods"), F.count("valid_to").alias("ended"))
    )
    plan_window = Window.partitionBy("plan_id")
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        plan_window.orderBy("days")
    )
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("periods").over(plan_window.orderBy(F.desc("days")))
        )
        .filter(F.col("ended") > 0)
        .select("plan_id", "days", "at_risk", "ended", survival.alias("survival"))
    )
