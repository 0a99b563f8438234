"""Raw and deduplicated views of each customer's plan changes.

The standard report counts raw rows, including duplicates (:func:`join_plan_names`, :func:`count_event_transitions`).
The lifecycle analyses use one plan per customer and day (:func:`get_deduplicated_events`, :func:`build_plan_periods`).
Both aggregate duplicates before applying any window, so a window partition is bounded by the number of distinct dates
and plans rather than by the customer's row count.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.joins import list_join
from tallyhouse.operators.relational import filter_not_null, count_by_keys

# Plan names that the business logic depends on.
TRIAL = "trial"
PRO_MONTHLY = "pro monthly"
PRO_ANNUAL = "pro annual"
CHURN = "churn"


def is_plan(name: str) -> Column:
    """Return whether a row's ``plan_name`` exactly matches ``name``."""
    return F.col("plan_name") == name


def join_plan_names(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Add ``plan_name`` to each plan change, dropping changes to unknown plans."""
    return list_join(subscriptions, plans, "plan_id")


def count_event_transitions(events: DataFrame, *order_by: str) -> DataFrame:
    """Count how many ``times`` each distinct event is directly followed by ``next``, a struct of ``order_by`` columns.

    Equivalent to ``lead`` over each customer's events, but computed on distinct rows: of ``n`` identical events,
    ``n - 1`` are followed by a duplicate and one by the next distinct event. ``next`` is null on exactly one row per
    customer.
    """
    event = F.struct(*order_by)
    window = Window.partitionBy("customer_id").orderBy(*order_by)
    transitions = F.array(
        F.struct(event.alias("next"), (F.col("copies") - 1).alias("times")),
        F.struct(F.col("following").alias("next"), F.lit(1).alias("times")),
    )
    return (
        count_by_keys(events, "customer_id", *order_by)
        .withColumn("following", F.lead(event).over(window))
        .select("customer_id", *order_by, F.inline(transitions))
        .filter(F.col("times") > 0)
    )


def get_valid_changes(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the rows that have a customer id, a start date and a known plan."""
    return list_join(
        filter_not_null(subscriptions, "customer_id", "start_date"),
        plans,
        "plan_id",
        "semi",
    )


def deduplicate_daily_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by customer and day, keeping the highest plan id."""
    return changes.groupBy("customer_id", "start_date").agg(
        F.max("plan_id").alias("plan_id")
    )


def get_deduplicated_events(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return valid plan changes, deduplicated to one per customer and day."""
    return deduplicate_daily_changes(get_valid_changes(subscriptions, plans))


def customer_history_window() -> WindowSpec:
    """Return a window over each customer's deduplicated events, ordered by start date."""
    return Window.partitionBy("customer_id").orderBy("start_date")


def build_plan_periods(events: DataFrame) -> DataFrame:
    """Convert deduplicated events to SCD Type 2 periods. ``valid_to`` is exclusive, and null for the current period."""
    valid_to = F.lead("start_date").over(customer_history_window())
    return events.select(
        "customer_id",
        F.col("start_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        "plan_id",
        valid_to.isNull().alias("is_current"),
    )


def get_events_with_churn_flag(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the same rows as :func:`get_deduplicated_events`, with an added ``is_churn`` flag."""
    churn_flags = plans.groupBy("plan_id").agg(
        (F.count_if(is_plan(CHURN)) > 0).alias("is_churn")
    )
    return (
        list_join(
            filter_not_null(subscriptions, "customer_id", "start_date"),
            churn_flags,
            "plan_id",
        )
        .groupBy("customer_id", "start_date")
        .agg(
            F.max("plan_id").alias("plan_id"),
            F.max_by("is_churn", "plan_id").alias("is_churn"),
        )
    )
