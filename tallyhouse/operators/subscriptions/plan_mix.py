"""Distribution of customers across plans."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import epoch_month, month_start
from tallyhouse.functions.numbers import percent
from tallyhouse.operators.joins import list_join
from tallyhouse.operators.relational import fill_missing_months, filter_not_null
from tallyhouse.operators.subscriptions.history import (
    customer_history_window,
    get_deduplicated_events,
    get_valid_changes,
)
from tallyhouse.operators.subscriptions.signups import count_customers


def plan_mix_at(
    subscriptions: DataFrame,
    plans: DataFrame,
    as_of: date = date(2020, 12, 31),
    inclusive: bool = False,
) -> DataFrame:
    """Count customers by their latest plan on ``as_of``, with the percentage of all-time customers, sorted by plan id.

    The standard report excludes customers who change plan on ``as_of`` itself. Set ``inclusive`` to count them under
    the new plan.
    """
    # Encode (date, plan id) as one numeric sort key to allow hash aggregation. A struct would make Spark sort all rows.
    sort_key = F.unix_date("start_date") * F.lit(Decimal(2**64)) + F.col("plan_id")
    latest_plans = (
        list_join(
            subscriptions.filter(F.col("start_date") <= as_of), plans, "plan_id", "semi"
        )
        .groupBy("customer_id")
        .agg(
            F.max("start_date").alias("start_date"),
            F.max_by("plan_id", sort_key).alias("plan_id"),
        )
    )
    if not inclusive:
        latest_plans = latest_plans.filter(F.col("start_date") < as_of)
    counts = latest_plans.groupBy("plan_id").agg(
        F.count("customer_id").alias("customer_count")
    )
    return (
        list_join(
            counts,
            plans.groupBy("plan_id").agg(F.max("plan_name").alias("plan_name")),
            "plan_id",
        )
        .select("plan_id", "plan_name", "customer_count")
        .withColumn(
            "customer_pct",
            percent(F.col("customer_count"), count_customers(subscriptions).scalar()),
        )
        .orderBy("plan_id", "plan_name")
    )


def calculate_monthly_plan_mix(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Count customers per plan at each month end, along with those gained and lost since the previous month.

    Only each customer's net plan change between month ends is counted. The customer count is the running sum of these
    changes per plan.
    """
    month = F.col("month_no")
    plan_id = F.col("plan_id")
    opening_plan = F.col("opening_plan")
    events = (
        get_deduplicated_events(subscriptions, plans)
        .withColumn("month_no", epoch_month(F.col("start_date")))
        .withColumns(
            {
                "closes_month": ~F.lead(month)
                .over(customer_history_window())
                .eqNullSafe(month),
                "carried_over": F.when(
                    F.lag(month).over(customer_history_window()) < month,
                    F.lag(plan_id).over(customer_history_window()),
                ),
            }
        )
        .withColumn(
            "opening_plan",
            F.last("carried_over", ignorenulls=True).over(customer_history_window()),
        )
    )
    plan_changed = F.col("closes_month") & ~plan_id.eqNullSafe(opening_plan)
    false_lit = F.lit(False)
    flow_entries = F.array(
        F.struct(plan_id, plan_changed.alias("arrives"), false_lit.alias("leaves")),
        F.struct(
            opening_plan.alias("plan_id"),
            false_lit.alias("arrives"),
            plan_changed.alias("leaves"),
        ),
    )
    flows = (
        filter_not_null(events.select(month, F.inline(flow_entries)), "plan_id")
        .groupBy(plan_id, month)
        .agg(F.count_if("arrives").alias("gained"), F.count_if("leaves").alias("lost"))
    )
    date_bounds = (
        get_valid_changes(subscriptions, plans)
        .agg(F.array(F.min("start_date"), F.max("start_date")))
        .scalar()
    )
    filled_flows = fill_missing_months(
        flows,
        "plan_id",
        ["gained", "lost"],
        epoch_month(date_bounds[0]),
        epoch_month(date_bounds[1]),
    )
    return filled_flows.select(
        F.last_day(month_start(month)).alias("month_end"),
        plan_id,
        F.sum(F.col("gained") - F.col("lost"))
        .over(Window.partitionBy(plan_id).orderBy(month))
        .alias("customers"),
        "gained",
        "lost",
    )
