"""Subscription payment schedules and recurring revenue."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import epoch_month, month_start
from tallyhouse.functions.numbers import int_div, coalesce_zero, total
from tallyhouse.operators.joins import list_join
from tallyhouse.operators.relational import fill_missing_months
from tallyhouse.operators.subscriptions.history import (
    customer_history_window,
    build_plan_periods,
    get_deduplicated_events,
)


def get_billing_terms(plan_prices: DataFrame) -> DataFrame:
    """Return ``price_cents`` and ``billing_months`` for each paid plan.

    If a plan has several prices, keep the highest, breaking ties by the shortest billing period.
    """
    dedup_window = Window.partitionBy("plan_id").orderBy(
        F.desc("price_cents"), "billing_months"
    )
    return (
        plan_prices.filter((F.col("price_cents") > 0) & (F.col("billing_months") > 0))
        .withColumn("preference", F.row_number().over(dedup_window))
        .filter(F.col("preference") == 1)
        .select(
            "plan_id",
            F.col("price_cents").cast("bigint"),
            F.col("billing_months").cast("bigint"),
        )
    )


def build_payment_schedule(
    subscriptions: DataFrame,
    plans: DataFrame,
    plan_prices: DataFrame,
    through: date = date(2022, 6, 30),
) -> DataFrame:
    """Return all payments due on or before ``through``, numbered per customer, without proration or refunds.

    A payment is due when a customer changes to a paid plan, and a renewal after each billing period until they change
    again. Renewals are anchored to the start date, so 31 January renews on 28 February and then on 31 March.
    """
    events = get_deduplicated_events(
        subscriptions.filter(F.col("start_date") <= through), plans
    )
    is_change = ~F.col("plan_id").eqNullSafe(
        F.lag("plan_id").over(customer_history_window())
    )
    periods = build_plan_periods(
        events.withColumn("is_change", is_change).filter("is_change")
    )

    first_day = F.col("valid_from")
    last_day = F.coalesce(F.date_sub("valid_to", 1), F.lit(through))
    max_renewals = int_div(
        epoch_month(last_day) - epoch_month(first_day), F.col("billing_months")
    )
    return (
        list_join(periods, get_billing_terms(plan_prices), "plan_id")
        .withColumn("renewal", F.explode(F.sequence(F.lit(0), max_renewals)))
        .withColumn(
            "payment_date",
            F.add_months(
                first_day, (F.col("renewal") * F.col("billing_months")).cast("int")
            ),
        )
        .filter(F.col("payment_date") <= last_day)
        .select(
            "customer_id",
            "payment_date",
            "plan_id",
            F.col("price_cents").alias("amount_cents"),
            F.row_number()
            .over(Window.partitionBy("customer_id").orderBy("payment_date"))
            .alias("payment_no"),
            (F.col("renewal") > 0).alias("is_renewal"),
        )
    )


def calculate_monthly_revenue(
    subscriptions: DataFrame, plans: DataFrame, plan_prices: DataFrame
) -> DataFrame:
    """Calculate paying customers, monthly recurring revenue (MRR) and MRR movements at each month end.

    A plan's rate is its price per month, rounded half up. A movement is ``new`` if the previous rate is 0, ``churned``
    if the new rate is 0, and otherwise ``upgraded`` or ``downgraded`` depending on whether the plan id increased. Only
    deltas are aggregated, which avoids generating a row per customer and month.
    """
    month = F.col("month_no")
    rate = F.col("rate")
    plan_id = F.col("plan_id")
    billing_months = F.col("billing_months")
    month_end_rates = (
        get_deduplicated_events(subscriptions, plans)
        .withColumn("month_no", epoch_month(F.col("start_date")))
        .withColumn(
            "closes_month",
            ~F.lead(month).over(customer_history_window()).eqNullSafe(month),
        )
        .filter("closes_month")
        .transform(list_join, get_billing_terms(plan_prices), "plan_id", "left")
        .withColumn(
            "rate",
            coalesce_zero(
                int_div(2 * F.col("price_cents") + billing_months, 2 * billing_months)
            ),
        )
        .withColumns(
            {
                "old_rate": F.lag(rate, 1, 0).over(customer_history_window()),
                "old_plan": F.lag(plan_id).over(customer_history_window()),
            }
        )
    )
    is_paying = rate > 0
    was_paying = F.col("old_rate") > 0
    movement_conditions = {
        "new_cents": ~was_paying,
        "upgraded_cents": was_paying & is_paying & (plan_id > F.col("old_plan")),
        "downgraded_cents": was_paying & is_paying & (plan_id < F.col("old_plan")),
        "churned_cents": ~is_paying,
    }
    monthly_deltas = month_end_rates.groupBy(F.lit("all").alias("business"), month).agg(
        (F.count_if(is_paying) - F.count_if(was_paying)).alias("net_customers"),
        *(
            total(F.when(condition, rate - F.col("old_rate"))).alias(name)
            for name, condition in movement_conditions.items()
        ),
    )
    # A single-partition window is safe here because there is only one row per calendar month.
    cumulative_window = Window.partitionBy("business").orderBy(month)
    return fill_missing_months(
        monthly_deltas, "business", ["net_customers", *movement_conditions]
    ).select(
        F.last_day(month_start(month)).alias("month_end"),
        F.sum("net_customers").over(cumulative_window).alias("paying_customers"),
        F.sum(sum(map(F.col, movement_conditions)))
        .over(cumulative_window)
        .alias("revenue_cents"),
        *movement_conditions,
    )
