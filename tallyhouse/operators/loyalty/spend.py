"""Customer spend metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators.loyalty.activity import (
    customer_days,
    flag_members,
    priced_purchases,
    future_signups,
)
from tallyhouse.operators.relational import filter_not_null


def calculate_total_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Calculate each customer's total spend on products that are on the menu."""
    return (
        priced_purchases(purchases, menu)
        .groupBy("customer_id")
        .agg(F.sum("spend").alias("total_amount_spent"))
    )


def calculate_spend_before_joining(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Sum each member's items and spend strictly before joining, counting a purchase once per later sign-up."""
    daily_activity = customer_days(purchases, menu, members).withColumn(
        "later_signups", future_signups()
    )
    return (
        daily_activity.filter((F.col("items") > 0) & (F.col("later_signups") > 0))
        .groupBy("customer_id")
        .agg(
            F.sum(F.col("items") * F.col("later_signups")).alias("total_items"),
            F.sum(F.col("spend") * F.col("later_signups")).alias("total_amount_spent"),
        )
    )


def assign_spend_deciles(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Return each customer's total spend, membership flag and spend decile from 1 (lowest) to 10.

    To avoid a global sort, the nine decile boundaries come from a mergeable quantile sketch with a relative rank error
    of at most ``1 / accuracy``. Customers with equal spend share a decile.
    """
    customer_spend = (
        priced_purchases(filter_not_null(purchases, "customer_id"), menu)
        .groupBy("customer_id")
        .agg(total("spend").alias("total_amount_spent"))
    )
    total_spend = F.col("total_amount_spent")
    cutoffs = customer_spend.agg(
        F.percentile_approx(total_spend, [i / 10 for i in range(1, 10)], accuracy)
    ).scalar()
    decile = F.size(F.filter("cuts", lambda cutoff: cutoff < total_spend)) + 1
    return (
        flag_members(customer_spend, members)
        .withColumn("cuts", cutoffs)
        .withColumn("decile", decile)
        .drop("cuts")
    )
