"""All per-customer metrics for the standard report, computed in a single pass over purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators.loyalty.activity import (
    customer_days,
    total_signups,
    future_signups,
)
from tallyhouse.operators.loyalty.points import (
    STANDARD_RULES,
    PointsRules,
    points_on_all_cards,
)


def customer_summary(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    month: int = 1,
    rules: PointsRules = STANDARD_RULES,
) -> DataFrame:
    """Summarize visits, items, spend and points for each customer with a purchase.

    Includes overall totals, totals before joining and member totals for ``month``. Counts default to 0, and sums
    without a known price are null.
    """
    daily_activity = customer_days(
        purchases, menu, members, rules.bonus_product
    ).withColumns(
        {
            "cards": total_signups(),
            "later_signups": future_signups(),
            "card_points": points_on_all_cards(rules),
        }
    )
    items = F.col("items")
    later_signups = F.col("later_signups")
    is_member_month = (F.month("day") == month) & (F.col("cards") > 0)
    return (
        daily_activity.filter("visited")
        .groupBy("customer_id")
        .agg(
            F.count("day").alias("days_visited"),
            F.sum(items).alias("total_items"),
            F.sum("spend").alias("total_amount_spent"),
            F.sum(rules.everyday_points()).alias("total_points"),
            F.sum(items * later_signups).alias("items_before_joining"),
            F.sum(F.when(later_signups > 0, F.col("spend") * later_signups)).alias(
                "spent_before_joining"
            ),
            total(F.when(is_member_month, items)).alias("member_items_in_month"),
            F.sum(F.when(is_member_month, F.col("card_points"))).alias(
                "member_points_in_month"
            ),
        )
    )
