"""Reward points."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import epoch_month, month_start
from tallyhouse.functions.numbers import total
from tallyhouse.operators.loyalty.activity import (
    customer_days,
    first_join_date,
    priced_purchases,
    total_signups,
    signups_to_date,
)
from tallyhouse.operators.relational import fill_missing_months, filter_not_null


@dataclass(frozen=True)
class PointsRules:
    """Rules for earning reward points.

    Each unit of spend earns ``rate`` points. ``multiplier`` applies to ``bonus_product``, and to every product during
    the ``welcome_days`` that start on the join date. The two bonuses do not stack.
    """

    rate: int = 10
    multiplier: int = 2
    bonus_product: str = "sushi"
    welcome_days: int = 7

    def __post_init__(self) -> None:
        if self.welcome_days < 1:
            raise ValueError(
                "the welcome period includes the join date, so welcome_days is at least 1"
            )

    def everyday_points(self) -> Column:
        """Return the points earned on a row's ``spend`` and ``bonus_spend`` outside the welcome period."""
        return (
            F.col("spend") + F.col("bonus_spend") * (self.multiplier - 1)
        ) * self.rate

    def welcome_points(self) -> Column:
        """Return the points earned on a row's ``spend`` during the welcome period."""
        return F.col("spend") * (self.multiplier * self.rate)


STANDARD_RULES = PointsRules()


def points(
    purchases: DataFrame, menu: DataFrame, rules: PointsRules = STANDARD_RULES
) -> DataFrame:
    """Calculate total points per customer, regardless of membership and excluding the welcome bonus."""
    return (
        priced_purchases(purchases, menu, rules.bonus_product)
        .groupBy("customer_id")
        .agg(F.sum(rules.everyday_points()).alias("total_points"))
    )


def points_in_month(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    month: int = 1,
    rules: PointsRules = STANDARD_RULES,
) -> DataFrame:
    """Calculate each member's points, including the welcome bonus, for purchases in ``month`` of any year."""
    return _calculate_member_points(
        purchases.filter(F.month("order_date") == month), menu, members, rules
    )


def points_balance(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    as_of: date = date(2021, 1, 31),
    rules: PointsRules = STANDARD_RULES,
) -> DataFrame:
    """Calculate each member's points, including the welcome bonus, for purchases on or before ``as_of``."""
    return _calculate_member_points(
        purchases.filter(F.col("order_date") <= as_of), menu, members, rules
    )


def points_on_all_cards(rules: PointsRules) -> Column:
    """Return a customer's daily points summed across all their sign-ups.

    Each sign-up earns points on every purchase, including earlier ones, and has its own welcome period.
    """
    recent_signups = signups_to_date(rules.welcome_days)
    return rules.welcome_points() * recent_signups + rules.everyday_points() * (
        total_signups() - recent_signups
    )


def _calculate_member_points(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, rules: PointsRules
) -> DataFrame:
    return (
        customer_days(
            filter_not_null(purchases, "customer_id"),
            menu,
            members,
            rules.bonus_product,
        )
        .withColumns({"cards": total_signups(), "points": points_on_all_cards(rules)})
        .filter((F.col("items") > 0) & (F.col("cards") > 0))
        .groupBy("customer_id")
        .agg(F.sum("points").alias("total_points"))
    )


def calculate_daily_points(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    rules: PointsRules = STANDARD_RULES,
) -> DataFrame:
    """Calculate ``items`` and ``points`` per customer and ``day``.

    Only the first sign-up, ``join_date``, starts a welcome period.
    """
    in_welcome_period = F.datediff("day", "join_date").between(
        0, rules.welcome_days - 1
    )
    points_earned = F.when(in_welcome_period, rules.welcome_points()).otherwise(
        rules.everyday_points()
    )
    return (
        customer_days(
            filter_not_null(purchases, "customer_id"),
            menu,
            members,
            rules.bonus_product,
        )
        .withColumn("join_date", first_join_date())
        .filter(F.col("items") > 0)
        .select(
            "customer_id", "join_date", "day", "items", points_earned.alias("points")
        )
    )


def build_monthly_statements(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    rules: PointsRules = STANDARD_RULES,
) -> DataFrame:
    """Return each member's items, points and running balance for every month from their first to last purchase."""
    monthly_totals = (
        filter_not_null(
            calculate_daily_points(
                filter_not_null(purchases, "order_date"), menu, members, rules
            ),
            "join_date",
        )
        .groupBy("customer_id", epoch_month(F.col("day")).alias("month_no"))
        .agg(F.sum("items").alias("item_count"), total("points").alias("points_earned"))
    )
    balance_window = Window.partitionBy("customer_id").orderBy("month_no")
    return fill_missing_months(
        monthly_totals, "customer_id", ["item_count", "points_earned"]
    ).select(
        "customer_id",
        month_start(F.col("month_no")).alias("month"),
        "item_count",
        "points_earned",
        F.sum("points_earned").over(balance_window).alias("balance"),
    )
