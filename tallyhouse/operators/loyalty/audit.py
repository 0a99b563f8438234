"""Data quality checks for issues that silently affect the restaurant report.

The report does not validate its input: a purchase with no menu match earns nothing, and a duplicate menu row or
sign-up double-counts the purchases that it matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.loyalty.activity import priced_purchases
from tallyhouse.operators.quality import (
    build_quality_report,
    count_nulls,
    count_duplicates,
)
from tallyhouse.operators.relational import union_by_name


def restaurant_audit(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Count missing values, unknown products and duplicate IDs in the three restaurant tables."""
    menu_match_count = F.col("items")
    purchases_report = build_quality_report(
        priced_purchases(purchases, menu, how="left"),
        F.count("*"),
        purchase_without_customer=count_nulls("customer_id"),
        purchase_without_date=count_nulls("order_date"),
        purchase_off_menu=count_nulls("items"),
        purchase_without_price=F.count_if(
            menu_match_count.isNotNull() & F.col("spend").isNull()
        ),
        purchase_of_repeated_dish=F.count_if(menu_match_count > 1),
    )
    menu_report = build_quality_report(
        menu, F.count("*"), repeated_dish=count_duplicates("product_id")
    )
    members_report = build_quality_report(
        members,
        F.count("*"),
        signup_without_customer=count_nulls("customer_id"),
        signup_without_date=count_nulls("join_date"),
        repeated_signup=count_duplicates("customer_id"),
    )
    return union_by_name(purchases_report, menu_report, members_report)
