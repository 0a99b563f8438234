"""Purchases and sign-ups aggregated to one row per customer and day.

Comparing purchase dates with join dates directly requires a many-to-many join of each customer's purchases and
sign-ups. Instead, both are unioned into one timeline, and window functions count the sign-ups before or after each
day. This limits each window partition to one row per day, even for very active customers.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators.joins import list_join
from tallyhouse.operators.relational import filter_not_null, union_by_name


def priced_purchases(
    purchases: DataFrame,
    menu: DataFrame,
    bonus_product: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Enrich each purchase with ``items``, ``spend`` and ``bonus_spend`` from the menu.

    A product listed twice counts as two items at the sum of both prices. ``spend`` is null without a known price, and
    ``bonus_spend`` is the portion spent on ``bonus_product``. ``how="left"`` keeps purchases with no menu match.
    """
    prices = menu.groupBy("product_id").agg(
        F.count("*").alias("items"),
        F.sum("price").alias("spend"),
        total(
            F.when(F.col("product_name") == F.lit(bonus_product), F.col("price"))
        ).alias("bonus_spend"),
    )
    return list_join(purchases, prices, "product_id", how)


def first_join_dates(members: DataFrame) -> DataFrame:
    """Return one row per member with their earliest ``join_date``, which is null if no date is known."""
    return (
        filter_not_null(members, "customer_id")
        .groupBy("customer_id")
        .agg(F.min("join_date").alias("join_date"))
    )


def flag_members(customers: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``is_member`` to a customer-level DataFrame: true if the customer has any sign-up, even an undated one."""
    member_flags = (
        members.select("customer_id").distinct().withColumn("is_member", F.lit(True))
    )
    return customers.join(member_flags, "customer_id", "left").fillna(
        {"is_member": False}
    )


def customer_days(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    bonus_product: str | None = None,
) -> DataFrame:
    """Aggregate purchases and sign-ups by ``customer_id`` and ``day``, grouping undated records under a null day.

    ``visited`` flags days with any purchase, on the menu or not. ``items``, ``spend`` and ``bonus_spend`` are summed
    from :func:`priced_purchases`, and ``signups`` counts the day's ``members`` rows. The result is partitioned by
    customer, so downstream per-customer windows and aggregations need no further shuffle.
    """
    purchase_events = priced_purchases(
        purchases, menu, bonus_product, how="left"
    ).select(
        "customer_id",
        F.col("order_date").alias("day"),
        F.lit(False).alias("signup"),
        "items",
        "spend",
        "bonus_spend",
    )
    signup_events = filter_not_null(members, "customer_id").select(
        "customer_id", F.col("join_date").alias("day"), F.lit(True).alias("signup")
    )
    return (
        union_by_name(purchase_events, signup_events)
        .groupBy("customer_id", "day")
        .agg(
            F.bool_or(~F.col("signup")).alias("visited"),
            total("items").alias("items"),
            F.sum("spend").alias("spend"),
            total("bonus_spend").alias("bonus_spend"),
            F.count_if("signup").alias("signups"),
        )
        .repartition("customer_id")
        # Store the sort keys as columns rather than expressions so all customer windows can share one sort.
        .withColumns(
            {"customer_hash": F.xxhash64("customer_id"), "day_no": F.unix_date("day")}
        )
    )


def customer_window() -> WindowSpec:
    """Return a per-customer window over :func:`customer_days`, ordered by date, with range frames measured in days.

    See :func:`~tallyhouse.operators.relational.prepend_key_hash` for why the hash is the first partition key.
    """
    return Window.partitionBy("customer_hash", "customer_id").orderBy("day_no")


def _unbounded_customer_window() -> WindowSpec:
    return customer_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def first_join_date() -> Column:
    """Return the customer's earliest sign-up date, or null if there is none."""
    return F.min(F.when(F.col("signups") > 0, F.col("day"))).over(
        _unbounded_customer_window()
    )


def total_signups() -> Column:
    """Count the customer's sign-ups, including undated ones."""
    return F.sum("signups").over(_unbounded_customer_window())


def signups_to_date(lookback_days: int | None = None) -> Column:
    """Count dated sign-ups up to and including the row's day, optionally limited to the last ``lookback_days`` days."""
    frame_start = (
        Window.unboundedPreceding if lookback_days is None else 1 - lookback_days
    )
    dated_signups = F.when(F.col("day").isNotNull(), F.col("signups")).otherwise(0)
    return F.sum(dated_signups).over(
        customer_window().rangeBetween(frame_start, Window.currentRow)
    )


def future_signups() -> Column:
    """Count sign-ups strictly after the row's day, returning 0 for undated purchases."""
    cumulative_signups = F.sum("signups").over(customer_window())
    return F.when(
        F.col("day").isNotNull(), total_signups() - cumulative_signups
    ).otherwise(0)
