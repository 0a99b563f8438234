"""Customer product preferences and menu performance metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.operators.joins import list_join, skew_join, task_count
from tallyhouse.operators.loyalty.activity import first_join_dates, priced_purchases
from tallyhouse.operators.relational import (
    filter_not_null,
    prepend_key_hash,
    count_by_keys,
)


def first_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the products each customer bought on their first purchase date, one row per purchase.

    The first date is determined before joining to the menu, and null dates sort first.
    """
    first_date = F.when(
        F.bool_and(F.col("order_date").isNotNull()), F.min("order_date")
    )
    first_dates = purchases.groupBy("customer_id").agg(first_date.alias("order_date"))
    first_purchases = skew_join(
        purchases, first_dates, "customer_id", "order_date", match_nulls=True
    )
    return list_join(first_purchases, menu, "product_id").select(
        "customer_id", "order_date", "product_name"
    )


def best_seller_by_customer(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Count each customer's purchases of the overall best-selling product, breaking ties by lowest product ID."""
    product_counts = count_by_keys(
        filter_not_null(purchases, "product_id"), "product_id"
    )
    best_seller = (
        product_counts.orderBy(F.desc("copies"), "product_id")
        .limit(1)
        .select("product_id")
        .scalar()
    )
    is_best_seller = F.col("product_id") == best_seller
    counts_by_customer = count_by_keys(
        purchases.filter(is_best_seller), "customer_id", "product_id"
    )
    product_names = count_by_keys(menu, "product_id", "product_name", name="listings")
    return list_join(counts_by_customer, product_names, "product_id").select(
        "customer_id",
        "product_id",
        "product_name",
        (F.col("copies") * F.col("listings")).alias("purchase_count"),
    )


def favourite_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most-bought products, ties included, labelled like ``ramen (3 times)``."""
    label = F.format_string(
        "%s (%d times)", F.coalesce("product_name", F.lit("")), "copies"
    ).alias("most_popular_item")
    favourites = (
        count_by_keys(
            filter_not_null(purchases, "product_id"), "customer_id", "product_id"
        )
        .withColumn(
            "most",
            F.max("copies").over(Window.partitionBy(prepend_key_hash("customer_id"))),
        )
        .filter(F.col("copies") == F.col("most"))
    )
    return list_join(favourites, menu, "product_id").select(
        "customer_id", "product_id", label
    )


def menu_performance(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each product's monthly volume, revenue, distinct buyers, member sales, revenue share and revenue rank."""
    # The distinct buyer count holds state for almost every purchase in a task, even when the members table is small.
    signups = first_join_dates(members)
    tasks = task_count(purchases)
    enriched = skew_join(
        filter_not_null(purchases, "order_date"),
        signups,
        "customer_id",
        how="left",
        tasks=tasks,
    )
    monthly_sales = enriched.groupBy(
        F.trunc("order_date", "month").alias("month"), "product_id"
    ).agg(
        F.count("*").alias("sold"),
        F.count_distinct("customer_id").alias("buyers"),
        F.count_if(F.col("order_date") >= F.col("join_date")).alias("sold_to_members"),
    )
    rank_window = Window.partitionBy("month").orderBy(F.desc("revenue"))
    month_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        priced_purchases(monthly_sales, menu)
        .withColumn("revenue", F.col("sold") * coalesce_zero("spend"))
        .select(
            "month",
            "product_id",
            (F.col("sold") * F.col("items")).alias("item_count"),
            "revenue",
            "buyers",
            (F.col("sold_to_members") * F.col("items")).alias("member_items"),
            F.try_divide("revenue", F.sum("revenue").over(month_window)).alias(
                "revenue_share"
            ),
            F.rank().over(rank_window).alias("revenue_rank"),
        )
    )
