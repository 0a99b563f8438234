"""Frequent itemset mining for dishes purchased in the same visit."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import list_join
from tallyhouse.operators.relational import (
    filter_not_null,
    prepend_key_hash,
    union_by_name,
    count_by_keys,
)
from tallyhouse.sources.files import stored


def frequent_baskets(
    purchases: DataFrame, min_support: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Return all itemsets of two or more products that meet ``min_support``, with exact basket counts.

    A basket is one customer's purchases on one day. Each pass over the distinct baskets grows itemsets by one product.
    Only the frequent itemsets in a basket are extended, and counts are pre-aggregated before the shuffle.
    """
    visit_keys = ("customer_id", "order_date")
    sorted_products = F.sort_array(F.collect_set("product_id")).alias("later_products")
    visits = (
        filter_not_null(purchases, *visit_keys, "product_id")
        .groupBy(prepend_key_hash(*visit_keys))
        .agg(sorted_products)
    )
    baskets = stored(count_by_keys(visits, "later_products"), "baskets")
    basket_count = baskets.agg(F.sum("copies")).first()[0] or 1
    min_baskets = math.ceil(basket_count * min_support)

    projected_baskets = baskets.withColumn("prefix", F.array().cast("array<bigint>"))
    levels = []
    while True:
        levels.append(
            stored(
                _frequent_extensions(projected_baskets, min_baskets), "frequent-sets"
            )
        )
        if levels[-1].isEmpty():
            break
        projected_baskets = _extend_prefixes(projected_baskets, levels[-1])

    itemset = F.array_append("prefix", F.col("product_id"))
    return (
        union_by_name(*levels)
        .filter(F.size("prefix") > 0)
        .select(
            F.array_join(itemset.cast("array<string>"), ",").alias("product_ids"),
            F.size(itemset).alias("set_size"),
            "baskets",
            (F.col("baskets") / basket_count).alias("support"),
        )
    )


def _frequent_extensions(projected_baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return the one-product prefix extensions that occur in at least ``min_baskets`` baskets.

    The input has one row per basket and frequent ``prefix`` in it, with the product ids that sort after the prefix.
    """
    return (
        projected_baskets.select(
            "prefix", F.explode("later_products").alias("product_id"), "copies"
        )
        .groupBy("prefix", "product_id")
        .agg(F.sum("copies").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )


def _extend_prefixes(
    projected_baskets: DataFrame, frequent_extensions: DataFrame
) -> DataFrame:
    """Extend each prefix by one frequent product and prune infrequent products.

    Pruning is safe because a product that is infrequent for a prefix is infrequent for any extension of that prefix.
    """
    extensions_by_prefix = frequent_extensions.groupBy("prefix").agg(
        F.collect_list("product_id").alias("followers")
    )
    suffix = F.col("later_products")
    return (
        list_join(
            projected_baskets.filter(F.size(suffix) > 1), extensions_by_prefix, "prefix"
        )
        .select(
            "prefix",
            F.array_intersect(suffix, "followers").alias("later_products"),
            "copies",
        )
        .select("*", F.posexplode(suffix).alias("position", "product_id"))
        .select(
            F.array_append("prefix", F.col("product_id")).alias("prefix"),
            F.slice(suffix, F.col("position") + 2, F.size(suffix)).alias(
                "later_products"
            ),
            "copies",
        )
    )
