"""Pizza recipes, topping extras and exclusions."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import (
    canonical_integer,
    is_integer,
    list_ids,
    split_comma_list,
    parse_integer,
)
from tallyhouse.operators.delivery.cleaning import is_changed
from tallyhouse.operators.joins import list_join
from tallyhouse.operators.relational import filter_not_null, count_by_keys


def standard_ingredients(
    pizza_recipes: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Return each pizza's recipe as topping names in list order, dropping entries that match no known topping."""
    ordered_names = F.expr(
        "listagg(topping_name, ', ') WITHIN GROUP (ORDER BY position, topping_name)"
    )
    return (
        pizza_recipes.select(
            "pizza_id",
            F.posexplode(split_comma_list(F.col("toppings"))).alias(
                "position", "token"
            ),
        )
        .withColumn("topping_id", parse_integer(F.col("token")))
        .join(pizza_toppings, "topping_id")
        .join(pizza_names, "pizza_id")
        .groupBy("pizza_id", "pizza_name")
        .agg(ordered_names.alias("standard_ingredients"))
    )


def top_extra(
    items: DataFrame, pizza_toppings: DataFrame, by_id: bool = False
) -> DataFrame:
    """Return the most common extras, with ties. ``'6'``, ``' 6'`` and ``'06'`` are distinct unless ``by_id``."""
    return _most_frequent_toppings(items, "extras", pizza_toppings, by_id).toDF(
        "most_used_extra", "times_used_as_extra"
    )


def top_exclusion(
    items: DataFrame, pizza_toppings: DataFrame, by_id: bool = False
) -> DataFrame:
    """Return the most common exclusions, with ties. ``'6'``, ``' 6'`` and ``'06'`` are distinct unless ``by_id``."""
    return _most_frequent_toppings(items, "exclusions", pizza_toppings, by_id).toDF(
        "most_common_exclusion", "times_excluded"
    )


def _most_frequent_toppings(
    items: DataFrame, column: str, pizza_toppings: DataFrame, by_id: bool
) -> DataFrame:
    """Find the most frequent tokens, then look up their names. The result is empty if none is a known topping.

    Tokens are counted as strings first, so only distinct values are parsed. Avoid a token-only filter after the count:
    Spark would push it down to the scan and read the feed a second time to compute the maximum.
    """
    token, frequency = F.col("token"), F.col("times")
    tokens = items.filter(F.col(column) != "").select(
        F.explode(split_comma_list(F.col(column))).alias("token")
    )
    counts = count_by_keys(tokens, F.rtrim(token).alias("token"), name="times").filter(
        token != ""
    )
    if by_id:
        canonical_token = F.when(is_integer(token), canonical_integer(token)).alias(
            "token"
        )
        counts = counts.groupBy(canonical_token).agg(
            F.sum(F.when(is_integer(token), frequency)).alias("times")
        )
    top_id = F.when(
        frequency == counts.agg(F.max(frequency)).scalar(), parse_integer(token)
    )
    return (
        counts.withColumn("topping_id", top_id)
        .join(pizza_toppings, "topping_id")
        .select("topping_name", frequency)
    )


def ingredient_usage(
    delivered: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame
) -> DataFrame:
    """Count portions of each topping on delivered pizzas: recipe portions minus exclusions plus extras.

    Lists are treated as sets, and exclusions only apply to recipe toppings. Identical pizzas are aggregated before
    their lists and recipes are exploded, so the order feed is never expanded to one row per topping.
    """
    recipes = (
        pizza_recipes.select(
            "pizza_id", F.explode(list_ids(F.col("toppings"))).alias("topping_id")
        )
        .join(pizza_toppings, "topping_id", "semi")
        .groupBy("pizza_id")
        .agg(F.collect_set("topping_id").alias("standard"))
    )
    toppings_by_role = {
        "in_recipe": F.col("standard"),
        "left_out": F.array_intersect("standard", list_ids(F.col("exclusions"))),
        "added": F.array_distinct(list_ids(F.col("extras"))),
    }
    variants = count_by_keys(
        delivered, "pizza_id", "exclusions", "extras", name="pizzas"
    )
    usage = (
        list_join(variants, recipes, "pizza_id", "left")
        .withColumns(toppings_by_role)
        .unpivot("pizzas", list(toppings_by_role), "role", "topping_ids")
        .withColumn("topping_id", F.explode("topping_ids"))
        .groupBy("topping_id")
        .agg(
            *(
                total(F.when(F.col("role") == role, F.col("pizzas"))).alias(role)
                for role in toppings_by_role
            )
        )
        .withColumn("portions", F.col("in_recipe") - F.col("left_out") + F.col("added"))
    )
    known_toppings = (
        filter_not_null(pizza_toppings, "topping_id").select("topping_id").distinct()
    )
    return known_toppings.join(usage, "topping_id", "left").fillna(0)


def popular_customisations(
    items: DataFrame, min_share: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Return combinations of pizza, exclusions and extras that make up at least ``min_share`` of customised pizzas."""
    variants = count_by_keys(
        filter_not_null(items, "pizza_id").filter(is_changed()),
        "pizza_id",
        "exclusions",
        "extras",
        name="pizzas",
    )
    customised_count = variants.agg(F.sum("pizzas")).scalar()
    return variants.filter(
        F.col("pizzas") * min_share.denominator
        >= customised_count * min_share.numerator
    )
