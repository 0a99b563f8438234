"""Recommend dishes a customer has not yet purchased, using item-to-item collaborative filtering."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import list_join
from tallyhouse.operators.relational import (
    filter_not_null,
    prepend_key_hash,
    get_shuffle_partitions,
    count_by_keys,
)
from tallyhouse.sources.files import stored

# Generate pairs in chunks of this many dishes, so a very long history (e.g. a shared card) does not cause task skew.
DISHES_PER_PIECE = 64


def recommend_dishes(
    purchases: DataFrame,
    menu: DataFrame,
    before: date = date(2022, 1, 1),
    choices: int = 5,
) -> DataFrame:
    """Return each customer's top ``choices`` unpurchased dishes, trained on menu purchases earlier than ``before``.

    Dishes are compared by the cosine similarity of their buyer sets. A candidate's score is the sum of its similarities
    to the customer's purchased dishes, with ties broken by lowest id. Dishes with no common buyer have similarity 0, so
    only co-purchased dishes are paired. The number of passes does not depend on the menu.
    """
    training_purchases = list_join(
        filter_not_null(purchases, "customer_id").filter(F.col("order_date") < before),
        menu,
        "product_id",
        "semi",
    )
    histories = training_purchases.groupBy(prepend_key_hash("customer_id")).agg(
        F.collect_set("product_id").alias("dishes")
    )
    histories = stored(histories.select("customer_id", "dishes"), "histories")
    buyer_counts = stored(
        count_by_keys(
            histories.select(F.explode("dishes").alias("dish")), "dish", name="buyers"
        ),
        "buyers",
    )
    similarities = stored(_similar_dishes(histories, buyer_counts), "similar-dishes")

    # Zero-score candidates rank by id, so the fallback only needs the lowest (history length + ``choices``) ids.
    max_history_length = histories.agg(F.max(F.size("dishes"))).first()[0] or 0
    zero_score = F.struct(F.col("dish").alias("product_id"), F.lit(0.0).alias("score"))
    fallback_pool = (
        buyer_counts.orderBy("dish")
        .limit(max_history_length + choices)
        .agg(F.sort_array(F.collect_list(zero_score)))
        .scalar()
    )
    fallback = F.slice(
        fallback_pool,
        1,
        F.when(F.col("position") == 0, F.col("tried") + choices).otherwise(0),
    )
    exclusion = F.array(
        F.struct(F.col("dish").alias("product_id"), F.lit(float("-inf")).alias("score"))
    )

    purchased = histories.repartition(
        get_shuffle_partitions(histories), "customer_id"
    ).withColumn("tried", F.size("dishes"))
    purchased = purchased.select(
        "customer_id", "tried", F.posexplode("dishes").alias("position", "dish")
    )
    candidate_scores = list_join(
        purchased.select("customer_id", "dish"), similarities, "dish"
    ).drop("dish")
    rank_window = Window.partitionBy(prepend_key_hash("customer_id")).orderBy(
        F.desc("score"), "product_id"
    )
    return (
        candidate_scores.unionByName(
            purchased.select("customer_id", F.inline(F.concat(fallback, exclusion)))
        )
        .groupBy("customer_id", "product_id")
        # Round so that equal scores tie regardless of floating-point summation order.
        .agg(F.rint(F.sum("score") * 1e9).alias("score"))
        .filter(F.col("score") >= 0)
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("choice_no"),
            "product_id",
        )
        .filter(F.col("choice_no") <= choices)
    )


def _similar_dishes(histories: DataFrame, buyer_counts: DataFrame) -> DataFrame:
    """Return the cosine similarity ``score`` between each ``dish`` and every other co-purchased ``product_id``."""
    chunk_starts = F.sequence(F.lit(1), F.size("dishes"), F.lit(DISHES_PER_PIECE))
    pairs = (
        histories.withColumn("start", F.explode(chunk_starts))
        .repartition(get_shuffle_partitions(histories), "customer_id", "start")
        .select(
            "dishes",
            F.explode(F.slice("dishes", "start", DISHES_PER_PIECE)).alias("dish"),
        )
        .select("dish", F.explode("dishes").alias("product_id"))
        .filter(F.col("dish") != F.col("product_id"))
    )
    cooccurrences = list_join(
        count_by_keys(pairs, "dish", "product_id", name="shared"), buyer_counts, "dish"
    )
    cosine = F.col("shared") / F.sqrt(
        F.col("buyers").cast("double") * F.col("other_buyers")
    )
    pair_stats = list_join(
        cooccurrences, buyer_counts.toDF("product_id", "other_buyers"), "product_id"
    )
    return pair_stats.select("dish", "product_id", cosine.alias("score"))
