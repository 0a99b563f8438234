"""Customer purchases before and after joining the loyalty programme."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import coalesce_zero, total
from tallyhouse.operators.joins import (
    list_join,
    shared_probes,
    skew_join,
    two_sided_skew_join,
)
from tallyhouse.operators.loyalty.activity import (
    customer_days,
    first_join_date,
    signups_to_date,
    customer_window,
)
from tallyhouse.operators.relational import filter_not_null

LEDGER_COLUMNS = ("customer_id", "order_date", "product_name", "price", "member")


def first_items_as_member(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the menu items each member bought on their first purchase date on or after joining."""
    return _items_nearest_join_date(purchases, menu, members, as_member=True)


def last_items_before_joining(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the menu items each member bought on their last purchase date strictly before joining."""
    return _items_nearest_join_date(purchases, menu, members, as_member=False)


@shared_probes()
def _items_nearest_join_date(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, as_member: bool
) -> DataFrame:
    """Run an as-of join that keeps ties, pairing each purchase on the nearest date with each qualifying sign-up.

    The earliest sign-up (the latest if ``as_member`` is false) determines that date, so duplicate sign-ups fan out
    only the output rows.
    """
    agg_fn, date_condition = (
        (F.min, _has_joined()) if as_member else (F.max, ~_has_joined())
    )
    join_dates = members.groupBy("customer_id").agg(
        agg_fn("join_date").alias("join_date")
    )
    nearest_dates = (
        list_join(purchases, menu, "product_id", "semi")
        .select("customer_id", "order_date")
        .distinct()
        .join(join_dates, "customer_id")
        .filter(date_condition)
        .groupBy("customer_id")
        .agg(agg_fn("order_date").alias("order_date"))
    )
    signups = skew_join(members, nearest_dates, "customer_id").filter(date_condition)
    matched = two_sided_skew_join(
        purchases, signups, "customer_id", "order_date", other_probe=members
    )
    return list_join(matched, menu, "product_id").select("customer_id", "product_name")


def member_ledger(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return purchases with product name, price and ``member``: ``Y`` if the customer had joined by then, else ``N``.

    A purchase appears once for each combination of matching menu row and customer sign-up.
    """
    with_signups = two_sided_skew_join(
        purchases, members, "customer_id", other_probe=members, how="left"
    )
    return _ledger_rows(with_signups, menu).select(*LEDGER_COLUMNS)


@shared_probes()
def member_ranking(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the ledger with each customer's ``Y`` rows ranked by date; ties share a rank and leave a gap.

    Rows on the same date share a rank, so it is computed as a running count over daily aggregates. Sign-ups are joined
    to those aggregates too, so the purchase rows need only a single join to get both.
    """
    prior_days_window = customer_window().rowsBetween(Window.unboundedPreceding, -1)
    day_ranks = (
        customer_days(filter_not_null(purchases, "customer_id"), menu, members)
        .withColumn("member_rows", F.col("items") * signups_to_date())
        .filter("visited")
        .select(
            "customer_id",
            F.col("day").alias("order_date"),
            (coalesce_zero(F.sum("member_rows").over(prior_days_window)) + 1).alias(
                "day_rank"
            ),
        )
    )
    member_day_ranks = skew_join(members, day_ranks, "customer_id")
    with_signups = two_sided_skew_join(
        purchases,
        member_day_ranks,
        "customer_id",
        "order_date",
        other_probe=members,
        how="left",
        match_nulls=True,
    )
    ranking = F.when(_has_joined(), F.col("day_rank"))
    return _ledger_rows(with_signups, menu).select(
        *LEDGER_COLUMNS, ranking.alias("ranking")
    )


def _ledger_rows(with_signups: DataFrame, menu: DataFrame) -> DataFrame:
    # Join the menu last to keep product names out of the shuffle by customer.
    return list_join(with_signups, menu, "product_id").withColumn(
        "member", F.when(_has_joined(), "Y").otherwise("N")
    )


def _has_joined() -> Column:
    return F.col("order_date") >= F.col("join_date")


def program_effect(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, period_days: int = 90
) -> DataFrame:
    """Compare visits and spend before and after each member's first sign-up, by monthly sign-up cohort.

    Each period lasts ``period_days`` days, and the join date belongs to the later one.
    """
    day_offset = F.datediff("day", "join_date")
    is_before = day_offset.between(-period_days, -1)
    is_after = day_offset.between(0, period_days - 1)
    daily_activity = customer_days(
        filter_not_null(purchases, "customer_id", "order_date"), menu, members
    )
    return (
        filter_not_null(
            daily_activity.withColumn("join_date", first_join_date()), "join_date"
        )
        .groupBy(F.trunc("join_date", "month").alias("join_month"))
        .agg(
            F.count_if(day_offset == 0).alias("member_count"),
            F.count_if(is_before & F.col("visited")).alias("visits_before"),
            F.count_if(is_after & F.col("visited")).alias("visits_after"),
            total(F.when(is_before, F.col("spend"))).alias("spend_before"),
            total(F.when(is_after, F.col("spend"))).alias("spend_after"),
        )
    )
