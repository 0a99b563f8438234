"""Customer visit frequency and churn metrics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import weekday_name
from tallyhouse.operators.loyalty.activity import flag_members
from tallyhouse.operators.recency import latest_day
from tallyhouse.operators.relational import filter_not_null, prepend_key_hash


def count_visit_days(purchases: DataFrame) -> DataFrame:
    """Count distinct purchase dates per customer."""
    return purchases.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("days_visited")
    )


def summarize_visit_patterns(purchases: DataFrame) -> DataFrame:
    """Summarize each customer's first and last visit, visit gaps, longest daily streak and most frequent weekday.

    A visit is a day with a purchase. Weekday ties resolve to the earliest day of the week, starting from Monday.
    """
    day, gap = F.col("order_date"), F.col("gap")
    visit_window = Window.partitionBy(prepend_key_hash("customer_id")).orderBy(day)
    visits = (
        filter_not_null(purchases, "customer_id", "order_date")
        .select("customer_id", day)
        .distinct()
        .repartition("customer_id")
        .withColumn("gap", F.datediff(day, F.lag(day).over(visit_window)))
        .withColumn(
            "streak_start", F.max(F.when(~gap.eqNullSafe(1), day)).over(visit_window)
        )
    )
    weekday_counts = F.array(
        *(F.count_if(F.weekday(day) == weekday) for weekday in range(7))
    )
    most_frequent_weekday = (
        F.array_position(weekday_counts, F.array_max(weekday_counts)) - 1
    ).cast("int")
    return visits.groupBy("customer_id").agg(
        F.min(day).alias("first_visit"),
        F.max(day).alias("last_visit"),
        F.count("*").alias("visits"),
        F.avg(gap).alias("avg_gap_days"),
        F.max(gap).alias("longest_gap_days"),
        F.max(F.datediff(day, "streak_start") + 1).alias("longest_streak"),
        weekday_name(most_frequent_weekday).alias("usual_weekday"),
    )


def lapsed_regulars(
    purchases: DataFrame,
    members: DataFrame,
    min_visits: int = 5,
    patience: int = 3,
    as_of: date | None = None,
) -> DataFrame:
    """Identify lapsed regular customers to target with a win-back offer.

    A customer with at least ``min_visits`` visits has lapsed if the time from their last visit to ``as_of`` exceeds
    both their longest gap and ``patience`` times their mean gap. Purchases after ``as_of`` are excluded. ``as_of``
    defaults to the latest purchase date, ignoring outliers.
    """
    as_of_date = F.lit(as_of or latest_day(purchases, "order_date")).cast("date")
    days_inactive = F.col("days_away")
    visit_count = F.col("visits")
    exceeds_gap_threshold = (
        days_inactive * (visit_count - 1)
        > F.datediff("last_visit", "first_visit") * patience
    )
    lapsed_customers = (
        summarize_visit_patterns(purchases.filter(F.col("order_date") <= as_of_date))
        .withColumn("days_away", F.datediff(as_of_date, "last_visit"))
        .filter(
            (visit_count >= min_visits)
            & (days_inactive > F.col("longest_gap_days"))
            & exceeds_gap_threshold
        )
        .select("customer_id", "last_visit", visit_count, "avg_gap_days", days_inactive)
    )
    return flag_members(lapsed_customers, members)
