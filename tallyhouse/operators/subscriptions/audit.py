"""Data quality checks for issues that silently affect the subscription report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators.joins import list_join
from tallyhouse.operators.quality import build_quality_report
from tallyhouse.operators.relational import count_by_keys


def audit_subscriptions(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Count missing values, unknown plans, duplicate rows, and conflicting plans for the same customer and day."""
    known_plans = plans.select("plan_id").distinct().withColumn("is_known", F.lit(True))
    row_count = F.col("rows")
    distinct_plan_count = F.col("kinds")
    daily_counts = (
        list_join(
            count_by_keys(subscriptions, "customer_id", "start_date", "plan_id"),
            known_plans,
            "plan_id",
            "left",
        )
        .groupBy("customer_id", "start_date")
        .agg(
            F.sum("copies").alias("rows"),
            F.count("*").alias("kinds"),
            F.sum(F.when(F.col("is_known").isNull(), F.col("copies"))).alias("unknown"),
        )
    )
    has_customer = F.col("customer_id").isNotNull()
    has_date = F.col("start_date").isNotNull()
    return build_quality_report(
        daily_counts,
        total(row_count),
        change_without_customer=total(F.when(~has_customer, row_count)),
        change_without_date=total(F.when(~has_date, row_count)),
        unknown_plan=total("unknown"),
        repeated_change=total(
            F.when(has_customer & has_date, row_count - distinct_plan_count)
        ),
        conflicting_change=total(
            F.when(has_customer & has_date, distinct_plan_count - 1)
        ),
    )
