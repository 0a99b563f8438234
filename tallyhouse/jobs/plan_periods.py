"""Maintain each customer's plan periods as a Type 2 slowly changing dimension (SCD2)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.subscriptions.history import (
    build_plan_periods,
    deduplicate_daily_changes,
    get_valid_changes,
)
from tallyhouse.sources.incremental import KeyedTable, reserve_batch
from tallyhouse.sources.readers import read_validated_tables

PERIOD_SCHEMA = "customer_id bigint, valid_from date, valid_to date, plan_id bigint, is_current boolean"


def get_period_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the plan period table. Each customer's periods have no overlaps or gaps, and exactly one is current."""
    return KeyedTable(
        spark, output_dir, "plan_periods", PERIOD_SCHEMA, ["customer_id", "valid_from"]
    )


def apply_batch(
    subscriptions: DataFrame, plans: DataFrame, output_dir: str, batch: int
) -> DataFrame:
    """Merge plan changes with any effective date into the plan period table, and return the full table.

    History is rebuilt only for customers in the batch. A new change closes the current period; a late-arriving change
    splits the period it falls in. Batch ids must increase, and reusing an id with different rows is rejected.
    """
    table = get_period_table(subscriptions.sparkSession, output_dir)
    reserve_batch(table, batch, subscriptions)
    changes = get_valid_changes(subscriptions, plans)
    existing_periods = table.read(
        before=batch, matching=subscriptions.select("customer_id")
    )
    existing_changes = existing_periods.select(
        "customer_id", "plan_id", F.col("valid_from").alias("start_date")
    )
    table.upsert(
        build_plan_periods(
            deduplicate_daily_changes(changes.unionByName(existing_changes))
        ),
        batch,
    )
    return table.read()


def merge(
    spark: SparkSession, input_dir: str, output_dir: str, batch: int
) -> DataFrame:
    """Merge the plan changes in ``input_dir`` into the plan period table as a single batch."""
    return apply_batch(
        *read_validated_tables(spark, input_dir, "subscriptions", "subscription_plans"),
        output_dir,
        batch
    )


def backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cutoff_date: date = date(2020, 12, 31),
) -> DataFrame:
    """Backfill the periods from the full history in two batches: changes through ``cutoff_date``, then later ones."""
    subscriptions, plans = read_validated_tables(
        spark, input_dir, "subscriptions", "subscription_plans"
    )
    apply_batch(
        subscriptions.filter(F.col("start_date") <= cutoff_date), plans, output_dir, 0
    )
    return apply_batch(
        subscriptions.filter(F.col("start_date") > cutoff_date), plans, output_dir, 1
    )
