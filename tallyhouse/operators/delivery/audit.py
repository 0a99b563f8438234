"""Data quality checks for the raw feeds: referential integrity, duplicate orders and unparseable measures.

A null id matches nothing, so it fails every lookup. A row can fail several checks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.operators.delivery.cleaning import MEASURE_PARSERS, is_unparseable
from tallyhouse.operators.joins import list_join, skew_join
from tallyhouse.operators.quality import build_quality_report
from tallyhouse.operators.relational import (
    filter_not_null,
    union_by_name,
    count_by_keys,
)

ITEM_CHECKS = ("unknown_pizza", "pizza_without_run")
RUN_CHECKS = (
    "run_without_pizza",
    "unknown_runner",
    "repeated_order",
    *(f"unreadable_{measure}" for measure in MEASURE_PARSERS),
)


def irregular_orders(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Return orders that have no pizzas or do not have exactly one run, with their ``pizzas`` and ``runs`` counts.

    Only ids are shuffled to find them. The wide feed rows are then checked against this much smaller table.
    """
    counts = _count_rows_per_key("order_id", pizzas=customer_orders, runs=runner_orders)
    return counts.filter((F.col("pizzas") == 0) | (F.col("runs") != 1))


def unregistered_runners(runner_orders: DataFrame, runners: DataFrame) -> DataFrame:
    """Return couriers who have runs but no registration, with their ``unregistered_runs`` count."""
    counts = _count_rows_per_key(
        "runner_id", signups=runners, unregistered_runs=runner_orders
    )
    return counts.filter(F.col("signups") == 0).drop("signups")


def _count_rows_per_key(key: str, **tables: DataFrame) -> DataFrame:
    combined = union_by_name(
        *(table.select(key, F.lit(1).alias(name)) for name, table in tables.items())
    )
    return (
        filter_not_null(combined, key)
        .groupBy(key)
        .agg(*(F.count(name).alias(name) for name in tables))
    )


def failing_items(
    customer_orders: DataFrame, irregular: DataFrame, pizza_names: DataFrame
) -> DataFrame:
    """Return the raw pizza rows that fail any of :data:`ITEM_CHECKS`, with the check names in ``failed_checks``."""
    joined = skew_join(
        customer_orders, irregular.filter(F.col("runs") == 0), "order_id", how="left"
    )
    joined = list_join(
        joined,
        count_by_keys(pizza_names, "pizza_id", name="listings"),
        "pizza_id",
        "left",
    )
    flagged = joined.select(
        *customer_orders.columns,
        F.col("listings").isNull().alias("unknown_pizza"),
        _order_lacks("runs").alias("pizza_without_run"),
    )
    return _filter_failing_rows(flagged, ITEM_CHECKS)


def failing_runs(
    runner_orders: DataFrame, irregular: DataFrame, unregistered: DataFrame
) -> DataFrame:
    """Return the raw runs that fail any of :data:`RUN_CHECKS`, with the check names in ``failed_checks``."""
    joined = skew_join(
        runner_orders, irregular.filter(F.col("runs") > 0), "order_id", how="left"
    )
    joined = skew_join(
        joined, unregistered, "runner_id", how="left", probe=runner_orders
    )
    flagged = joined.select(
        *runner_orders.columns,
        _order_lacks("pizzas").alias("run_without_pizza"),
        (F.col("runner_id").isNull() | F.col("unregistered_runs").isNotNull()).alias(
            "unknown_runner"
        ),
        (coalesce_zero("runs") > 1).alias("repeated_order"),
        *(
            is_unparseable(measure).alias(f"unreadable_{measure}")
            for measure in MEASURE_PARSERS
        ),
    ).filter(F.greatest(*RUN_CHECKS))
    return _filter_failing_rows(
        _flag_duplicates(flagged, "order_id", "repeated_order"), RUN_CHECKS
    )


def summarize_checks(
    table: DataFrame, failing: DataFrame, checks: tuple[str, ...]
) -> DataFrame:
    """Return one row per check, counting ``bad_rows`` in ``failing`` and ``checked_rows`` in the full table."""
    failure_counts = {
        check: F.count_if(F.array_contains("failed_checks", check)) for check in checks
    }
    return build_quality_report(
        failing, table.agg(F.count("*")).scalar(), **failure_counts
    )


def _order_lacks(count_col: str) -> Column:
    return F.col("order_id").isNull() | F.col(count_col).eqNullSafe(0)


def _flag_duplicates(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Flag all but one row per non-null key, in two stages to avoid shuffling a whole hot key to one task.

    The first stage picks one row per key in each input partition. Only those candidates are compared across partitions.
    Both stages sort by the whole row, so the result is deterministic regardless of partitioning or task retries.
    """
    columns = [column for column in df.columns if column != flag]

    def is_duplicate(salt: Column) -> Column:
        return F.row_number().over(Window.partitionBy(key, salt).orderBy(*columns)) > 1

    partition_id = F.col("source_task")
    has_key = F.col(key).isNotNull()
    locally_flagged = df.withColumn("source_task", F.spark_partition_id()).withColumn(
        flag, is_duplicate(partition_id)
    )
    is_global_duplicate = is_duplicate(F.when(F.col(flag) | ~has_key, partition_id))
    return locally_flagged.select(
        *columns, (has_key & (F.col(flag) | is_global_duplicate)).alias(flag)
    )


def _filter_failing_rows(flagged: DataFrame, checks: tuple[str, ...]) -> DataFrame:
    failed_checks = F.array_compact(
        F.array(*(F.when(F.col(check), check) for check in checks))
    )
    return (
        flagged.filter(F.greatest(*checks))
        .withColumn("failed_checks", failed_checks)
        .drop(*checks)
    )
