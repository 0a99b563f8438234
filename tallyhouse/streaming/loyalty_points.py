"""Incrementally update each customer's points balance as purchases arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.loyalty.points import (
    STANDARD_RULES,
    PointsRules,
    calculate_daily_points,
)
from tallyhouse.operators.totals import merge_running_totals
from tallyhouse.sources.incremental import KeyedTable
from tallyhouse.sources.readers import read_stream, read_tables, require_columns
from tallyhouse.streaming.micro_batches import AVAILABLE_NOW, TriggerConfig, run_stream

BALANCE_SCHEMA = (
    "customer_id string, item_count bigint, total_points bigint, last_order_date date"
)


def stream_points(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    rules: PointsRules = STANDARD_RULES,
) -> DataFrame:
    """Incrementally update the ``points_balances`` table, using ``menu`` and ``members`` as of processing time."""
    require_columns(spark, input_dir, "menu", "members")
    balances_table = KeyedTable(
        spark, output_dir, "points_balances", BALANCE_SCHEMA, ["customer_id"]
    )

    def apply_batch(purchases: DataFrame, batch_id: int) -> None:
        menu, members = read_tables(spark, input_dir, "menu", "members")
        customer_ids = purchases.select("customer_id")
        batch_totals = (
            calculate_daily_points(
                purchases,
                menu,
                skew_join(members, customer_ids.distinct(), "customer_id", how="semi"),
                rules,
            )
            .groupBy("customer_id")
            .agg(
                F.sum("items").alias("item_count"),
                total("points").alias("total_points"),
                F.max("day").alias("last_order_date"),
            )
        )
        existing_balances = balances_table.read(before=batch_id, matching=customer_ids)
        updated_balances = merge_running_totals(
            batch_totals,
            existing_balances,
            "customer_id",
            ["item_count", "total_points"],
            ["last_order_date"],
        )
        balances_table.upsert(updated_balances, batch_id)

    return run_stream(
        read_stream(spark, input_dir, "purchases", pace.files_per_batch),
        apply_batch,
        balances_table,
        pace,
    )
