"""Incrementally aggregate order volume by hour as orders arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import epoch_hour, hour_start
from tallyhouse.operators.delivery.cleaning import clean_items, is_changed
from tallyhouse.operators.relational import filter_not_null
from tallyhouse.sources.incremental import AppendTable, KeyedTable
from tallyhouse.sources.readers import read_stream
from tallyhouse.streaming.micro_batches import AVAILABLE_NOW, TriggerConfig, run_stream

# Store the hour as an integer, because Spark does not push timestamp_ntz filters down to Parquet.
ORDER_HOUR_SCHEMA = (
    "hour_no bigint, order_id bigint, pizzas bigint, changed_pizzas bigint"
)
HOUR_SCHEMA = (
    "hour_start timestamp_ntz, pizzas bigint, order_count bigint, changed_pizzas bigint"
)


def stream_hourly_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the ``hourly_orders`` table, recomputing past hours when late rows arrive.

    An order's pizzas may span batches, so distinct order counts are not additive. Each batch appends its pizza counts
    per order and hour, and the affected hours are recomputed from those partial aggregates.
    """
    order_hours_table = AppendTable(
        spark, output_dir, "order_hours", ORDER_HOUR_SCHEMA, sort_by="hour_no"
    )
    hourly_orders_table = KeyedTable(
        spark, output_dir, "hourly_orders", HOUR_SCHEMA, ["hour_start"]
    )

    def apply_batch(customer_orders: DataFrame, batch_id: int) -> None:
        new_counts = order_hours_table.append(
            _aggregate_by_order_and_hour(clean_items(customer_orders)), batch_id
        )
        existing_counts = order_hours_table.read(
            before=batch_id, matching=new_counts.select("hour_no")
        )
        hourly_orders_table.upsert(
            _aggregate_by_hour(new_counts.unionByName(existing_counts)), batch_id
        )

    orders = read_stream(spark, input_dir, "customer_orders", pace.files_per_batch)
    return run_stream(orders, apply_batch, hourly_orders_table, pace, reads_once=True)


def _aggregate_by_order_and_hour(items: DataFrame) -> DataFrame:
    return (
        filter_not_null(items, "order_time")
        .groupBy(epoch_hour(F.col("order_time")).alias("hour_no"), "order_id")
        .agg(
            F.count("*").alias("pizzas"),
            F.count_if(is_changed()).alias("changed_pizzas"),
        )
    )


def _aggregate_by_hour(order_hours: DataFrame) -> DataFrame:
    return order_hours.groupBy(hour_start(F.col("hour_no")).alias("hour_start")).agg(
        F.sum("pizzas").alias("pizzas"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("changed_pizzas").alias("changed_pizzas"),
    )
