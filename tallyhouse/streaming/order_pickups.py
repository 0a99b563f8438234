"""Emit each order's pickup wait time as soon as both the order and its delivery run have arrived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import epoch_minute, minutes_between
from tallyhouse.operators.delivery.cleaning import clean_runs, is_delivered
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.relational import filter_not_null, union_by_name
from tallyhouse.sources.incremental import AppendTable
from tallyhouse.sources.readers import read_stream
from tallyhouse.streaming.micro_batches import AVAILABLE_NOW, TriggerConfig, run_stream

EVENT_SCHEMA = (
    "order_id bigint, is_pickup boolean, event_time timestamp_ntz, runner_id bigint"
)
MATCH_SCHEMA = "order_id bigint, order_time timestamp_ntz, runner_id bigint, pickup_time timestamp_ntz, wait_minutes int"


def stream_order_pickups(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    max_wait_minutes: int = 120,
) -> DataFrame:
    """Join orders to delivered pickups up to ``max_wait_minutes`` later and append the matches to ``order_pickups``.

    Both sources are unioned into one event stream, which is deduplicated and stored. A match is written by the batch in
    which its second event arrives, so either side may arrive first and duplicate rows have no effect.
    """
    if max_wait_minutes < 1:
        raise ValueError("max_wait_minutes is at least 1")
    events_table = AppendTable(
        spark, output_dir, "order_events", EVENT_SCHEMA, sort_by="order_id"
    )
    matches_table = AppendTable(spark, output_dir, "order_pickups", MATCH_SCHEMA)

    def apply_batch(events: DataFrame, batch_id: int) -> None:
        existing_events = events_table.read(
            before=batch_id, matching=events.select("order_id")
        )
        new_events = null_safe_join(
            events.distinct(), existing_events, *events.columns, how="anti"
        )
        appended_events = events_table.append(new_events, batch_id)
        all_events = union_by_name(
            appended_events.withColumn("is_new", F.lit(True)),
            existing_events.withColumn("is_new", F.lit(False)),
        )
        matches_table.append(
            _match_orders_to_pickups(all_events, max_wait_minutes), batch_id
        )

    streams = (
        read_stream(spark, input_dir, name, pace.files_per_batch)
        for name in ("customer_orders", "runner_orders")
    )
    return run_stream(_build_order_events(*streams), apply_batch, matches_table, pace)


def _build_order_events(
    customer_orders: DataFrame, runner_orders: DataFrame
) -> DataFrame:
    order_events = customer_orders.select(
        "order_id",
        F.lit(False).alias("is_pickup"),
        F.col("order_time").alias("event_time"),
    )
    pickup_events = (
        clean_runs(runner_orders)
        .filter(is_delivered())
        .select(
            "order_id",
            F.lit(True).alias("is_pickup"),
            F.col("pickup_time").alias("event_time"),
            "runner_id",
        )
    )
    return filter_not_null(
        union_by_name(order_events, pickup_events), "order_id", "event_time"
    )


def _match_orders_to_pickups(events: DataFrame, max_wait_minutes: int) -> DataFrame:
    """Range join on time buckets of ``max_wait_minutes``, which limits fan-out for heavily reused order ids."""
    order_time = F.col("order_time")
    pickup_time = F.col("pickup_time")
    time_bucket = F.floor(epoch_minute(F.col("event_time")) / max_wait_minutes)
    orders = events.filter(~F.col("is_pickup")).select(
        "order_id",
        F.col("event_time").alias("order_time"),
        F.col("is_new").alias("new_order"),
        F.explode(F.array(time_bucket, time_bucket + 1)).alias("slot"),
    )
    pickups = events.filter("is_pickup").select(
        "order_id",
        "runner_id",
        F.col("event_time").alias("pickup_time"),
        "is_new",
        time_bucket.alias("slot"),
    )
    within_max_wait = pickup_time.between(
        order_time, F.timestamp_add("MINUTE", F.lit(max_wait_minutes), order_time)
    )
    return (
        orders.join(pickups, ["order_id", "slot"])
        .filter(within_max_wait & (F.col("new_order") | F.col("is_new")))
        .select(
            "order_id",
            order_time,
            "runner_id",
            pickup_time,
            minutes_between(order_time, pickup_time).cast("int").alias("wait_minutes"),
        )
    )
