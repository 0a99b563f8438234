"""Deduplicate the ``runner_orders`` stream and maintain running totals per runner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators.delivery.cleaning import clean_runs, is_delivered
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.totals import merge_running_totals
from tallyhouse.sources.incremental import AppendTable, KeyedTable
from tallyhouse.sources.readers import read_stream
from tallyhouse.streaming.micro_batches import AVAILABLE_NOW, TriggerConfig, run_stream

RUN_SCHEMA = (
    "order_id bigint, runner_id bigint, pickup_time timestamp_ntz, distance double, duration int, cancellation string, "
    "as_sent struct<pickup_time string, distance string, duration string, cancellation string>"
)
TOTAL_SCHEMA = "runner_id bigint, runs bigint, delivered bigint, total_km double, total_minutes bigint, last_pickup timestamp_ntz"


def get_distinct_run_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table of cleaned, deduplicated runs, which retains the raw values used to detect duplicates."""
    return AppendTable(
        spark, output_dir, "distinct_runs", RUN_SCHEMA, sort_by="order_id"
    )


def stream_runner_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append new runs to ``distinct_runs`` and upsert each runner's updated totals into ``runner_totals``."""
    runs_table = get_distinct_run_table(spark, output_dir)
    totals_table = KeyedTable(
        spark, output_dir, "runner_totals", TOTAL_SCHEMA, ["runner_id"]
    )

    def apply_batch(runner_orders: DataFrame, batch_id: int) -> None:
        raw_values = F.struct("pickup_time", "distance", "duration", "cancellation")
        incoming_runs = runner_orders.distinct().withColumn("as_sent", raw_values)
        existing_runs = runs_table.read(
            before=batch_id, matching=runner_orders.select("order_id")
        )
        new_runs = null_safe_join(
            incoming_runs, existing_runs, "order_id", "runner_id", "as_sent", how="anti"
        )
        batch_totals = _aggregate_runner_totals(
            runs_table.append(clean_runs(new_runs), batch_id)
        )
        sum_columns = ["runs", "delivered", "total_km", "total_minutes"]
        existing_totals = totals_table.read(
            before=batch_id, matching=runner_orders.select("runner_id")
        )
        totals_table.upsert(
            merge_running_totals(
                batch_totals, existing_totals, "runner_id", sum_columns, ["last_pickup"]
            ),
            batch_id,
        )

    return run_stream(
        read_stream(spark, input_dir, "runner_orders", pace.files_per_batch),
        apply_batch,
        totals_table,
        pace,
    )


def _aggregate_runner_totals(runs: DataFrame) -> DataFrame:
    return runs.groupBy("runner_id").agg(
        F.count("*").alias("runs"),
        F.count_if(is_delivered()).alias("delivered"),
        total(F.when(is_delivered(), F.col("distance"))).alias("total_km"),
        total(F.when(is_delivered(), F.col("duration"))).alias("total_minutes"),
        F.max(F.when(is_delivered(), F.col("pickup_time"))).alias("last_pickup"),
    )
