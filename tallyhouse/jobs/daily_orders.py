"""Incrementally update the daily order summary from both delivery feeds, handling arbitrarily late data.

A late-arriving run references only its order id, and a late-arriving item can move its order to an earlier date. Each
batch therefore also stores one compact state row per order. Later batches look up only the affected orders, so feed
rows are never reprocessed.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.delivery.cleaning import clean_runs
from tallyhouse.operators.delivery.daily_summary import (
    DAY_COUNTS,
    ORDER_COUNTS,
    compute_daily_deltas,
    order_progress,
)
from tallyhouse.operators.totals import merge_running_totals
from tallyhouse.sources.incremental import AppendTable, KeyedTable, reserve_batch
from tallyhouse.sources.readers import read_validated_tables

ORDER_SCHEMA = "order_id bigint, order_date date, " + ", ".join(
    f"{name} bigint" for name in ORDER_COUNTS
)
DAY_SCHEMA = "order_date date, " + ", ".join(f"{name} bigint" for name in DAY_COUNTS)


def get_daily_summary_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the daily summary table. Dates with no remaining orders are retained with zero counts."""
    return KeyedTable(spark, output_dir, "daily_orders", DAY_SCHEMA, ["order_date"])


def apply_batch(
    customer_orders: DataFrame, runner_orders: DataFrame, output_dir: str, batch: int
) -> DataFrame:
    """Ingest new raw feed rows, update the affected dates, and return the full summary.

    Identical rows represent separate pizzas, so only the batch id distinguishes a replay from a new batch. Batch ids
    must increase, and reusing an id with different rows is rejected.
    """
    spark = customer_orders.sparkSession
    progress_table = AppendTable(
        spark, output_dir, "order_progress", ORDER_SCHEMA, sort_by="order_id"
    )
    summary_table = get_daily_summary_table(spark, output_dir)

    reserve_batch(progress_table, batch, customer_orders, runner_orders)
    progress_table.append(
        order_progress(customer_orders, clean_runs(runner_orders)), batch
    )
    # This also recovers any earlier batch that was interrupted between the two table writes.
    for pending_batch in progress_table.batches(after=summary_table.last_batch()):
        new_progress = progress_table.written_by(pending_batch)
        deltas = compute_daily_deltas(
            new_progress,
            progress_table.read(
                before=pending_batch, matching=new_progress.select("order_id")
            ),
        )
        summary_table.upsert(
            merge_running_totals(
                deltas, summary_table.read(), "order_date", DAY_COUNTS
            ),
            pending_batch,
        )
    return summary_table.read().filter(F.col("order_count") > 0)


def refresh(
    spark: SparkSession, input_dir: str, output_dir: str, batch: int
) -> DataFrame:
    """Apply the feed rows in ``input_dir`` to the daily summary table as a single batch."""
    return apply_batch(
        *read_validated_tables(spark, input_dir, "customer_orders", "runner_orders"),
        output_dir,
        batch,
    )


def backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    split_on: date = date(2022, 1, 1),
) -> DataFrame:
    """Backfill the summary from the full feeds in two batches: rows dated before ``split_on``, then all others."""
    customer_orders, runner_orders = read_validated_tables(
        spark, input_dir, "customer_orders", "runner_orders"
    )
    item_before_split = (F.to_date("order_time") < split_on).eqNullSafe(True)
    run_before_split = (F.col("pickup_time") < split_on.isoformat()).eqNullSafe(True)
    apply_batch(
        customer_orders.filter(item_before_split),
        runner_orders.filter(run_before_split),
        output_dir,
        0,
    )
    return apply_batch(
        customer_orders.filter(~item_before_split),
        runner_orders.filter(~run_before_split),
        output_dir,
        1,
    )
