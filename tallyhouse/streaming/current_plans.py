"""Track each subscriber's current and previous plan, handling out-of-order plan changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.relational import filter_not_null
from tallyhouse.operators.subscriptions.history import (
    customer_history_window,
    deduplicate_daily_changes,
    get_valid_changes,
)
from tallyhouse.sources.incremental import KeyedTable
from tallyhouse.sources.readers import read_stream, read_table, require_columns
from tallyhouse.streaming.micro_batches import AVAILABLE_NOW, TriggerConfig, run_stream

PLAN_SCHEMA = "customer_id bigint, plan_id bigint, start_date date, previous_plan_id bigint, previous_date date, first_date date"


def stream_current_plans(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert streaming plan changes into the ``current_plans`` table.

    Each row stores a customer's two latest events and first start date. No other past event can affect the result, so
    each batch is merged by unioning it with those three events and deduplicating.
    """
    require_columns(spark, input_dir, "subscription_plans")
    current_plans_table = KeyedTable(
        spark, output_dir, "current_plans", PLAN_SCHEMA, ["customer_id"]
    )

    def apply_batch(subscriptions: DataFrame, batch_id: int) -> None:
        changes = get_valid_changes(
            subscriptions, read_table(spark, input_dir, "subscription_plans")
        )
        existing_plans = current_plans_table.read(
            before=batch_id, matching=subscriptions.select("customer_id")
        )
        current_plans_table.upsert(
            _get_latest_plans(
                deduplicate_daily_changes(
                    changes.unionByName(_extract_stored_events(existing_plans))
                )
            ),
            batch_id,
        )

    return run_stream(
        read_stream(spark, input_dir, "subscriptions", pace.files_per_batch),
        apply_batch,
        current_plans_table,
        pace,
    )


def _extract_stored_events(existing_plans: DataFrame) -> DataFrame:
    events = F.array(
        F.struct("plan_id", "start_date"),
        F.struct(
            F.col("previous_plan_id").alias("plan_id"),
            F.col("previous_date").alias("start_date"),
        ),
        F.struct(F.lit(None).alias("plan_id"), F.col("first_date").alias("start_date")),
    )
    return filter_not_null(
        existing_plans.select("customer_id", F.inline(events)), "start_date"
    )


def _get_latest_plans(events: DataFrame) -> DataFrame:
    window_columns = {
        "previous_plan_id": F.lag("plan_id").over(customer_history_window()),
        "previous_date": F.lag("start_date").over(customer_history_window()),
        "first_date": F.first("start_date").over(customer_history_window()),
        "next_date": F.lead("start_date").over(customer_history_window()),
    }
    return (
        events.withColumns(window_columns)
        .filter(F.col("next_date").isNull())
        .drop("next_date")
    )
