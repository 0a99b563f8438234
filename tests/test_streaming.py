"""Tests that streaming jobs match batch results for any arrival order and recover from failures."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.sources.incremental import KeyedTable
from tallyhouse.sources.readers import MissingColumnError
from tallyhouse.streaming import (
    current_plans,
    hourly_orders,
    loyalty_points,
    order_pickups,
    runner_totals,
)
from tallyhouse.streaming.micro_batches import TriggerConfig
from tests.faults import stop_at_write
from tests.support import (
    append_parquet_files,
    make_arrow_table,
    assert_matches_spec,
    assert_rows,
)

SOURCE_TABLES = ("purchases", "customer_orders", "runner_orders", "subscriptions")
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.mark.parametrize(
    ("job", "spec", "writes_per_batch"),
    [
        (loyalty_points.stream_points, "streams/loyalty_points", 1),
        (hourly_orders.stream_hourly_orders, "streams/hourly_orders", 2),
        (runner_totals.stream_runner_totals, "streams/runner_totals", 2),
        (order_pickups.stream_order_pickups, "streams/order_pickups", 2),
        (current_plans.stream_current_plans, "streams/current_plans", 1),
    ],
)
def test_matches_spec_after_out_of_order_files_and_restarts(
    spark, messy, messy_dir, tmp_path, job, spec, writes_per_batch
):
    data_dir = append_parquet_files(
        tmp_path / "in",
        **{name: rows for name, rows in messy.items() if name not in SOURCE_TABLES},
    )

    def append_source_files(part):
        append_parquet_files(
            tmp_path / "in", **{name: messy[name][part::3] for name in SOURCE_TABLES}
        )

    def run_job():
        return job(spark, data_dir, str(tmp_path / "out"), ONE_FILE_PER_BATCH).drop(
            "previous_date"
        )

    append_source_files(0)
    append_source_files(1)
    with stop_at_write(2 * writes_per_batch):
        run_job()
    append_source_files(2)
    assert_matches_spec(run_job(), spec, messy_dir)
    assert_matches_spec(run_job(), spec, messy_dir)


def test_replay_of_batch_written_before_failure_is_idempotent(
    spark, messy, messy_dir, tmp_path
):
    with stop_at_write(2, finished=True):
        runner_totals.stream_runner_totals(spark, messy_dir, str(tmp_path))
    totals_df = runner_totals.stream_runner_totals(spark, messy_dir, str(tmp_path))
    assert_matches_spec(totals_df, "streams/runner_totals", messy_dir)
    assert runner_totals.get_distinct_run_table(
        spark, str(tmp_path)
    ).read().count() == len(set(messy["runner_orders"]))


def test_joins_pickup_to_late_arriving_order(spark, tmp_path):
    order_row = (1, 1, 1, "", "", "2021-03-01 23:00:30")
    on_time = (1, 7, "2021-03-02 01:00:30", None, None, "")
    too_late = (1, 8, "2021-03-02 01:00:31", None, None, "")
    joined_row = (1, "2021-03-01 23:00:30", 7, "2021-03-02 01:00:30", 120)
    batches = [
        ([], [on_time, too_late], []),
        ([order_row], [], [joined_row]),
        ([order_row], [on_time], [joined_row]),
    ]
    for order_rows, pickup_rows, expected in batches:
        data_dir = append_parquet_files(
            tmp_path / "in", customer_orders=order_rows, runner_orders=pickup_rows
        )
        assert_rows(
            order_pickups.stream_order_pickups(spark, data_dir, str(tmp_path / "out")),
            expected,
        )


def test_existing_table_without_checkpoint_raises(spark, messy_dir, tmp_path):
    hourly_table = KeyedTable(
        spark, str(tmp_path), "hourly_orders", hourly_orders.HOUR_SCHEMA, ["hour_start"]
    )
    hourly_table.upsert(hourly_table.read(), 0)
    with pytest.raises(RuntimeError, match="no stream checkpoint"):
        hourly_orders.stream_hourly_orders(spark, messy_dir, str(tmp_path))


def test_startup_allows_empty_source_but_rejects_missing_column(spark, messy, tmp_path):
    source_dir = tmp_path / "customer_orders.parquet"
    source_dir.mkdir()
    assert_rows(
        hourly_orders.stream_hourly_orders(spark, str(tmp_path), str(tmp_path / "out")),
        [],
    )

    pq.write_table(
        make_arrow_table("customer_orders", messy["customer_orders"]).drop_columns(
            "extras"
        ),
        source_dir / "0.parquet",
    )
    with pytest.raises(MissingColumnError, match="extras"):
        hourly_orders.stream_hourly_orders(spark, str(tmp_path), str(tmp_path / "out"))


@pytest.mark.parametrize(
    ("job", "spec", "feed", "column"),
    [
        (
            loyalty_points.stream_points,
            "streams/loyalty_points",
            "purchases",
            "order_date",
        ),
        (
            hourly_orders.stream_hourly_orders,
            "streams/hourly_orders",
            "customer_orders",
            "order_time",
        ),
        (
            runner_totals.stream_runner_totals,
            "streams/runner_totals",
            "runner_orders",
            "cancellation",
        ),
        (
            order_pickups.stream_order_pickups,
            "streams/order_pickups",
            "runner_orders",
            "pickup_time",
        ),
        (
            current_plans.stream_current_plans,
            "streams/current_plans",
            "subscriptions",
            "plan_id",
        ),
    ],
)
def test_missing_column_in_later_file_fails_stream_until_file_is_replaced(
    spark, messy, messy_dir, tmp_path, job, spec, feed, column
):
    data_dir = append_parquet_files(
        tmp_path / "in", **{**messy, feed: messy[feed][::2]}
    )
    remaining_rows = make_arrow_table(feed, messy[feed][1::2])
    later_file = f"{data_dir}/{feed}.parquet/part-001.parquet"
    pq.write_table(remaining_rows.drop_columns(column), later_file)
    with pytest.raises(
        StreamingQueryException, match=f"part-001.parquet lacks the column {column}"
    ):
        job(spark, data_dir, str(tmp_path / "out"))

    pq.write_table(remaining_rows, later_file)
    assert_matches_spec(
        job(spark, data_dir, str(tmp_path / "out")).drop("previous_date"),
        spec,
        messy_dir,
    )
