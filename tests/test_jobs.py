"""Tests for batch job outputs and idempotent reruns, including after a failure."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.jobs import delivery, loyalty, subscriptions
from tallyhouse.jobs.restaurant_load import load_restaurant
from tallyhouse.operators.loyalty.spend import calculate_total_spend
from tallyhouse.sources.readers import MissingColumnError
from tests.faults import stop_at_write
from tests.support import (
    append_parquet_files,
    make_arrow_table,
    assert_matches_spec,
    assert_rows,
)

REPORTS = {
    "loyalty": (loyalty.publish_report, 12),
    "delivery": (delivery.publish_report, 23),
    "subscriptions": (subscriptions.publish_report, 11),
}
AUXILIARY_TABLES = {"customer_summary", "delivered_pizzas", "unreadable_runs"}
SPEC_NAMES = {
    "points": "total_points",
    "downgrades": "downgrades_in_plan_order",
    "staged_items": "clean_items",
    "staged_runs": "clean_runs",
}


def stored(spark, output_dir, name):
    return spark.read.parquet(str(Path(output_dir, f"{name}.parquet")))


@pytest.mark.parametrize(
    ("domain", "table", "column"),
    [
        ("loyalty", "menu", "price"),
        ("delivery", "runner_orders", "duration"),
        ("subscriptions", "subscriptions", "plan_id"),
    ],
)
@pytest.mark.parametrize(
    "file", ["", "part-001.parquet"], ids=["only file", "second file"]
)
def test_report_fails_on_missing_column_before_writing(
    spark, messy, tmp_path, domain, table, column, file
):
    data_dir = append_parquet_files(
        tmp_path / "in",
        **{name: rows for name, rows in messy.items() if file or name != table},
    )
    pq.write_table(
        make_arrow_table(table, messy[table]).drop_columns(column),
        Path(data_dir, f"{table}.parquet", file),
    )
    with pytest.raises(MissingColumnError, match=column):
        REPORTS[domain][0](spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (loyalty.publish_ledger, "loyalty/member_ledger"),
        (loyalty.publish_ranked_ledger, "loyalty/member_ranking"),
        (delivery.stage_items, "delivery/clean_items"),
        (delivery.stage_runs, "delivery/clean_runs_nulls"),
        (delivery.publish_order_facts, "delivery/order_facts"),
        (delivery.audit_feeds, "delivery/feed_audit"),
        (subscriptions.publish_payments, "subscriptions/payments_ledger"),
    ],
)
def test_rerun_overwrites_previous_output(spark, messy, messy_dir, tmp_path, job, spec):
    initial_dir = append_parquet_files(
        tmp_path / "earlier", **{name: rows[:20] for name, rows in messy.items()}
    )
    job(spark, initial_dir, str(tmp_path / "out"))
    assert_matches_spec(job(spark, messy_dir, str(tmp_path / "out")), spec, messy_dir)


def test_subscription_report_uses_requested_year(spark, tmp_path):
    changes = [
        (1, 3, "2020-06-01"),
        (2, 3, "2021-06-01"),
        (3, 3, "2021-07-01"),
        (4, 3, "2022-01-01"),
    ]
    data_dir = append_parquet_files(
        tmp_path / "in", subscriptions=changes, subscription_plans=[(3, "pro annual")]
    )
    assert_rows(
        subscriptions.publish_report(spark, data_dir, str(tmp_path), year=2021),
        [(4, 0, 0.0, 2)],
    )
    assert_rows(stored(spark, tmp_path, "plan_mix_at"), [(3, "pro annual", 3, 75.0)])
    assert_rows(stored(spark, tmp_path, "events_since"), [(3, "pro annual", 1)])


def test_audit_writes_invalid_raw_rows_with_failed_checks(spark, tmp_path):
    valid_run = (1, 1, None, "4km", "null", "")
    invalid_run = (3, 2, "pending", None, "", "")
    orphan_item = (2, 1, 9, "null", None, "2021-03-01 10:00:00")
    data_dir = append_parquet_files(
        tmp_path / "in",
        customer_orders=[(1, 1, 1, "", "", None), orphan_item],
        runner_orders=[valid_run, valid_run, valid_run, invalid_run],
        runners=[(1, None)],
        pizza_names=[(1, "Comet")],
    )
    delivery.audit_feeds(spark, data_dir, str(tmp_path))
    assert_rows(
        stored(spark, tmp_path, "failing_items"),
        [(*orphan_item, ["unknown_pizza", "pizza_without_run"])],
    )
    failures = ["run_without_pizza", "unknown_runner", "unreadable_pickup_time"]
    assert_rows(
        stored(spark, tmp_path, "failing_runs"),
        [(*valid_run, ["repeated_order"])] * 2 + [(*invalid_run, failures)],
    )


def test_staging_preserves_unparseable_raw_rows(spark, tmp_path):
    malformed_run = (3, 2, None, "far", "null", "")
    delivery.stage_runs(
        spark,
        append_parquet_files(tmp_path / "in", runner_orders=[malformed_run]),
        str(tmp_path),
    )
    assert_rows(
        stored(spark, tmp_path, "unreadable_runs"), [(*malformed_run, "distance")]
    )


def test_loaded_and_rejected_row_counts_reconcile_after_failure_and_rerun(
    spark, messy, messy_dir, tmp_path
):
    with stop_at_write(2):
        load_restaurant(spark, messy_dir, str(tmp_path), "stopped_load")
    for _ in range(2):
        tables = load_restaurant(spark, messy_dir, str(tmp_path), "stopped_load")
        assert sum(table.count() for table in tables.values()) == len(
            messy["load_rows"]
        )

    catalog_spend = calculate_total_spend(
        spark.table("stopped_load.purchases"), spark.table("stopped_load.menu")
    )
    assert_matches_spec(catalog_spend, "loyalty/total_spend", str(tmp_path))
    with pytest.raises(ValueError, match="already belongs"):
        load_restaurant(spark, messy_dir, str(tmp_path / "elsewhere"), "stopped_load")

    load_restaurant(
        spark, messy_dir, str(tmp_path / "elsewhere"), "stopped_load", move=True
    )
    assert all(
        "/elsewhere/" in file for file in spark.table("stopped_load.menu").inputFiles()
    )
    assert_rows(tables["menu"], spark.table("stopped_load.menu"))


def test_rejected_rows_include_reason(spark, tmp_path):
    cases = [
        ("Menu", ["1", "soup", "5"], "unknown target table"),
        ("members", None, "expected 2 cells"),
        ("purchases", ["A", "2021-02-29", "1"], "order_date is not a valid date"),
        ("menu", ["1", "soup", "2147483648"], "price is not a valid int"),
    ]
    data_dir = append_parquet_files(
        tmp_path / "in",
        load_rows=[(row_no, *case[:2]) for row_no, case in enumerate(cases)],
    )
    rejected = load_restaurant(
        spark, data_dir, str(tmp_path / "it's out"), "rejecting_load"
    )["rejected_rows"]
    assert_rows(rejected, [(row_no, *case) for row_no, case in enumerate(cases)])
