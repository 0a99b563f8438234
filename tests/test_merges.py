"""Tests that incremental loads produce the same tables regardless of batch boundaries, replays or failures."""

from functools import partial

import pytest

from tallyhouse.jobs import daily_orders, members, plan_periods
from tallyhouse.sources.incremental import AppendTable, KeyedTable
from tests.faults import stop_at_write
from tests.support import (
    append_parquet_files,
    assert_matches_spec,
    assert_rows,
    make_df,
)

INCREMENTAL_TABLES = ("customer_orders", "runner_orders", "subscriptions")


@pytest.fixture
def thirds(messy, tmp_path):
    """Split the shuffled feeds into three input directories, each spanning the full date range."""
    return [
        append_parquet_files(
            tmp_path / f"part{part}",
            subscription_plans=messy["subscription_plans"],
            **{name: messy[name][part::3] for name in INCREMENTAL_TABLES},
        )
        for part in range(3)
    ]


@pytest.mark.parametrize(
    ("job", "spec", "writes"),
    [
        (daily_orders.refresh, "delivery/daily_refresh", 2),
        (plan_periods.merge, "subscriptions/plan_periods_merge", 1),
    ],
)
def test_retried_and_replayed_batches_match_full_load(
    spark, thirds, messy_dir, tmp_path, job, spec, writes
):
    output_dir = str(tmp_path / "out")
    for batch_id, data_dir in enumerate(thirds):
        with stop_at_write(writes):
            job(spark, data_dir, output_dir, batch_id)
        job(spark, data_dir, output_dir, batch_id)
    assert_matches_spec(job(spark, thirds[1], output_dir, 1), spec, messy_dir)


def test_next_refresh_completes_partially_applied_batch(
    spark, thirds, messy_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    daily_orders.refresh(spark, thirds[0], output_dir, 0)
    with stop_at_write(2):
        daily_orders.refresh(spark, thirds[1], output_dir, 1)
    assert_matches_spec(
        daily_orders.refresh(spark, thirds[2], output_dir, 2),
        "delivery/daily_refresh",
        messy_dir,
    )


def test_refresh_succeeds_after_superseded_batches_expire(
    spark, thirds, messy_dir, empty_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(daily_orders, "KeyedTable", partial(KeyedTable, merge_every=2))
    monkeypatch.setattr(
        daily_orders, "AppendTable", partial(AppendTable, merge_every=2)
    )
    output_dir = tmp_path / "out"
    for batch_id, data_dir in enumerate([*thirds[:2], empty_dir]):
        daily_orders.refresh(spark, data_dir, str(output_dir), batch_id)
    for marker in output_dir.glob("*/batch=[01]/_SUCCESS"):
        marker.unlink()
    assert_matches_spec(
        daily_orders.refresh(spark, thirds[2], str(output_dir), 3),
        "delivery/daily_refresh",
        messy_dir,
    )


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (members.upsert_members, "load_rows"),
        (daily_orders.refresh, "runner_orders"),
        (plan_periods.merge, "subscriptions"),
    ],
)
def test_reused_batch_id_requires_same_rows(
    spark, messy, messy_dir, tmp_path, job, feed
):
    output_dir = str(tmp_path / "out")
    first_result = job(spark, messy_dir, output_dir, 1).collect()
    modified_dir = append_parquet_files(
        tmp_path / "altered", **{**messy, feed: messy[feed][1:] + messy[feed][-1:]}
    )
    with pytest.raises(ValueError, match="sent with other rows"):
        job(spark, modified_dir, output_dir, 1)
    reordered_dir = append_parquet_files(
        tmp_path / "reordered", **{**messy, feed: messy[feed][::-1]}
    )
    assert_rows(job(spark, reordered_dir, output_dir, 1), first_result)


def test_late_arriving_rows_update_only_affected_dates(spark, tmp_path):
    def run_batch(batch_id, item_rows, run_rows):
        items = make_df(
            spark,
            "customer_orders",
            [(order, 1, 1, "", "", f"{day} 12:00") for order, day in item_rows],
        )
        runs = make_df(
            spark,
            "runner_orders",
            [(order, 1, None, None, None, reason) for order, reason in run_rows],
        )
        return daily_orders.apply_batch(items, runs, str(tmp_path), batch_id)

    run_batch(
        0,
        [(1, "2021-03-01"), (2, "2021-03-03"), (3, "2021-03-04")],
        [(3, "Kitchen closed")],
    )
    summary = run_batch(1, [(2, "2021-03-02")], [(3, "")])
    assert_rows(
        summary,
        [
            ("2021-03-01", 1, 1, 0, 0, 1),
            ("2021-03-02", 1, 2, 0, 0, 1),
            ("2021-03-04", 1, 1, 1, 0, 0),
        ],
    )
    updated = (
        daily_orders.get_daily_summary_table(spark, str(tmp_path))
        .written_by(1)
        .select("order_date", "order_count")
    )
    assert_rows(updated, [("2021-03-02", 1), ("2021-03-03", 0), ("2021-03-04", 1)])


def test_late_arriving_change_splits_existing_period(spark, tmp_path):
    plans = make_df(
        spark, "subscription_plans", [(0, "trial"), (1, "basic monthly"), (4, "churn")]
    )
    initial_changes = make_df(
        spark,
        "subscriptions",
        [(1, 0, "2020-01-01"), (1, 4, "2020-03-01"), (2, 0, "2020-01-05")],
    )
    late_changes = make_df(spark, "subscriptions", [(1, 1, "2020-01-08")])
    expected = [
        (1, "2020-01-01", "2020-01-08", 0, False),
        (1, "2020-01-08", "2020-03-01", 1, False),
        (1, "2020-03-01", None, 4, True),
        (2, "2020-01-05", None, 0, True),
    ]
    plan_periods.apply_batch(initial_changes, plans, str(tmp_path), 0)
    for batch_id in (1, 2):
        assert_rows(
            plan_periods.apply_batch(late_changes, plans, str(tmp_path), batch_id),
            expected,
        )


@pytest.mark.parametrize("write", [1, 2, 3])
def test_member_upsert_recovers_from_failure_at_any_write(
    spark, messy_dir, tmp_path, write
):
    with stop_at_write(write):
        members.upsert_members(spark, messy_dir, str(tmp_path), 1)
    for _ in range(2):
        merged = members.upsert_members(spark, messy_dir, str(tmp_path), 1)
        assert_matches_spec(merged, "loyalty/members_upsert", messy_dir)


def test_member_upsert_is_idempotent(spark, tmp_path):
    raw_rows = [
        ["A", "2021-05-05"],
        ["A", "2021-01-02"],
        ["B", "2021-02-02"],
        [None, "2021-01-01"],
        ["C", "soon"],
    ]
    data_dir = append_parquet_files(
        tmp_path / "in",
        members=[("A", "2021-01-01"), ("C", None)],
        load_rows=[(row_no, "members", row) for row_no, row in enumerate(raw_rows)],
    )
    expected = [
        ("A", "2021-01-02", "updated"),
        ("B", "2021-02-02", "inserted"),
        ("C", None, "unchanged"),
    ]
    assert_rows(members.upsert_members(spark, data_dir, str(tmp_path), 1), expected)
    quarantined = spark.read.parquet(str(tmp_path / "rejected_member_rows")).select(
        "row_no", "reason"
    )
    assert_rows(
        quarantined,
        [(3, "customer_id is missing"), (4, "join_date is not a valid date")],
    )

    replay_result = members.upsert_members(spark, data_dir, str(tmp_path), batch=2)
    assert_rows(
        replay_result,
        [(customer, join_date, "unchanged") for customer, join_date, _ in expected],
    )
