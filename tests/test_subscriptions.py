"""Tests for subscription operators against hand-calculated expected results."""

from collections import Counter
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.operators.subscriptions import churn, moves, plan_mix, signups, upgrades
from tests.support import assert_rows, make_df, collect_rows

PLANS = [
    (0, "trial"),
    (1, "basic monthly"),
    (2, "pro monthly"),
    (3, "pro annual"),
    (4, "churn"),
]
HISTORIES = {
    1: [(0, "2020-01-10"), (4, "2020-01-17")],  # churns straight after the trial
    2: [
        (0, "2020-03-01"),
        (1, "2020-03-08"),
        (3, "2020-03-31"),
    ],  # upgrades to annual on exactly day 30
    3: [(0, "2020-06-01"), (2, "2020-06-08"), (1, "2020-09-08")],  # downgrades
    4: [(0, "2020-12-24"), (1, "2020-12-31")],  # changes plan on the last day of 2020
    5: [(0, "2021-01-05"), (3, "2021-01-12")],  # January trial in a different year
    6: [(0, "2020-12-28")],  # no events after the trial
}


@pytest.fixture(scope="module")
def tables(spark):
    events = [
        (customer_id, *event)
        for customer_id, history in HISTORIES.items()
        for event in history
    ]
    return make_df(spark, "subscriptions", events), make_df(
        spark, "subscription_plans", PLANS
    )


def test_customer_counts(tables):
    assert_rows(signups.count_customers(tables[0]), [(6,)])
    assert_rows(signups.count_annual_upgrades(*tables), [(1,)])
    assert_rows(signups.events_since(*tables), [(0, "trial", 1), (3, "pro annual", 1)])


def test_trials_by_month(tables):
    assert_rows(
        signups.count_trials_by_month(*tables), [(1, 2), (3, 1), (6, 1), (12, 2)]
    )
    expected = [
        ("2020-01-01", 1),
        ("2020-03-01", 1),
        ("2020-06-01", 1),
        ("2020-12-01", 2),
        ("2021-01-01", 1),
    ]
    assert_rows(signups.count_trials_by_month(*tables, by="month_start"), expected)


def test_churn_percentages(tables):
    assert_rows(churn.calculate_churn_rate(*tables), [(1, 16.7)])
    assert_rows(churn.calculate_churn_after_trial(*tables), [(1, 16)])
    assert_rows(
        churn.calculate_churn_after_trial(*tables, rounding="nearest"), [(1, 17)]
    )


def test_plan_after_trial(tables):
    expected = [
        ("basic monthly", 2, 33.3),
        ("pro monthly", 1, 16.7),
        ("pro annual", 1, 16.7),
        ("churn", 1, 16.7),
    ]
    assert_rows(moves.count_plans_after_trial(*tables), expected)


@pytest.mark.parametrize(
    ("inclusive", "basic"), [(False, (1, 16.7)), (True, (2, 33.3))]
)
def test_plan_change_on_as_of_date_counts_only_when_inclusive(tables, inclusive, basic):
    expected = [
        (0, "trial", 1, 16.7),
        (1, "basic monthly", *basic),
        (3, "pro annual", 1, 16.7),
        (4, "churn", 1, 16.7),
    ]
    assert collect_rows(plan_mix.plan_mix_at(*tables, inclusive=inclusive)) == expected


def test_downgrade_is_detected_only_in_chronological_order(tables):
    assert_rows(moves.count_downgrades(*tables), [(1,)])
    assert_rows(moves.count_downgrades(*tables, year=2021), [(0,)])
    assert_rows(
        moves.downgrades_in_plan_order(*tables), [(plan_id, 0) for plan_id, _ in PLANS]
    )
    from_basic_df = moves.downgrades_in_plan_order(*tables, from_plan="basic monthly")
    assert_rows(from_basic_df, [(0, 0), (1, 0), (2, 1), (3, 1), (4, 0)])


def test_censored_periods_count_as_at_risk(tables):
    expected_curves = [(0, 7, 6, 5, 1 / 6), (1, 23, 2, 1, 0.5), (2, 92, 1, 1, 0.0)]
    assert_rows(moves.plan_survival(*tables), expected_curves)


def test_consecutive_churn_events_do_not_reset_days_to_winback(spark, tables):
    history = [
        (1, "2020-01-01"),
        (4, "2020-02-01"),
        (4, "2020-02-10"),
        (2, "2020-02-21"),
        (4, "2020-05-05"),
    ]
    events_df = make_df(spark, "subscriptions", [(1, *event) for event in history])
    expected = [("2020-02-01", 1, 1, 1, 1.0, 20.0), ("2020-05-01", 2, 1, 0, 0.0, None)]
    assert_rows(churn.summarize_winbacks(events_df, tables[1]), expected)


def test_days_to_annual(tables):
    assert_rows(upgrades.calculate_avg_days_to_annual(*tables), [(18,)])
    assert collect_rows(upgrades.bin_days_to_annual(*tables)) == [
        ("1-30 days", 1),
        ("31-60 days", 1),
    ]
    assert_rows(upgrades.bin_days_to_annual_aligned(*tables), [("0-30 days", 2, 18)])


def test_pair_with_null_date_produces_empty_first_bin(spark, tables):
    events_df = make_df(
        spark,
        "subscriptions",
        [(1, 0, "2020-03-01"), (1, 3, None), (1, 3, "2020-01-31")],
    )
    assert collect_rows(upgrades.bin_days_to_annual(events_df, tables[1])) == [
        ("- days", 0),
        ("-29-0 days", 1),
    ]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    starts=st.lists(
        st.tuples(st.integers(1, 3), st.sampled_from([0, 3]), st.integers(0, 40)),
        min_size=15,
    ),
    width=st.integers(1, 9),
)
def test_gap_histograms_match_brute_force_pair_counts(spark, tables, starts, width):
    events_df = make_df(
        spark,
        "subscriptions",
        [(*ids, date(2020, 1, 1) + timedelta(day)) for *ids, day in starts],
    )
    gaps = [
        b[2] - a[2]
        for a in starts
        for b in starts
        if a[0] == b[0] and (a[1], b[1]) == (0, 3)
    ]

    bin_counts = sorted(Counter(int(gap / width) for gap in gaps).items())
    expected = [
        (f"{bin_index * width + 1}-{(bin_index + 1) * width} days", count)
        for bin_index, count in bin_counts
    ]
    assert (
        collect_rows(upgrades.bin_days_to_annual(events_df, tables[1], width))
        == expected
    )

    bin_bounds = [
        (0, width),
        *((edge + 1, edge + width) for edge in range(width, 41, width)),
    ]
    gaps_by_bin = {
        bounds: bin_gaps
        for bounds in bin_bounds
        if (bin_gaps := [gap for gap in gaps if bounds[0] <= gap <= bounds[1]])
    }
    expected = [
        (f"{low}-{high} days", len(days), sum(days) // len(days))
        for (low, high), days in gaps_by_bin.items()
    ]
    assert (
        collect_rows(upgrades.bin_days_to_annual_aligned(events_df, tables[1], width))
        == expected
    )


def test_latest_plan_uses_hash_aggregate_and_handles_extreme_ids_and_dates(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    events = [
        (1, max_id, "2020-01-01"),
        (1, min_id, "2020-01-02"),
        (2, min_id, "0001-01-01"),
        (2, max_id, "0001-01-01"),
    ]
    plans_df = make_df(
        spark,
        "subscription_plans",
        [(min_id, None), (max_id, None), (max_id, "a"), (max_id, "b")],
    )
    mix_df = plan_mix.plan_mix_at(
        make_df(spark, "subscriptions", [*events, (2, 9, "2020-05-05")]), plans_df
    )
    assert collect_rows(mix_df) == [(min_id, None, 1, 50.0), (max_id, "b", 1, 50.0)]
    physical_plan = mix_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "HashAggregate(keys=[customer_id" in physical_plan
        and "SortAggregate(key=[customer_id" not in physical_plan
    )
