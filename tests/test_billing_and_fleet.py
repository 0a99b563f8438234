"""Test payments and revenue against hand-calculated results, and fleet load against a brute-force per-second count."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

from tallyhouse.operators.delivery.cleaning import clean_runs
from tallyhouse.operators.delivery.fleet import fleet_load
from tallyhouse.operators.subscriptions import billing
from tests.support import assert_rows, make_df

PLANS = [
    (0, "trial"),
    (1, "basic monthly"),
    (2, "pro monthly"),
    (3, "pro annual"),
    (4, "churn"),
]
PRICES = [
    (0, 0, None),
    (1, 900, 1),
    (1, 1000, 1),
    (1, 1000, 3),
    (2, 2000, 1),
    (3, 19_902, 12),
    (4, None, None),
]
CHANGES = [
    *[
        (1, 1, "2021-01-31"),
        (1, 1, "2021-01-31"),
        (1, 1, "2021-02-10"),
        (1, 4, "2021-04-30"),
    ],
    *[
        (2, 0, "2021-01-01"),
        (2, 1, "2021-01-08"),
        (2, 2, "2021-01-08"),
        (2, 3, "2021-02-20"),
        (2, 1, "2021-04-05"),
    ],
    *[(None, 1, "2021-01-01"), (3, 9, "2021-01-01"), (3, 1, None)],
]


def tables(spark):
    rows_by_table = {
        "subscriptions": CHANGES,
        "subscription_plans": PLANS,
        "plan_prices": PRICES,
    }
    return [make_df(spark, name, rows) for name, rows in rows_by_table.items()]


def test_payment_schedule(spark):
    expected = [
        (1, "2021-01-31", 1, 1000, 1, False),
        (1, "2021-02-28", 1, 1000, 2, True),
        (1, "2021-03-31", 1, 1000, 3, True),
        (2, "2021-01-08", 2, 2000, 1, False),
        (2, "2021-02-08", 2, 2000, 2, True),
        (2, "2021-02-20", 3, 19_902, 3, False),
        (2, "2021-04-05", 1, 1000, 4, False),
        (2, "2021-05-05", 1, 1000, 5, True),
    ]
    assert_rows(
        billing.build_payment_schedule(*tables(spark), through=date(2021, 6, 4)),
        expected,
    )


def test_monthly_revenue(spark):
    expected = [
        ("2021-01-31", 2, 3000, 3000, 0, 0, 0),
        ("2021-02-28", 2, 2659, 0, -341, 0, 0),
        ("2021-03-31", 2, 2659, 0, 0, 0, 0),
        ("2021-04-30", 1, 1000, 0, 0, -659, -1000),
    ]
    assert_rows(billing.calculate_monthly_revenue(*tables(spark)), expected)


def test_fleet_load_matches_brute_force_per_second_count(spark):
    # The runs span the North American daylight saving time (DST) gap.
    rng = random.Random(0)
    start_time = datetime(2021, 3, 13, 22)
    rows = []
    runners_by_second = defaultdict(set)
    for order_id in range(80):
        pickup_time = start_time + timedelta(
            minutes=5 * rng.randrange(120), seconds=rng.choice([0, 0, 1, 59])
        )
        runner_id = rng.choice([None, *range(5)])
        minutes = rng.choice([0, 5, 10, 30, 130])
        cancellation = rng.choice("   x")
        rows += [
            (
                order_id,
                runner_id,
                str(pickup_time),
                None,
                f"{minutes} mins",
                cancellation,
            )
        ] * rng.choice([1, 2])
        for second in range(
            60 * minutes if runner_id is not None and cancellation == " " else 0
        ):
            runners_by_second[pickup_time + timedelta(seconds=second)].add(runner_id)
    timestamps_by_hour = defaultdict(list)
    for ts in sorted(runners_by_second):
        timestamps_by_hour[ts.replace(minute=0, second=0)].append(ts)

    expected = []
    for hour, timestamps in timestamps_by_hour.items():
        peak_time = max(timestamps, key=lambda ts: len(runners_by_second[ts]))
        runner_ids = set().union(*map(runners_by_second.get, timestamps))
        expected.append(
            (
                hour,
                len(runner_ids),
                sum(len(runners_by_second[ts]) for ts in timestamps),
                len(runners_by_second[peak_time]),
                peak_time,
            )
        )
    invalid_rows = [
        (98, 1, "soon", None, "5", ""),
        (99, 1, "2020-01-01 00:00:00", None, "null", ""),
    ]
    assert_rows(
        fleet_load(clean_runs(make_df(spark, "runner_orders", rows + invalid_rows))),
        expected,
    )


def test_fleet_load_handles_year_long_run_and_empty_input(spark):
    year_long_run = clean_runs(
        make_df(
            spark,
            "runner_orders",
            [(1, 1, "1969-07-01 00:00:00", None, str(365 * 1440), "")],
        )
    )
    assert_rows(
        fleet_load(year_long_run).groupBy("busy_seconds", "peak_couriers").count(),
        [(3600, 1, 365 * 24)],
    )
    assert_rows(fleet_load(year_long_run.limit(0)), [])
