"""Test sketch-based queries against exact counts and quantiles."""

from collections import defaultdict
from datetime import timedelta

import pytest

from tallyhouse.operators.delivery.volume import active_customers
from tallyhouse.plans.delivery import queries as delivery
from tallyhouse.plans.loyalty import queries as loyalty
from tallyhouse.plans.specs import load_spec_sql
from tests.support import assert_rows, query_duckdb


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantile(estimate, values, quantile):
    assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(values)
    assert sum(value <= estimate for value in values) >= (quantile - 0.01) * len(values)


def test_active_customer_estimates_are_within_five_percent(spark, data_dir):
    customers_by_day = defaultdict(list)
    for day, customer in query_duckdb(
        data_dir, "SELECT order_time::DATE, customer_id FROM customer_orders"
    ):
        if day is not None and customer is not None:
            customers_by_day[day].append(customer)

    result = delivery.active_customers(spark, data_dir).collect()
    assert_rows(
        [row[:2] for row in result],
        [(day, len(customers)) for day, customers in customers_by_day.items()],
    )
    for day, _, *estimates in result:
        for window_days, estimate in zip((1, 7, 28), estimates, strict=True):
            exact_count = len(
                {
                    customer
                    for offset in range(window_days)
                    for customer in customers_by_day.get(day - timedelta(offset), [])
                }
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_active_customer_estimates_are_accurate_at_high_cardinality(spark):
    items = spark.range(900_000).selectExpr(
        "id AS customer_id",
        "timestamp_ntz '2021-01-01' + make_dt_interval(int(id % 3) * 5) AS order_time",
    )
    estimates = [
        row[2:] for row in active_customers(items).orderBy("order_date").collect()
    ]
    for row, active_days_per_window in zip(
        estimates, [(1, 1, 1), (1, 2, 2), (1, 2, 3)], strict=True
    ):
        assert row == pytest.approx(
            [300_000 * days for days in active_days_per_window], rel=0.02
        )


def test_duration_percentiles(spark, data_dir):
    runs_sql = load_spec_sql("delivery/clean_runs_nulls")
    durations_sql = f"SELECT runner_id, list(duration) FROM ({runs_sql}) WHERE cancellation = '' AND duration >= 0 GROUP BY 1"
    durations = dict(query_duckdb(data_dir, durations_sql))

    result = delivery.duration_percentiles(spark, data_dir).collect()
    assert_rows(
        [row[:2] for row in result],
        [(runner, len(values)) for runner, values in durations.items()],
    )
    for runner, _, *estimates in result:
        assert estimates == sorted(estimates) and set(estimates) <= set(
            durations[runner]
        )
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_quantile(estimate, durations[runner], quantile)


def test_spend_deciles(spark, data_dir):
    expected_sql = """
        SELECT customer_id, sum(coalesce(price, 0)), (customer_id IN (SELECT customer_id FROM members)) IS TRUE
        FROM purchases JOIN menu USING (product_id) WHERE customer_id IS NOT NULL GROUP BY customer_id
    """
    result = loyalty.spend_deciles(spark, data_dir).collect()
    assert_rows([row[:3] for row in result], query_duckdb(data_dir, expected_sql))

    spend_totals = [row.total_amount_spent for row in result]
    assert all(1 <= row.decile <= 10 for row in result)
    for decile in range(1, 10) if result else []:
        upper_bound = max(
            row.total_amount_spent for row in result if row.decile <= decile
        )
        assert all(
            row.total_amount_spent > upper_bound
            for row in result
            if row.decile > decile
        )
        assert_quantile(upper_bound, spend_totals, decile / 10)
