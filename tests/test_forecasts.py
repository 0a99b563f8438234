"""Test predictions against held-out data and check that it never leaks into training."""

import math
from bisect import bisect
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.models import churn_risk
from tallyhouse.models.demand import forecast_demand
from tallyhouse.models.plan_forecast import forecast_plan_mix
from tallyhouse.models.trip_duration import predict_durations
from tallyhouse.operators.delivery.cleaning import clean_runs
from tallyhouse.plans.delivery import queries as delivery
from tallyhouse.plans.specs import load_spec_sql
from tallyhouse.plans.subscriptions import queries as subscriptions
from tallyhouse.sources.readers import read_table, read_tables
from tests.support import assert_rows, query_duckdb, make_df

DATA_DIR_FIXTURES = ["sample_dir", "messy_dir", "empty_dir"]
VALID_TRIPS_SQL = f"({load_spec_sql('delivery/clean_runs_nulls')}) WHERE cancellation = '' AND distance > 0 AND duration > 0"


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_predicts_positive_duration_for_every_holdout_trip(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = delivery.duration_model(spark, data_dir).collect()
    holdout_trips = query_duckdb(
        data_dir,
        f"SELECT * EXCLUDE cancellation FROM {VALID_TRIPS_SQL} AND year(pickup_time) >= 2022",
    )
    assert_rows([row[:-1] for row in result], holdout_trips)
    assert all(0 < row.predicted_minutes < math.inf for row in result)


def test_duration_model_outperforms_training_mean_baseline(spark, sample_dir):
    [(mean,)] = query_duckdb(
        sample_dir,
        f"SELECT avg(duration) FROM {VALID_TRIPS_SQL} AND year(pickup_time) < 2022",
    )
    actual, predicted = np.array(
        [row[-2:] for row in delivery.duration_model(spark, sample_dir).collect()]
    ).T
    assert np.abs(predicted - actual).mean() <= 0.4 * np.abs(mean - actual).mean()


def test_duration_model_has_no_target_leakage(spark, messy_dir):
    runs = clean_runs(read_table(spark, messy_dir, "runner_orders"))
    is_holdout = F.year("pickup_time") >= 2022
    perturbed_runs = runs.withColumn(
        "duration", F.least("duration", F.when(is_holdout & (F.col("duration") > 0), 1))
    )
    assert_rows(
        predict_durations(perturbed_runs).drop("duration"),
        predict_durations(runs).drop("duration"),
    )
    assert_rows(
        predict_durations(runs.filter(is_holdout))
        .select("predicted_minutes")
        .distinct(),
        [(None,)],
    )


def query_hourly_demand(data_dir):
    sql = "SELECT date_trunc('hour', order_time), count(DISTINCT order_id) FROM customer_orders GROUP BY 1"
    demand = dict(query_duckdb(data_dir, sql))
    hours = [
        datetime(2022, 6, 1) + timedelta(hours=offset) for offset in range(-672, 672)
    ]
    return [(hour, demand.get(hour, 0)) for hour in hours]


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_demand_is_forecast_for_every_hour(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = delivery.demand_forecast(spark, data_dir).collect()
    assert_rows([row[:2] for row in result], query_hourly_demand(data_dir)[672:])
    assert all(0 <= row.predicted_orders < math.inf for row in result)


def test_demand_forecast_outperforms_recent_mean_baseline(spark, sample_dir):
    mean = np.mean(
        [order_count for _, order_count in query_hourly_demand(sample_dir)[:672]]
    )
    actual, predicted = np.array(
        [row[1:] for row in delivery.demand_forecast(spark, sample_dir).collect()]
    ).T
    assert ((predicted - actual) ** 2).sum() <= 0.5 * ((mean - actual) ** 2).sum()


def test_demand_forecast_ignores_holdout_orders(spark, sample_dir):
    items = read_table(spark, sample_dir, "customer_orders")
    is_train = F.to_date("order_time") < date(2022, 6, 1)
    train_only_forecast = forecast_demand(items.filter(is_train))
    assert_rows(
        train_only_forecast.drop("actual_orders"),
        forecast_demand(items).drop("actual_orders"),
    )
    assert_rows(
        forecast_demand(items.filter(~is_train)).select("predicted_orders").distinct(),
        [(0.0,)],
    )


@pytest.mark.parametrize("history", [3, 8, 9, 10])
def test_demand_forecast_extrapolates_linear_trend(spark, history):
    weeks = range(-history, 0)
    order_times = [
        datetime(2022, 6, 1, 19) + timedelta(weeks=week)
        for week in weeks
        for _ in range(30 + 2 * week)
    ]
    items = make_df(
        spark,
        "customer_orders",
        [(order_id, 1, 1, "", "", ts) for order_id, ts in enumerate(order_times)],
    )
    nonzero_forecast = forecast_demand(items).filter("predicted_orders > 0")
    assert_rows(
        nonzero_forecast,
        [
            (f"2022-06-{1 + 7 * week:02} 19:00:00", 0, 30.0 + 2 * week)
            for week in range(4)
        ],
    )


def test_demand_forecast_does_not_infer_growth_from_partial_first_week(spark):
    order_times = [
        datetime(2022, 6, 1, 19) + timedelta(days=day)
        for day in range(-31, 0)
        for _ in range(10)
    ]
    items = make_df(
        spark,
        "customer_orders",
        [(order_id, 1, 1, "", "", ts) for order_id, ts in enumerate(order_times)],
    )
    assert forecast_demand(items).agg(F.sum("predicted_orders")).first()[
        0
    ] == pytest.approx(280, rel=0.05)


def query_plan_periods(data_dir):
    sql = f"""
        SELECT customer_id, plan_id, valid_from - DATE '2020-12-31', coalesce(valid_to - DATE '2020-12-31', 9999),
               (plan_id IN (SELECT plan_id FROM subscription_plans WHERE plan_name = 'churn')) IS TRUE
        FROM ({load_spec_sql("subscriptions/plan_periods_merge")})
    """
    return query_duckdb(data_dir, sql)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_churn_risk_scores_every_active_subscriber(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    periods = query_plan_periods(data_dir)
    churned_customers = {
        customer
        for customer, _, start, _, is_churn in periods
        if is_churn and 1 <= start <= 90
    }
    active_subscriptions = [
        (customer, plan)
        for customer, plan, start, end, is_churn in periods
        if start <= 0 < end and not is_churn
    ]

    result = subscriptions.churn_risk(spark, data_dir).collect()
    assert_rows(
        [row[:3] for row in result],
        [
            (customer, plan, customer in churned_customers)
            for customer, plan in active_subscriptions
        ],
    )
    assert all(0 <= row.churn_risk <= 1 for row in result)


def test_churn_risk_matches_brute_force_daily_life_table(spark, messy_dir):
    periods = query_plan_periods(messy_dir)
    churn_days = defaultdict(list)
    for customer, _, start, _, is_churn in periods:
        churn_days[customer] += [start] * is_churn

    def get_tenure_band(tenure):
        return bisect(churn_risk.BAND_STARTS, tenure)

    outcomes = defaultdict(list)
    for customer, plan, start, end, is_churn in periods:
        for day in [] if is_churn else range(start, min(end, -89)):
            churns_within_horizon = any(
                0 < churn_day - day <= 90 for churn_day in churn_days[customer]
            )
            outcomes[plan, get_tenure_band(day - start), customer, start].append(
                churns_within_horizon
            )

    def calculate_smoothed_rate(*group):
        period_outcomes = [
            daily_outcomes
            for key, daily_outcomes in outcomes.items()
            if key[: len(group)] == group
        ]
        prior, prior_weight = (
            (calculate_smoothed_rate(*group[:-1]), churn_risk.PRIOR_PERIODS)
            if group
            else (0.5, 1)
        )
        observed_rate = np.concatenate(period_outcomes).mean() if period_outcomes else 0
        return float(
            (len(period_outcomes) * observed_rate + prior_weight * prior)
            / (len(period_outcomes) + prior_weight)
        )

    expected = [
        (customer, calculate_smoothed_rate(plan, get_tenure_band(-start)))
        for customer, plan, start, end, is_churn in periods
        if start <= 0 < end and not is_churn
    ]
    assert_rows(
        subscriptions.churn_risk(spark, messy_dir).select("customer_id", "churn_risk"),
        expected,
    )


def test_churn_risk_meets_auc_threshold_and_is_calibrated(spark, sample_dir):
    churned, risk = np.array(
        [row[2:] for row in subscriptions.churn_risk(spark, sample_dir).collect()]
    ).T
    area_under_curve = (
        np.sign(risk[churned == 1, np.newaxis] - risk[churned == 0]).mean() + 1
    ) / 2
    assert area_under_curve >= 0.6
    assert risk.mean() == pytest.approx(churned.mean(), abs=0.05)


def test_churn_risk_ignores_holdout_events(spark, messy_dir):
    plan_changes, plans = read_tables(
        spark, messy_dir, "subscriptions", "subscription_plans"
    )
    train_only_scores = churn_risk.score_churn_risk(
        plan_changes.filter(F.year("start_date") <= 2020), plans
    )
    assert_rows(
        train_only_scores.drop("churned"),
        churn_risk.score_churn_risk(plan_changes, plans).drop("churned"),
    )


def test_plan_forecast_retains_customers_on_plan_without_observed_transitions(spark):
    plans = make_df(
        spark, "subscription_plans", [(0, "trial"), (1, "basic monthly"), (4, "churn")]
    )
    plan_changes = [
        (1, 0, "2020-11-02"),
        (1, 1, "2020-11-09"),
        (2, 1, "2020-11-30"),
        (2, 4, "2020-12-31"),
    ]
    forecast = forecast_plan_mix(
        make_df(spark, "subscriptions", plan_changes), plans, months=2
    )
    assert_rows(
        forecast,
        [
            (1, 0, 0.0),
            (1, 1, 0.5),
            (1, 4, 1.5),
            (2, 0, 0.0),
            (2, 1, 0.25),
            (2, 4, 1.75),
        ],
    )
