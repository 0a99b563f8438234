"""Test delivery operators on a small dataset with hand-calculated expected results."""

from fractions import Fraction
from math import floor

import pytest

from tallyhouse.operators.delivery import (
    audit,
    cleaning,
    couriers,
    ingredients,
    labels,
    orders,
    trips,
    volume,
    waits,
)
from tallyhouse.sources.readers import read_tables
from tests.support import assert_matches_spec, assert_rows, make_df

CUSTOMER_ORDERS = [
    (1, 11, 1, "", None, "2021-03-01 10:00:50"),
    (2, 11, 1, "3, 1", "4, 10", "2021-03-02 18:30:00"),
    (2, 11, 2, "null", "10", "2021-03-02 18:30:00"),
    (2, 11, 2, "null", "10", "2021-03-02 18:30:00"),
    (3, 12, 1, "2", "null", "2021-03-06 23:55:10"),
    (4, 12, 1, "1", "", "2021-03-07 10:15:00"),
    (5, 13, 2, None, "4", "2021-03-08 18:05:00"),
]
RUNNER_ORDERS = [
    (1, 1, "2021-03-01 10:10:05", "10km", "10 minutes", ""),
    (2, 1, "2021-03-02 18:45:30", "7.5 km", "25mins", None),
    (3, 2, "2021-03-07 00:07:00", "12", "30 minute", "null"),
    (4, 2, "null", "null", "null", "Cancelled"),
    (5, 2, "2021-03-08 18:19:00", "6km", "20", None),
]


@pytest.fixture(scope="module")
def items(spark):
    return cleaning.clean_items(make_df(spark, "customer_orders", CUSTOMER_ORDERS))


@pytest.fixture(scope="module")
def runs(spark):
    return cleaning.clean_runs(
        make_df(spark, "runner_orders", RUNNER_ORDERS), missing_as_zero=True
    )


@pytest.fixture(scope="module")
def delivered(items, runs):
    return orders.delivered_pizzas(items, runs)


@pytest.fixture(scope="module")
def names(spark):
    return make_df(spark, "pizza_names", [(1, "Comet"), (2, "Harvest")])


@pytest.fixture(scope="module")
def toppings(spark):
    return make_df(
        spark,
        "pizza_toppings",
        [(1, "Fig"), (2, "Leek"), (3, "Curd"), (4, "Plum"), (10, "Walnut")],
    )


@pytest.fixture(scope="module")
def recipes(spark):
    return make_df(spark, "pizza_recipes", [(1, "1, 2, 3"), (2, "4, 10, 3")])


def test_clean_items_is_idempotent(items):
    assert_rows(
        items.select("exclusions").distinct(), [("",), ("3, 1",), ("2",), ("1",)]
    )
    assert_rows(cleaning.clean_items(items), items)


@pytest.mark.parametrize(
    ("missing_as_zero", "measures"),
    [(True, ("1900-01-01 00:00:00", 0.0, 0)), (False, (None, None, None))],
)
def test_clean_runs_handles_missing_values(spark, missing_as_zero, measures):
    cleaned = cleaning.clean_runs(
        make_df(spark, "runner_orders", RUNNER_ORDERS), missing_as_zero
    )
    expected = [
        (2, 1, "2021-03-02 18:45:30", 7.5, 25, ""),
        (4, 2, *measures, "Cancelled"),
    ]
    assert_rows(cleaned.filter("order_id IN (2, 4)"), expected)


def test_unparseable_runs_report_each_invalid_column(spark):
    malformed_row = (6, 1, "pending", "4km", "1h 5m", None)
    result = cleaning.unreadable_runs(
        cleaning.staged_runs(
            make_df(spark, "runner_orders", [*RUNNER_ORDERS, malformed_row])
        )
    )
    assert_rows(result, [(*malformed_row, "pickup_time"), (*malformed_row, "duration")])


def test_summary_metrics(items, runs, delivered):
    assert_rows(orders.item_count(items), [(7,)])
    assert_rows(orders.order_count(items), [(5,)])
    assert_rows(orders.largest_order(delivered), [(3,)])
    assert_rows(orders.both_changes(delivered), [(1,)])
    assert_rows(trips.duration_range(runs), [(20,)])


def test_pizzas_by_type_and_customer(items, delivered, names):
    assert_rows(
        orders.delivered_by_type(delivered, names), [("Comet", 3), ("Harvest", 3)]
    )
    expected_counts = [
        (11, "Comet", 2),
        (11, "Harvest", 2),
        (12, "Comet", 2),
        (13, "Harvest", 1),
    ]
    assert_rows(orders.ordered_by_customer_type(items, names), expected_counts)
    assert_rows(
        orders.changes_by_customer(delivered), [(11, 1, 3), (12, 0, 1), (13, 0, 1)]
    )


def test_volume(items):
    assert_rows(volume.hourly_volume(items), [(10, 2), (18, 4), (23, 1)])
    assert_rows(
        volume.weekday_volume(items),
        [("Wednesday", 2), ("Thursday", 3), ("Monday", 1), ("Tuesday", 1)],
    )
    expected_unshifted = [("Monday", 2), ("Tuesday", 1), ("Saturday", 1), ("Sunday", 1)]
    assert_rows(
        volume.weekday_volume(items, shift_days=0, grain="order"), expected_unshifted
    )


def test_weekly_signups(spark):
    runners = make_df(
        spark,
        "runners",
        [(1, "2021-01-01"), (2, "2021-01-07"), (3, "2021-01-08"), (4, "2022-01-01")],
    )
    assert_rows(couriers.weekly_signups(runners), [(1, 3), (2, 1)])
    assert_rows(couriers.weekly_signups_since(runners), [(1, 2), (2, 1), (53, 1)])


def test_success_percentage_is_truncated(runs):
    assert_rows(couriers.successes_by_runner(runs), [(1, 2), (2, 2)])
    assert_rows(couriers.success_rate(runs), [(1, 2, 2, 100), (2, 3, 2, 66)])


def test_wait_times_count_minute_boundaries_and_truncate_averages(items, runs):
    assert_rows(waits.pickup_minutes(items, runs), [(1, 12), (2, 13)])
    assert_rows(waits.prep_minutes_by_size(items, runs), [(1, 12), (3, 15)])


def test_prep_time_regression_is_null_for_constant_order_size(items, runs):
    assert_rows(
        waits.prep_time_fit(items.filter("order_id <> 2"), runs),
        [(3, None, None, None)],
    )


def test_prep_time_regression_ignores_floating_point_noise(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "2"}
    )
    # In floating point 1 / 49 * 49 != 1, so two partitions of 49 equal-sized orders appear to have nonzero variance.
    rank_in_partition = "rank() OVER (PARTITION BY pmod(hash(id), 2) ORDER BY id)"
    ranked_ids = spark.range(1000).selectExpr(
        "id AS order_id", f"{rank_in_partition} AS n"
    )
    order_items = ranked_ids.filter("n <= 49").selectExpr(
        "order_id", "timestamp_ntz '2021-01-01' AS order_time"
    )
    runs = order_items.selectExpr(
        "order_id",
        "timestampadd(MINUTE, order_id, order_time) AS pickup_time",
        "'' cancellation",
    )
    assert_rows(waits.prep_time_fit(order_items, runs), [(98, None, None, None)])


def test_mean_distance_rounds_half_up(delivered):
    assert_rows(trips.avg_distance(delivered), [(11, 8.13), (12, 12.0), (13, 6.0)])
    assert_rows(
        trips.avg_distance(delivered, grain="order"),
        [(11, 8.75), (12, 12.0), (13, 6.0)],
    )


def test_speed_uses_hours_truncated_to_six_decimals(runs):
    expected = [
        (1, 1, 10.0, 10, 0.166666, 60.0),
        (1, 2, 7.5, 25, 0.416666, 18.0),
        (2, 3, 12.0, 30, 0.5, 24.0),
        (2, 5, 6.0, 20, 0.333333, 18.0),
    ]
    assert_rows(trips.speed(runs), expected)


def test_speed_is_exact_for_typical_distances_and_durations(spark):
    cases = [
        (Fraction(metres, 1000), minutes)
        for metres in range(0, 6000, 15)
        for minutes in range(1, 121)
    ]
    rows = [
        (order_id, 1, None, f"{float(km)}km", str(minutes), "")
        for order_id, (km, minutes) in enumerate(cases)
    ]
    speeds = [km / Fraction(minutes * 10**6 // 60, 10**6) for km, minutes in cases]
    assert sum((speed * 100).denominator == 2 for speed in speeds) > 100

    result = trips.speed(
        cleaning.clean_runs(make_df(spark, "runner_orders", rows))
    ).select("order_id", "speed")
    assert_rows(
        result, enumerate(floor(speed * 100 + Fraction(1, 2)) / 100 for speed in speeds)
    )


def test_standard_ingredients_preserve_recipe_order(recipes, names, toppings):
    expected = [(1, "Comet", "Fig, Leek, Curd"), (2, "Harvest", "Plum, Walnut, Curd")]
    assert_rows(ingredients.standard_ingredients(recipes, names, toppings), expected)


def test_top_toppings_group_by_raw_token_unless_by_id(items, toppings):
    assert_rows(ingredients.top_extra(items, toppings), [("Plum", 2), ("Walnut", 2)])
    assert_rows(ingredients.top_extra(items, toppings, by_id=True), [("Walnut", 3)])
    assert_rows(
        ingredients.top_exclusion(items, toppings),
        [("Curd", 1), ("Fig", 1), ("Fig", 1), ("Leek", 1)],
    )
    assert_rows(ingredients.top_exclusion(items, toppings, by_id=True), [("Fig", 2)])


def test_top_extra_is_empty_when_top_id_is_oversized_and_unmatched(spark, toppings):
    customer_orders = make_df(
        spark, "customer_orders", [(1, 1, 1, "", f"1, {'9' * 30}, 0{'9' * 30}", None)]
    )
    assert_rows(ingredients.top_extra(customer_orders, toppings, by_id=True), [])


def test_ingredient_usage(delivered, recipes, toppings):
    expected = [
        (1, 3, 1, 0, 2),
        (2, 3, 1, 0, 2),
        (3, 6, 1, 0, 5),
        (4, 3, 0, 2, 5),
        (10, 3, 0, 3, 6),
    ]
    assert_rows(ingredients.ingredient_usage(delivered, recipes, toppings), expected)


def test_item_labels(items, names, toppings):
    expected = [
        (1, "Comet"),
        (2, "Comet - Exclude Curd, Fig - Extra Plum, Walnut"),
        (2, "Harvest - Extra Walnut"),
        (2, "Harvest - Extra Walnut"),
        (3, "Comet - Exclude Leek"),
        (4, "Comet - Exclude Fig"),
        (5, "Harvest - Extra Plum"),
    ]
    assert_rows(
        labels.item_labels(items, names, toppings).select("order_id", "order_item"),
        expected,
    )


def test_item_labels_match_spec_when_toppings_exceed_inline_limit(spark, messy_dir):
    customer_orders, *lookup_tables = read_tables(
        spark, messy_dir, "customer_orders", "pizza_names", "pizza_toppings"
    )
    result = labels.item_labels(
        cleaning.clean_items(customer_orders), *lookup_tables, max_inline_toppings=3
    )
    assert_matches_spec(result, "delivery/item_labels", messy_dir)


def test_failing_runs_are_independent_of_input_partitioning(spark, messy_dir):
    runner_orders, customer_orders, runners = read_tables(
        spark, messy_dir, "runner_orders", "customer_orders", "runners"
    )
    violations = audit.irregular_orders(
        customer_orders, runner_orders
    ), audit.unregistered_runners(runner_orders, runners)

    def get_failing_runs_json(df):
        return audit.failing_runs(df, *violations).selectExpr("to_json(struct(*))")

    assert_rows(
        get_failing_runs_json(runner_orders.repartition(7)),
        get_failing_runs_json(runner_orders),
    )
