"""Tests for loyalty operators on a small dataset with hand-calculated expected results."""

from datetime import date

import pytest

from tallyhouse.operators.loyalty import dishes, membership, points, spend, visits
from tallyhouse.operators.loyalty.points import PointsRules
from tests.support import assert_rows, make_df

# Test data: three menu items, two members, and each purchase with its expected membership flag and rank.
MENU = [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)]
MEMBERS = [("A", "2021-01-07"), ("B", "2021-01-09")]
LEDGER = [
    ("A", "2021-01-01", 1, "N", None),
    ("A", "2021-01-01", 2, "N", None),
    ("A", "2021-01-07", 2, "Y", 1),
    ("A", "2021-01-10", 3, "Y", 2),
    ("A", "2021-01-11", 3, "Y", 3),
    ("A", "2021-01-11", 3, "Y", 3),
    ("B", "2021-01-01", 2, "N", None),
    ("B", "2021-01-02", 2, "N", None),
    ("B", "2021-01-04", 1, "N", None),
    ("B", "2021-01-11", 1, "Y", 1),
    ("B", "2021-01-16", 3, "Y", 2),
    ("B", "2021-02-01", 3, "Y", 3),
    ("C", "2021-01-01", 3, "N", None),
    ("C", "2021-01-01", 3, "N", None),
    ("C", "2021-01-07", 3, "N", None),
]
PURCHASES = [row[:3] for row in LEDGER]


@pytest.fixture(scope="module")
def purchases(spark):
    return make_df(spark, "purchases", PURCHASES)


@pytest.fixture(scope="module")
def menu(spark):
    return make_df(spark, "menu", MENU)


@pytest.fixture(scope="module")
def members(spark):
    return make_df(spark, "members", MEMBERS)


def test_total_spend(purchases, menu):
    assert_rows(
        spend.calculate_total_spend(purchases, menu), [("A", 76), ("B", 74), ("C", 36)]
    )


def test_visit_days(purchases):
    assert_rows(visits.count_visit_days(purchases), [("A", 4), ("B", 6), ("C", 2)])


def test_visit_patterns(purchases):
    expected = [
        ("A", "2021-01-01", "2021-01-11", 4, 10 / 3, 6, 2, "Monday"),
        ("B", "2021-01-01", "2021-02-01", 6, 6.2, 16, 2, "Monday"),
        ("C", "2021-01-01", "2021-01-07", 2, 6.0, 6, 1, "Thursday"),
    ]
    assert_rows(visits.summarize_visit_patterns(purchases), expected)


def test_lapsed_regulars(purchases, members):
    expected = [
        ("A", "2021-01-11", 4, 10 / 3, 21, True),
        ("C", "2021-01-07", 2, 6.0, 25, False),
    ]
    assert_rows(visits.lapsed_regulars(purchases, members, min_visits=2), expected)
    assert_rows(
        visits.lapsed_regulars(purchases, members, min_visits=2, patience=5),
        expected[:1],
    )


def test_first_items_preserve_ties_and_duplicates(purchases, menu):
    expected = [
        ("A", "sushi"),
        ("A", "curry"),
        ("B", "curry"),
        ("C", "ramen"),
        ("C", "ramen"),
    ]
    assert_rows(
        dishes.first_items(purchases, menu),
        [(customer, "2021-01-01", item) for customer, item in expected],
    )


def test_best_seller(purchases, menu):
    expected = [("A", 3, "ramen", 3), ("B", 3, "ramen", 2), ("C", 3, "ramen", 3)]
    assert_rows(dishes.best_seller_by_customer(purchases, menu), expected)


def test_best_seller_breaks_ties_by_lowest_product_id(spark, menu):
    tied_purchases = make_df(
        spark,
        "purchases",
        [("A", None, 3), ("B", None, 2), ("B", None, None), ("B", None, None)],
    )
    assert_rows(
        dishes.best_seller_by_customer(tied_purchases, menu), [("B", 2, "curry", 1)]
    )


def test_favourite_items(purchases, menu):
    expected = [
        ("A", 3, "ramen (3 times)"),
        ("B", 1, "sushi (2 times)"),
        ("B", 2, "curry (2 times)"),
        ("B", 3, "ramen (2 times)"),
        ("C", 3, "ramen (3 times)"),
    ]
    assert_rows(dishes.favourite_items(purchases, menu), expected)


def test_membership_includes_join_date(purchases, menu, members):
    assert_rows(
        membership.first_items_as_member(purchases, menu, members),
        [("A", "curry"), ("B", "sushi")],
    )
    expected_last_items = [("A", "sushi"), ("A", "curry"), ("B", "sushi")]
    assert_rows(
        membership.last_items_before_joining(purchases, menu, members),
        expected_last_items,
    )
    assert_rows(
        spend.calculate_spend_before_joining(purchases, menu, members),
        [("A", 2, 25), ("B", 3, 40)],
    )


def test_program_effect_with_shorter_period(purchases, menu, members):
    effect = membership.program_effect(purchases, menu, members, period_days=5)
    assert_rows(effect, [("2021-01-01", 2, 1, 4, 10, 61)])


def test_points(purchases, menu):
    assert_rows(points.points(purchases, menu), [("A", 860), ("B", 940), ("C", 360)])


def test_points_include_welcome_week_bonus(purchases, menu, members):
    assert_rows(
        points.points_in_month(purchases, menu, members), [("A", 1370), ("B", 820)]
    )
    assert_rows(
        points.points_balance(purchases, menu, members, date(2021, 2, 28)),
        [("A", 1370), ("B", 940)],
    )


def test_points_in_month_aggregates_across_years(spark, menu, members):
    multi_year_purchases = make_df(
        spark, "purchases", [*PURCHASES, ("B", "2022-01-15", 2)]
    )
    assert_rows(
        points.points_in_month(multi_year_purchases, menu, members),
        [("A", 1370), ("B", 970)],
    )


def test_custom_points_rules(purchases, menu, members):
    rules = PointsRules(rate=1, multiplier=3, bonus_product="curry", welcome_days=4)
    assert_rows(
        points.points_in_month(purchases, menu, members, rules=rules),
        [("A", 160), ("B", 142)],
    )
    with pytest.raises(ValueError, match="welcome_days"):
        PointsRules(welcome_days=0)


def test_statements_carry_balance_forward_through_inactive_months(spark, menu, members):
    purchases_df = make_df(
        spark,
        "purchases",
        [("A", "2020-11-30", 2), ("A", "2021-01-13", 2), ("C", "2021-01-13", 2)],
    )
    expected = [
        ("A", "2020-11-01", 1, 150, 150),
        ("A", "2020-12-01", 0, 0, 150),
        ("A", "2021-01-01", 1, 300, 450),
    ]
    assert_rows(points.build_monthly_statements(purchases_df, menu, members), expected)


def test_ledger_ranks_leave_gaps_after_ties(spark, menu, members):
    ledger = [*LEDGER, ("A", "2021-01-20", 1, "Y", 5)]
    purchases_df = make_df(spark, "purchases", [row[:3] for row in ledger])
    expected = [
        (customer, day, *MENU[item_id - 1][1:], flag, rank)
        for customer, day, item_id, flag, rank in ledger
    ]
    assert_rows(membership.member_ranking(purchases_df, menu, members), expected)
    assert_rows(
        membership.member_ledger(purchases_df, menu, members),
        [row[:-1] for row in expected],
    )
