"""Tests that outlier dates, such as typos, do not shift the inferred as-of date."""

from datetime import date, timedelta

import pytest

from tallyhouse.models.uplift import expansion_uplift
from tallyhouse.operators.loyalty.visits import lapsed_regulars
from tallyhouse.operators.recency import latest_day
from tallyhouse.operators.subscriptions.moves import plan_survival
from tallyhouse.plans.specs import load_spec_sql
from tallyhouse.sources.readers import read_tables
from tests.support import append_parquet_files, assert_rows, query_duckdb, make_df

OUTLIER_ROWS = {
    "purchases": (None, "2031-01-01", None),
    "subscriptions": (-1, 1, "2031-01-01"),
}


@pytest.mark.parametrize(
    ("last_rows", "expected"),
    [
        ([], "2021-01-01"),
        (["2021-02-01"], "2021-02-01"),
        (["2021-02-02", "2021-02-03", "9999-12-31"], "2021-01-01"),
        (["2021-09-01"] * 10, "2021-09-01"),
    ],
    ids=["one day", "a quiet month", "strays", "reopened"],
)
def test_get_latest_date(spark, last_rows, expected):
    dates = ["1900-01-01", None, *["2021-01-01"] * 99, *last_rows]
    assert (
        str(
            latest_day(
                make_df(spark, "members", [("A", day) for day in dates]), "join_date"
            )
        )
        == expected
    )


def generate_purchases(start_date, num_days, rows_per_day, customer_id="A"):
    return [
        (customer_id, date.fromisoformat(start_date) + timedelta(day), 1)
        for day in range(num_days)
    ] * rows_per_day


@pytest.mark.parametrize(
    ("rows_a_day", "last_rows", "expected"),
    [
        (20, generate_purchases("2022-03-01", 30, 20), "2022-03-30"),
        (20, generate_purchases("2022-03-01", 1, 20), "2022-03-01"),
        (
            20,
            generate_purchases("2022-03-01", 5, 20)
            + generate_purchases("2022-03-06", 1, 1)
            + generate_purchases("2031-01-01", 2, 1),
            "2022-03-06",
        ),
        (
            20,
            generate_purchases("2021-06-01", 1, 7000)
            + generate_purchases("2022-03-01", 5, 20),
            "2022-03-05",
        ),
        (30, generate_purchases("2031-01-01", 800, 1), "2021-12-31"),
        (1, generate_purchases("2022-03-01", 5, 1), "2022-03-05"),
        (1, generate_purchases("2031-01-01", 1, 1), "2021-12-31"),
    ],
    ids=[
        "a month",
        "first day",
        "then strays",
        "a crowded day",
        "many strays",
        "small shop",
        "stray in a small shop",
    ],
)
def test_daily_volume_distinguishes_reopening_from_outliers(
    spark, tmp_path, rows_a_day, last_rows, expected
):
    data_dir = append_parquet_files(
        tmp_path,
        purchases=generate_purchases("2020-01-01", 731, rows_a_day) + last_rows,
    )
    assert (
        str(latest_day(*read_tables(spark, data_dir, "purchases"), "order_date"))
        == expected
    )
    sql = f"WITH dated AS (SELECT order_date AS day FROM purchases) FROM ({load_spec_sql('latest_day')})"
    assert_rows(query_duckdb(data_dir, sql), [(expected,)])


def test_regular_returning_after_closure_is_not_lapsed(spark):
    before = (
        generate_purchases("2020-01-01", 731, 20)
        + generate_purchases("2021-06-01", 6, 1, "back")
        + generate_purchases("2021-06-01", 6, 1, "gone")
    )
    after = generate_purchases("2022-02-02", 7, 20) + generate_purchases(
        "2022-02-08", 1, 1, "back"
    )
    lapsed_df = lapsed_regulars(
        make_df(spark, "purchases", before + after), make_df(spark, "members", [])
    )
    assert_rows(lapsed_df.select("customer_id"), [("gone",)])


@pytest.mark.parametrize(
    ("analysis", "tables"),
    [
        (lapsed_regulars, ("purchases", "members")),
        (expansion_uplift, ("purchases", "menu", "members")),
        (plan_survival, ("subscriptions", "subscription_plans")),
    ],
)
def test_future_dated_outlier_does_not_change_results(
    spark, sample_dir, analysis, tables
):
    fact_df, *dimension_dfs = read_tables(spark, sample_dir, *tables)
    with_outlier_df = fact_df.union(
        make_df(spark, tables[0], [OUTLIER_ROWS[tables[0]]])
    )
    assert_rows(
        analysis(with_outlier_df, *dimension_dfs), analysis(fact_df, *dimension_dfs)
    )


def test_lapsed_regulars_ignores_visits_after_as_of_date(spark):
    visits = [
        ("A", date(2021, 1, 1) + timedelta(day), 1) for day in (0, 2, 4, 6, 8, 30)
    ]
    lapsed_df = lapsed_regulars(
        make_df(spark, "purchases", visits),
        make_df(spark, "members", []),
        as_of=date(2021, 1, 20),
    )
    assert_rows(lapsed_df, [("A", "2021-01-09", 5, 2.0, 11, False)])
